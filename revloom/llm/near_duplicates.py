"""Group near-duplicate documents by tensored MinHash banding, verified on full shingle sets.

No step enumerates all pairs in a bucket or caps the bucket size:

1. Documents with equal shingle sets collapse into one *node*, so exact duplicates add no more work.
2. Half keys shared by several nodes are paired into LSH table keys, the *buckets*.
3. Each node is compared with one *leader*, the most representative node in its buckets, and takes
   the leader's *label* if they match. This resolves typical groups of any size in linear time.
4. In buckets that still contain different labels, the remaining candidates are verified one pair of
   bounded blocks at a time, and only where a match is possible (see :mod:`.meetings`). A task
   returns only the edges that merge labels.
5. Connected components of the edges are computed on the cluster.

Every intermediate table is stored in the shared checkpoint directory, so it survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.llm.batches import annotate_texts
from revloom.llm.components import connected_components
from revloom.llm.meetings import plan_block_comparisons
from revloom.llm.minhash import TensoredMinHash
from revloom.operators.skew import join_dimension, repartition_if_small
from revloom.sources.storage import pin

DEFAULT_HASHING = TensoredMinHash()
BLOCK_SHINGLES = 2**19

_TIE_BREAK_BITS = 20


def _row_key() -> Column:
    """Build a row key that tolerates duplicate or null ids and sorts by id, nulls last."""
    is_null_id = F.col("doc_id").isNull()
    digest = F.xxhash64("text")
    return F.struct(
        is_null_id.alias("unnamed"), "doc_id", digest.alias("digest")
    ).alias("origin")


def _build_lsh_profiles(nodes: DataFrame, hashing: TensoredMinHash) -> DataFrame:
    """Return nodes with a shared half key in both collections, with a ``rank`` by key frequency.

    Each half key is replaced by a hash of the set of nodes that have it (``company``). Keys shared
    by the same nodes would produce identical buckets, so this leaves a pair of near-duplicates with
    one bucket instead of hundreds.
    """
    half_keys = nodes.select("node", F.posexplode("halves").alias("slot", "half"))
    shared_keys = pin(
        half_keys.groupBy("half")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("node")).alias("company"),
        )
        .filter(F.col("holders") > 1)
    )
    in_first = F.col("slot") < hashing.halves
    node_set_hash = F.col("company")
    tie_break = F.shiftrightunsigned(F.xxhash64("node"), 64 - _TIE_BREAK_BITS)
    return (
        join_dimension(half_keys, shared_keys, "half", "inner")
        .groupBy("node")
        .agg(
            F.collect_set(F.when(in_first, node_set_hash)).alias("firsts"),
            F.collect_set(F.when(~in_first, node_set_hash)).alias("seconds"),
            (F.shiftleft(F.sum("holders"), _TIE_BREAK_BITS) + tie_break).alias("rank"),
        )
        .filter((F.size("firsts") > 0) & (F.size("seconds") > 0))
    )


def _explode_buckets(profiles: DataFrame) -> DataFrame:
    """Explode each profile into one row per combination of first and second half key."""
    return (
        profiles.withColumn("first", F.explode("firsts"))
        .withColumn("second", F.explode("seconds"))
        .withColumn("bucket", F.xxhash64("first", "second"))
        .drop("firsts", "seconds", "first", "second")
    )


def _select_leaders(profiles: DataFrame) -> DataFrame:
    """For each node that shares a bucket, select the highest-ranked node across its buckets."""
    members = _explode_buckets(profiles)
    bucket_leaders = pin(
        members.groupBy("bucket")
        .agg(F.max_by("node", "rank"), F.max("rank"), F.count("*") > 1)
        .toDF("bucket", "head", "head_rank", "shared")
        .filter("shared")
    )
    shared_members = join_dimension(members, bucket_leaders, "bucket", "inner")
    return shared_members.groupBy("node").agg(
        F.max_by("head", "head_rank").alias("leader")
    )


def _assign_labels(
    shingle_sets: DataFrame, candidates: DataFrame, hashing: TensoredMinHash
) -> DataFrame:
    """Label each node with its leader if their shingle sets are similar enough, else with itself."""
    is_follower = F.col("node") != F.col("leader")
    leader_sets = join_dimension(
        shingle_sets.select(
            F.col("node").alias("leader"), F.col("shingles").alias("model")
        ),
        candidates.filter(is_follower).select("leader").distinct(),
        "leader",
        "left_semi",
    )
    intersection_size = F.size(F.array_intersect("shingles", "model")).cast("long")
    is_match = hashing.is_link(intersection_size, F.col("n_shingles") + F.size("model"))
    label = F.when(is_match, F.col("leader")).otherwise(F.col("node")).alias("label")
    follower_labels = join_dimension(
        shingle_sets.filter(is_follower), leader_sets, "leader", "inner"
    ).select("node", label)
    return follower_labels.union(
        candidates.filter(~is_follower).select("node", "leader")
    )


def _find_unresolved_nodes(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with a differently labelled node."""
    members = _explode_buckets(join_dimension(profiles, labels, "node", "inner"))
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    unresolved = join_dimension(
        members, pin(bucket_flags.filter("mixed")), "bucket", "inner"
    )
    return unresolved.select("node", "label", "rank").distinct()


def _find_verified_edges(
    texts: DataFrame, nodes: DataFrame, hashing: TensoredMinHash, block_shingles: int
) -> DataFrame:
    """Return verified edges that give the same components as verifying every candidate pair."""
    profiles = pin(_build_lsh_profiles(nodes, hashing))
    candidates = pin(
        _select_leaders(profiles).join(
            nodes.select("node", "origin", "n_shingles"), "node"
        )
    )
    candidate_texts = join_dimension(
        texts, candidates, "origin", "inner"
    ).dropDuplicates(["node"])
    passthrough_cols = ["node", "leader", "n_shingles"]
    shingle_schema = "shingles array<long>, halves array<long>"
    shingle_sets = pin(
        annotate_texts(
            candidate_texts, passthrough_cols, "text", hashing.expand, shingle_schema
        )
    )
    labels = pin(_assign_labels(shingle_sets, candidates, hashing))

    unresolved = join_dimension(
        shingle_sets, pin(_find_unresolved_nodes(profiles, labels)), "node", "inner"
    )
    comparisons = pin(
        plan_block_comparisons(unresolved, hashing.percent, block_shingles)
    )
    tile_keys = F.least("block", "meet").alias("low"), F.greatest(
        "block", "meet"
    ).alias("high")
    cross_label_edges = (
        join_dimension(shingle_sets, comparisons, "node", "inner")
        .select(*tile_keys, "block", "label", "shingles", "halves")
        .groupBy("low", "high")
        .applyInArrow(lambda tile: hashing.link_tile(tile), "one long, other long")
    )
    return cross_label_edges.union(labels.select("node", "label"))


def _assign_canonical_rows(
    docs: DataFrame, hashing: TensoredMinHash, block_shingles: int
) -> DataFrame:
    """Return each row's key (``origin``), ``n_shingles`` and its group's smallest key (``keeper``)."""
    texts = repartition_if_small(docs.select("doc_id", "text"), "doc_id").select(
        _row_key(), "text"
    )
    sketch_schema = "n_shingles long, fingerprint binary, halves array<long>"
    sketches = pin(
        annotate_texts(texts, ["origin"], "text", hashing.sketch, sketch_schema)
    )
    nodes = pin(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("origin"), F.first("halves"), F.count("*") > 1)
        .toDF("fingerprint", "n_shingles", "origin", "halves", "copied")
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots = connected_components(
        _find_verified_edges(texts, nodes, hashing, block_shingles)
    )
    members = roots.union(roots.select("root", "root").distinct())
    duplicate_nodes = pin(
        join_dimension(nodes, members, "node")
        .filter(F.col("copied") | F.col("root").isNotNull())
        .select("fingerprint", "origin", F.coalesce("root", "node").alias("root"))
    )
    canonical_by_root = duplicate_nodes.groupBy("root").agg(
        F.min("origin").alias("keeper")
    )
    canonical_keys = join_dimension(duplicate_nodes, canonical_by_root, "root").select(
        "fingerprint", "keeper"
    )
    return join_dimension(sketches, canonical_keys, "fingerprint").select(
        "origin", "n_shingles", F.coalesce("keeper", "origin").alias("keeper")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    hashing: TensoredMinHash = DEFAULT_HASHING,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    A text shorter than a shingle counts as one shingle. A text that is null or has no words has no
    shingles and matches nothing. Long texts are not truncated, and the similarity threshold is
    inclusive. Rows that share an id are each compared by their own text, and duplicate rows each
    get a result. Null ids sort last. Other columns are ignored, and empty input gives empty output.
    ``block_shingles`` bounds a task's memory and never changes the result.
    """
    return _assign_canonical_rows(docs, hashing, block_shingles).select(
        "origin.doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    hashing: TensoredMinHash = DEFAULT_HASHING,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Rows with the same ``doc_id`` and ``text`` are deduplicated too.
    """
    is_canonical = F.max(F.col("origin") == F.col("keeper")).alias("stays")
    duplicate_keys = pin(
        _assign_canonical_rows(docs, hashing, block_shingles)
        .groupBy("origin")
        .agg(is_canonical, F.count("*").alias("rows"))
        .filter(~F.col("stays") | (F.col("rows") > 1))
    )
    keyed_rows = docs.select(_row_key(), F.struct("*").alias("row"))
    canonical_copies = join_dimension(
        keyed_rows, pin(duplicate_keys.filter("stays")), "origin", "left_semi"
    )
    unique_rows = join_dimension(keyed_rows, duplicate_keys, "origin", "left_anti")
    return unique_rows.unionByName(canonical_copies.dropDuplicates(["origin"])).select(
        "row.*"
    )
