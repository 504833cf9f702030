"""Plan which sets in an oversized bucket must be compared, without missing any links.

Documents that share a common passage land in the same bucket, even if few are near duplicates.
Two sets can only reach the similarity threshold if they share one of their rarest shingles (prefix
filtering), and a document with enough unique text has none of the passage in its prefix. The
remaining sets are split into bounded blocks, and only blocks sharing a prefix shingle are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.operators.ordering import with_global_row_number
from revloom.operators.skew import join_dimension
from revloom.sources.storage import pin

# A claim is a shingle hash whose two lowest bits hold role flags for the set containing it.
# _DISSENTS: the set's label differs from that of the highest-ranked set with this shingle.
# _ANCHORS: the shingle is rare enough to link the set to one of equal or larger size.
# A new link requires both flags, each of which may come from either set.
_DISSENTS, _ANCHORS, _BOTH_ROLES = 1, 2, 3
# Fixed overhead added to each set's shingle count, which bounds the number of sets per block.
_SET_WEIGHT = 128


def _union_arrays(column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(column))).alias(column)


def _build_prefix_claims(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the sets that could link to another label, with prefix shingles as ``claims``."""
    postings = sets.withColumn("shingle", F.explode("shingles"))
    # Leave this unpinned so it is broadcast only when the input is small. If pinned, its file size
    # would underestimate its size in memory.
    multi_label_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*"), F.max_by("label", "rank"), F.min("label") != F.max("label"))
        .toDF("shingle", "holders", "head_label", "contested")
        .filter("contested")
    )
    mismatch_flag = F.when(F.col("label") != F.col("head_label"), _DISSENTS).otherwise(
        0
    )
    entry = F.struct("holders", "shingle", mismatch_flag.alias("role"))
    set_size = F.col("n_shingles")
    n_shared = F.size("rarest_first")
    max_prefix_index = n_shared - F.ceil(threshold_pct * set_size / 100)
    max_anchor_index = n_shared - F.ceil(
        2 * threshold_pct * set_size / (100 + threshold_pct)
    )

    def encode_claim(posting: Column, index: Column) -> Column:
        role = posting["role"] + F.when(index <= max_anchor_index, _ANCHORS).otherwise(
            0
        )
        return posting["shingle"].bitwiseAND(~_BOTH_ROLES) + role

    return (
        join_dimension(postings, multi_label_shingles, "shingle", "inner")
        .groupBy("node", "leader", "label", set_size)
        .agg(F.sort_array(F.collect_list(entry)).alias("rarest_first"))
        .filter(max_prefix_index >= 0)
        .withColumn(
            "claims",
            F.transform(F.slice("rarest_first", 1, max_prefix_index + 1), encode_claim),
        )
        .drop("rarest_first")
    )


def _group_by_block_and_label(claims: DataFrame, shingles_per_block: int) -> DataFrame:
    """Collect ``nodes`` and ``claims`` per block and label. The block size bounds both arrays.

    Sets are ordered by leader, with those already linked to it first, so label mismatches are
    concentrated in few blocks.
    """
    weighted = claims.withColumn("weight", F.col("n_shingles") + _SET_WEIGHT)
    sort_keys = ["leader", F.col("label") != F.col("leader"), "node"]
    block = F.call_function("div", F.col("before"), F.lit(shingles_per_block)).alias(
        "block"
    )
    return (
        with_global_row_number(weighted, sort_keys, "place", {"before": "weight"})
        .groupBy(block, "label")
        .agg(F.collect_list("node").alias("nodes"), _union_arrays("claims"))
    )


def plan_block_comparisons(
    sets: DataFrame, threshold_pct: int, shingles_per_block: int
) -> DataFrame:
    """Return each ``node``, its ``label`` and ``block``, and each block to compare to (``meet``).

    ``sets`` has ``node``, ``leader``, ``label``, ``rank``, ``n_shingles`` and ``shingles``. The
    plan covers every pair with different labels and a Jaccard similarity of at least
    ``threshold_pct`` percent.
    """
    label_groups = pin(
        _group_by_block_and_label(
            _build_prefix_claims(sets, threshold_pct), shingles_per_block
        )
    )
    claim = F.col("claim")
    shingle_index = pin(
        label_groups.withColumn("claim", F.explode("claims"))
        .groupBy(claim.bitwiseAND(~_BOTH_ROLES), "block")
        .agg(
            F.sort_array(F.collect_set("label")),
            F.bit_or(claim.bitwiseAND(_BOTH_ROLES)),
        )
        .toDF("shingle", "block", "labels", "role")
    )
    roles = F.sequence(F.lit(0), F.lit(_BOTH_ROLES))
    complementary_roles = F.filter(
        roles, lambda other: other.bitwiseOR(F.col("role")) == _BOTH_ROLES
    )
    target_blocks = shingle_index.drop("labels").toDF("shingle", "meet", "host_role")
    block_pairs = (
        shingle_index.withColumn("host_role", F.explode(complementary_roles))
        .join(target_blocks, ["shingle", "host_role"])
        .groupBy("block", "meet")
        .agg(_union_arrays("labels"))
        .select("block", "meet", F.explode("labels").alias("label"))
    )
    assignments = join_dimension(
        block_pairs, label_groups.drop("claims"), ["block", "label"], "inner"
    )
    return assignments.select(
        "block", "meet", "label", F.explode("nodes").alias("node")
    )
