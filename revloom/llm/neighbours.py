"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Every vector is hashed to one bucket per table, and the number of buckets grows with the row count.
Buckets are partitioned into *cells*. A query is shuffled to the cells of the buckets it probes and
scored exactly against the vectors in those buckets. Large cells are split into bounded tiles.

The number of probes needed for a given recall depends on the data, so it is calibrated: a bounded
sample of queries is searched by brute force, and the count is chosen to find their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revloom.llm.batches import find_run_offsets
from revloom.llm.polytope import CrossPolytopeLSH, as_matrix, rank_tile
from revloom.operators.skew import join_dimension
from revloom.sources.storage import pin

TILE_ELEMENTS = 2**20
MOST_PROBES = 2**13

_PROBES_PER_BATCH = 2**18


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one finite, non-zero vector per non-null id."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _assign_batches_to_cells(
    hashing: CrossPolytopeLSH,
    probes: int,
    cells: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each vector once per probed ``cell``, with the ``buckets`` it probes in that cell."""
    batch_size = max(
        _PROBES_PER_BATCH // (hashing.tables * max(probes, hashing.dimension)), 1
    )
    for batch in (
        b.slice(start, batch_size)
        for b in batches
        for start in range(0, len(b), batch_size)
    ):
        vectors = as_matrix(batch["embedding"], hashing.dimension)
        buckets = hashing.buckets(vectors, probes).reshape(len(batch), -1)
        row_cell_keys = (
            np.arange(len(batch))[:, None] * cells + buckets % cells
        ).ravel()
        order = np.argsort(row_cell_keys, kind="stable")
        offsets = find_run_offsets(row_cell_keys[order])
        row_idx, cell_ids = np.divmod(row_cell_keys[order[offsets[:-1]]], cells)
        bucket_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), buckets.ravel()[order]
        )
        yield batch.take(row_idx).append_column("cell", cell_ids).append_column(
            "buckets", bucket_lists
        )


def _assign_cells(
    vectors: DataFrame, hashing: CrossPolytopeLSH, probes: int, cells: int
) -> DataFrame:
    schema = StructType(
        [*vectors.schema, *StructType.fromDDL("cell long, buckets array<long>")]
    )
    return vectors.mapInArrow(
        partial(_assign_batches_to_cells, hashing, probes, cells), schema
    )


def _index_vectors(vectors: DataFrame, hashing: CrossPolytopeLSH) -> DataFrame:
    """Materialise each vector with its bucket in every hash table."""
    return pin(_assign_cells(vectors, hashing, probes=1, cells=1).drop("cell"))


def _assign_tile_parts(is_split_side: Column, count_col: str) -> Column:
    """Salt the split side into ``count_col`` parts, and replicate the other side to every part."""
    salt = F.array(F.pmod(F.xxhash64("vec_id"), F.col(count_col)))
    return F.explode(
        F.when(is_split_side, salt).otherwise(
            F.sequence(F.lit(0), F.col(count_col) - 1)
        )
    )


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of vectors and their bucket in each table, for ``k``-nearest-neighbour search.

    A search returns ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score``, ranked
    nearest first with ties broken by the smaller id. A query's own id is excluded.
    """

    rows: DataFrame
    size: int
    hashing: CrossPolytopeLSH
    k: int
    tile_rows: int

    def search(
        self, queries: DataFrame, recall: float = 0.97, max_examples: int = 200
    ) -> DataFrame:
        """Search with enough probes to reach ``recall`` on up to ``max_examples`` sampled queries.

        If that needs more than ``MOST_PROBES``, the rows are reindexed into fewer, larger buckets.
        A query whose buckets contain fewer than ``k`` rows falls back to brute-force search.
        """
        if not 0 <= recall <= 1:
            raise ValueError(f"recall must lie between 0 and 1, not {recall}")
        valid_queries = pin(self._fitting(queries))
        sample = valid_queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
            max_examples
        )
        probes = self._probes_for(sample, recall)
        if probes is None:
            return self._coarser().search(valid_queries, recall, max_examples)
        cells = 1 + 2 * self.size * self.hashing.tables // self.tile_rows
        bucket = F.col("bucket")
        entries = self.rows.withColumn("bucket", F.explode("buckets")).select(
            "vec_id",
            "embedding",
            (bucket % cells).alias("cell"),
            F.array(bucket).alias("buckets"),
        )
        results = pin(
            self._ranked(
                entries, pin(_assign_cells(valid_queries, self.hashing, probes, cells))
            )
        )
        complete_ids = results.filter(F.col("rank") == self.k).select(
            F.col("query_id").alias("vec_id")
        )
        incomplete_queries = valid_queries.join(complete_ids, "vec_id", "left_anti")
        if incomplete_queries.isEmpty():
            return results
        complete_results = results.join(
            complete_ids.toDF("query_id"), "query_id", "left_semi"
        )
        return complete_results.unionByName(self.search_exactly(incomplete_queries))

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Search by brute force, comparing ``queries`` with every row in tiles."""
        zero = F.lit(0).cast("long")
        single_bucket = {"cell": zero, "buckets": F.array(zero)}
        return self._ranked(
            *(
                df.withColumns(single_bucket)
                for df in (self.rows, self._fitting(queries))
            )
        )

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.size("embedding") <= self.hashing.dimension
        )

    def _coarser(self) -> VectorIndex:
        """Reindex into a quarter as many buckets, so that the probes eventually cover them all."""
        hashing = replace(self.hashing, bits=max(self.hashing.bits - 2, 0))
        return replace(
            self,
            rows=_index_vectors(self.rows.drop("buckets"), hashing),
            hashing=hashing,
        )

    def _probes_for(self, sample: DataFrame, recall: float) -> int | None:
        """Return the fewest probes per table to reach ``recall`` on the sample, or None if too many."""
        ground_truth = self.search_exactly(sample).join(
            sample.toDF("query_id", "query"), "query_id"
        )
        pairs = (
            self.rows.join(F.broadcast(ground_truth), "vec_id")
            .select("query", "buckets")
            .toArrow()
        )
        if not len(pairs):
            return 1
        vectors = as_matrix(pairs["query"], self.hashing.dimension)
        vectors, query_idx = np.unique(vectors, axis=0, return_inverse=True)
        neighbour_buckets = np.array(pairs["buckets"].to_pylist())[:, :, None]
        probes = 2
        while probes <= MOST_PROBES:
            probed = self.hashing.buckets(vectors, probes)
            hits = np.stack(
                [
                    (probed[i] == buckets).any(axis=0)
                    for i, buckets in zip(query_idx, neighbour_buckets)
                ]
            )
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
            if meets_recall.any():
                return int(meets_recall.argmax()) + 1
            probes *= 4
        return None

    def _ranked(self, entries: DataFrame, probes: DataFrame) -> DataFrame:
        is_query = F.col("asks")
        dimension = self.hashing.dimension
        k = self.k
        combined = entries.withColumn("asks", F.lit(False))
        combined = combined.unionByName(probes.withColumn("asks", F.lit(True)))
        part_counts = pin(
            combined.groupBy("cell")
            .agg(
                *[
                    F.ceil(F.count_if(side) / self.tile_rows)
                    for side in (~is_query, is_query)
                ]
            )
            .toDF("cell", "row_parts", "query_parts")
            .filter(F.least("row_parts", "query_parts") > 0)
        )
        hits = (
            join_dimension(combined, part_counts, "cell", "inner")
            .withColumn("row_part", _assign_tile_parts(~is_query, "row_parts"))
            .withColumn("query_part", _assign_tile_parts(is_query, "query_parts"))
            .groupBy("cell", "row_part", "query_part")
            .applyInArrow(
                lambda tile: rank_tile(tile, dimension, k),
                "query_id long, vec_id long, score double",
            )
        )
        # A row found in several tables has the same score and so the same rank each time.
        nearest_first = Window.partitionBy("query_id").orderBy(
            F.desc("score"), "vec_id"
        )
        rank = F.dense_rank().over(nearest_first).alias("rank")
        return (
            hits.select("query_id", rank, "vec_id", "score")
            .filter(F.col("rank") <= k)
            .distinct()
        )


def build_index(
    vectors: DataFrame,
    k: int = 5,
    tables: int = 8,
    bucket_rows: int = 32,
    tile_numbers: int = TILE_ELEMENTS,
    seed: int = 0,
) -> VectorIndex:
    """Index every ``vec_id`` and ``embedding``, with about ``bucket_rows`` rows per bucket.

    Rows with a null id, and vectors that are null, zero or contain a null or non-finite element,
    are dropped from both the index and the queries. Duplicate ids keep the vector that sorts first.
    Shorter vectors are zero-padded, and a query longer than the index dimension returns no results.
    Among identical vectors only the ``k + 1`` smallest ids can ever be returned, so only those are
    indexed. Other columns are ignored, and empty input gives no neighbours. ``tile_numbers`` bounds
    a task's memory.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    rows = _filter_valid_vectors(vectors).withColumn("place", duplicate_rank)
    rows = pin(rows.filter(F.col("place") <= k + 1).drop("place"))
    size, max_length = rows.select(F.count("*"), F.max(F.size("embedding"))).first()
    dimension = 2 ** ((max_length or 1) - 1).bit_length()
    bits = max((size // bucket_rows).bit_length() - 1, 0)
    hashing = CrossPolytopeLSH(dimension, bits, tables, seed)
    return VectorIndex(
        _index_vectors(rows, hashing),
        size,
        hashing,
        k,
        max(tile_numbers // dimension, 1),
    )
