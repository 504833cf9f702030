"""Cross-polytope hashing of vectors, and exact ranking within a bounded tile of buckets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revloom.llm.batches import (
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    find_run_offsets,
)

_ELEMENTS_PER_CHUNK = 2**21
# Maximum rounding difference between a score from a matrix product and one computed per pair.
_ROUNDING_TOLERANCE = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to zero-padded float64 rows, scaled by exact powers of two to avoid overflow."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), dimension))
    matrix[np.arange(dimension) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column."""
    dimension, num_columns = columns.shape
    for level in range(dimension.bit_length() - 1):
        upper, lower = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(dimension, num_columns) / np.sqrt(dimension)


def _iter_chunk_slices(num_rows: int, elements_per_row: int) -> Iterator[slice]:
    chunk_size = max(_ELEMENTS_PER_CHUNK // elements_per_row, 1)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` hash tables of ``2 ** bits`` buckets, for a power-of-two ``dimension``.

    Each hash rotates a vector with three rounds of random sign flips and a Hadamard transform, then
    returns the nearest signed axis. A key concatenates enough hashes to fill ``bits``, and the last
    hash may use only a subset of the axes.
    """

    dimension: int
    bits: int
    tables: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return bucket ids by (vector, table, probe): the vector's own, then the next likeliest."""
        bucket_ids = np.empty(
            (len(vectors), self.tables, min(probes, 2**self.bits)), np.int64
        )
        for chunk in _iter_chunk_slices(len(vectors), 2 * self.dimension * probes):
            for table in range(self.tables):
                bucket_ids[chunk, table] = (
                    self._keys(vectors[chunk], table, probes) * self.tables + table
                )
        return bucket_ids

    def _keys(self, vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        keys = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for axes in self._signed_axes(vectors, table):
            sums = (scores[:, :, None] + axes[:, None, :]).reshape(len(vectors), -1)
            top_idx = (
                sums.argmax(1, keepdims=True)
                if probes == 1
                else np.argsort(-sums)[:, :probes]
            )
            prefix_idx, axis = np.divmod(top_idx, axes.shape[1])
            keys = np.take_along_axis(keys, prefix_idx, 1) * axes.shape[1] + axis
            scores = np.take_along_axis(sums, top_idx, 1)
        return keys

    def _signed_axes(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        rng = np.random.default_rng([self.seed, table])
        bits_per_hash = self.dimension.bit_length()
        for used_bits in range(0, self.bits, bits_per_hash):
            rotated = vectors.T
            for signs in rng.choice([-1.0, 1.0], (3, self.dimension, 1)):
                rotated = hadamard_transform(rotated * signs)
            axes = rotated[: 2 ** (min(bits_per_hash, self.bits - used_bits) - 1)].T
            yield np.hstack([axes, -axes])


class _BucketedVectors:
    """A tile's query or indexed vectors, with (bucket, row index) entries sorted by bucket."""

    def __init__(self, table: pa.Table, dimension: int) -> None:
        self.ids = table["vec_id"].to_numpy()
        self.vectors = as_matrix(table["embedding"], dimension)
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.units = self.vectors / self.norms[:, None]
        buckets = pc.list_flatten(table["buckets"]).to_numpy()
        row_idx = offsets_to_run_ids(
            sizes_to_offsets(pc.list_value_length(table["buckets"]).to_numpy())
        )
        order = np.argsort(buckets)
        self.buckets = buckets[order]
        self.owners = row_idx[order]


def _find_candidate_pairs(
    queries: _BucketedVectors, rows: _BucketedVectors, k: int
) -> np.ndarray:
    """Return distinct (query, row) index pairs sharing a bucket, including each query's top ``k``."""
    thresholds = np.full(len(queries.ids), -2.0)
    candidates = [np.empty((3, 0))]
    for start, end in pairwise(find_run_offsets(queries.buckets)):
        bucket = queries.buckets[start]
        row_idx = rows.owners[
            slice(*np.searchsorted(rows.buckets, [bucket, bucket + 1]))
        ]
        for chunk in _iter_chunk_slices(end - start, len(row_idx) + 1):
            query_idx = queries.owners[start:end][chunk]
            scores = queries.units[query_idx] @ rows.units[row_idx].T
            scores[queries.ids[query_idx, None] == rows.ids[row_idx]] = -np.inf
            if len(row_idx) >= k:
                bucket_thresholds = (
                    np.partition(scores, -k)[:, -k] - _ROUNDING_TOLERANCE
                )
                thresholds[query_idx] = np.maximum(
                    thresholds[query_idx], bucket_thresholds
                )
            i, j = np.nonzero(scores >= thresholds[query_idx, None])
            candidates.append(np.array([query_idx[i], row_idx[j], scores[i, j]]))
    *indices, scores = np.hstack(candidates)
    query_idx, row_idx = np.array(indices, np.int64)
    pair_keys = (query_idx * len(rows.ids) + row_idx)[scores >= thresholds[query_idx]]
    return np.array(np.divmod(np.unique(pair_keys), max(len(rows.ids), 1)))


def rank_tile(tile: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows among the buckets it probes in this tile."""
    queries = _BucketedVectors(tile.filter(tile["asks"]), dimension)
    rows = _BucketedVectors(tile.filter(pc.invert(tile["asks"])), dimension)
    query_idx, row_idx = _find_candidate_pairs(queries, rows, k)
    scores = queries.norms[query_idx] * rows.norms[row_idx]
    for chunk in _iter_chunk_slices(len(scores), dimension):
        products = queries.vectors[query_idx[chunk]] * rows.vectors[row_idx[chunk]]
        scores[chunk] = products.sum(axis=1) / scores[chunk]
    order = np.lexsort((rows.ids[row_idx], -scores, query_idx))
    offsets = find_run_offsets(query_idx)
    top_k = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    columns = queries.ids[query_idx[top_k]], rows.ids[row_idx[top_k]], scores[top_k]
    return pa.table(columns, names=["query_id", "vec_id", "score"])
