"""Tests for LSH nearest-neighbour search: recall, exact scores and ranking."""

from __future__ import annotations

import numpy as np
import pytest

from revloom.llm import neighbours, queries
from revloom.llm.neighbours import build_index
from revloom.llm.polytope import CrossPolytopeLSH, hadamard_transform
from revloom.operators.tables import create_small_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_neighbours(matrix: np.ndarray, query_ids, k: int = 5) -> list[tuple]:
    norms = np.linalg.norm(matrix, axis=1)
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        results += [
            (query_id, rank, n, scores[n].item())
            for rank, n in enumerate(nearest, start=1)
        ]
    return results


def recall(actual, expected) -> float:
    assert len(actual) == len(expected)
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]]) / np.sqrt(2)
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.kron(h2, np.kron(h2, h2)))


def test_probe_sequence_starts_at_primary_bucket_and_covers_all_buckets():
    lsh = CrossPolytopeLSH(4, 5, tables=3)
    points = np.random.default_rng(0).normal(size=(50, 4))
    probes = lsh.buckets(points, 99)
    assert (probes[:, :, :1] == lsh.buckets(7 * points)).all()
    assert (probes[:, :, :6] == lsh.buckets(points, 6)).all()
    assert (np.sort(probes.reshape(50, -1)) == np.arange(3 * 32)).all()


def test_sample_embeddings_meet_target_recall(spark, large_data):
    rows = (
        queries.read_table(spark, large_data, "embeddings").orderBy("vec_id").collect()
    )
    matrix = np.array([row.embedding for row in rows])
    result = queries.nearest_neighbours(spark, large_data).collect()
    assert (
        recall(result, brute_force_neighbours(matrix, range(0, len(rows), 50))) >= 0.95
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert all(
        abs(row.score - unit_vectors[row.query_id] @ unit_vectors[row.vec_id]) < 1e-14
        for row in result
    )


def test_recall_holds_for_unsampled_queries_and_split_skewed_buckets(crowded):
    matrix = np.random.default_rng(1).normal(size=(3000, 24))
    matrix[::3] = matrix[0] + 0.05 * matrix[::3]
    embeddings = vectors(crowded, enumerate(matrix.tolist()))
    index = build_index(embeddings, tile_numbers=32 * 600)
    result = index.search(
        embeddings.filter("vec_id % 4 = 0"), max_examples=60
    ).collect()
    assert recall(result, brute_force_neighbours(matrix, range(0, 3000, 4))) >= 0.9


def test_buckets_grow_when_max_probes_miss_target_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_PROBES", 8)
    matrix = np.random.default_rng(4).normal(size=(300, 32))
    embeddings = vectors(spark, enumerate(matrix.tolist()))
    index = build_index(embeddings, tables=1, bucket_rows=8)
    assert (
        recall(
            index.search(embeddings).collect(),
            brute_force_neighbours(matrix, range(300)),
        )
        >= 0.95
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        index.search(embeddings, recall=97)


def test_tiled_exact_search_breaks_ties_by_id(spark):
    matrix = np.random.default_rng(2).normal(size=(90, 3))
    matrix[::2] = matrix[0]
    embeddings = vectors(spark, enumerate(matrix.tolist()))
    result = build_index(embeddings, tile_numbers=4 * 20).search_exactly(embeddings)
    assert_rows_equal(result, brute_force_neighbours(matrix, range(90)))


def test_sparse_buckets_fall_back_to_exact_search(spark):
    matrix = np.random.default_rng(3).normal(size=(64, 16))
    embeddings = vectors(spark, enumerate(matrix.tolist()))
    result = build_index(embeddings, k=20, tables=1, bucket_rows=1).search(
        embeddings, recall=0
    )
    assert_rows_equal(result, brute_force_neighbours(matrix, range(64), k=20))


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0]),
        (10, [3e200, 4e200]),
        (11, [2.0]),
        (11, [2.0]),
    ]
    embeddings = vectors(spark, rows)
    assert_rows_equal(
        build_index(embeddings).search(embeddings), [(10, 1, 11, 0.6), (11, 1, 10, 0.6)]
    )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        build_index(vectors(spark, [])).search(vectors(spark, [(1, [1.0])])).isEmpty()
    )
