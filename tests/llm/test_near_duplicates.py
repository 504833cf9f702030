"""Tests that near-duplicate groups match an all-pairs comparison, regardless of block size."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revloom.llm import queries, sql
from revloom.llm.components import connected_components
from revloom.llm.meetings import plan_block_comparisons
from revloom.llm.minhash import TensoredMinHash
from revloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from revloom.operators.tables import create_small_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import run_reference_sql, make_documents, random_text


def make_edge_case_rows() -> list[tuple]:
    """Build near-threshold clusters, a shared passage, an overlap chain, exact ties and other edge cases."""
    rng = random.Random(5)
    original = random_text(rng, 120).split()
    passage = random_text(rng, 60)
    chain_words = random_text(rng, 400).split()
    texts = [
        " ".join(
            word if rng.random() > 0.035 else rng.choice("xyz") for word in original
        )
        for _ in range(150)
    ]
    texts += [f"{passage} {random_text(rng, rng.randint(7, 30))}" for _ in range(100)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    long_text = random_text(rng, 30_000)
    texts += [
        long_text,
        f"{long_text} end",
        f"{long_text[: len(long_text) // 2]} {random_text(rng, 15_000)}",
    ]
    texts += [
        None,
        "",
        " \n",
        "One two",
        "one\t TWO ",
        "two one",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *[(900, passage)] * 30,
        (None, passage),
        (None, "alone"),
        (3, "é"),
    ]


@pytest.mark.parametrize(
    ("session", "block_shingles"), [("spark", 2**19), ("crowded", 4000)]
)
def test_edge_cases_match_all_pairs_reference(request, session, block_shingles):
    docs = make_documents(request.getfixturevalue(session), make_edge_case_rows())
    expected = [
        row[:3] for row in run_reference_sql(sql.DUPLICATE_GROUPS, documents=docs)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(docs, block_shingles=block_shingles), expected
    )


def test_sample_documents_match_all_pairs_reference(spark, sample_data):
    docs = queries.read_table(spark, sample_data, "documents")
    expected = run_reference_sql(sql.DUPLICATE_GROUPS, documents=docs)
    assert_rows_equal(queries.duplicate_groups(spark, sample_data), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = random_text(random.Random(0), 50)
    expected = [(1, f"{text} more", "en"), (4, None), (5, ""), (6, ""), (None, "alone")]
    docs = make_documents(
        spark, [*expected, expected[0], (2, text), (3, text.upper()), (None, text)]
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(result, make_documents(spark, expected))


def test_prunes_candidates_that_only_share_a_passage(spark):
    node = F.col("id")
    unique_count = F.when(node < 2, 9).otherwise(11 + node % 30)
    shingles = F.concat(
        F.lit(list(range(-60, 0))), F.sequence(50 * node + 1, 50 * node + unique_count)
    )
    shingle_sets = spark.range(10_000).select(
        *[node.alias(name) for name in ("node", "leader", "label", "rank")],
        shingles.alias("shingles"),
        F.size(shingles).alias("n_shingles"),
    )
    candidates = (
        plan_block_comparisons(shingle_sets, 75, 2**19).select("node").distinct()
    )
    assert_rows_equal(
        candidates, shingle_sets.filter("n_shingles <= 80").select("node")
    )
    assert plan_block_comparisons(shingle_sets.filter("node >= 2"), 75, 2**19).isEmpty()


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("common", "own"), [(60, 10), (40, 20), (20, 40)])
def test_minhash_collision_rate_matches_theoretical_recall(common, own):
    minhash = TensoredMinHash()
    shingles = np.random.default_rng(0).integers(0, 2**63, (3000, common + 2 * own))
    left_keys, right_keys = (
        minhash.half_keys(list(sets))
        for sets in (shingles[:, own:], shingles[:, :-own])
    )
    collision_rate = (
        (left_keys == right_keys).reshape(3000, 2, -1).any(axis=2).all(axis=1).mean()
    )
    expected = minhash.recall(common / (common + 2 * own))
    assert collision_rate == pytest.approx(
        expected, abs=4 * np.sqrt(expected * (1 - expected) / 3000)
    )


def test_shuffled_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (7, 7),
        (800, 800),
    ]
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert_rows_equal(
        connected_components(create_small_table(spark, edges, "one long, other long")),
        expected,
    )
