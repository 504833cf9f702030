"""Tests that histogram thresholds match sort-based sampling and each source is near its target."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from revloom.llm import mixing, queries
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_documents, extract_words


def allocate_budget(sizes: dict, budget: float) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_near_targets(rows, budget):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = allocate_budget(sizes, budget)
    for row in rows:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= (max_doc_sizes[source] + 1) / 2
        for source in sizes
    )


def test_sample_mix_meets_source_targets(spark, sample_data):
    rows = queries.source_mix(spark, sample_data).collect()
    docs = queries.read_table(spark, sample_data, "documents").collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc.doc_id, len(extract_words(doc.text))) for doc in docs],
    )
    assert_near_targets(rows, 1.5)


def test_nested_budgets_match_sort_based_sampling_with_skewed_source(crowded):
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["Z", "a", "é", "\uff21", "😀", "", None]
    rows = [
        (n, "w " * rng.randrange(30), None, rng.choice(sources)) for n in range(20_000)
    ]
    docs = make_documents(crowded, [*rows, (-1, None, None, "wordless")])
    mixture = mixing.plan_mixture(docs, [5, 2, 1], [0.2, 1.5, 3])
    sorted_ids = [
        row.doc_id for row in mixture.sizes.filter("size > 0").orderBy("draw").collect()
    ]
    previous_copies = Counter()
    for budget in mixture.budgets:
        decisions = {row.doc_id: row for row in mixture.decisions(budget).collect()}
        assert_near_targets(decisions.values(), budget)
        copies_by_source = defaultdict(list)
        for row in map(decisions.get, sorted_ids):
            copies_by_source[row.source].append(row.copies)
            assert row.copies >= previous_copies[row.doc_id]
            previous_copies[row.doc_id] = row.copies
        assert all(
            c == sorted(c, reverse=True) and c[0] - c[-1] <= 1
            for c in copies_by_source.values()
        )


def test_edge_case_mix_is_independent_of_partitioning(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "a"),
        (3, "w\u00a0w\v" * 300_000, None, "a"),
    ]
    rows += [(None, "x y", None, None)] * 3 + [(4, "left out", None, "unweighted")]
    docs = make_documents(spark, rows)
    expected = [(1, 0, 0), (2, 0, 0), (3, 300_000, 1), (4, 2, 0), *[(None, 2, 2)] * 3]
    for input_docs in (docs, docs.repartition(5)):
        mixture = mixing.plan_mixture(input_docs, {"a": 1, None: 1})
        decisions = mixture.decisions(1).select("doc_id", "size", "copies")
        assert_rows_equal(decisions, expected)
    assert_rows_equal(
        mixture.apply(docs, 1), make_documents(spark, [rows[2], *[rows[3]] * 6])
    )
    with pytest.raises(ValueError, match="planned for"):
        mixture.decisions(2)


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents(spark, [])
    mixture = mixing.plan_mixture(docs, [1])
    assert mixture.decisions(1).isEmpty() and mixture.apply(docs, 1).isEmpty()
