"""End-to-end tests that check each pipeline stage on sample, edge-case and empty input."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from revloom.llm import queries, sql
from revloom.operators.tables import create_small_table
from revloom.sources.storage import pin
from tests.llm.corpora import (
    write_data_folder,
    run_reference_sql,
    make_documents,
    random_text,
    extract_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def stage_results(spark, data_dir) -> list:
    results = [queries.read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(pin(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return results


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_sample_documents_are_cleaned_mixed_and_packed(spark, sample_data):
    _, non_toxic, lang_filtered, deduplicated, mixed, pieces = stage_results(
        spark, sample_data
    )
    labels = queries.read_table(spark, sample_data, "labels").collect()
    retained_counts = ids(non_toxic)
    toxic, clean = (
        [retained_counts[row.doc_id] for row in labels if row.toxic == t]
        for t in (1, 0)
    )
    assert sum(toxic) <= 0.15 * len(toxic) and sum(clean) >= 0.99 * len(clean)
    assert lang_filtered.count() >= 0.99 * non_toxic.count()
    groups = run_reference_sql(sql.DUPLICATE_GROUPS, documents=lang_filtered)
    assert ids(deduplicated) == Counter(
        doc_id for doc_id, *_, is_retained in groups if is_retained
    )
    words_in, words_out = (
        sum(len(extract_words(r.text)) for r in df.collect())
        for df in (deduplicated, mixed)
    )
    assert 1.47 < words_out / words_in < 1.53 and set(ids(mixed).values()) == {1, 2}
    assert ids(pieces.filter("start = 0")) == ids(mixed)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    text = random_text(rng, 50)
    long_text = random_text(rng, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "123"),
        *[(4, text, "en", "s")] * 2,
        (5, text),
        (None, long_text),
    ]
    labels = create_small_table(spark, [(1, 1), (4, 0), (5, None)], LABELS_SCHEMA)
    data_dir = write_data_folder(
        tmp_path, documents=make_documents(spark, rows), labels=labels
    )
    docs, non_toxic, lang_filtered, deduplicated, mixed, pieces = stage_results(
        spark, data_dir
    )
    assert ids(non_toxic) == ids(docs)
    assert ids(lang_filtered) == {4: 2, 5: 1, None: 1}
    assert ids(deduplicated) == {4: 1, None: 1}
    assert ids(pieces.filter("start = 0")) == ids(mixed) == {4: 2, None: 1}


def test_empty_input_returns_no_pieces(spark, tmp_path):
    tables = {
        "documents": make_documents(spark, []),
        "labels": create_small_table(spark, [], LABELS_SCHEMA),
    }
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, **tables)).isEmpty()
