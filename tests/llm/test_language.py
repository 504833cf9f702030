"""Tests for language identification: GRU gradients, full-text pooling and held-out accuracy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revloom.llm import queries
from revloom.llm.gru import ByteGru
from revloom.llm.language import (
    WINDOW_BYTES,
    fit_language_model,
    identify_language,
    filter_by_language,
    detect_language_spans,
)
from revloom.llm.training import in_fold
from tests.comparison import assert_rows_equal
from tests.llm.corpora import write_data_folder, make_documents, random_text

# Alphabets for two synthetic languages.
ALPHABETS = {"aa": "abcdef", "zz": "äöуxyz"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 40, ALPHABETS[lang]), lang)
        for n in range(20)
        for lang in ALPHABETS
    ]
    rows += [(None, None, "none"), (1, "123", "none"), (2, "abc", None)]
    return fit_language_model(make_documents(spark, rows), updates=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(weights.astype(float) for weights in ByteGru.random(3, 4, rng)))
    batch = rng.integers(0, 5, (7, 2)), rng.integers(0, 3, (7, 2)), rng.random((7, 2))
    for weights, gradients in zip(network, network.gradients(*batch)[1]):
        delta = rng.normal(0, 1e-6, weights.shape)
        weights += delta
        loss_plus = network.gradients(*batch)[0]
        weights -= 2 * delta
        loss_minus = network.gradients(*batch)[0]
        weights += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients * delta).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context(model):
    for text, language in {
        "abcdef ": 0,
        " abcdef": 0,
        "xyzxyz ": 1,
        " xyzxyz": 1,
    }.items():
        window = np.frombuffer(text.encode(), np.uint8)[:, None]
        assert model.network.probabilities(window)[text.index(" "), language, 0] > 0.6


def test_pools_probabilities_over_entire_long_text(model):
    text = "abc def " * 50_000 + "xyz zyx " * 150_000
    assert model.pooled(pa.array(["", text]))[1] == pytest.approx(
        [0.25, 0.75], abs=0.02
    )


def test_texts_without_letters_are_undetermined_and_duplicates_are_preserved(
    spark, model
):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, "у", "aa"),
        (None, "fab"),
        (None, "fab"),
    ]
    docs = make_documents(spark, rows)
    assert_rows_equal(
        identify_language(docs, model).withColumn("score", F.round("score")),
        [(n, "und", 0.0) for n in (1, 2, 3)]
        + [(4, "zz", 1.0)]
        + [(None, "aa", 1.0)] * 2,
    )
    assert_rows_equal(
        filter_by_language(docs, model), docs.filter("text IN ('у', 'fab')")
    )
    assert_rows_equal(
        filter_by_language(docs, model, ["zz"]), docs.filter("doc_id = 4")
    )


def test_spans_cover_multilingual_text_and_ignore_isolated_foreign_word(spark, model):
    head = "äöу xyz " * 100 + "abc " + "äöу xyz " * 100
    tail = "abc def " * 20_000
    rows = [
        (1, None),
        (2, "12 😀"),
        (None, "у"),
        (None, "у"),
        (3, head + tail),
        (4, ""),
    ]
    spans = detect_language_spans(make_documents(spark, rows), model).collect()
    boundary = max(span.start for span in spans)
    assert abs(boundary - len(head)) < WINDOW_BYTES
    mixed_spans = [
        (3, 0, boundary, "zz"),
        (3, boundary, len(head + tail) - boundary, "aa"),
    ]
    assert_rows_equal(spans, mixed_spans + [(None, 0, 1, "zz")] * 2)


def test_spans_are_independent_of_other_texts_in_batch(model):
    texts = ["abc def " * 50, "äöу", "", "?", "abc def " * 50]
    assert model.spans(pa.array(texts)) == [
        model.spans(pa.array([text]))[0] for text in texts
    ]


def test_handles_empty_training_set(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, [(1, "abc"), (2, "?")])
    untrained_model = fit_language_model(empty_docs)
    assert identify_language(empty_docs, untrained_model).isEmpty()
    assert_rows_equal(
        identify_language(docs, untrained_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows_equal(
        filter_by_language(docs, untrained_model), docs.filter("doc_id = 1")
    )
    assert detect_language_spans(docs, untrained_model).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs = queries.read_table(spark, sample_data, "documents")
    masked_docs = docs.withColumn(
        "lang", F.when(in_fold(4, 2), "unseen").otherwise(F.col("lang"))
    )
    result = queries.language_predictions(
        spark, write_data_folder(tmp_path, documents=masked_docs)
    )
    rows = result.join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert {row.lang_pred for row in rows} == {row.lang for row in rows}
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
