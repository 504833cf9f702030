"""Tests for sentence-level toxicity detection trained on document labels, using synthetic insults."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revloom.llm import queries
from revloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from revloom.llm.training import balanced_sample, in_fold
from revloom.operators.tables import create_small_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import write_data_folder, make_documents, random_text

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [random_text(rng, 60) for _ in range(200)]
    for doc_id in range(0, 200, 5):
        texts[
            doc_id
        ] += f" You {rng.choice(['grumbek', 'zwibbly'])}! {random_text(rng, 20)}"
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    # Add many near-duplicates of one toxic text, an incorrect label, and null or unmatched labels.
    near_duplicates = [(300 + n, f"{texts[0]} bystander w{n}") for n in range(40)]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates] + [
        (1, 1),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    docs = make_documents(
        spark,
        [*enumerate(texts), *near_duplicates, (5, texts[5]), (None, "x"), (7, None)],
    )
    return fit_toxicity_model(docs, create_small_table(spark, labels, LABELS_SCHEMA))


def test_combines_sentence_scores_with_noisy_or():
    toy_model = ToxicityModel({"bad": 10.0, "wor-": 10.0}, bias=-10.0)
    scores, _ = toy_model.score(
        pa.array(["bad bad", "“Bad”. Worse!\nbad", "wor", "... !"])
    )
    assert scores == pytest.approx([0.5, 0.875, 0, 0], abs=1e-4)


def test_detects_toxic_sentence_at_end_of_long_text(spark, model):
    clean_text = random_text(random.Random(1), 30_000) + " é😀\n"
    rows = [
        (1, f"{clean_text}What a «GRUMBEK», really. Bye."),
        (2, clean_text),
        (3, "A bystander."),
    ]
    toxic_row, *clean_rows = sorted(
        score_toxicity(make_documents(spark, rows), model).collect()
    )
    assert toxic_row.score > 0.5
    assert [sentence[:2] for sentence in toxic_row.offending] == [
        (len(clean_text), "What a «GRUMBEK», really.")
    ]
    assert all(row.score < 0.5 and not row.offending for row in clean_rows)


def test_text_length_does_not_inflate_score(model):
    long_text = "All is well. " * 500_000
    insult = "You zwibbly!"
    scores, _ = model.score(pa.array([long_text, insult, long_text + insult]))
    assert scores[0] == 0 and scores[1] == scores[2] > 0.5


def test_handles_null_empty_and_duplicate_rows(spark, model):
    docs = make_documents(
        spark, [(1, None), (2, ""), (None, "You zwibbly"), (None, "You zwibbly")]
    )
    scores = score_toxicity(docs, model).select(
        "doc_id", F.round("score"), F.size("offending")
    )
    assert_rows_equal(
        scores, [(1, 0.0, 0), (2, 0.0, 0), (None, 1.0, 1), (None, 1.0, 1)]
    )
    assert_rows_equal(drop_toxic(docs, model), docs.filter("doc_id > 0"))


def test_insufficient_training_data_yields_low_scores(spark):
    docs = make_documents(spark, [(1, "a b"), (2, None)])
    labels = create_small_table(spark, [(1, 1)], LABELS_SCHEMA)
    for input_docs in (docs, make_documents(spark, [])):
        scores = score_toxicity(input_docs, fit_toxicity_model(input_docs, labels))
        assert scores.filter("score < 0.01").count() == input_docs.count()


def test_balanced_sample_is_bounded_and_keeps_all_minority_class_rows(spark):
    df = spark.range(5000).withColumn(
        "label", F.when(F.col("id") > 9, F.col("id") < 30)
    )
    sample = balanced_sample(df, "label", F.xxhash64("id"), 200)
    class_counts = dict(sample.groupBy("label").count().collect())
    assert (
        class_counts[True] == 20
        and 130 < class_counts[False] <= 180
        and None not in class_counts
    )


def test_held_out_predictions_have_high_recall_and_few_false_positives(
    spark, large_data
):
    labels = queries.read_table(spark, large_data, "labels")
    rows = queries.toxicity_scores(spark, large_data).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    toxic, clean = (
        [r.predicted for r in rows if r.held_out and r.toxic == t] for t in (1, 0)
    )
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.005 * len(clean)


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    docs, labels = (
        queries.read_table(spark, sample_data, t) for t in ("documents", "labels")
    )
    flipped_label = F.when(in_fold(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    flipped_data = write_data_folder(
        tmp_path, labels=labels.withColumn("toxic", flipped_label)
    )
    assert queries.train_toxicity_model(
        docs, flipped_data
    ) == queries.train_toxicity_model(docs, sample_data)
