"""Tests that quality metrics match a Python reference and token bands filter out corrupted text."""

from __future__ import annotations

import math
import random
from collections import Counter
from statistics import mean

import pytest
import sentencepiece

from revloom.llm import queries
from revloom.llm.words import get_vocabulary_path
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    write_data_folder,
    make_documents,
    random_text,
    extract_words,
)


def base_counts(text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    repeat_counts = len(lines) - len(set(lines)), len(repeated_positions)
    return len(words), len("".join(words)), symbol_count, *repeat_counts, failed


def collect_quality_verdicts(spark, folder, rows) -> list:
    data_dir = write_data_folder(folder, documents=make_documents(spark, rows))
    return queries.quality_verdicts(spark, data_dir).collect()


def test_base_counts_match_reference_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\n",
        "a\u00a0b\x1cc\vd\fé😀<>",
        "a\n \na\n \na\r\n a",
        "w " * 8,
        "w " * 9,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    ngram = "1 2 3 4 5 6 7 8"
    texts += [
        f"{ngram} {random_text(rng, 250_000)} {ngram}",
        f"{ngram} 9 {random_text(rng, 42)} {ngram} 9",
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    result = collect_quality_verdicts(spark, tmp_path, rows)
    assert_rows_equal(
        [row[:7] for row in result], [(n, *base_counts(text)) for n, text in rows]
    )
    assert not any(row.kept for row in result if row.base_failed)


def test_bands_are_computed_per_language_and_script(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n, random_text(rng, 300), "en") for n in range(20)]
    rows += [(n, random_text(rng, 300, "αβγδεηικλμ"), "el") for n in range(20, 40)]
    # Synthetic corrupted texts, keyed by expected rejection reason.
    corrupted_texts = {
        "fallback_share": " ".join(
            f"{word}\U000f0000" for word in random_text(rng, 300).split()
        ),
        "chars_per_piece": random_text(rng, 300, "q7Z0x9"),
        "relative_entropy": " ".join(rng.choices(random_text(rng, 40).split(), k=300)),
    }
    rows += [
        (40, random_text(rng, 300), None),
        (41, random_text(rng, 300, "αβγδεηικλμ"), "en"),
    ]
    rows += [
        (n, text, "en") for n, text in enumerate(corrupted_texts.values(), start=42)
    ]
    result = sorted(collect_quality_verdicts(spark, tmp_path, rows))
    assert [row.reason for row in result] == [None] * 42 + list(corrupted_texts)
    assert [result[n].script for n in (0, 20)] == ["latin", "greek"]

    tokenizer = sentencepiece.SentencePieceProcessor(
        get_vocabulary_path("piece_bpe_32k.model")
    )
    ids = tokenizer.encode(corrupted_texts["fallback_share"])
    row = result[42]
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    expected = (
        row.word_chars / len(ids),
        sum(tokenizer.is_byte(ids)) / len(ids),
        entropy,
    )
    assert (
        row.chars_per_piece,
        row.fallback_share,
        row.token_entropy,
    ) == pytest.approx(expected)


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    assert collect_quality_verdicts(spark, tmp_path, []) == []


def test_sample_verdicts_agree_with_unseen_quality_labels(spark, sample_data):
    result = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_data).collect()
    }
    for doc in queries.read_table(spark, sample_data, "documents").collect():
        assert result[doc.doc_id][1:7] == base_counts(doc.text)
    labels = queries.read_table(spark, sample_data, "labels").collect()
    high_quality, low_quality = (
        [result[r.doc_id] for r in labels if r.quality == q] for q in (1, 0)
    )
    # Some high-quality documents fail the base length check, which the bands cannot override.
    assert mean(row.kept for row in high_quality if not row.base_failed) >= 0.99
    assert mean(row.kept for row in low_quality) <= 0.15
