"""Reject low-quality documents using tokenisation statistics from public vocabularies.

Prose in a given language has a typical number of characters per token, few byte-fallback tokens,
and high token diversity. Symbol-heavy text, all caps, broken encodings and repeated characters do
not. Baselines are computed over the whole corpus per language and script, and each metric has an
accepted range around its median. Texts are read once; only their metrics are stored and aggregated.
"""

from __future__ import annotations

from base64 import b64decode
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.llm.batches import (
    annotate_texts,
    sizes_to_offsets,
    offsets_to_run_ids,
    get_bytes_and_offsets,
    find_run_offsets,
    sum_runs,
)
from revloom.llm.words import WORD_PATTERN, WordBatch, CachedWordTokenizer
from revloom.operators.skew import join_dimension, repartition_if_small
from revloom.sources.storage import pin

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = (
    "chars_per_piece",
    "chars_per_byte_token",
    "fallback_share",
    "relative_entropy",
)

# Pre-tokenisation pattern that byte-level BPE applies before merging.
_BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_IS_SYMBOL_BYTE = np.isin(np.arange(256), list(b"#*$%&|<>"))
# UTF-8 lead bytes of the letters in each script.
_SCRIPT_LEAD_BYTES = {
    "none": [],
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD4)],
    "hebrew": [0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "brahmic": [0xE0],
    "han_kana": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}
_REPEAT_WINDOW = 8
# The entropy of prose grows with its length only up to about this many bits per token.
_ENTROPY_SATURATION_BITS = 8


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds and each metric's allowed deviation from its peer group median.

    The allowed deviation is the larger of the metric's margin and ``spreads`` interquartile ranges.
    A document's peer group is its language and script, falling back to script alone if that group
    has fewer than ``min_peers`` documents. Documents that fail the base thresholds are excluded
    from all peer groups.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fewer_chars_margin: float = 0.15
    more_chars_margin: float = 0.5
    entropy_margin: float = 0.1
    fallback_share_margin: float = 0.1
    spreads: float = 2.0
    min_peers: int = 10


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as dense integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    text_ids = offsets_to_run_ids(words.offsets)
    ngram_codes = words.codes.astype(np.int64)
    n = 1
    while n < _REPEAT_WINDOW:
        ngram_codes = _factorize(ngram_codes[:-n] << 32 | ngram_codes[n:])
        n = 2 * n
    starts = np.flatnonzero(text_ids[: len(ngram_codes)] == text_ids[n - 1 :])
    starts = starts[np.bincount(ngram_codes)[ngram_codes[starts]] > 1]
    text_ngram_codes = _factorize(text_ids[starts] << 32 | ngram_codes[starts])
    is_repeat_start = np.zeros(len(text_ids), bool)
    is_repeat_start[starts[np.bincount(text_ngram_codes)[text_ngram_codes] > 1]] = True
    cumulative_starts = sizes_to_offsets(
        np.concatenate([np.zeros(n - 1, bool), is_repeat_start])
    )
    return sum_runs(cumulative_starts[n:] > cumulative_starts[:-n], words.offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the lines in each text that contain a word and duplicate an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    text_ids = offsets_to_run_ids(split.offsets.to_numpy())
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    keys = np.sort((text_ids << 32 | _factorize(lines))[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _compute_token_entropies(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the token entropy of each text, in bits."""
    keys = np.sort(offsets_to_run_ids(offsets) << 32 | token_ids)
    run_offsets = find_run_offsets(keys)
    text_ids = keys[run_offsets[:-1]] >> 32
    probs = np.diff(run_offsets) / np.diff(offsets)[text_ids]
    return np.bincount(text_ids, -probs * np.log2(probs), len(offsets) - 1).astype(
        float
    )


class _TextMetricsCalculator:
    """Computes text metrics. Vocabularies are sent to executors as bytes and loaded lazily."""

    def __init__(self, piece_model: bytes, byte_ranks: bytes) -> None:
        self._piece_model = piece_model
        self._byte_ranks = byte_ranks
        self._pieces = self._byte_tokens = self._is_fallback = None

    def _load(self) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=self._piece_model)
        self._is_fallback = np.array(model.is_byte(list(range(len(model)))))
        self._pieces = CachedWordTokenizer(
            lambda words: model.encode(words, num_threads=1)
        )
        lines = map(bytes.split, self._byte_ranks.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        encode = tiktoken.Encoding(
            "bytes",
            pat_str=_BPE_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary
        self._byte_tokens = CachedWordTokenizer(
            lambda words: (encode(f" {word}") for word in words)
        )

    def measure(self, texts: pa.Array) -> list[np.ndarray]:
        """Compute ``COUNT_COLUMNS``, ``METRIC_COLUMNS``, token entropy and script for each text."""
        if self._pieces is None:
            self._load()
        words, (data, byte_offsets) = WordBatch.of(texts), get_bytes_and_offsets(texts)
        n_chars = sum_runs(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
        )
        byte_counts = np.bincount(
            offsets_to_run_ids(byte_offsets) << 8 | data, minlength=256 * len(texts)
        )
        byte_counts = byte_counts.reshape(-1, 256)
        script_counts = [
            byte_counts[:, lead_bytes].sum(axis=1)
            for lead_bytes in _SCRIPT_LEAD_BYTES.values()
        ]
        piece_ids, offsets = self._pieces(words)
        n_pieces = np.maximum(np.diff(offsets), 1)
        entropy = _compute_token_entropies(piece_ids, offsets)
        return [
            np.diff(words.offsets),
            n_chars,
            byte_counts[:, _IS_SYMBOL_BYTE].sum(axis=1),
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
            n_chars / n_pieces,
            n_chars / np.maximum(np.diff(self._byte_tokens(words)[1]), 1),
            sum_runs(self._is_fallback[piece_ids], offsets) / n_pieces,
            entropy / np.log2(n_pieces).clip(1, _ENTROPY_SATURATION_BITS),
            entropy,
            np.array(list(_SCRIPT_LEAD_BYTES))[np.argmax(script_counts, axis=0)],
        ]


def _compute_quartiles(peers: DataFrame, key: str, min_peers: int) -> DataFrame:
    """Compute metric quartiles per group, rounding first to keep the aggregation state small."""
    quartiles = [
        F.percentile(F.rint(F.col(name) * 1000) / 1000, [0.25, 0.5, 0.75]).alias(name)
        for name in METRIC_COLUMNS
    ]
    groups = (
        peers.groupBy(key)
        .agg(F.count("*"), F.struct(*quartiles))
        .toDF(key, "n", f"by_{key}")
    )
    return groups.filter(F.col("n") >= min_peers).drop("n")


def _rejection_reason(quartiles: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule a document fails, or null if it passes all of them."""

    def flag_outlier(
        metric: str, direction: int, margin: float, relative: bool = True
    ) -> Column:
        q1, median, q3 = (quartiles[metric][index] for index in range(3))
        min_tolerance = median * margin if relative else F.lit(margin)
        is_outlier = direction * (F.col(metric) - median) > F.greatest(
            min_tolerance, rules.spreads * (q3 - q1)
        )
        return F.when(is_outlier, metric)

    length_metrics = ("chars_per_piece", "chars_per_byte_token")
    return F.coalesce(
        F.when(F.col("base_failed"), "base"),
        flag_outlier("fallback_share", 1, rules.fallback_share_margin, relative=False),
        *[
            flag_outlier(metric, -1, rules.fewer_chars_margin)
            for metric in length_metrics
        ],
        *[
            flag_outlier(metric, 1, rules.more_chars_margin)
            for metric in length_metrics
        ],
        flag_outlier("relative_entropy", -1, rules.entropy_margin),
    )


def evaluate_quality(
    docs: DataFrame,
    piece_model_path: str,
    byte_ranks_path: str,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``reason`` and the metrics.

    The paths point to a SentencePiece model with byte fallback and a ``.tiktoken`` rank file. Words
    are tokenised individually, so spacing has no effect. ``n_symbols`` counts ``#*$%&|<>``,
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` counts words in any 8-gram that occurs at least twice.

    A null or empty text has all counts 0 and fails the base thresholds. Texts are never truncated,
    and a value exactly at a threshold passes. A null ``lang`` is treated as a separate language.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input yields
    empty output.
    """
    calculator = _TextMetricsCalculator(
        Path(piece_model_path).read_bytes(), Path(byte_ranks_path).read_bytes()
    )
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in METRIC_COLUMNS
    ]
    fields += ["token_entropy double", "script string"]
    texts = repartition_if_small(docs.select("doc_id", "lang", "text"), "doc_id")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    metrics = pin(
        annotate_texts(
            texts, ["doc_id", "lang"], "text", calculator.measure, ", ".join(fields)
        )
    )
    metrics = metrics.withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )
    metrics = metrics.withColumn("language", F.struct("lang", "script"))

    peers = metrics.filter(~F.col("base_failed"))
    with_quartiles = join_dimension(
        metrics, pin(_compute_quartiles(peers, "language", rules.min_peers)), "language"
    )
    with_quartiles = join_dimension(
        with_quartiles, pin(_compute_quartiles(peers, "script", 1)), "script"
    )
    reason = _rejection_reason(F.coalesce("by_language", "by_script"), rules)
    status_columns = (
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )
    return with_quartiles.select(
        "doc_id",
        *COUNT_COLUMNS,
        *status_columns,
        "script",
        *METRIC_COLUMNS,
        "token_entropy",
    )
