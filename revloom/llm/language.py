"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into consecutive windows. The network predicts language probabilities for every
byte, which are mean-pooled over the document. The same predictions locate language changes in
multilingual text. Inference is a single pass without a shuffle; only the bounded training sample
is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.batches import (
    annotate_texts,
    filter_by_text,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    get_bytes_and_offsets,
    find_run_offsets,
)
from revloom.llm.gru import ByteGru
from revloom.llm.training import Adam, balanced_sample
from revloom.operators.skew import repartition_if_small

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 64
EXCERPT_CHARS = 1024
SPANS_SCHEMA = "spans array<struct<start: long, length: long, lang: string>>"

_LETTER_PATTERN = r"\p{L}"
_TRAIN_BATCH_SIZE = 96
_INFERENCE_BATCH_SIZE = 768
_LEARNING_RATE = 0.03
# Smooth predictions over this many windows on each side so a name or number does not start a span.
_VOTING_NEIGHBOURS = 2


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return space-padded bytes shaped (position, window) and a mask of the non-padding bytes."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    mask = positions < ends
    return np.where(mask, data.take(positions, mode="clip"), np.uint8(ord(" "))), mask


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: tuple[str, ...]
    network: ByteGru

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        labels: Sequence[str],
        hidden_size: int,
        updates: int,
        seed: int,
    ) -> LanguageModel:
        """Fit on random windows of non-empty ``texts``, sampling languages uniformly."""
        rng = np.random.default_rng(seed)
        languages, class_ids, counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        network = ByteGru.random(len(languages), hidden_size, rng)
        if not len(texts):
            return cls((), network)
        data, offsets = get_bytes_and_offsets(texts)
        sampling_probs = 1 / (counts[class_ids] * len(languages))
        optimiser = Adam(network)
        batches = rng.choice(len(texts), (updates, _TRAIN_BATCH_SIZE), p=sampling_probs)
        for step, batch in enumerate(batches):
            starts, ends = offsets[batch], offsets[batch + 1]
            windows, mask = _build_padded_windows(
                data, rng.integers(starts, ends), ends
            )
            targets = np.broadcast_to(class_ids[batch], windows.shape)
            _, grads = network.gradients(
                windows, targets, (mask / mask.sum()).astype(np.float32)
            )
            grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads))
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / updates))
            optimiser.step([grad / max(grad_norm, 1) for grad in grads], learning_rate)
        return cls(tuple(languages.tolist()), network)

    def _votes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's text index, start offset and summed language probabilities."""
        data, offsets = get_bytes_and_offsets(texts)
        n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
        text_ids = offsets_to_run_ids(sizes_to_offsets(n_windows))
        starts = (
            offsets[text_ids]
            + concat_ranges(np.zeros_like(n_windows), n_windows) * WINDOW_BYTES
        )
        scores = np.empty((len(starts), len(self.languages)))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows, mask = _build_padded_windows(
                data, starts[batch], offsets[text_ids[batch] + 1]
            )
            scores[batch] = (
                (self.network.probabilities(windows) * mask[:, None]).sum(axis=0).T
            )
        return text_ids, starts, scores

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool language probabilities over each text's bytes. Empty texts yield zeros."""
        text_ids, _, scores = self._votes(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, text_ids, scores)
        return totals / np.maximum(pc.binary_length(texts).to_numpy(), 1)[:, None]

    def spans(self, texts: pa.Array) -> list[list[dict]]:
        """Return each text's single-language spans in code points, or none if it has no letters."""
        spans_by_text = [[] for _ in texts]
        if not self.languages:
            return spans_by_text
        texts = pc.if_else(pc.match_substring_regex(texts, _LETTER_PATTERN), texts, "")
        (data, offsets), (text_ids, starts, scores) = get_bytes_and_offsets(
            texts
        ), self._votes(texts)
        smoothed_scores = scores.copy()
        for shift in range(1, _VOTING_NEIGHBOURS + 1):
            same_text = (text_ids[shift:] == text_ids[:-shift])[:, None]
            smoothed_scores[shift:] += scores[:-shift] * same_text
            smoothed_scores[:-shift] += scores[shift:] * same_text
        class_ids = smoothed_scores.argmax(axis=1)
        run_starts = find_run_offsets(text_ids * len(self.languages) + class_ids)[:-1]
        char_offsets = sizes_to_offsets(data >> 6 != 0b10)
        boundaries = char_offsets[np.append(starts[run_starts], len(data))]
        for text_id, class_id, (start, end) in zip(
            text_ids[run_starts], class_ids[run_starts], pairwise(boundaries)
        ):
            span = {
                "start": start - char_offsets[offsets[text_id]],
                "length": end - start,
            }
            spans_by_text[text_id].append(span | {"lang": self.languages[class_id]})
        return spans_by_text

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its pooled probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED_LANGUAGE), np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        probs = self.pooled(texts)
        predicted = np.array(self.languages)[probs.argmax(axis=1)]
        scores = np.where(has_letter, probs.max(axis=1).clip(0, 1), 0)
        return np.where(has_letter, predicted, UNDETERMINED_LANGUAGE), scores


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8000,
    hidden_size: int = 8,
    updates: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_examples`` documents.

    Each example is up to ``EXCERPT_CHARS`` from a random offset in its text. Rows with no language
    or no letters are skipped. Increase ``hidden_size`` and ``updates`` for many languages.
    """
    text_hash = F.xxhash64("text", F.lit(seed))
    n_offsets = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    excerpts = docs.filter(F.col("text").rlike(_LETTER_PATTERN)).select(
        "lang",
        text_hash.alias("draw"),
        F.substring(
            "text", (F.pmod(text_hash, n_offsets) + 1).cast("int"), EXCERPT_CHARS
        ).alias("text"),
    )
    sample = balanced_sample(excerpts, "lang", F.col("draw"), max_examples).collect()
    texts = pa.array([row.text for row in sample], pa.string())
    return LanguageModel.train(
        texts, [row.lang for row in sample], hidden_size, updates, seed
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` per row, using only ``text``.

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if
    the model had no training data. Texts are never truncated, and ties go to the language that
    sorts first. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input yields empty output.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"), "doc_id")
    return annotate_texts(
        texts, ["doc_id"], "text", model.predict, "lang_pred string, score double"
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length`` and ``lang`` per single-language span of ``text``.

    Spans are measured in code points, cover the whole text without gaps, and locate a language
    change to within about ``WINDOW_BYTES``. Texts that :func:`identify_language` labels ``und``
    have no spans. Ties, duplicate rows, other columns and empty input follow that function's rules.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"), "doc_id")
    with_spans = annotate_texts(
        texts, ["doc_id"], "text", lambda batch: [model.spans(batch)], SPANS_SCHEMA
    )
    return with_spans.select("doc_id", F.inline("spans"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with at least ``min_score``, with all columns.

    By default all of the model's languages are allowed, so only texts with no letters or a low
    score are dropped. If the model had no training data, every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    allowed_languages = list(model.languages if languages is None else languages)

    def matches_language(texts: pa.Array) -> np.ndarray:
        predicted, scores = model.predict(texts)
        return np.isin(predicted, allowed_languages) & (scores >= min_score)

    return filter_by_text(repartition_if_small(docs, "doc_id"), matches_language)
