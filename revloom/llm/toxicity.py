"""Detect toxic sentences from document-level labels (multiple-instance learning).

A document is a bag of sentences. Each sentence gets a logistic score from its *cues*: predictive
words and stems (``idiot-``). The document is toxic if any sentence is toxic (a noisy-or). Training
on this objective attributes the label to the few sentences that explain it, so a single insult is
not diluted by a long text. Sentences without cues score exactly 0, because any nonzero probability
would accumulate until a long clean document was flagged. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.llm.batches import (
    annotate_texts,
    filter_by_text,
    map_slices,
    sizes_to_offsets,
    offsets_to_run_ids,
    get_bytes_and_offsets,
    find_run_offsets,
    get_text_array,
)
from revloom.llm.minhash import TensoredMinHash
from revloom.llm.training import Adam, balanced_sample
from revloom.llm.words import WordBatch
from revloom.operators.skew import repartition_if_small
from revloom.sources.storage import pin

SCORES_SCHEMA = "score double, offending array<struct<start: long, sentence: string, score: double>>"

_IS_WHITESPACE_BYTE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_SENTENCE_END_BYTE = np.isin(np.arange(256), list(b".!?"))
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_STEM_LENGTHS = range(3, 9)
_MIN_WORDS_PER_STEM = 3
# Probability of a toxic label that the text does not explain. Absorbs label noise in training.
_NOISY_OR_LEAK = 0.01
_LEAST_BIAS, _MOST_BIAS = -14.0, -10.0
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class _SentenceBags:
    """Texts split into sentences. Text ``i`` has ``sentences[offsets[i]:offsets[i + 1]]``."""

    sentences: pa.Array
    offsets: np.ndarray
    terms: WordBatch

    @classmethod
    def of(cls, texts: pa.Array) -> _SentenceBags:
        """Split sentences at newlines or ``.!?`` plus whitespace. Terms are lowercase words."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = data == ord("\n")
        is_boundary[1:] |= _IS_SENTENCE_END_BYTE.take(
            data[:-1]
        ) & _IS_WHITESPACE_BYTE.take(data[1:])
        sentence_offsets = np.union1d(np.flatnonzero(is_boundary) + 1, text_offsets)
        sentences = _build_string_array(data, sentence_offsets)
        normalised = pc.utf8_lower(
            pc.replace_substring_regex(sentences, _UNICODE_PUNCTUATION_PATTERN, " ")
        )
        normalised_bytes, normalised_offsets = get_bytes_and_offsets(normalised)
        terms = WordBatch.of(
            _build_string_array(
                _PUNCTUATION_TO_SPACE.take(normalised_bytes), normalised_offsets
            )
        )
        return cls(sentences, np.searchsorted(sentence_offsets, text_offsets), terms)

    def hits(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of distinct (sentence, cue) matches, ordered by sentence."""
        words = self.terms.vocabulary
        codes = self.terms.codes
        word_forms = [words]
        lengths = pc.utf8_length(words)
        for stem_length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, stem_length), "-", ""
            )
            word_forms.append(pc.if_else(pc.greater(lengths, stem_length), stems, None))
        cue_lookup = np.stack(
            [pc.index_in(form, cues).fill_null(-1).to_numpy() for form in word_forms], 1
        )
        match_positions = np.flatnonzero((cue_lookup >= 0).any(axis=1)[codes])
        sentence_ids = (
            np.searchsorted(self.terms.offsets, match_positions, side="right") - 1
        )
        cue_ids = cue_lookup[codes[match_positions]]
        stride = len(cues) + 1
        return np.divmod(
            np.unique((sentence_ids[:, None] * stride + cue_ids)[cue_ids >= 0]), stride
        )


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model where a sentence with cues has log-odds of ``bias`` plus their weights."""

    cues: dict[str, float]
    bias: float

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's noisy-or score and its sentences that score at least 0.5."""
        bags = _SentenceBags.of(texts)
        sentence_ids, cue_ids = bags.hits(pa.array(list(self.cues), pa.string()))
        weights = np.array(list(self.cues.values()))[cue_ids]
        logits = self.bias + np.bincount(sentence_ids, weights, len(bags.sentences))
        has_cue = np.bincount(sentence_ids, minlength=len(logits)) > 0
        hazards = np.logaddexp(0, logits) * has_cue
        doc_indices = offsets_to_run_ids(bags.offsets)
        offending_ids = np.flatnonzero(logits >= 0)
        char_offsets = sizes_to_offsets(pc.utf8_length(bags.sentences).to_numpy())
        fields = {
            "start": pa.array(
                char_offsets[offending_ids]
                - char_offsets[bags.offsets[doc_indices[offending_ids]]]
            ),
            "sentence": pc.ascii_rtrim_whitespace(bags.sentences.take(offending_ids)),
            "score": pa.array(-np.expm1(-hazards[offending_ids])),
        }
        offending = pa.ListArray.from_arrays(
            np.searchsorted(offending_ids, bags.offsets).astype(np.int32),
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        )
        return 1 - np.exp(-np.bincount(doc_indices, hazards, len(texts))), offending


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies for every batch."""
    for batch in batches:
        bags = _SentenceBags.of(get_text_array(batch, "text"))
        vocab_size = len(bags.terms.vocabulary)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        doc_term_keys = np.sort(
            offsets_to_run_ids(bags.terms.offsets[bags.offsets]) * (vocab_size + 1)
            + bags.terms.codes
        )
        doc_indices, term_ids = np.divmod(
            doc_term_keys[find_run_offsets(doc_term_keys)[:-1]], vocab_size + 1
        )
        toxic_counts = np.bincount(
            term_ids[is_toxic[doc_indices]], minlength=vocab_size
        )
        clean_counts = np.bincount(
            term_ids[~is_toxic[doc_indices]], minlength=vocab_size
        )
        yield pa.record_batch(
            {
                "term": bags.terms.vocabulary,
                "toxic": toxic_counts,
                "clean": clean_counts,
            }
        )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near duplicates, which would count as independent evidence and make rare words cues."""
    minhash = TensoredMinHash(halves=8)
    sketch_schema = "size long, fingerprint binary, keys array<long>"
    sketches = annotate_texts(
        examples, ["doc_id", "toxic"], "text", minhash.sketch, sketch_schema
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "key")).alias("first")
    bucket_members = sketches.withColumn("key", F.explode("keys")).select(
        "doc_id", min_doc_id
    )
    duplicate_ids = bucket_members.filter(F.col("doc_id") != F.col("first")).select(
        "doc_id"
    )
    return examples.join(F.broadcast(duplicate_ids), "doc_id", "left_anti")


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)


def _select_candidate_cues(examples: DataFrame, max_cues: int) -> dict[str, bool]:
    """Return the words and stems most associated with toxicity, and whether each is *strong*.

    A strong cue occurs mostly in toxic documents, and the association is significant even after
    correcting for multiple comparisons across the vocabulary.
    """
    term = F.col("term")
    toxic = F.col("toxic")
    clean = F.col("clean")
    sum_exprs = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    partial_counts = map_slices(
        examples, "text", _count_terms, "term string, toxic long, clean long"
    )
    word_counts = pin(partial_counts.groupBy("term").agg(*sum_exprs))
    vocab_size, total_toxic, total_clean = word_counts.select(
        F.count("*"), *sum_exprs
    ).first()
    if not (total_toxic and total_clean):
        return {}
    stem_exprs = [
        F.when(F.length(term) > n, F.concat(term[1:n], F.lit("-")))
        for n in _STEM_LENGTHS
    ]
    stem_counts = (
        word_counts.withColumn("term", F.explode(F.array_compact(F.array(*stem_exprs))))
        .groupBy("term")
        .agg(*sum_exprs, F.count_if(toxic > 0).alias("words"))
        .filter(F.col("words") >= _MIN_WORDS_PER_STEM)
    )
    frequency = toxic + clean
    base_rate = total_toxic / (total_toxic + total_clean)
    llr = _log_likelihood_ratio_term(
        toxic, frequency * base_rate
    ) + _log_likelihood_ratio_term(clean, frequency * (1 - base_rate))
    is_strong = (llr > log(vocab_size)) & (toxic >= 4 * clean)
    candidates = word_counts.union(stem_counts.drop("words")).filter(
        (toxic >= F.greatest(clean, F.lit(2))) & (toxic > frequency * base_rate)
    )
    return dict(
        candidates.orderBy(llr.desc(), "term").select(term, is_strong).take(max_cues)
    )


def _extract_sentence_cues(cues: list[str], texts: pa.Array) -> list[pa.Array]:
    """Return each text's cue indices grouped by sentence, omitting sentences without cues."""
    bags = _SentenceBags.of(texts)
    sentence_ids, cue_ids = bags.hits(pa.array(cues, pa.string()))
    sentence_offsets = find_run_offsets(sentence_ids)
    text_offsets = np.searchsorted(sentence_ids[sentence_offsets[:-1]], bags.offsets)
    sentence_cues = pa.ListArray.from_arrays(
        sentence_offsets.astype(np.int32), cue_ids.astype(np.int32)
    )
    return [pa.ListArray.from_arrays(text_offsets.astype(np.int32), sentence_cues)]


def _train_noisy_or(
    bags: pa.Table, cues: dict[str, bool], l1_penalty: float
) -> ToxicityModel:
    """Fit non-negative cue weights by maximising the noisy-or likelihood of the labels.

    Strong cues are initialised high enough to flag a sentence alone. The others start at 0 and are
    L1-regularised, so they are retained only if they explain documents that no other cue does.
    """
    is_toxic = bags["toxic"].to_numpy()
    sentence_cues = bags["cued"].combine_chunks()
    doc_indices = offsets_to_run_ids(sentence_cues.offsets.to_numpy())
    sentence_ids = offsets_to_run_ids(sentence_cues.values.offsets.to_numpy())
    cue_ids = sentence_cues.values.values.to_numpy()
    is_strong = np.array(list(cues.values()))
    weights = is_strong * (2 - _MOST_BIAS)
    bias = np.array([_MOST_BIAS])
    optimiser = Adam([weights, bias], damping=1e-3)
    for step in range(_TRAINING_STEPS):
        progress = step / _TRAINING_STEPS
        hazards = np.logaddexp(
            0, bias + np.bincount(sentence_ids, weights[cue_ids], len(doc_indices))
        )
        doc_hazards = _NOISY_OR_LEAK + np.bincount(doc_indices, hazards, len(is_toxic))
        doc_grads = np.where(is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1)
        sentence_grads = doc_grads[doc_indices] * -np.expm1(-hazards)
        cue_grads = np.bincount(cue_ids, sentence_grads[sentence_ids], len(cues))
        # The loss is flat near a weight of 0, so warm up the penalty to let weights grow first.
        penalty = ~is_strong * l1_penalty * min(1, (4 * progress) ** 3)
        optimiser.step(
            [cue_grads + penalty, sentence_grads.sum()], 0.5 * (1 - progress)
        )
        np.maximum(weights, 0, out=weights)
        np.clip(bias, _LEAST_BIAS, _MOST_BIAS, out=bias)
    cue_weights = {
        cue: weight for cue, weight in zip(cues, weights.tolist()) if weight > 0
    }
    return ToxicityModel(cue_weights, bias.item())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 2000,
    sparsity: float = 1.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels with no matching
    document are ignored. Examples are deduplicated by id (conflicting labels resolve to toxic), and
    near duplicates are dropped. Terms are counted on the executors; only occurrences of the top
    ``max_cues`` terms are collected to the driver.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sampled_labels = balanced_sample(
        valid_labels, "toxic", F.xxhash64("doc_id", F.lit(seed)), max_examples
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    unique_docs = (
        labelled.groupBy("doc_id")
        .agg(F.min("text"), F.max("toxic"))
        .toDF(*labelled.columns)
    )
    examples = pin(_deduplicate_examples(pin(unique_docs)))
    cues = _select_candidate_cues(examples, max_cues)
    if not cues:
        return ToxicityModel({}, _LEAST_BIAS)
    extract_cues = partial(_extract_sentence_cues, list(cues))
    cues_schema = "cued array<array<int>>"
    bags = annotate_texts(
        examples, ["doc_id", "toxic"], "text", extract_cues, cues_schema
    )
    return _train_noisy_or(bags.toArrow().sort_by("doc_id"), cues, sparsity)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the ``offending`` sentences of each ``text``.

    Each offending sentence has its own score and a ``start`` offset in code points. Texts that are
    null, empty or have no cues score 0. Texts are never truncated, and identical texts get the same
    score. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    gives empty output. A model trained on a single class scores everything 0.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"), "doc_id")
    return annotate_texts(texts, ["doc_id"], "text", model.score, SCORES_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return filter_by_text(
        repartition_if_small(docs, "doc_id"),
        lambda texts: model.score(texts)[0] < threshold,
    )
