"""Pack tokenised documents into training sequences by Karmarkar-Karp multiway differencing.

Each task tokenises its own rows and packs them one bounded pool at a time. There is no shuffle, so
a large source or group of duplicates cannot cause skew, and a failed task is simply retried.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revloom.llm.batches import (
    map_slices,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    get_text_array,
)
from revloom.llm.words import TOKEN_ID_DTYPE, WordBatch, CachedWordTokenizer

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)

_SEQUENCES_PER_PARTITION = 2**33
_PUNCTUATION_AFTER_LETTER_PATTERN = r"(\pL)([!#$%&)*,.:;?])"
_LATIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_TOKENIZER_PROBE_TEXT = (
    " OneÉß two,  it's\n3\tfour.\r\n\nA! b# c$ d% e& f) g* h: i; j? "
)


@dataclass
class _PartialPacking:
    """An assignment of a subset of the items to windows. Only non-empty windows are stored."""

    windows: list[tuple[int, list[int]]]
    heaviest: int

    def imbalance(self, num_windows: int) -> int:
        return self.heaviest - (
            self.windows[0][0] if len(self.windows) == num_windows else 0
        )

    def absorb(self, other: _PartialPacking, num_windows: int) -> None:
        """Merge in ``other``, pairing its most loaded windows with this packing's least loaded."""
        num_empty = min(num_windows - len(self.windows), len(other.windows))
        lightest = [(0, []) for _ in range(num_empty)]
        lightest += [
            heappop(self.windows) for _ in range(len(other.windows) - num_empty)
        ]
        for (load, items), (other_load, other_items) in zip(
            lightest, sorted(other.windows, reverse=True)
        ):
            items += other_items
            heappush(self.windows, (load + other_load, items))
            self.heaviest = max(self.heaviest, load + other_load)


def difference(sizes: Sequence[int], num_windows: int) -> list[tuple[int, list[int]]]:
    """Balance items across ``num_windows`` windows, and return each one's load and item indices.

    Every item starts as its own partial packing. The two with the largest imbalances are repeatedly
    merged so that their imbalances offset each other, until one packing remains.
    """
    heap = [
        (-size, item, _PartialPacking([(size, [item])], size))
        for item, size in enumerate(sizes)
    ]
    heapify(heap)
    while len(heap) > 1:
        (_, tie_break, packing), (_, _, other) = heappop(heap), heappop(heap)
        if len(packing.windows) < len(other.windows):
            packing, other = other, packing
        packing.absorb(other, num_windows)
        heappush(heap, (-packing.imbalance(num_windows), tie_break, packing))
    return heap[0][2].windows if heap else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Group item indices into windows, adding windows until none exceeds ``capacity``."""
    num_windows = -(-sum(sizes) // capacity)
    while True:
        windows = difference(sizes, num_windows)
        excess = sum(max(load - capacity, 0) for load, _ in windows)
        if not excess:
            return [items for _, items in windows]
        num_windows += -(-excess // capacity)


def _split_words_and_punctuation(texts: pa.Array) -> WordBatch:
    return WordBatch.of(
        pc.replace_substring_regex(texts, _PUNCTUATION_AFTER_LETTER_PATTERN, r"\1 \2")
    )


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a word-to-token-ids encoder that passes plain Latin words directly to the model.

    Normalisation and pre-tokenisation cost more than the merges. For these words both operate per
    character, so they are precomputed.
    """
    normalise = tokenizer.normalizer.normalize_str
    pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
    letters = filter(_LATIN_WORD_PATTERN.match, map(chr, range(256)))
    tokenise = tokenizer.model.tokenize
    char_map = {
        ord(c): "".join(part for part, _ in pre_tokenise(normalise(c))) for c in letters
    }

    def encode(word: str) -> list[int]:
        if _LATIN_WORD_PATTERN.fullmatch(word):
            return [token.id for token in tokenise(word.translate(char_map))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return encode


def _build_text_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an encoder that returns the concatenated token ids of texts and their offsets.

    A tokenizer that drops whitespace and splits punctuation from words gives the same ids word by
    word, so it only needs to run on uncached words. A probe text checks whether this holds.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return encode_full_texts
    encode_words = CachedWordTokenizer(partial(map, _build_word_encoder(tokenizer)))
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = pa.array([_TOKENIZER_PROBE_TEXT, *added_tokens])
    if not np.array_equal(
        encode_words(_split_words_and_punctuation(probe))[0],
        encode_full_texts(probe)[0],
    ):
        return encode_full_texts
    return lambda texts: encode_words(_split_words_and_punctuation(texts))


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.Table:
    """Split each document into pieces of ``capacity`` tokens plus any remainder."""
    piece_counts = -(-sizes // capacity)
    doc_idx = offsets_to_run_ids(sizes_to_offsets(piece_counts))
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(sizes[doc_idx] - starts, capacity)
    pieces = np.split(
        token_ids.astype(TOKEN_ID_DTYPE, copy=False), sizes_to_offsets(lengths)[1:-1]
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
            "doc_tokens": sizes[doc_idx],
        }
    )


def _pool_pieces(tables: Iterable[pa.Table], min_tokens: int) -> Iterator[pa.Table]:
    """Buffer consecutive pieces into pools of at least ``min_tokens``; the last may be smaller."""
    buffer, buffered_tokens = [], 0
    for table in tables:
        buffer.append(table)
        buffered_tokens += pc.sum(table["length"]).as_py()
        if buffered_tokens >= min_tokens:
            yield pa.concat_tables(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _assign_sequences(
    pools: Iterable[pa.Table], capacity: int, next_id: int
) -> Iterator[pa.RecordBatch]:
    """Assign each piece a sequence id, starting at ``next_id``, and an offset in that sequence."""
    for pool in pools:
        windows = pack_windows(pool["length"].to_pylist(), capacity)
        packed = pool.take(np.concatenate(windows))
        window_offsets = sizes_to_offsets([len(window) for window in windows])
        window_idx = offsets_to_run_ids(window_offsets)
        token_offsets = sizes_to_offsets(packed["length"].to_numpy())
        packed = packed.append_column("sequence_id", pa.array(next_id + window_idx))
        packed = packed.append_column(
            "offset",
            pa.array(token_offsets[:-1] - token_offsets[window_offsets[window_idx]]),
        )
        yield from packed.to_batches()
        next_id += len(windows)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    pool_windows: int = 512,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each ``text`` is encoded with the given ``tokenizers`` file and followed by ``end_id``. Only
    documents longer than a sequence are split. ``ids`` holds a piece's token ids as little-endian
    32-bit integers, and ``start`` is its token offset in the document. Sequence ids are unique but
    not consecutive. About ``pool_windows`` sequences are balanced together.

    A null or empty text encodes to just ``end_id``. Duplicate rows and null ids are packed like any
    other row. Pieces of equal length are processed in row order, so the output is deterministic for
    the same partitions. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        encode = _build_text_encoder(tokenizer_json)
        for batch in batches:
            ids, offsets = encode(get_text_array(batch, "text"))
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _split_documents(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            pools = _pool_pieces(
                encode_and_split(partition_batches), pool_windows * capacity
            )
            yield from _assign_sequences(
                pools, capacity, partition_id * _SEQUENCES_PER_PARTITION
            )

    # Without this explode below it in the plan, spark_partition_id() folds to 0 for in-memory tables.
    doc_id = F.explode(F.array(F.col("doc_id").cast("long"))).alias("doc_id")
    texts = docs.select(doc_id, F.col("text").cast("string"))
    return map_slices(
        texts.withColumn("partition", F.spark_partition_id()),
        "text",
        pack_batches,
        PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, with its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
