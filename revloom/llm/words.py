"""Split texts into dictionary-encoded words, so expensive work runs once per distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from revloom.llm.batches import sizes_to_offsets, get_bytes_and_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch. Text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split ``texts`` on ASCII whitespace into words matching ``WORD_PATTERN``."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_nonempty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(is_nonempty)[offsets],
        )


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = (xxhash.xxh3_64_intdigest(value, seed) for value in encoded)
    return np.fromiter(hashes, np.uint64, len(values))


def get_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class CachedWordTokenizer:
    """Word-by-word tokenizer that caches the token ids of about ``capacity`` words.

    A full cache evicts its newest half, because frequent words tend to be seen first.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = 400_000,
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._known.get, vocabulary))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode(vocabulary[cache_misses].tolist())
        ):
            packed_ids[i] = self._known[vocabulary[i]] = pack(f"<{len(ids)}I", *ids)
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity // 2):
                self._known.popitem()
        data, byte_offsets = get_bytes_and_offsets(
            pa.array(packed_ids, pa.binary()).take(words.codes)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[words.offsets].astype(np.int64) // TOKEN_ID_DTYPE.itemsize,
        )
