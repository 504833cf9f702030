"""Shingle sets, their tensored MinHash keys, and exact comparison of a bounded tile of sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from revloom.llm.batches import (
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    find_run_offsets,
    sum_runs,
)
from revloom.llm.words import WordBatch, hash_strings

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 2048


@dataclass(frozen=True)
class TensoredMinHash:
    """MinHash LSH with two collections of ``halves`` half keys, each of ``depth`` MinHash values.

    Every pair of half keys, one from each collection, forms the key of an LSH table, so the
    defaults yield 256 tables of six hashes from 96 hashes instead of 1,536. Sets are linked when
    their Jaccard similarity is at least ``percent``; shingles are ``width`` words long.
    """

    width: int = 5
    percent: int = 75
    halves: int = 16
    depth: int = 3
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the key collision probability at ``similarity``: 0.9997 at 0.75 by default."""
        return (1 - (1 - similarity**self.depth) ** self.halves) ** 2

    def is_link(self, intersection_size, total_size):
        """Return whether two sets whose sizes sum to ``total_size`` meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        words = WordBatch.of(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that a short text yields a single shingle of all its words.
        offsets = sizes_to_offsets(n_words + self.width)
        padded = np.zeros(offsets[-1] + self.width, np.uint64)
        padded[concat_ranges(offsets[:-1], n_words)] = hash_strings(words.vocabulary)[
            words.codes
        ]
        hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.width):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= _GOLDEN_RATIO
            hashes ^= hashes >> 32
        n_shingles = np.maximum(n_words - self.width + 1, n_words > 0)
        sorted_hashes = (
            np.sort(hashes[start : start + n]) for start, n in zip(offsets, n_shingles)
        )
        return [
            shingles[find_run_offsets(shingles)[:-1]].view(np.int64)
            for shingles in sorted_hashes
        ]

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's half keys: the first collection followed by the second."""
        rng = np.random.default_rng(self.seed)
        shape = (2 * self.halves, self.depth)
        permutations = rng.integers(0, 2**32, (np.prod(shape), 1), np.uint32) | 1
        multipliers = rng.integers(0, 2**64, shape, np.uint64) | 1
        signatures = np.full((len(sets), len(permutations)), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
                chunk = shingles[start : start + _SHINGLES_PER_CHUNK].astype(np.uint32)
                np.minimum(signature, (permutations * chunk).min(axis=1), out=signature)
        return (signatures.reshape(-1, *shape) * multipliers).sum(axis=2).view(np.int64)

    def sketch(
        self, texts: pa.Array
    ) -> tuple[list[int], list[bytes], list[np.ndarray]]:
        """Return each text's shingle count, 128-bit shingle set fingerprint and half keys."""
        sets = self.shingle_sets(texts)
        fingerprints = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return (
            [len(shingles) for shingles in sets],
            fingerprints,
            list(self.half_keys(sets)),
        )

    def expand(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each text's shingles and half keys."""
        sets = self.shingle_sets(texts)
        return sets, list(self.half_keys(sets))

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges (``one``, ``other``) connecting the labels of linked sets that share a key.

        A tile holds either one block, compared with itself, or two blocks, compared with each
        other. Sets with the same label are already connected, so there are fewer edges than sets.
        """
        labels = tile["label"].to_numpy().copy()
        blocks = tile["block"].to_numpy()
        keys = (
            pc.list_flatten(tile["halves"])
            .to_numpy()
            .reshape(len(labels), 2, self.halves)
        )
        sets = _SharedShingleSets(tile["shingles"].combine_chunks())
        eligible = np.flatnonzero(self.is_link(sets.shared, sets.sizes + sets.shared))
        sides = [
            eligible[blocks[eligible] == block]
            for block in (blocks.min(), blocks.max())
        ]
        (smaller_side, larger_side), is_self_join = (
            sorted(sides, key=len),
            blocks.min() == blocks.max(),
        )
        src_labels, dst_labels = [], []
        for index, probe in enumerate(smaller_side):
            candidates = larger_side[index + 1 :] if is_self_join else larger_side
            candidates = candidates[labels[candidates] != labels[probe]]
            candidates = candidates[
                self.is_link(
                    sets.most_in_common(probe, candidates),
                    sets.totals(probe, candidates),
                )
            ]
            candidates = candidates[
                (keys[candidates] == keys[probe]).any(axis=2).all(axis=1)
            ]
            if len(candidates):
                matches = candidates[
                    self.is_link(
                        sets.in_common(probe, candidates),
                        sets.totals(probe, candidates),
                    )
                ]
                matched_labels = np.unique(labels[matches])
                src_labels += [labels[probe]] * len(matched_labels)
                dst_labels += matched_labels.tolist()
                labels[np.isin(labels, matched_labels)] = labels[probe]
        return pa.table(
            {
                "one": pa.array(src_labels, pa.int64()),
                "other": pa.array(dst_labels, pa.int64()),
            }
        )


class _SharedShingleSets:
    """Sets pruned to shingles found in at least two sets, as only those affect intersections."""

    def __init__(self, sets: pa.ListArray) -> None:
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        codes = sets.flatten().dictionary_encode().indices.to_numpy()
        is_shared_code = np.bincount(codes) > 1
        shared_mask = is_shared_code[codes]
        self.shared = sum_runs(shared_mask, sizes_to_offsets(self.sizes))
        self._offsets = sizes_to_offsets(self.shared)
        self._codes = sizes_to_offsets(is_shared_code)[codes[shared_mask]]
        self._marks = np.zeros(len(is_shared_code), bool)
        n_bitmap_words = 1 + len(self._codes) // (16 * len(sets))
        self._parities = np.zeros((len(sets), n_bitmap_words), np.uint64)
        indices = offsets_to_run_ids(self._offsets), self._codes // 64 % n_bitmap_words
        np.bitwise_xor.at(
            self._parities, indices, 1 << (self._codes % 64).astype(np.uint64)
        )

    def totals(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        return self.sizes[probe] + self.sizes[candidates]

    def most_in_common(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a cheap upper bound on each intersection size.

        Each differing parity bit implies a shingle that is in only one of the two sets.
        """
        hamming_distances = np.bitwise_count(
            self._parities[candidates] ^ self._parities[probe]
        ).sum(1, np.int64)
        return (self.shared[probe] + self.shared[candidates] - hamming_distances) // 2

    def in_common(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_codes = self._codes[self._offsets[probe] : self._offsets[probe + 1]]
        self._marks[probe_codes] = True
        in_probe = self._marks[
            self._codes[
                concat_ranges(self._offsets[candidates], self.shared[candidates])
            ]
        ]
        self._marks[probe_codes] = False
        return sum_runs(in_probe, sizes_to_offsets(self.shared[candidates]))
