"""Tests that sequence packing preserves each document's token IDs and needs little padding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revloom.llm import packing, queries
from revloom.llm.words import TOKEN_ID_DTYPE, get_vocabulary_path
from tests.llm.corpora import make_documents, random_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's A\u00a0b\u2003c\x1cd\x00",
    "e\u0301 \u0301J\u030c. ΟΔΟΣ, 😀!",
]
EDGE_CASE_TEXTS += ["a.'s b,'t 12.5%", "x<|endoftext|>y. <|ENDOFTEXT|>", "z" * 3000]


def encode_token_ids(tokenizer, text) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], TOKEN_ID_DTYPE).tobytes()


def sequence_lengths(pieces, capacity) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_differencing_matches_known_partitions():
    assert sorted(load for load, _ in packing.difference([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in packing.difference([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]
    assert [
        len(packing.pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15)
    ] == [2, 3]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_packs_each_item_once_within_window_capacity(sizes):
    windows = packing.pack_windows(sizes, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 50 for window in windows)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    rng = random.Random(0)
    path = get_vocabulary_path(vocabulary)
    fuzz_texts = [
        "".join(rng.choices("aZé'sß.,!* \t\n\u0301\u00a0<|1", k=60)) for _ in range(200)
    ]
    texts = [random_text(rng, 220_000), *EDGE_CASE_TEXTS, *fuzz_texts]
    packed = packing.pack_documents(
        make_documents(spark, enumerate(texts)), path, 256, pool_windows=4
    )
    pieces = packed.coalesce(1).collect()
    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(
            reconstructed[piece.doc_id]
        ) and 4 * piece.length == len(piece.ids)
        reconstructed[piece.doc_id] += piece.ids
    tokenizer = Tokenizer.from_file(path)
    assert reconstructed == {
        doc_id: encode_token_ids(tokenizer, text) for doc_id, text in enumerate(texts)
    }
    sequence_lengths(pieces, 256)


def test_packs_duplicate_rows_and_null_ids(spark):
    path = get_vocabulary_path("word_bpe_49k.json")
    pieces = packing.pack_documents(
        make_documents(spark, [(1, "a"), (None, "a")] * 2).coalesce(1), path
    )
    (sequence,) = packing.assemble_sequences(pieces).collect()
    assert sequence.ids == 4 * encode_token_ids(Tokenizer.from_file(path), "a")
    assert (sequence.doc_ids, sequence.offsets) == ([1, None, 1, None], [0, 2, 4, 6])
    assert packing.pack_documents(make_documents(spark, []), path).isEmpty()


def test_packs_sample_documents_losslessly_with_low_padding_and_no_shuffle(
    spark, sample_data
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    docs = queries.read_table(spark, sample_data, "documents").collect()
    token_ids_by_doc = {
        doc.doc_id: encode_token_ids(tokenizer, doc.text) for doc in docs
    }
    result = queries.packed_pieces(spark, sample_data)
    pieces = result.collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert 4 * piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[4 * piece.start :][: 4 * piece.length]
        )
    lengths = sequence_lengths(pieces, 4096)
    assert 4 * sum(lengths) == sum(map(len, token_ids_by_doc.values()))
    assert sum(lengths) > 0.98 * 4096 * len(lengths)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
