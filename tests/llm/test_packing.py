"""Tests that sequence packing preserves the tokenizer's token IDs exactly."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudloom.llm.packing import (
    HarmonicPacker,
    pack_documents,
    explode_sequence_pieces,
)
from fraudloom.llm.queries import default_tokenizer_file, packed_pieces
from fraudloom.llm.tokenizing import TextEncoder
from tests.llm.support import documents, make_edge_case_rows, read_rows_by_doc_id
from tests.support import collect_rows


def reference_token_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def pack_pieces(packer, sizes):
    pieces = (
        piece
        for n, size in enumerate(sizes)
        for piece in packer.cut(n, bytes(4 * size))
    )
    return list(packer.place(pieces))


def assert_contiguous(pieces, group_key, offset_key):
    """Assert that each group's pieces are contiguous from offset 0 and return the group lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert piece[offset_key] == lengths[piece[group_key]]
        lengths[piece[group_key]] += piece["length"]
    return lengths


def test_size_class_determines_documents_per_sequence():
    sequences = pack_pieces(
        HarmonicPacker(12, 4, max_slack=12), [5, 4, 7, 6, 4, 3, 4, 3, 3, 2, 2, 14]
    )
    lengths = [[piece.length for piece in sequence] for sequence in sequences]
    assert lengths == [[7], [5, 6], [4, 4, 4], [3, 3, 3, 2], [12], [2, 2]]


@hypothesis_settings(database=None, deadline=None)
@given(
    st.integers(1, 64),
    st.integers(2, 9),
    st.integers(0, 9),
    st.lists(st.integers(1, 200)),
)
def test_packs_every_token_once_within_capacity(
    capacity, num_classes, max_slack, sizes
):
    sequences = pack_pieces(HarmonicPacker(capacity, num_classes, max_slack), sizes)
    assert all(
        0 < sum(piece.length for piece in sequence) <= capacity
        for sequence in sequences
    )
    pieces = [piece._asdict() for sequence in sequences for piece in sequence]
    assert assert_contiguous(pieces, "doc_id", "start") == dict(enumerate(sizes))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    packer = HarmonicPacker()
    sequences_df = pack_documents(documents(spark, make_edge_case_rows()), path)
    pieces = collect_rows(explode_sequence_pieces(sequences_df))
    assert Counter(
        (row["doc_id"], row["start"], row["token_ids"]) for row in pieces
    ) == Counter(
        (piece.doc_id, piece.start, piece.ids)
        for row in make_edge_case_rows()
        for piece in packer.cut(
            row["doc_id"], reference_token_ids(tokenizer, row["text"]).tobytes()
        )
    )
    sequence_lengths = assert_contiguous(pieces, "sequence_id", "offset")
    for row in collect_rows(sequences_df):
        n_tokens = sequence_lengths[row["sequence_id"]]
        assert len(row["token_ids"]) == 4 * (
            n_tokens if n_tokens.bit_count() == 1 else 2048
        )
        assert row["n_tokens"] == n_tokens and not any(row["token_ids"][4 * n_tokens :])


def test_cached_word_encoding_matches_full_text_tokenization():
    tokenizer_json = Path(default_tokenizer_file()).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)
    parts = [
        *"aAbzİßΣé\u0301\u0958漢😀 \t\n\xa0\x1c.,!?'s1-",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(0)
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
        expected = [
            reference_token_ids(tokenizer, text)[:-1].tobytes() for text in texts
        ]
        assert encoder.encode(pa.array(texts)) == expected


def test_words_with_trailing_punctuation_are_batch_encoded(monkeypatch):
    tokenizer_json = Path(default_tokenizer_file()).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)
    original_ids, calls = encoder._ids, []
    monkeypatch.setattr(
        encoder, "_ids", lambda text: calls.append(text) or original_ids(text)
    )
    # Synthetic words, intentionally malformed.
    text = " ".join(
        f"W{'o' * n}rd{char * 2}" for n in range(30) for char in punctuation
    )
    for texts in ([text, "", None], [" "], ["123"]):
        expected = [
            reference_token_ids(tokenizer, sample)[:-1].tobytes() for sample in texts
        ]
        assert encoder.encode(pa.array(texts)) == expected
    assert len(calls) < 2 * len(punctuation)


def test_empty_input_produces_no_sequences(spark):
    assert (
        collect_rows(pack_documents(documents(spark, []), default_tokenizer_file()))
        == []
    )


def test_packs_entire_corpus_with_low_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    docs = read_rows_by_doc_id(sample_dir, "documents")
    token_ids = {
        n: reference_token_ids(tokenizer, row["text"]) for n, row in docs.items()
    }
    pieces = collect_rows(packed_pieces(spark, sample_dir))
    for piece in pieces:
        doc_tokens = token_ids[piece["doc_id"]]
        assert piece["doc_tokens"] == len(doc_tokens)
        assert piece["ids_crc32"] == zlib.crc32(
            doc_tokens[piece["start"] :][: piece["length"]]
        )
    assert assert_contiguous(pieces, "doc_id", "start") == {
        n: len(ids) for n, ids in token_ids.items()
    }
    sequence_lengths = list(assert_contiguous(pieces, "sequence_id", "offset").values())
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.98 * 2048
