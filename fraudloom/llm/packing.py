"""Harmonic packing of tokenized documents into fixed-capacity sequences.

See Lee and Lee, "A simple on-line bin-packing algorithm" (1985). A piece is in size class k if a
sequence fits k such pieces but not k + 1, and a sequence of that class holds exactly k pieces.
Placements are independent, so each task packs its partition in a single streaming pass, with one
open sequence per class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fraudloom.llm.batches import Batches, iter_chunks
from fraudloom.llm.text import select_id_and_text
from fraudloom.llm.tokenizing import ID_TYPE, TextEncoder

_ID_BYTES = ID_TYPE.itemsize
_SEQUENCES_PER_TASK = 1 << 32
_SEQUENCES_PER_BATCH = 512

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
    }
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacker:
    """Splits documents into pieces and packs them into sequences.

    A piece that would leave more than `max_slack` tokens of its slot unused is split to fill a slot
    of the next size class exactly, and the remainder is placed separately. If `max_slack` equals
    `capacity`, only documents longer than a sequence are split. Pieces that fit `classes` or more
    times share the last class, which is packed next-fit.
    """

    capacity: int = 2048
    classes: int = 12
    max_slack: int = 32

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 2 or self.max_slack < 0:
            raise ValueError(f"cannot pack with {self}")

    def cut(self, doc_id: int | None, ids: bytes) -> Iterator[Piece]:
        start, doc_tokens = 0, len(ids) // _ID_BYTES
        while start < doc_tokens:
            length = min(doc_tokens - start, self.capacity)
            slots = self.capacity // length
            if (
                slots < self.classes
                and self.capacity // slots - length > self.max_slack
            ):
                length = self.capacity // (slots + 1)
            piece_ids = ids[start * _ID_BYTES : (start + length) * _ID_BYTES]
            yield Piece(doc_id, start, length, doc_tokens, piece_ids)
            start += length

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Group pieces into sequences, repacking any left open with first-fit decreasing."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        free_tokens = self.capacity
        for piece in pieces:
            size_class = min(self.capacity // piece.length, self.classes)
            if size_class == self.classes:
                if piece.length > free_tokens:
                    yield open_bins.pop(size_class)
                    free_tokens = self.capacity
                free_tokens -= piece.length
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class < self.classes:
                yield open_bins.pop(size_class)
        yield from self._first_fit(
            [piece for sequence in open_bins.values() for piece in sequence]
        )

    def _first_fit(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        remaining = sorted(pieces, key=lambda piece: -piece.length)
        while remaining:
            sequence = []
            deferred = []
            free_tokens = self.capacity
            for piece in remaining:
                if piece.length <= free_tokens:
                    sequence.append(piece)
                    free_tokens -= piece.length
                else:
                    deferred.append(piece)
            yield sequence
            remaining = deferred


def _build_sequence_row(
    sequence_id: int, pieces: list[Piece], capacity: int, pad_token: bytes
) -> dict:
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    pad_length = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "token_ids": b"".join(piece.ids for piece in pieces) + pad_token * pad_length,
        "pieces": [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ],
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    packer: HarmonicPacker = HarmonicPacker(),
    end_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into one row per sequence: `sequence_id`, `n_tokens`, `token_ids`, `pieces`.

    Each text is tokenized in full and followed by `end_id`, so null or empty text yields only that
    id. All rows are packed, including duplicates and rows with a null id. `token_ids` holds
    little-endian uint32 values, padded to capacity unless `n_tokens` is a power of two. Sequence
    ids are unique but not consecutive. Each partition is sorted first to make retries deterministic.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_token, pad_token = (
        np.array(token_id, ID_TYPE).tobytes() for token_id in (end_id, pad_id)
    )

    def iter_pieces(batches: Batches) -> Iterator[Piece]:
        encoder = None
        for chunk in iter_chunks(batches):
            encoder = encoder or TextEncoder(tokenizer_json)
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            ):
                yield from packer.cut(doc_id, ids + end_token)

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)
        sequences = zip(sequence_ids, packer.place(iter_pieces(batches)))
        while batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            rows = [
                _build_sequence_row(seq_id, pieces, packer.capacity, pad_token)
                for seq_id, pieces in batch
            ]
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    sorted_docs = select_id_and_text(docs).sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "text"
    )
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's `token_ids`.

    `start` is the piece's token offset in its document, and `offset` is that in its sequence.
    """
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "token_ids")
    byte_offset, n_bytes = (
        (F.col(name) * _ID_BYTES).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn(
        "token_ids", F.substring("token_ids", byte_offset + 1, n_bytes)
    )
