"""Vectorized work on the Arrow batches that a task receives."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]


def iter_chunks(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in slices with at most `CHUNK_BYTES` of text besides their first row."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES, prepend=-1))
        for start, stop in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, stop - start)


def values(array: pa.Array) -> np.ndarray:
    """The array in numpy; texts become Python objects."""
    return array.to_numpy(zero_copy_only=False)


def lists(flat: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """The values cut into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), flat)


def splitmix64_hash(keys: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit keys: the finalizer of SplitMix64."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


class Words(NamedTuple):
    """The words of several texts in order, encoded so that work is done once per distinct word."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space; a null text has no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        flat = parts.flatten()
        filled = pc.not_equal(flat, "")
        encoded = flat.filter(filled).dictionary_encode()
        owners = values(pc.list_parent_indices(parts).filter(filled))
        per_text = np.bincount(owners, minlength=len(texts))
        return cls(encoded.dictionary, values(encoded.indices), per_text)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def positions(self) -> np.ndarray:
        """For each word, how many words of its text come before it."""
        starts = np.cumsum(self.per_text) - self.per_text
        return np.arange(len(self.codes)) - np.repeat(starts, self.per_text)
