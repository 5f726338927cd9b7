"""Executor-side streaming reader that splits JSON array files into individual objects.

Spark's JSON reader loads the whole array into memory, treats a bare object as a one-element array
and ignores trailing content. This module only finds object boundaries; Spark parses the fields.
"""

import io
import json
import re
from collections import deque
from collections.abc import Iterator
from itertools import islice
from typing import TextIO

import pyarrow as pa

from fraudloom.sources.gzip_files import resolve_arrow_path

_READ_CHARACTERS = 1 << 20
_OBJECTS_PER_BATCH = 10_000
# A decode error this close to the end of the buffer may just be a truncated token.
_MAX_TOKEN_LENGTH = 16
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


class _Scanner:
    """An incremental JSON scanner that discards consumed input when it refills its buffer."""

    def __init__(self, stream: TextIO):
        self._stream, self._text, self._at = stream, "", 0
        self._decoder = json.JSONDecoder(
            parse_float=str, parse_int=str, parse_constant=_reject_json_constant
        )

    def _read_on(self) -> bool:
        remaining = self._text[self._at :]
        chunk = self._stream.read(max(_READ_CHARACTERS, len(remaining)))
        self._text, self._at = remaining + chunk, 0
        return bool(chunk)

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at the end of the input."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def skip(self, char: str) -> bool:
        matched = self.peek() == char
        self._at += matched
        return matched

    def take_object(self) -> str:
        while self.peek() == "{":
            try:
                start, self._at = (
                    self._at,
                    self._decoder.raw_decode(self._text, self._at)[1],
                )
                return self._text[start : self._at]
            except json.JSONDecodeError as exc:
                is_near_end = len(self._text) - exc.pos < _MAX_TOKEN_LENGTH
                if not (
                    (is_near_end or exc.msg.startswith("Unterminated"))
                    and self._read_on()
                ):
                    raise
        raise ValueError("an item is not an object")


def iter_json_objects(stream: TextIO) -> Iterator[str]:
    """Yield each object's text. Raise `ValueError` unless the input is one array of objects."""
    scanner = _Scanner(stream)
    if not scanner.skip("["):
        raise ValueError("the text is not an array")
    if scanner.peek() != "]":
        yield scanner.take_object()
        while scanner.skip(","):
            yield scanner.take_object()
    if not scanner.skip("]") or scanner.peek():
        raise ValueError("the text does not end with its array")


def _iter_file_objects(uri: str) -> Iterator[str]:
    filesystem, path = resolve_arrow_path(uri)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8", "replace", newline=""
    ) as f:
        yield from iter_json_objects(f)


def _iter_validated_objects(uri: str) -> Iterator[str | None]:
    """Validate the whole file before emitting any object. Large files are read twice."""
    objects = _iter_file_objects(uri)
    try:
        first_batch = list(islice(objects, _OBJECTS_PER_BATCH))
        return (
            _iter_file_objects(uri) if deque(objects, maxlen=1) else iter(first_batch)
        )
    except (ValueError, RecursionError):
        return iter([None])


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each row into one row per JSON object in the file at its `uri`.

    A malformed file produces a single row with a null `object_text`.
    """
    for batch in batches:
        for row_index, uri in enumerate(batch["uri"].to_pylist()):
            indexed_objects = enumerate(_iter_validated_objects(uri))
            while chunk := list(islice(indexed_objects, _OBJECTS_PER_BATCH)):
                positions, texts = zip(*chunk)
                yield (
                    batch.take([row_index] * len(chunk))
                    .append_column("position", pa.array(positions, pa.int64()))
                    .append_column("object_text", pa.array(texts, pa.string()))
                )
