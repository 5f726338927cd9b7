"""Executor-side landing zone writer: one gzip file per delivery, named after the delivered file.

Spark's writers generate their own file names, so this step uses PyArrow file systems instead.
"""

import gzip
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

STORED_FILES_SCHEMA = (
    "delivery_id bigint, landed_sha256 string, landed_millis bigint, is_same boolean"
)

_COMPRESSION_LEVEL = 6


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def store_absent(
    zone_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each `content` to its `path` unless the file exists, and yield stored file metadata.

    Files are renamed into place only once fully written, so a task can be retried at any point.
    """
    filesystem, root = resolve_arrow_path(zone_uri)
    for batch in batches:
        digests, mtimes_ms, matches = [], [], []
        for path, payload in zip(batch["path"], batch["content"]):
            target = posixpath.join(root, path.as_py())
            content = payload.as_py()
            expected_digest = hashlib.sha256(content).hexdigest()
            if filesystem.get_file_info(target).is_file:
                digests.append(_unzipped_sha256(filesystem, target))
            else:
                _write_whole(filesystem, target, content)
                digests.append(expected_digest)
            mtimes_ms.append(filesystem.get_file_info(target).mtime_ns // 1_000_000)
            matches.append(digests[-1] == expected_digest)
        yield pa.record_batch(
            {
                "delivery_id": batch["delivery_id"],
                "landed_sha256": pa.array(digests, pa.string()),
                "landed_millis": pa.array(mtimes_ms, pa.int64()),
                "is_same": pa.array(matches, pa.bool_()),
            }
        )


def _write_whole(filesystem: fs.FileSystem, target: str, content: bytes) -> None:
    parent_dir = posixpath.dirname(target)
    staging_path = posixpath.join(parent_dir, f".writing-{uuid.uuid4().hex}")
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        stream.write(gzip.compress(content, _COMPRESSION_LEVEL, mtime=0))
    filesystem.move(staging_path, target)


def _unzipped_sha256(filesystem: fs.FileSystem, target: str) -> str:
    with filesystem.open_input_stream(target, compression="gzip") as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()
