"""Cross-document line deduplication that avoids shuffling the line text.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. The 128-bit key hashes
are range-partitioned and sorted together with document and position. A hot key can span several
partitions, which prevents skew. Each task scans its partition and resolves every line except the
first few of its two boundary keys, which may continue in other partitions. Those lines are
resolved together in a second pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.llm.batches import Batches, iter_chunks, values
from fraudloom.llm.shuffles import prepare_for_text_join
from fraudloom.llm.text import select_id_and_text, let, text_hash
from fraudloom.sources.scratch import materialize, materialize_result

_OCCURRENCE_SCHEMA = (
    "key binary, doc_id long, text_hash long, n_lines int, position int"
)
_RUN_BYTES = 32


def _extract_line_occurrences(
    batches: Batches, min_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = pc.split_pattern(chunk["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        line_indices = np.flatnonzero(values(pc.utf8_length(keys)) >= min_length)
        doc_indices = values(pc.list_parent_indices(lines))[line_indices]
        hashes = map(
            xxhash.xxh3_128_digest, values(keys.take(line_indices).cast(pa.binary()))
        )
        yield pa.record_batch(
            {
                "key": pa.array(hashes, pa.binary()),
                "doc_id": chunk["doc_id"].take(doc_indices),
                "text_hash": chunk["text_hash"].take(doc_indices),
                "n_lines": lines.value_lengths().take(doc_indices),
                "position": (line_indices - values(lines.offsets)[doc_indices]).astype(
                    np.int32
                ),
            }
        )


def _changes(column: pa.Array) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    return np.append(True, values(pc.not_equal(column[1:], column[:-1])))


def _scan_sorted_partition(
    batches: Batches, min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's lines to drop (`settled`), then its unresolved boundary lines."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        is_new_key = _changes(rows["key"])
        key_index = np.cumsum(is_new_key) - 1
        doc_index = np.cumsum(is_new_key | _changes(rows["doc_id"]))
        rank = doc_index - doc_index[is_new_key][key_index]
        doc_count = np.maximum.reduceat(rank, np.flatnonzero(is_new_key))[key_index] + 1
        is_pending = ((key_index == 0) | (key_index == key_index[-1])) & (
            rank < min_documents
        )
        dropped = rows.filter(~is_pending & (rank > 0) & (doc_count >= min_documents))
        yield dropped.append_column("settled", pa.repeat(True, len(dropped)))
        pending = [rows.filter(is_pending)]
    for rows in pending:
        yield rows.append_column("settled", pa.repeat(False, len(rows)))


def _resolve_boundary_duplicates(
    boundary_lines: DataFrame, min_documents: int
) -> DataFrame:
    """Return the boundary lines to drop.

    For each key, the input has lines from at most `min_documents` documents per range partition.
    """
    by_key = Window.partitionBy("key")
    ranked = boundary_lines.withColumn(
        "rank", F.dense_rank().over(by_key.orderBy(F.desc("doc_id")))
    )
    with_counts = ranked.withColumn("holders", F.max("rank").over(by_key))
    dropped = with_counts.filter(
        (F.col("rank") > 1) & (F.col("holders") >= min_documents)
    )
    return dropped.select(*boundary_lines.columns)


def _kept_line_runs(dropped: Column, n_lines: Column) -> Column:
    def build_run(before: Column, after: Column) -> Column:
        return F.struct(
            (before + 1).alias("start"), (after - before - 1).alias("length")
        )

    runs = F.zip_with(
        F.array_prepend(dropped, -1), F.array_append(dropped, n_lines), build_run
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def _compute_bitmaps(docs: DataFrame, min_length: int, min_documents: int) -> DataFrame:
    texts = (
        select_id_and_text(docs)
        .dropna(subset="doc_id")
        .withColumn("text_hash", text_hash())
    )
    hash_lines = partial(_extract_line_occurrences, min_length=min_length)
    lines = materialize(texts.mapInArrow(hash_lines, _OCCURRENCE_SCHEMA))
    sort_keys = ["key", F.desc("doc_id"), "position"]
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    scan = partial(_scan_sorted_partition, min_documents=min_documents)
    scanned = materialize(
        sorted_lines.mapInArrow(scan, f"{_OCCURRENCE_SCHEMA}, settled boolean")
    )
    boundary_duplicates = _resolve_boundary_duplicates(
        scanned.filter("NOT settled"), min_documents
    )
    dropped_by_text = (
        scanned.filter("settled")
        .unionByName(boundary_duplicates)
        .groupBy("doc_id", "text_hash", "n_lines")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    return dropped_by_text.select(
        "doc_id",
        "text_hash",
        F.size("dropped").cast("long").alias("n_dropped"),
        _kept_line_runs(F.col("dropped"), F.col("n_lines")).alias("keep"),
    )


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build a bitmap of the lines to keep for each document that has lines to drop.

    If a key has at least `min_length` code points and occurs in at least `min_documents` documents,
    its lines are kept only in the largest doc_id. Returns doc_id, `text_hash`, `n_dropped` and the
    run-length encoded bitmap `keep`, which lists `start` and `length` of each run of kept lines.
    Rows that share a doc_id count as one document, with a bitmap per distinct text. Rows with a
    null doc_id are neither counted nor deduplicated. A null or empty text counts as one empty line.
    """
    return materialize_result(
        docs.sparkSession, lambda: _compute_bitmaps(docs, min_length, min_documents)
    )


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Return every input row with its dropped lines removed from `text`.

    A text becomes empty if all its lines are dropped, and a null text stays null. `count_as` names
    an output column for the number of dropped lines, replacing any existing column of that name.
    """
    lookup = prepare_for_text_join(bitmaps, F.size("keep") * _RUN_BYTES).alias("bitmap")
    join_condition = (F.col("doc.doc_id") == F.col("bitmap.doc_id")) & (
        text_hash("doc.text") == F.col("bitmap.text_hash")
    )

    def rebuild_text(lines: Column) -> Column:
        def slice_run(run: Column) -> Column:
            return F.slice(lines, run["start"] + 1, run["length"])

        return F.array_join(F.flatten(F.transform(lookup["keep"], slice_run)), "\n")

    deduped = F.when(
        F.col("bitmap.keep").isNotNull(), let(F.split("doc.text", "\n"), rebuild_text)
    )
    columns = {name: F.col(f"doc.`{name}`") for name in docs.columns}
    columns["text"] = F.coalesce(deduped, "doc.text")
    if count_as:
        columns[count_as] = F.zeroifnull("bitmap.n_dropped")
    joined = docs.alias("doc").join(lookup, join_condition, "left")
    return joined.select(*[column.alias(name) for name, column in columns.items()])
