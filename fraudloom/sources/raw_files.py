"""Readers for directories of gzip-compressed or uncompressed source files.

Both readers add the `stored_name` and `modified_at` of each row's file, and a `position` that
increases within the file. With `since`, files modified before that time are skipped. A missing
directory is treated as empty. Gzip is not splittable, so records from large files are rebalanced
across the cluster before parsing.
"""

from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.records import parse_csv
from fraudloom.sources import gzip_files, json_arrays
from fraudloom.sources.filesystem import Folder
from fraudloom.sources.schemas import to_ddl
from fraudloom.sources.tables import create_empty_df

# Pickle the file readers and writers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(gzip_files)
cloudpickle.register_pickle_by_value(json_arrays)

_MIN_LARGE_FILE_THRESHOLD_BYTES = 1024 * 1024
_MAX_LARGE_FILE_THRESHOLD_BYTES = 64 * 1024 * 1024

# With quoting disabled and a delimiter that never occurs, the CSV reader streams whole lines and
# drops each file's header. Multi-line mode also preserves whitespace-only lines.
_RAW_LINE_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "sep": "\x1f\x1e\x1f",
    "quote": "",
    "escape": "",
}
_FILE_METADATA_SCHEMA = {"stored_name": "string", "modified_at": "timestamp"}


def _get_large_file_threshold(spark: SparkSession, path: str) -> int:
    """Return the large-file threshold: the directory's bytes per core, clamped to fixed bounds."""
    per_core = (
        Folder(spark, path).size_in_bytes() // spark.sparkContext.defaultParallelism
    )
    return min(
        max(per_core, _MIN_LARGE_FILE_THRESHOLD_BYTES), _MAX_LARGE_FILE_THRESHOLD_BYTES
    )


def _extract_records(
    source_df: DataFrame,
    records: Callable[[DataFrame], DataFrame],
    large_bytes: int,
    since: Column | None,
) -> DataFrame:
    """Apply the `records` extractor to a file source, rebalancing the output from large files."""
    modified_at = F.col("_metadata.file_modification_time")
    is_large = F.col("_metadata.file_size") > large_bytes
    metadata = {"stored_name": F.col("_metadata.file_name"), "modified_at": modified_at}
    df = source_df if since is None else source_df.filter(modified_at >= since)
    small_df, large_df = (
        df.filter(cond).withColumns(metadata) for cond in (~is_large, is_large)
    )
    return records(small_df).unionByName(records(large_df).hint("rebalance"))


def read_csv_records(
    spark: SparkSession,
    path: str,
    column_names: Iterable[str],
    large_bytes: int | None = None,
    since: Column | None = None,
) -> DataFrame:
    """Read each non-empty line after the header as `raw_line`, with `fields` from `parse_csv`."""

    def add_position(lines: DataFrame) -> DataFrame:
        return lines.withColumn("position", F.monotonically_increasing_id())

    if Folder(spark, path).exists():
        source_df = (
            spark.read.schema("text string").options(**_RAW_LINE_OPTIONS).csv(path)
        )
        lines = _extract_records(
            source_df,
            add_position,
            large_bytes or _get_large_file_threshold(spark, path),
            since,
        )
    else:
        lines = create_empty_df(
            spark, {**_FILE_METADATA_SCHEMA, "position": "bigint", "text": "string"}
        )
    line = F.col("text")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return (
        lines.filter(line != "\r")
        .withColumn("raw_line", line_without_cr)
        .withColumn("fields", parse_csv("raw_line", column_names))
        .drop("text")
    )


def read_json_objects(
    spark: SparkSession,
    path: str,
    large_bytes: int | None = None,
    since: Column | None = None,
) -> DataFrame:
    """Read each JSON object as `object_text`, with memory use independent of file size.

    A file that is not exactly one JSON array of objects produces one row with a null `object_text`.
    """
    schema = {
        **_FILE_METADATA_SCHEMA,
        "uri": "string",
        "position": "bigint",
        "object_text": "string",
    }

    def extract_objects(files: DataFrame) -> DataFrame:
        uris_df = files.select(
            *_FILE_METADATA_SCHEMA, F.col("_metadata.file_path").alias("uri")
        )
        return uris_df.mapInArrow(json_arrays.split_files, to_ddl(schema)).drop("uri")

    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema).drop("uri")
    source_df = spark.read.format("binaryFile").load(path)
    return _extract_records(
        source_df,
        extract_objects,
        large_bytes or _get_large_file_threshold(spark, path),
        since,
    )
