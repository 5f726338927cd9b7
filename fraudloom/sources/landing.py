"""The landing zone: raw source files as delivered, with one directory per dataset."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.records import (
    has_all_fields,
    json_fields_ddl,
    cast_text_field,
    cast_json_field,
)
from fraudloom.functions.times import utc_date
from fraudloom.sources import gzip_files
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.datasets import JSON_DATASETS, Dataset
from fraudloom.sources.filesystem import Folder, join_path
from fraudloom.sources.raw_files import read_csv_records, read_json_objects
from fraudloom.sources.schemas import to_source_schema

TARGET_KEYS = ["dataset", "file_name"]
LANDING_ORDER = ("delivery_id", "delivered_at", "file_name", "position")
RECEIPTS_SCHEMA = {
    "dataset": "string",
    "file_name": "string",
    "delivery_id": "bigint",
    "delivered_at": "timestamp",
    "landed_sha256": "string",
    "landed_millis": "bigint",
    "is_same": "boolean",
}

_ADDED_SUFFIX = "+.gz"


def _escape_path_segment(name: Column) -> Column:
    """URL-encode a name as a single non-hidden path segment, using ~ instead of %."""
    escaped = F.url_encode(name)
    for pattern, code in [
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"\A\.", "%2E"),
        (r"\A_", "%5F"),
    ]:
        escaped = F.regexp_replace(escaped, pattern, code)
    return F.translate(escaped, "%", "~")


def _stored_path(dataset: Column, file_name: Column) -> Column:
    """Build a collision-free file path relative to the zone, preserving ordinary names."""
    dataset_dir = F.when(dataset == "", "+").otherwise(_escape_path_segment(dataset))
    suffix = F.when(file_name.endswith(".gz"), "").otherwise(_ADDED_SUFFIX)
    return F.concat(dataset_dir, F.lit("/"), _escape_path_segment(file_name), suffix)


def _decode_stored_name(stored_name: Column) -> Column:
    escaped = F.replace(stored_name, F.lit(_ADDED_SUFFIX), F.lit(""))
    return F.coalesce(F.try_url_decode(F.translate(escaped, "~", "%")), stored_name)


@dataclass(frozen=True)
class LandingZone:
    """Stores and reads delivered files, optionally filtered to the UTC delivery `dates`."""

    spark: SparkSession
    path: str
    dates: tuple[date, ...] | None = None

    def on(self, dates: Sequence[date]) -> "LandingZone":
        return replace(self, dates=tuple(dates))

    @property
    def receipts(self) -> CommitTable:
        """The ingestion log: one row per landed file, with its delivery ID and timestamps."""
        return CommitTable(
            self.spark, join_path(self.path, "_receipts", "files"), RECEIPTS_SCHEMA
        )

    def land(self, deliveries: DataFrame, *datasets: Dataset) -> None:
        """Write the first non-null delivery of each target file, skipping existing files."""
        if datasets:
            deliveries = deliveries.filter(
                F.col("dataset").isin([ds.name for ds in datasets])
            )
        first_deliveries = self._within_dates(
            deliveries.filter(F.col("file_text").isNotNull())
            .groupBy(*TARGET_KEYS)
            .agg(
                F.min("delivery_id").alias("delivery_id"),
                F.min_by("delivered_at", "delivery_id").alias("delivered_at"),
            )
        )
        files = self._within_dates(deliveries).join(
            first_deliveries, "delivery_id", "left_semi"
        )
        store_files = partial(
            gzip_files.store_absent, Folder(self.spark, self.path).uri()
        )
        stored_files = files.select(
            "delivery_id",
            _stored_path(F.col("dataset"), F.col("file_name")).alias("path"),
            F.col("file_text").cast("binary").alias("content"),
        ).mapInArrow(store_files, gzip_files.STORED_FILES_SCHEMA)
        receipts = stored_files.join(first_deliveries, "delivery_id")
        self.receipts.commit(
            receipts.join(self.receipts.read(), TARGET_KEYS, "left_anti")
        )

    def csv_records(self, dataset: Dataset) -> DataFrame:
        """Return one row per CSV record, with `file_name`, `raw_line` and string `fields`."""
        path = join_path(self.path, dataset.name)
        return _with_file_name(
            read_csv_records(self.spark, path, dataset.schema, since=self._since)
        )

    def json_objects(self, dataset: Dataset) -> DataFrame:
        """Return each JSON object's `file_name` and `object_text` (null for a malformed file)."""
        path = join_path(self.path, dataset.name)
        return _with_file_name(read_json_objects(self.spark, path, since=self._since))

    def with_delivery(self, df: DataFrame, dataset: Dataset) -> DataFrame:
        """Add the `delivery_id` and `load_date` of each row's file, and filter to the zone's dates.

        Files added to the zone by other means use their modification time as the delivery time.
        """
        receipts = self.receipts.read().filter(F.col("dataset") == dataset.name)
        enriched_df = df.join(
            receipts.select("file_name", "delivery_id", "delivered_at"),
            "file_name",
            "left",
        ).withColumn("delivered_at", F.coalesce("delivered_at", "modified_at"))
        return self._within_dates(enriched_df).withColumn(
            "load_date", utc_date("delivered_at")
        )

    def delivered_rows(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's well-formed, typed records, with `load_date` and `LANDING_ORDER`."""
        if dataset in JSON_DATASETS:
            parsed_df = parse_json_objects(self.json_objects(dataset), dataset)
        else:
            parsed_df = parse_csv_records(self.csv_records(dataset), dataset)
        enriched_df = self.with_delivery(parsed_df, dataset)
        return enriched_df.select(*dataset.schema, "load_date", *LANDING_ORDER)

    def _within_dates(self, df: DataFrame) -> DataFrame:
        if self.dates is None:
            return df
        # Unlike the date filter, this predicate is pushed down, so the scan skips older deliveries.
        is_recent = F.col("delivered_at") >= datetime.combine(
            min(self.dates), time.min, UTC
        )
        return df.filter(is_recent & utc_date("delivered_at").isin(list(self.dates)))

    @cached_property
    def _since(self) -> Column | None:
        """The earliest landing time for the zone's dates; older files can be skipped."""
        if self.dates is None:
            return None
        receipts = self._within_dates(self.receipts.read())
        (earliest_millis,) = receipts.agg(F.min("landed_millis")).first()
        return F.timestamp_seconds(F.lit((earliest_millis or 0) // 1000))


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", _decode_stored_name(F.col("stored_name")))


def parse_csv_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the `csv_records` with the expected field count and add the dataset's typed columns."""
    fields = F.col("fields")
    casts = {
        name: cast_text_field(fields[name], dtype)
        for name, dtype in dataset.schema.items()
    }
    return records.filter(has_all_fields(fields)).withColumns(casts)


def parse_json_objects(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the `json_objects` from well-formed files and add the dataset's typed columns."""
    source_schema = to_source_schema(dataset.schema)
    casts = {
        name: cast_json_field(
            F.col("members")[source_field], source_schema[source_field]
        )
        for name, source_field in zip(dataset.schema, source_schema)
    }
    parsed_df = df.withColumn(
        "members", F.from_json("object_text", json_fields_ddl(source_schema))
    )
    return parsed_df.dropna(subset="object_text").withColumns(casts).drop("members")
