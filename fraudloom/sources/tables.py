"""Helpers for reading, writing and publishing plain Parquet tables."""

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fraudloom.sources import datasets, schemas
from fraudloom.sources.filesystem import Folder, join_path
from fraudloom.sources.scratch import scratch_dir

# Maps source table names to their directory names in the curated zone.
_CURATED_NAMES = {
    "card_transactions": datasets.TRANSACTIONS.name,
    "customer_profiles": datasets.CUSTOMERS.name,
    "merchant_directory": datasets.MERCHANTS.name,
    "fraud_reports": datasets.REPORTS.name,
    "device_fingerprints": datasets.DEVICES.name,
}

_SUPERSEDED_DIR = "_superseded"


class Sources(Protocol):
    """A storage-agnostic interface to the five source tables used to build features."""

    transactions: DataFrame
    profiles: DataFrame
    merchants: DataFrame
    sessions: DataFrame
    reports: DataFrame


def _source_table(name: str, schema: schemas.Schema) -> cached_property:
    def read(tables: "Tables") -> DataFrame:
        reader = tables.spark.read.schema(schemas.to_ddl(schema))
        return reader.parquet(tables.path(name)).selectExpr(*schema)

    return cached_property(read)


@dataclass(frozen=True)
class Tables:
    """Source tables read from `<name>.parquet` files or directories, or from a curated zone."""

    spark: SparkSession
    data_dir: str

    transactions = _source_table("card_transactions", schemas.TRANSACTIONS_SCHEMA)
    profiles = _source_table("customer_profiles", schemas.PROFILES_SCHEMA)
    merchants = _source_table("merchant_directory", schemas.MERCHANTS_SCHEMA)
    reports = _source_table("fraud_reports", schemas.REPORTS_SCHEMA)
    sessions = _source_table("device_fingerprints", schemas.SESSIONS_SCHEMA)
    review_flags = _source_table("review_flags", schemas.REVIEW_FLAGS_SCHEMA)
    profile_history = _source_table("profile_history", schemas.PROFILE_HISTORY_SCHEMA)
    topic_records = _source_table("transaction_topic", schemas.TOPIC_RECORDS_SCHEMA)
    consumer_commits = _source_table(
        "consumer_commits", schemas.CONSUMER_COMMITS_SCHEMA
    )
    deliveries = _source_table("landing_files", schemas.DELIVERIES_SCHEMA)

    def path(self, name: str) -> str:
        plain = join_path(self.data_dir, f"{name}.parquet")
        curated = join_path(self.data_dir, _CURATED_NAMES.get(name, name))
        return next(
            (path for path in (plain, curated) if Folder(self.spark, path).exists()),
            plain,
        )


def create_empty_df(spark: SparkSession, schema: schemas.Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def create_literal_df(
    spark: SparkSession, schema: schemas.Schema, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from literals, so evaluating it needs no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    literals = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    typed_literals = literals.cast(f"array<struct<{schemas.to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_literals))


def read_table(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path).select(*schema)


def table_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a writer that writes one file per small partition and splits large ones over tasks."""
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def _superseded_dir(zone_dir: str, name: str) -> str:
    return join_path(zone_dir, _SUPERSEDED_DIR, name)


def _promote_staged_table(
    spark: SparkSession, staged_path: str, zone_dir: str, name: str
) -> None:
    table = Folder(spark, join_path(zone_dir, name))
    backup = Folder(
        spark, join_path(_superseded_dir(zone_dir, name), str(time.time_ns()))
    )
    if table.exists():
        table.rename_to(backup)
    try:
        Folder(spark, staged_path).rename_to(table)
    except BaseException:
        if backup.exists():
            backup.rename_to(table)
        raise


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    validate: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the whole table at `path` and return a DataFrame that reads the new version.

    The new version is staged next to the table, read back for `validate`, and only then renamed
    into place, so a failure leaves the table unchanged. The previous version is kept for rollback
    in the hidden sibling directory `_superseded`; cleanup is left to the storage retention policy.
    """
    spark = df.sparkSession

    def read_back(table_dir: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(table_dir).select(*df.columns)

    zone_dir, separator, name = str(path).rstrip("/").rpartition("/")
    zone_dir = zone_dir if separator else "."
    staging_dir = join_path(zone_dir, f"_writing-{uuid.uuid4().hex}")
    staged_path = join_path(staging_dir, "table")
    try:
        table_writer(df, partition_by).parquet(staged_path)
        if validate:
            validate(read_back(staged_path))
        _promote_staged_table(spark, staged_path, zone_dir, name)
    finally:
        Folder(spark, staging_dir).remove()
    return read_back(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = table_writer(df, partition_by).option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)


def publish(
    df: DataFrame,
    zone_dir: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    validate: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the table `name` in a data lake zone, or in scratch space if no zone is given."""
    zone_dir = zone_dir or scratch_dir(df.sparkSession, "zone")
    return overwrite_table(df, join_path(zone_dir, name), partition_by, validate)


def read_published(spark: SparkSession, zone_dir: str, name: str) -> DataFrame | None:
    """Read a published table, or return None if it has no data files.

    Fall back to the previous version if a table swap is in progress or was interrupted.
    """
    path = join_path(zone_dir, name)
    backup_dir = _superseded_dir(zone_dir, name)
    if not Folder(spark, path).exists() and (
        versions := Folder(spark, backup_dir).names()
    ):
        path = join_path(backup_dir, max(versions))
    return spark.read.parquet(path) if Folder(spark, path).has_data() else None
