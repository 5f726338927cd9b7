"""Storage maintenance: format conversion, schema evolution, partition sizes and topic backfills."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudloom.functions.codes import lower_code, null_if_empty
from fraudloom.functions.logic import alias_columns, ratio
from fraudloom.functions.money import MONEY
from fraudloom.operators.skew import spread
from fraudloom.plans.curation.landing import land_dataset
from fraudloom.sources import schemas
from fraudloom.sources.datasets import REPORTS, Dataset
from fraudloom.sources.filesystem import join_path
from fraudloom.sources.formats import FORMATS
from fraudloom.sources.landing import parse_json_objects
from fraudloom.sources.scratch import cached, scratch_dir
from fraudloom.sources.tables import Tables, overwrite_table
from fraudloom.sources.topic import record_columns

# Sentinel value that cannot collide with a real topic partition.
BACKFILL_PARTITION = -1

REPORTS_WITH_FEE = Dataset(
    REPORTS.name,
    {
        "report_id": "string",
        "txn_id": "string",
        "amount_disputed": MONEY,
        "resolution": "string",
        "chargeback_fee": MONEY,
    },
)


def convert_table(
    spark: SparkSession,
    source_path: str,
    source_format: str,
    target_path: str,
    target_format: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Copy a table to another storage format and return the copy read from the target path."""
    df = FORMATS[source_format].read(spark, source_path, schema)
    FORMATS[target_format].write(spread(df), target_path)
    return FORMATS[target_format].read(spark, target_path, df.schema)


def convert_storage_formats(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Convert transactions to CSV, then JSON, then Parquet, and return the union of all three."""
    target_dir = target_dir or scratch_dir(spark, "formats")
    schema = schemas.to_ddl(schemas.TRANSACTIONS_SCHEMA)
    source_path = Tables(spark, data_dir).path("card_transactions")
    source_format = "parquet"
    converted_dfs = []
    for target_format in ("csv", "json", "parquet"):
        target_path = join_path(target_dir, target_format)
        df = convert_table(
            spark, source_path, source_format, target_path, target_format, schema
        )
        converted_dfs.append(
            df.select(F.lit(target_format).alias("storage_format"), "*")
        )
        source_path = target_path
        source_format = target_format
    csv_df, json_df, parquet_df = converted_dfs
    return csv_df.union(json_df).union(parquet_df)


def append_with_schema_evolution(df: DataFrame, path: str, added_column: str) -> None:
    """Append rows using their producer's schema, omitting `added_column` where it is null."""
    has_old_schema = F.col(added_column).isNull()
    with cached(df):
        df.filter(has_old_schema).drop(added_column).write.mode("append").parquet(path)
        df.filter(~has_old_schema).write.mode("append").parquet(path)


def merge_evolving_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reports with a merged schema, since only newer files contain `chargeback_fee`."""
    json_objects = land_dataset(spark, data_dir, REPORTS).json_objects(REPORTS)
    reports = parse_json_objects(json_objects, REPORTS_WITH_FEE).select(
        *REPORTS_WITH_FEE.schema
    )
    path = scratch_dir(spark, "reports")
    append_with_schema_evolution(reports, path, "chargeback_fee")
    return FORMATS["parquet"].read(spark, path).select(*REPORTS_WITH_FEE.schema)


def compute_partition_sizes(df: DataFrame, *partition_by: str) -> DataFrame:
    """Return the row count, file count and size in bytes per partition of a file-backed table."""
    file_stats = df.groupBy(
        *partition_by, "_metadata.file_path", "_metadata.file_size"
    ).count()
    partition_stats = file_stats.groupBy(*partition_by).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
    )
    row_share = ratio("row_count", F.sum("row_count").over(Window.partitionBy()))
    return partition_stats.select(
        *partition_by,
        "row_count",
        row_share.alias("row_share"),
        "file_count",
        "total_bytes"
    )


def audit_partition_storage(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write transactions partitioned by channel and report partition sizes to detect skew."""
    transactions = Tables(spark, data_dir).transactions.distinct()
    df = transactions.withColumn("channel", null_if_empty(lower_code("channel")))
    stored_df = overwrite_table(
        df, target_dir or scratch_dir(spark, "by-channel"), ["channel"]
    )
    return compute_partition_sizes(stored_df, "channel")


def build_transaction_records(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions and serialize them as JSON records keyed by `card_id`.

    Each record gets a synthetic partition and offset, and uses the transaction time as its
    arrival time, so the streaming stages can consume it like any other topic record.
    """
    metadata = {
        "topic_partition": F.lit(BACKFILL_PARTITION).cast("bigint"),
        "record_offset": F.xxhash64("txn_id"),
        "arrived_at": F.coalesce("txn_time", F.timestamp_seconds(F.lit(0))),
    }
    record = record_columns("card_id", list(schemas.TRANSACTIONS_SCHEMA))
    return transactions.distinct().select(
        "txn_id", *alias_columns(metadata), *alias_columns(record)
    )


def encode_transaction_records(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the stored transactions as topic records, for backfills and replays."""
    records = build_transaction_records(Tables(spark, data_dir).transactions)
    stored_df = overwrite_table(records, target_dir or scratch_dir(spark, "records"))
    return stored_df.select("txn_id", "record_key", "record_value")
