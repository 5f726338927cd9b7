"""Idempotently ingest delivered source files into the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.errors import MissingSourceError
from fraudloom.sources.datasets import Dataset
from fraudloom.sources.landing import TARGET_KEYS, LandingZone
from fraudloom.sources.scratch import scratch_dir
from fraudloom.sources.tables import Tables


def build_landing_report(deliveries: DataFrame, zone: LandingZone) -> DataFrame:
    """Report each delivery's status: 'landed', 'skipped' or 'missing' (no source file)."""
    receipts_df = zone.receipts.read().select(
        *TARGET_KEYS,
        F.when(F.col("is_same"), F.col("delivery_id")).alias("landed_by"),
        "landed_sha256",
    )
    delivery_sizes_df = deliveries.select(
        "delivery_id",
        *TARGET_KEYS,
        F.octet_length("file_text").cast("bigint").alias("source_bytes"),
    )
    status = (
        F.when(F.col("source_bytes").isNull(), "missing")
        .when(F.col("delivery_id") == F.col("landed_by"), "landed")
        .otherwise("skipped")
    )
    return delivery_sizes_df.join(receipts_df, TARGET_KEYS, "left").select(
        "delivery_id",
        *TARGET_KEYS,
        status.alias("status"),
        "source_bytes",
        "landed_sha256",
    )


def require_sources(report_df: DataFrame) -> None:
    """Raise `MissingSourceError` if a landing report shows a missing file."""
    missing_df = report_df.filter(F.col("status") == "missing")
    missing_count, example_file = missing_df.agg(
        F.count("*"), F.min("file_name")
    ).first()
    if missing_count:
        raise MissingSourceError(
            f"{missing_count} deliveries have no file, such as {example_file!r}"
        )


def land_raw_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Write each delivered file, gzipped, to its dataset's directory and return a landing report.

    Existing files are never modified, so a run can safely be repeated or resumed.
    """
    deliveries = Tables(spark, data_dir).deliveries
    zone = LandingZone(spark, landing_dir or scratch_dir(spark, "landing"))
    zone.land(deliveries)
    return build_landing_report(deliveries, zone)


def land_dataset(spark: SparkSession, data_dir: str, *datasets: Dataset) -> LandingZone:
    """Land the deliveries of `datasets` in a new landing zone in scratch space and return it."""
    zone = LandingZone(spark, scratch_dir(spark, "landing"))
    zone.land(Tables(spark, data_dir).deliveries, *datasets)
    return zone
