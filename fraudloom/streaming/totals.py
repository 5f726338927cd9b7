"""Append-only hourly totals, written once per window and never updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudloom.functions.money import MONEY_TOTAL, total
from fraudloom.sources.tables import Tables
from fraudloom.streaming.ingest import live_transactions, replay_through_stages
from fraudloom.streaming.job import StreamJob

HOURLY_TOTALS_SCHEMA = {
    "window_start": "timestamp",
    "channel": "string",
    "txn_count": "bigint",
    "amount_sum": MONEY_TOTAL,
}

_STAGE_NAME = "hourly-totals"


def start_hourly_totals(job: StreamJob, lateness: str = "1 hour") -> StreamingQuery:
    """Append each hour's totals per channel once the watermark, delayed by `lateness`, passes its end.

    The window's state is then evicted, and any further late transactions for it are dropped.
    """
    totals = (
        live_transactions(job)
        .stream()
        .dropna(subset="txn_time")
        .withWatermark("txn_time", lateness)
        .groupBy(F.window("txn_time", "1 hour"), "channel")
        .agg(F.count("*").alias("txn_count"), total("amount").alias("amount_sum"))
        .withColumn("window_start", F.col("window.start"))
    )
    return job.commit_final(
        _STAGE_NAME,
        totals.select(*HOURLY_TOTALS_SCHEMA),
        job.table(_STAGE_NAME, HOURLY_TOTALS_SCHEMA),
    )


def hourly_totals(job: StreamJob) -> DataFrame:
    """Return the hourly totals the job has finalized so far."""
    return job.table(_STAGE_NAME, HOURLY_TOTALS_SCHEMA).read()


def stream_windows_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic with a one-hour watermark delay and return the finalized hourly totals."""
    return hourly_totals(
        replay_through_stages(Tables(spark, data_dir), start_hourly_totals)
    )
