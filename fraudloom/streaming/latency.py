"""Measure live scoring latency from the scoring consumer group's committed offsets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.errors import MissedSlaError
from fraudloom.functions.logic import is_true, ratio
from fraudloom.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    time_bucket,
)
from fraudloom.operators.quantiles import exact_percentiles
from fraudloom.operators.timeline import transform_timelines, max_preceding
from fraudloom.sources.scratch import materialize
from fraudloom.sources.tables import Tables, publish

logger = logging.getLogger(__name__)

SCORING_LATENCY = "scoring-latency"
SCORING_GROUP = "live-scoring"
SLA_SECONDS = 60

_RECORD_COLUMNS = ["topic_partition", "record_offset", "arrived"]


def _with_first_commit_time(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Add `judged`, the time of the earliest commit past each record's offset.

    Each topic partition is scanned in descending offset order.
    """
    record_events_df = records.withColumns(
        {"back": -F.col("record_offset"), "is_record": F.lit(True)}
    )
    last_consumed_offset = F.col("committed_offset") - 1
    commit_events_df = commits.withColumns(
        {"back": -last_consumed_offset, "is_record": F.lit(False)}
    )
    scanned_df = transform_timelines(
        record_events_df.unionByName(commit_events_df, allowMissingColumns=True),
        ["topic_partition"],
        ["back", "is_record", "commit_id"],
        lambda timeline, df: timeline.scan(
            df, earliest=max_preceding(-F.col("committed"))
        ),
        drop_copies=True,
    )
    return scanned_df.filter("is_record").select(
        *_RECORD_COLUMNS, (-F.col("earliest")).alias("judged")
    )


def _with_commit_time_after_arrival(
    records: DataFrame, commits: DataFrame
) -> DataFrame:
    """Recompute `judged` for records committed before their arrival time, e.g. due to clock skew.

    The matching commit is in the arrival hour or in the first later hour with a commit past the
    record's offset, so each record joins to one summary row per hour plus two hours of commits.
    """
    covers_record = F.col("committed_offset") > F.col("record_offset")
    commits_with_hour_df = commits.withColumn(
        "hour", floor_div("committed", MICROS_PER_HOUR)
    )
    hourly_offsets_df = commits_with_hour_df.groupBy("topic_partition", "hour").agg(
        F.max("committed_offset").alias("committed_offset")
    )
    arrival_hour_df = records.withColumn("hour", floor_div("arrived", MICROS_PER_HOUR))
    later_hour_df = (
        records.join(hourly_offsets_df, "topic_partition")
        .filter(covers_record & (F.col("hour") > floor_div("arrived", MICROS_PER_HOUR)))
        .groupBy(*_RECORD_COLUMNS)
        .agg(F.min("hour").alias("hour"))
    )
    commit_time = F.min(
        F.when(
            covers_record & (F.col("committed") >= F.col("arrived")), F.col("committed")
        )
    )
    candidates_df = arrival_hour_df.union(later_hour_df).join(
        commits_with_hour_df, ["topic_partition", "hour"], "left"
    )
    return candidates_df.groupBy(*_RECORD_COLUMNS).agg(commit_time.alias("judged"))


def compute_scoring_latencies(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each record's `arrived_at` and commit latency in `seconds` (null if uncommitted)."""
    arrivals_df = records.withColumn("arrived", F.unix_micros("arrived_at")).select(
        *_RECORD_COLUMNS
    )
    offsets_df = commits.withColumn("committed", F.unix_micros("committed_at")).select(
        "topic_partition", "commit_id", "committed_offset", "committed"
    )
    first_commit_df = materialize(_with_first_commit_time(arrivals_df, offsets_df))
    precedes_arrival = is_true(F.col("judged") < F.col("arrived"))
    corrected_df = _with_commit_time_after_arrival(
        first_commit_df.filter(precedes_arrival).select(*_RECORD_COLUMNS), offsets_df
    )
    latency = ((F.col("judged") - F.col("arrived")) / MICROS_PER_SECOND).alias(
        "seconds"
    )
    commit_times_df = first_commit_df.filter(~precedes_arrival).union(corrected_df)
    return commit_times_df.select(
        F.timestamp_micros("arrived").alias("arrived_at"), latency
    )


def aggregate_hourly_latency(
    latencies: DataFrame, sla_seconds: float = SLA_SECONDS
) -> DataFrame:
    """Compute pending and late counts, on-time share and latency percentiles per arrival hour."""
    hour = F.timestamp_micros(
        time_bucket("arrived_at", MICROS_PER_HOUR) * MICROS_PER_HOUR
    ).alias("hour_start")
    latency_df = materialize(latencies.select(hour, "seconds"))
    latency = F.col("seconds")
    counts_df = latency_df.groupBy("hour_start").agg(
        F.count("*").alias("record_count"),
        F.count_if(latency.isNull()).alias("pending_count"),
        F.count_if(latency > sla_seconds).alias("late_count"),
        ratio(F.count_if(latency <= sla_seconds), F.count("*")).alias("on_time_share"),
    )
    quantiles = {"p50_seconds": 0.5, "p99_seconds": 0.99, "max_seconds": 1.0}
    percentiles_df = exact_percentiles(
        latency_df.dropna(), ["hour_start"], "seconds", quantiles
    )
    return counts_df.join(
        percentiles_df.select("hour_start", *quantiles), "hour_start", "left"
    )


def count_late_records(report_df: DataFrame) -> int:
    return report_df.agg(F.sum("late_count")).first()[0] or 0


def require_sla(report_df: DataFrame) -> None:
    """Raise `MissedSlaError` if the latency report contains any late records."""
    if late_count := count_late_records(report_df):
        raise MissedSlaError(
            f"{late_count} records waited longer for their verdict than the SLA allows"
        )


def monitor_scoring_latency(
    spark: SparkSession,
    data_dir: str,
    analytics_dir: str | None = None,
    sla_seconds: float = SLA_SECONDS,
) -> DataFrame:
    """Write the hourly latency report and log SLA breaches; use `require_sla` to raise on them."""
    tables = Tables(spark, data_dir)
    commits = tables.consumer_commits.filter(F.col("consumer_group") == SCORING_GROUP)
    hourly_df = aggregate_hourly_latency(
        compute_scoring_latencies(tables.topic_records, commits), sla_seconds
    )
    report_df = publish(hourly_df, analytics_dir, SCORING_LATENCY)
    if late_count := count_late_records(report_df):
        logger.warning(
            "%d records missed the scoring SLA of %s seconds", late_count, sla_seconds
        )
    return report_df
