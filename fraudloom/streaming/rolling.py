"""Exact rolling velocity computed on arrival, without fixed window boundaries.

Each transaction is evaluated against the same card's transactions that have already arrived and
fall in the preceding ten minutes. Past activity is aggregated per card and second and partitioned
by date, so a micro-batch reads only the partitions it needs, however late its transactions are.
The stage automatically compacts each partition's small files as they accumulate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudloom.domain import VELOCITY_LIMIT, VELOCITY_SECONDS
from fraudloom.functions.money import MONEY_TOTAL, from_cents, to_cents
from fraudloom.functions.times import floor_div, utc_date
from fraudloom.operators.arrival_sums import sums_on_arrival
from fraudloom.operators.joins import semi_join
from fraudloom.plans.behaviour.cards import has_card_and_time
from fraudloom.sources.commits import CommitTable, DailyCommitTables
from fraudloom.sources.filesystem import join_path
from fraudloom.sources.scratch import cached
from fraudloom.sources.tables import Tables
from fraudloom.sources.topic import ARRIVAL_COLUMNS
from fraudloom.streaming.ingest import live_transactions, replay_through_stages
from fraudloom.streaming.job import StreamJob

VELOCITY_ALERTS_SCHEMA = {
    "txn_id": "string",
    "card_id": "string",
    "txn_time": "timestamp",
    "txn_count": "bigint",
    "amount_sum": MONEY_TOTAL,
}

BATCHES_PER_MERGE = 100

_CARD_ACTIVITY_SCHEMA = {
    "card_id": "string",
    "second": "bigint",
    "txn_count": "bigint",
    "cents": "bigint",
}


def velocity_alerts(job: StreamJob) -> CommitTable:
    """Return the table of transactions that exceeded the velocity limit, with their counts on arrival."""
    return job.table("velocity-alerts", VELOCITY_ALERTS_SCHEMA)


def card_activity(job: StreamJob) -> DailyCommitTables:
    """Return the daily tables of each micro-batch's count and amount increments per card and second."""
    return DailyCommitTables(
        job.spark, join_path(job.state_dir, "card-activity"), _CARD_ACTIVITY_SCHEMA
    )


def _epoch_to_date_string(second: Column) -> Column:
    return utc_date(F.timestamp_seconds(second)).cast("string")


def _commit_card_activity(job: StreamJob, batch_df: DataFrame, batch_id: int) -> None:
    increments = batch_df.groupBy("card_id", "second").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("cents").alias("cents")
    )
    card_activity(job).commit(
        increments.withColumn("day", _epoch_to_date_string(F.col("second"))), batch_id
    )


def _read_prior_card_activity(
    job: StreamJob, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read earlier micro-batches' activity for this batch's cards, on the dates their windows cover."""
    boundary_dates = F.array(
        _epoch_to_date_string(F.col("second") - VELOCITY_SECONDS),
        _epoch_to_date_string(F.col("second")),
    )
    days = [
        day
        for (day,) in batch_df.select(F.explode(boundary_dates)).distinct().collect()
    ]
    activity = card_activity(job)
    activity.compact_before(batch_id, days, BATCHES_PER_MERGE)
    return semi_join(activity.read_before(batch_id, days), batch_df, "card_id").select(
        *_CARD_ACTIVITY_SCHEMA
    )


def _filter_alert_candidates(df: DataFrame) -> DataFrame:
    """Keep only the rows that can contribute to an alert.

    A rolling window fits within two adjacent time buckets, so an alert requires their combined
    count to exceed the limit.
    """
    bucket = floor_div("second", VELOCITY_SECONDS)
    candidate_buckets = (
        df.select(
            "card_id",
            "txn_count",
            F.explode(F.array(bucket, bucket + 1)).alias("later"),
        )
        .groupBy("card_id", "later")
        .agg(F.sum("txn_count").alias("in_both"))
        .filter(F.col("in_both") > VELOCITY_LIMIT)
        .select(
            "card_id", F.explode(F.array(F.col("later") - 1, "later")).alias("cell")
        )
    )
    return df.withColumn("cell", bucket).join(
        candidate_buckets, ["card_id", "cell"], "left_semi"
    )


def start_rolling_velocity(job: StreamJob) -> StreamingQuery:
    """Write an alert for each ingested transaction that puts its card over the velocity limit."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity = batch_df.unionByName(
            _read_prior_card_activity(job, batch_df, batch_id), allowMissingColumns=True
        )
        with cached(_filter_alert_candidates(activity)) as candidates:
            rolling_sums = sums_on_arrival(
                candidates,
                key="card_id",
                time="second",
                row_id="txn_id",
                arrival=ARRIVAL_COLUMNS,
                span=VELOCITY_SECONDS,
                values=["txn_count", "cents"],
            )
            alerts = rolling_sums.filter(
                F.col("txn_count") > VELOCITY_LIMIT
            ).withColumns(
                {
                    "txn_time": F.timestamp_seconds("second"),
                    "amount_sum": from_cents("cents"),
                }
            )
            velocity_alerts(job).commit(alerts, batch_id)
        _commit_card_activity(job, batch_df, batch_id)

    transactions = (
        live_transactions(job)
        .stream()
        .filter(has_card_and_time())
        .select(
            "txn_id",
            "card_id",
            *ARRIVAL_COLUMNS,
            F.unix_seconds("txn_time").alias("second"),
            F.lit(1).cast("bigint").alias("txn_count"),
            F.zeroifnull(to_cents("amount")).alias("cents"),
        )
    )
    return job.on_each_batch("rolling-velocity", transactions, process_batch)


def stream_rolling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the alerts for cards exceeding 5 transactions in 10 minutes."""
    return velocity_alerts(
        replay_through_stages(Tables(spark, data_dir), start_rolling_velocity)
    ).read()
