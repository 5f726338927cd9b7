"""Windowed aggregations per card over a deduplicated transaction stream.

Late transactions are counted unless they are beyond the job's watermark horizon, so results are
emitted before a window is final: each micro-batch commits the windows it updated, and the latest
version of a window is its current value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudloom.domain import VELOCITY_LIMIT, VELOCITY_SECONDS
from fraudloom.functions.logic import is_true
from fraudloom.functions.money import MONEY_TOTAL, from_cents, to_cents, total
from fraudloom.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from fraudloom.operators.dedup import last_per_key
from fraudloom.operators.joins import semi_join
from fraudloom.plans.behaviour.cards import VELOCITY_WINDOW_MICROS, has_card_and_time
from fraudloom.sources import schemas
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.tables import Tables
from fraudloom.streaming.ingest import start_deduplication
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.replay import replay_transactions, estimate_batch_bytes

SLIDE_SECONDS = 120
CARD_WINDOWS_SCHEMA = {
    "card_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "txn_count": "bigint",
    "amount_sum": MONEY_TOTAL,
}
TUMBLING_WINDOWS_SCHEMA = {**CARD_WINDOWS_SCHEMA, "is_alert": "boolean"}
BURSTS_SCHEMA = {
    "card_id": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "txn_count": "bigint",
    "total_amount": MONEY_TOTAL,
}

_CLOSED_BURSTS = "closed-bursts"
_BURST_KEY_COLUMNS = ["card_id", "start_time"]
_PAYMENT_SCHEMA = {
    name: schemas.TRANSACTIONS_SCHEMA[name]
    for name in ("txn_id", "card_id", "txn_time", "amount")
}


def _get_tumbling_table(job: StreamJob) -> CommitTable:
    return job.table("tumbling-velocity", TUMBLING_WINDOWS_SCHEMA)


def _get_sliding_table(job: StreamJob) -> CommitTable:
    return job.table("sliding-velocity", CARD_WINDOWS_SCHEMA)


def _get_bursts_table(job: StreamJob) -> CommitTable:
    return job.table("bursts", {**BURSTS_SCHEMA, "is_merged": "boolean"})


def _prepare_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the transactions that have a card and a timestamp, and add their amount in `cents`."""
    return transactions.filter(has_card_and_time()).withColumn(
        "cents", F.zeroifnull(to_cents("amount"))
    )


def start_tumbling_velocity(job: StreamJob, transactions: DataFrame) -> StreamingQuery:
    """Maintain each card's transaction count and total amount per ten-minute tumbling window."""
    windows = (
        job.within_horizon(_prepare_transactions(transactions), "txn_time")
        .groupBy("card_id", F.window("txn_time", f"{VELOCITY_SECONDS} seconds"))
        .agg(
            F.count("*").alias("txn_count"),
            from_cents(F.sum("cents")).alias("amount_sum"),
            (F.count("*") > VELOCITY_LIMIT).alias("is_alert"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return job.commit_changes(
        "tumbling-velocity", windows.drop("window"), _get_tumbling_table(job)
    )


def tumbling_velocity(job: StreamJob) -> DataFrame:
    """Return the latest version of every tumbling window."""
    return _get_tumbling_table(job).latest("card_id", "window_start")


def start_sliding_velocity(job: StreamJob, transactions: DataFrame) -> StreamingQuery:
    """Write the ten-minute sliding windows in which a card exceeds the velocity limit.

    The five windows that start within the same ten minutes share one state row, so a transaction
    updates at most two rows instead of the five needed with one row per window.
    """
    block_seconds = 2 * VELOCITY_SECONDS - SLIDE_SECONDS
    block = F.window(
        "txn_time", f"{block_seconds} seconds", f"{VELOCITY_SECONDS} seconds"
    )

    def aggregate_window(offset_seconds: int) -> Column:
        start = F.unix_micros("block.start") + offset_seconds * MICROS_PER_SECOND
        is_in_window = F.unix_micros("txn_time").between(
            start, start + VELOCITY_WINDOW_MICROS - 1
        )
        return F.struct(
            F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + VELOCITY_WINDOW_MICROS).alias("window_end"),
            F.count_if(is_in_window).alias("txn_count"),
            F.sum(F.when(is_in_window, F.col("cents"))).alias("cents"),
        )

    windows = F.array(*map(aggregate_window, range(0, VELOCITY_SECONDS, SLIDE_SECONDS)))
    alerts = (
        job.within_horizon(_prepare_transactions(transactions), "txn_time")
        .withColumn("block", block)
        .groupBy("card_id", "block")
        .agg(F.when(F.count("*") > VELOCITY_LIMIT, windows).alias("windows"))
        .select("card_id", F.inline("windows"))
        .filter(F.col("txn_count") > VELOCITY_LIMIT)
        .withColumn("amount_sum", from_cents("cents"))
    )
    return job.commit_changes("sliding-velocity", alerts, _get_sliding_table(job))


def get_sliding_alerts(job: StreamJob) -> DataFrame:
    """Return the latest version of every sliding window that exceeds the velocity limit."""
    return _get_sliding_table(job).latest("card_id", "window_start")


def _burst_aggregations() -> list[Column]:
    return [
        F.min("txn_time").alias("start_time"),
        F.max("txn_time").alias("end_time"),
        F.count("*").alias("txn_count"),
        from_cents(F.sum("cents")).alias("total_amount"),
    ]


def _compute_burst_updates(payments: DataFrame, stored_bursts: DataFrame) -> DataFrame:
    """Return the bursts that new payments create or extend, plus `is_merged` tombstones for merged ones.

    The tumbling window length equals the session gap, so each window's payments form one segment
    of a burst. Even a hot card has at most 144 new segments per day to merge with its stored bursts.
    """
    windows = payments.groupBy(
        "card_id", time_bucket("txn_time", VELOCITY_WINDOW_MICROS)
    )
    new_segments = windows.agg(*_burst_aggregations()).select(
        *BURSTS_SCHEMA, F.lit(False).alias("is_stored")
    )
    segments = new_segments.union(stored_bursts.select(*BURSTS_SCHEMA, F.lit(True)))
    window_spec = Window.partitionBy("card_id").orderBy("start_time", "is_stored")
    max_prior_end = F.max("end_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = ~is_true(
        micros_between(max_prior_end, "start_time") <= VELOCITY_WINDOW_MICROS
    )
    stored_start_time = F.when(F.col("is_stored"), F.col("start_time"))
    return (
        segments.withColumn("opening", F.when(is_burst_start, F.col("start_time")))
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy("card_id", "opening")
        .agg(
            F.max("end_time").alias("end_time"),
            F.sum("txn_count").alias("txn_count"),
            total("total_amount").alias("total_amount"),
            F.bool_and("is_stored").alias("is_unchanged"),
            F.collect_list(stored_start_time).alias("known_starts"),
        )
        .filter("NOT is_unchanged")
        .withColumn(
            "start_time", F.explode(F.array_union(F.array("opening"), "known_starts"))
        )
        .withColumn("is_merged", F.col("start_time") != F.col("opening"))
    )


def start_bursts(job: StreamJob, transactions: DataFrame) -> StreamingQuery:
    """Incrementally update each card's bursts, however late a transaction arrives.

    A micro-batch reads only its own cards' bursts that end no earlier than one session gap before
    its earliest transaction.
    """
    table = _get_bursts_table(job)

    def upsert_bursts(batch_df: DataFrame, batch_id: int) -> None:
        (min_txn_micros,) = batch_df.agg(F.unix_micros(F.min("txn_time"))).first()
        is_merge_candidate = F.col("end_time") >= F.timestamp_micros(
            F.lit(min_txn_micros - VELOCITY_WINDOW_MICROS)
        )
        versions = semi_join(
            table.versions().filter(is_merge_candidate), batch_df, "card_id"
        )
        stored_bursts = last_per_key(versions, _BURST_KEY_COLUMNS, ["commit"]).filter(
            "NOT is_merged"
        )
        table.commit(_compute_burst_updates(batch_df, stored_bursts), batch_id)

    payments = _prepare_transactions(transactions).select(
        "card_id", "txn_time", "cents"
    )
    return job.on_each_batch("bursts", payments, upsert_bursts)


def get_current_bursts(job: StreamJob) -> DataFrame:
    """Return all open and closed bursts with at least two transactions."""
    return (
        _get_bursts_table(job)
        .latest(*_BURST_KEY_COLUMNS)
        .filter("txn_count > 1 AND NOT is_merged")
        .select(*BURSTS_SCHEMA)
    )


def start_closed_bursts(job: StreamJob, transactions: DataFrame) -> StreamingQuery:
    """Append each burst (see `get_current_bursts`) once, after the job's watermark passes it."""
    if job.horizon is None:
        raise ValueError("without a horizon a late transaction could reopen any burst")
    bursts = (
        job.within_horizon(_prepare_transactions(transactions), "txn_time")
        .groupBy("card_id", F.session_window("txn_time", f"{VELOCITY_SECONDS} seconds"))
        .agg(*_burst_aggregations())
        .filter(F.col("txn_count") > 1)
    )
    return job.commit_final(
        _CLOSED_BURSTS, bursts, job.table(_CLOSED_BURSTS, BURSTS_SCHEMA)
    )


def closed_bursts(job: StreamJob) -> DataFrame:
    """Return the bursts the job has closed so far."""
    return job.table(_CLOSED_BURSTS, BURSTS_SCHEMA).read()


def _replay_stage(
    spark: SparkSession,
    data_dir: str,
    start_stage: Callable[[StreamJob, DataFrame], StreamingQuery],
    batch_bytes: int | None = None,
) -> StreamJob:
    """Run a stage over all stored payments, in micro-batches of whole files up to `batch_bytes`.

    State is stored on disk, but each task holds all groups in its partition of a batch in memory.
    """
    job = StreamJob.in_scratch(spark)
    payments = job.table("payments", _PAYMENT_SCHEMA)
    start_deduplication(
        job, replay_transactions(Tables(spark, data_dir), batch_bytes), payments
    )
    start_stage(job, payments.stream(batch_bytes))
    return job


def stream_tumbling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored transactions into 10-minute tumbling windows per card, flagging velocity attacks."""
    return tumbling_velocity(
        _replay_stage(
            spark, data_dir, start_tumbling_velocity, estimate_batch_bytes(spark)
        )
    )


def stream_sliding_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding-window velocity alerts, which also catch bursts that cross a window boundary."""
    return get_sliding_alerts(
        _replay_stage(
            spark, data_dir, start_sliding_velocity, estimate_batch_bytes(spark)
        )
    )


def stream_session_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored transactions and return their bursts, using a 10-minute session gap."""
    return get_current_bursts(_replay_stage(spark, data_dir, start_bursts))
