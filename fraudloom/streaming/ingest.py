"""Ingest and deduplicate transactions from the topic or from a table that contains duplicates.

Deduplication uses an aggregation. Unlike `dropDuplicates`, it also keeps the earliest arrival
within a batch, and partial aggregation collapses the duplicates of a hot ID before the shuffle.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudloom.functions.times import MICROS_PER_SECOND, micros_between
from fraudloom.operators.dedup import first_per_key
from fraudloom.operators.joins import unseen
from fraudloom.session import run_concurrently
from fraudloom.sources import schemas
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.tables import Tables
from fraudloom.sources.topic import ARRIVAL_COLUMNS, decode_transactions
from fraudloom.streaming.job import StreamJob, to_interval_string
from fraudloom.streaming.replay import TopicReplay

ARRIVAL_METRICS = "arrivals"
LIVE_TRANSACTIONS_SCHEMA = {
    **schemas.TRANSACTIONS_SCHEMA,
    **{name: schemas.TOPIC_RECORDS_SCHEMA[name] for name in ARRIVAL_COLUMNS},
}

_DEDUP_KEYS = ["txn_id", "place"]


def live_transactions(job: StreamJob) -> CommitTable:
    """Return the table of each transaction's first valid record and its arrival metadata."""
    return job.table("transactions", LIVE_TRANSACTIONS_SCHEMA)


def dead_letters(job: StreamJob) -> CommitTable:
    """Return the dead-letter table, which stores invalid records unmodified."""
    return job.table("dead-letters", schemas.TOPIC_RECORDS_SCHEMA)


def _aggregate_new_groups(
    df: DataFrame, keys: list[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` and emit only the groups first seen in the current batch.

    This is safe on replay because a replayed batch keeps its original timestamp.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    grouped = df.withColumn("batch_time", F.current_timestamp()).groupBy(*keys)
    return (
        grouped.agg(is_new.alias("is_new"), *aggregates).filter("is_new").drop("is_new")
    )


def start_deduplication(
    job: StreamJob, stream_df: DataFrame, table: CommitTable
) -> StreamingQuery:
    """Start a stage that writes a stream's distinct rows to `table` for downstream stages."""
    return job.commit_changes(
        "distinct", _aggregate_new_groups(stream_df, list(table.schema)), table
    )


def _to_ingest_entries(decoded_df: DataFrame) -> DataFrame:
    """Select the columns to ingest.

    Invalid records keep their raw key and value, and use `place` (arrival time, partition and
    offset) as their deduplication key.
    """

    def when_invalid(value: Column) -> Column:
        return F.when(F.col("txn_id").isNull(), value)

    raw_cols = [
        when_invalid(F.col(name)).alias(name) for name in ("record_key", "record_value")
    ]
    position = when_invalid(F.struct(*ARRIVAL_COLUMNS)).alias("place")
    return decoded_df.select(
        *ARRIVAL_COLUMNS, *schemas.TRANSACTIONS_SCHEMA, *raw_cols, position
    )


def _deduplicate_entries(job: StreamJob, entries_df: DataFrame) -> DataFrame:
    """Return the earliest entry for each ID that is not already in the state store.

    With a horizon, each ID is tracked in two overlapping arrival-time windows so that its state
    can be evicted, and is emitted once per window in which it is new. A duplicate within the
    horizon shares at least one window with the original.
    """
    first_entry = F.min(F.struct(*entries_df.columns)).alias("first")
    keys = list(_DEDUP_KEYS)
    if job.horizon:
        capped_arrival = F.least("arrived_at", F.current_timestamp())
        horizon = to_interval_string(job.horizon)
        entries_df = entries_df.withColumn("clock", capped_arrival).withWatermark(
            "clock", horizon
        )
        keys.append(F.window("clock", to_interval_string(2 * job.horizon), horizon))
    return _aggregate_new_groups(entries_df, keys, first_entry).select("first.*")


def _drop_late_duplicates(job: StreamJob, batch_df: DataFrame) -> DataFrame:
    """Drop the duplicates that remain after windowed deduplication.

    A recent entry is new only if both of its windows emitted it. State may have been evicted for
    entries older than the horizon, so those are checked against the stored transaction IDs.
    """
    recent_df = batch_df.filter("NOT is_old")
    late_df = batch_df.filter("is_old")
    new_df = (
        recent_df.groupBy(*batch_df.columns).count().filter("count = 2").drop("count")
    )
    deduped_df = first_per_key(new_df.union(late_df), _DEDUP_KEYS, ARRIVAL_COLUMNS)
    return (
        deduped_df
        if late_df.isEmpty()
        else unseen(deduped_df, live_transactions(job).read(), "txn_id")
    )


def start_ingest(job: StreamJob, records: DataFrame) -> StreamingQuery:
    """Decode records, dead-letter the invalid ones and store the first record for each ID.

    Records are never dropped for being late, with or without a horizon.
    """
    is_valid = F.col("txn_id").isNotNull()
    delay_seconds = micros_between("txn_time", "arrived_at") / MICROS_PER_SECOND
    decoded_df = decode_transactions(records).observe(
        ARRIVAL_METRICS,
        F.count("*").alias("input_rows"),
        F.count_if(~is_valid).alias("unusable_rows"),
        F.avg(delay_seconds).alias("avg_delay_seconds"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
    entries_df = _deduplicate_entries(job, _to_ingest_entries(decoded_df)).withColumn(
        "is_old", F.lit(False)
    )
    if job.horizon:
        late_df = records.filter(
            F.col("arrived_at") <= F.current_timestamp() - job.horizon
        )
        entries_df = entries_df.union(
            _to_ingest_entries(decode_transactions(late_df)).withColumn(
                "is_old", F.lit(True)
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = _drop_late_duplicates(job, batch_df) if job.horizon else batch_df
        run_concurrently(
            job.spark,
            lambda: dead_letters(job).commit(
                new_df.filter(~is_valid).hint("rebalance"), batch_id
            ),
            lambda: live_transactions(job).commit(new_df.filter(is_valid), batch_id),
        )

    return job.on_each_batch("ingest", entries_df, write_batch)


def replay_through_stages(
    tables: Tables, *stages: Callable[[StreamJob], StreamingQuery], min_spans: int = 1
) -> StreamJob:
    """Replay the recorded topic through ingest and the given stages, one micro-batch per span.

    The first span is ingested while the downstream stages start up.
    """
    job = StreamJob.in_scratch(tables.spark)
    spans = iter(TopicReplay(tables, min_spans))
    with job.running(
        partial(start_ingest, records=next(spans)), *stages
    ) as process_available:
        process_available()
        for _ in spans:
            process_available()
    return job


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the stored transactions, each from its first valid record."""
    job = replay_through_stages(Tables(spark, data_dir))
    return live_transactions(job).read().select(*schemas.TRANSACTIONS_SCHEMA)
