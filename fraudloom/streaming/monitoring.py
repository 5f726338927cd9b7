"""Monitor live scoring: alert rates, consumer lag and streaming query progress."""

from datetime import datetime
from queue import SimpleQueue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from fraudloom.functions.logic import band_status, is_true, ratio
from fraudloom.functions.times import MICROS_PER_HOUR, time_bucket
from fraudloom.operators.asof import max_as_of
from fraudloom.operators.timeline import transform_timelines, lag_measure
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.scratch import materialize
from fraudloom.sources.tables import Tables, create_literal_df, publish
from fraudloom.streaming.ingest import ARRIVAL_METRICS, start_ingest
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.replay import TopicReplay
from fraudloom.streaming.scoring import live_scores, replay_scoring

ALERT_HEALTH = "alert-health"
CONSUMER_LAG = "consumer-lag"
ALERT_RATE_BOUNDS = (0.005, 0.15)
PROGRESS_SPANS = 3

_EVENT_WAIT_SECONDS = 120

PROGRESS_SCHEMA = {
    "batch_id": "bigint",
    "started_at": "timestamp",
    "duration_seconds": "double",
    "input_rows": "bigint",
    "unusable_rows": "bigint",
    "rows_per_second": "double",
    "avg_delay_seconds": "double",
    "max_delay_seconds": "double",
    "state_bytes": "bigint",
}


def compute_hourly_alert_rates(
    scores: DataFrame,
    records: DataFrame,
    bounds: tuple[float, float] = ALERT_RATE_BOUNDS,
) -> DataFrame:
    """Compute the alert rate for every hour spanned by `records`, including hours with no scores."""
    hour = time_bucket("arrived_at", MICROS_PER_HOUR)
    hour_spine_df = records.agg(
        F.min(hour).alias("first"), F.max(hour).alias("last")
    ).select(F.explode(F.sequence("first", "last")).alias("hour"))
    counts_df = scores.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("txn_count"),
        F.count_if(F.size("triggered_rules") > 0).alias("alert_count"),
    )
    rate = ratio("alert_count", "txn_count")
    return (
        hour_spine_df.join(counts_df, "hour", "left")
        .fillna(0)
        .select(
            F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"),
            "txn_count",
            "alert_count",
            rate.alias("alert_rate"),
            F.when(rate.isNull(), "silent")
            .otherwise(band_status(rate, bounds))
            .alias("status"),
        )
    )


def report_alert_health(scores: DataFrame, analytics_dir: str) -> DataFrame:
    """Write hourly alert rates through the current hour, so a stopped stream shows as `silent`."""
    now_df = scores.sparkSession.sql("SELECT current_timestamp() AS arrived_at")
    rates_df = compute_hourly_alert_rates(
        scores, scores.select("arrived_at").union(now_df)
    )
    return publish(rates_df, analytics_dir, ALERT_HEALTH)


def monitor_alert_rates(
    spark: SparkSession, data_dir: str, analytics_dir: str | None = None
) -> DataFrame:
    """Write hourly alert rates. Low rates suggest an outage; high rates suggest false positives."""
    tables = Tables(spark, data_dir)
    scores = live_scores(replay_scoring(tables)).read()
    return publish(
        compute_hourly_alert_rates(scores, tables.topic_records),
        analytics_dir,
        ALERT_HEALTH,
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the partition end offset, consumer lag and stalled flag at each offset commit."""
    with_previous_offset_df = transform_timelines(
        commits.withColumn("micros", F.unix_micros("committed_at")),
        ["consumer_group", "topic_partition"],
        ["micros", "commit_id"],
        lambda timeline, df: timeline.scan(
            df, previous_offset=lag_measure("committed_offset")
        ),
    )
    with_end_offset_df = max_as_of(
        materialize(with_previous_offset_df.drop("micros")),
        records,
        key="topic_partition",
        row_time="committed_at",
        event_time="arrived_at",
        value=F.col("record_offset") + 1,
        name="end_offset",
    )
    lag = F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0))
    offset_not_advanced = F.col("committed_offset") <= F.col("previous_offset")
    return with_end_offset_df.select(
        "commit_id",
        "consumer_group",
        "topic_partition",
        "committed_at",
        "end_offset",
        lag.alias("lag_records"),
        is_true((lag > 0) & offset_not_advanced).alias("is_stalled"),
    )


def monitor_consumer_lag(
    spark: SparkSession, data_dir: str, analytics_dir: str | None = None
) -> DataFrame:
    """Write each consumer group's lag at every offset commit."""
    tables = Tables(spark, data_dir)
    lag_df = consumer_lag(tables.consumer_commits, tables.topic_records)
    return publish(lag_df, analytics_dir, CONSUMER_LAG)


def ingest_progress(job: StreamJob) -> CommitTable:
    """Return the ingest progress table, which has one row per micro-batch.

    Delays are measured from transaction time to arrival in the topic.
    """
    return job.table("progress", PROGRESS_SCHEMA)


def _progress_row(progress: StreamingQueryProgress) -> tuple:
    metrics = progress.observedMetrics[ARRIVAL_METRICS]
    duration_seconds = max(progress.batchDuration, 1) / 1000
    return (
        progress.batchId,
        datetime.fromisoformat(progress.timestamp),
        duration_seconds,
        metrics.input_rows,
        metrics.unusable_rows,
        metrics.input_rows / duration_seconds,
        metrics.avg_delay_seconds,
        metrics.max_delay_seconds,
        sum(operator.memoryUsedBytes for operator in progress.stateOperators),
    )


class ProgressLog(StreamingQueryListener):
    """Listener that buffers ingest progress events in a `with` block until `record` writes them."""

    def __init__(self, job: StreamJob):
        self._job = job
        self._events: SimpleQueue[tuple[str, StreamingQueryProgress | None]] = (
            SimpleQueue()
        )
        self._ended_runs: set[str] = set()

    def __enter__(self) -> "ProgressLog":
        self._job.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._job.spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Ignore start events, which carry no metrics."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if ARRIVAL_METRICS in event.progress.observedMetrics:
            self._events.put((str(event.progress.runId), event.progress))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._events.put((str(event.runId), None))

    def record(self, ingest_query: StreamingQuery) -> None:
        """Write the query's buffered progress events to the progress table.

        If the query has stopped, wait for its termination event so that no batch is missed.
        """
        run_id = str(ingest_query.runId)
        is_terminated = not ingest_query.isActive
        while not self._events.empty() or (
            is_terminated and run_id not in self._ended_runs
        ):
            event_run_id, progress = self._events.get(timeout=_EVENT_WAIT_SECONDS)
            if progress is None:
                self._ended_runs.add(event_run_id)
            elif event_run_id == run_id:
                progress_df = create_literal_df(
                    self._job.spark, PROGRESS_SCHEMA, [_progress_row(progress)]
                )
                ingest_progress(self._job).commit(progress_df, progress.batchId)


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return row counts, throughput and event-time delay per micro-batch."""
    job = StreamJob.in_scratch(spark)
    with ProgressLog(job) as progress_log:
        for records in TopicReplay(Tables(spark, data_dir), PROGRESS_SPANS):
            progress_log.record(start_ingest(job, records))
    return ingest_progress(job).read()
