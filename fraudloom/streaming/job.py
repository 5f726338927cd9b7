"""Streaming job configuration and helpers for starting its stages."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fraudloom.sources.commits import CommitTable
from fraudloom.sources.filesystem import join_path
from fraudloom.sources.schemas import Schema
from fraudloom.sources.scratch import cached, scratch_dir, scratch_space
from fraudloom.sources.tables import create_empty_df
from fraudloom.sources.topic import kafka_writer

# Keep state on disk in RocksDB and checkpoint only each batch's changelog. Disable row count
# tracking, which costs a read per write. Merge a hot key's sessions locally before the shuffle.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Batch-computed reference data: a static DataFrame, or a table that receives new versions.
BatchData = DataFrame | CommitTable


def current(data: BatchData) -> DataFrame:
    return data.newest() if isinstance(data, CommitTable) else data


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // timedelta(seconds=1)} seconds"


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """Output directory, checkpoint directory and trigger settings shared by a set of stages.

    With a trigger `interval`, such as "5 seconds", stages run concurrently until they are stopped.
    Without one, starting a stage processes all available input and then returns.

    With a `horizon`, stages evict older IDs and windows to bound their state; rows later than the
    horizon are still stored and scored, but are excluded from windowed aggregations. Without one,
    state is retained indefinitely and late data is treated like any other.
    """

    spark: SparkSession
    output_dir: str
    state_dir: str
    interval: str | None = None
    horizon: timedelta | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "StreamJob":
        base_dir = scratch_dir(spark, "stream")
        return cls(spark, join_path(base_dir, "output"), join_path(base_dir, "state"))

    def output(self, name: str) -> str:
        return join_path(self.output_dir, name)

    def table(self, name: str, schema: Schema) -> CommitTable:
        """Return an output table with one commit per micro-batch, making replays idempotent."""
        return CommitTable(self.spark, self.output(name), schema)

    def within_horizon(self, df: DataFrame, time_col: str) -> DataFrame:
        """Apply a watermark on `time_col` with the horizon as its delay, if a horizon is set.

        Rows timestamped after their arrival or in the future are kept but do not advance the
        watermark.
        """
        if not self.horizon:
            return df
        now = F.current_timestamp()
        max_event_time = (
            F.least("arrived_at", now) if "arrived_at" in df.columns else now
        )
        delay = to_interval_string(self.horizon)
        watermarked_df = df.filter(F.col(time_col) <= max_event_time).withWatermark(
            time_col, delay
        )
        return watermarked_df.union(df.filter(F.col(time_col) > max_event_time))

    @contextmanager
    def running(
        self, *stages: Callable[["StreamJob"], StreamingQuery]
    ) -> Iterator[Callable[[], None]]:
        """Start the stages and stop them when the context exits.

        Yields a function that waits for each stage in turn to process all available input.
        """
        with ExitStack() as stack:
            queries = []
            for start_stage in stages:
                queries.append(start_stage(replace(self, interval="0 seconds")))
                stack.callback(queries[-1].stop)

            def process_available() -> None:
                for query in queries:
                    query.processAllAvailable()

            yield process_available

    def send(self, name: str, records: DataFrame, servers: str) -> StreamingQuery:
        """Start a stage that sends keyed records to the Kafka topic `name`, at least once."""
        return self._start(f"send-{name}", kafka_writer(records, servers, name))

    def commit_final(
        self, name: str, stream_df: DataFrame, table: CommitTable
    ) -> StreamingQuery:
        """Start an append-mode stage that commits each row to a table once it is final."""
        return self._commit_batches(
            name, stream_df.writeStream.outputMode("append"), table
        )

    def commit_changes(
        self, name: str, stream_df: DataFrame, table: CommitTable
    ) -> StreamingQuery:
        """Start an update-mode stage that commits each batch's new and updated rows to a table."""
        return self._commit_batches(
            name, stream_df.writeStream.outputMode("update"), table
        )

    def _commit_batches(
        self, name: str, writer: DataStreamWriter, table: CommitTable
    ) -> StreamingQuery:
        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # A replayed batch is already committed, but must be computed to update the state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.commit(batch_df, batch_id)

        return self._start(name, writer.foreachBatch(commit_batch))

    def on_each_batch(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start an update-mode stage that calls `handler` with each non-empty batch and its ID.

        The batch is fully computed and cached first, so `handler` may read it repeatedly, or skip
        it if it was already written. Scratch tables created by `handler` are removed on return.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful streams disable adaptive query execution (AQE) in their session. The union
            # moves the batch to the job's session, where AQE can split skewed joins in `handler`.
            with cached(
                create_empty_df(self.spark, dict(batch_df.dtypes)).union(batch_df)
            ) as cached_df:
                if cached_df.count():
                    with scratch_space(self.spark):
                        handler(cached_df, batch_id)

        return self._start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", join_path(self.state_dir, name)
        ).trigger(**trigger)
        with _apply_default_settings(self.spark, _STATE_SETTINGS):
            query = writer.start()
        if not self.interval:
            query.awaitTermination()
        return query
