"""Run the streaming jobs over stored tables, for backfills and backtests."""

import math
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.times import MICROS_PER_SECOND, floor_div
from fraudloom.operators.skew import get_target_rows_per_task
from fraudloom.sources import schemas
from fraudloom.sources.filesystem import Folder, join_path
from fraudloom.sources.scratch import scratch_dir
from fraudloom.sources.tables import Tables, table_writer
from fraudloom.sources.topic import stream_files, stream_topic

SPAN_SECONDS_SETTING = "spark.fraudloom.replaySpanSeconds"
DEFAULT_SPAN = timedelta(weeks=3)

_TABLE_BYTES_PER_BATCH = 64 * 1024**3
_STORED_ROW_BYTES = 24


def estimate_batch_bytes(spark: SparkSession) -> int:
    """Estimate the bytes of stored transactions needed to give each core one full task."""
    return (
        spark.sparkContext.defaultParallelism
        * get_target_rows_per_task(spark)
        * _STORED_ROW_BYTES
    )


def replay_transactions(tables: Tables, batch_bytes: int | None = None) -> DataFrame:
    """Stream the stored transactions, for stages whose results do not depend on micro-batch boundaries."""
    path = tables.path("card_transactions")
    batch_bytes = batch_bytes or _TABLE_BYTES_PER_BATCH
    return stream_files(tables.spark, path, schemas.TRANSACTIONS_SCHEMA, batch_bytes)


class TopicReplay:
    """Replay the recorded topic into the `records` stream, one arrival-time span at a time.

    The time range is split into at least `min_spans` equal spans, none longer than
    `SPAN_SECONDS_SETTING`. Span boundaries depend only on arrival times, never on table or cluster
    size. All spans are staged in one pass, and iterating releases them to the stream one by one.
    An empty topic yields a single empty span.
    """

    def __init__(self, tables: Tables, min_spans: int = 1):
        self._spark = spark = tables.spark
        replay_dir = scratch_dir(spark, "topic")
        self._waiting = join_path(replay_dir, "waiting")
        self._source = join_path(replay_dir, "source")
        arrival_micros = F.unix_micros("arrived_at")
        bounds = tables.topic_records.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        self._first, self._last = (bound or 0 for bound in bounds)
        max_span_seconds = float(
            spark.conf.get(SPAN_SECONDS_SETTING, str(DEFAULT_SPAN.total_seconds()))
        )
        duration = self._last - self._first + 1
        self._span = -(
            -duration
            // max(
                min_spans, math.ceil(duration / (max_span_seconds * MICROS_PER_SECOND))
            )
        )
        span_id = floor_div(arrival_micros - self._first, self._span)
        records_with_span = tables.topic_records.withColumn("span", span_id)
        table_writer(records_with_span, ["span"]).parquet(self._waiting)
        if not self.spans():
            tables.topic_records.write.parquet(join_path(self._waiting, "span=0"))
        Folder(spark, self._source).create()
        self.records = stream_topic(spark, self._source)

    def spans(self) -> dict[int, date]:
        """Return the last UTC date of each pending span, keyed by span id."""
        name_parts = (
            name.partition("=") for name in Folder(self._spark, self._waiting).names()
        )
        span_ids = sorted(int(value) for key, _, value in name_parts if key == "span")
        end_times = (
            min(self._first + (span_id + 1) * self._span - 1, self._last)
            for span_id in span_ids
        )
        end_dates = (
            datetime.fromtimestamp(end // MICROS_PER_SECOND, UTC).date()
            for end in end_times
        )
        return dict(zip(span_ids, end_dates))

    def release(self, span_id: int) -> None:
        target_dir = Folder(self._spark, join_path(self._source, str(span_id)))
        Folder(self._spark, join_path(self._waiting, f"span={span_id}")).rename_to(
            target_dir
        )

    def __iter__(self) -> Iterator[DataFrame]:
        for span_id in self.spans():
            self.release(span_id)
            yield self.records
