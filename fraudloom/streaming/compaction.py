"""Compact the small files that streaming stages write with every micro-batch."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.session import run_concurrently
from fraudloom.sources import schemas
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.tables import Tables
from fraudloom.streaming import scoring
from fraudloom.streaming.ingest import live_transactions
from fraudloom.streaming.job import StreamJob

_REPLAY_SPANS = 3


def compact_output(table: CommitTable, *keys: str) -> tuple[int, int]:
    """Compact a streaming output table and return its data file counts before and after."""
    files_before = len(table.read().inputFiles())
    table.compact(keys)
    return files_before, len(table.read().inputFiles())


def compact_live_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic, compact its transactions, scores and alerts, and read them back."""
    job = scoring.replay_scoring(Tables(spark, data_dir), _REPLAY_SPANS)

    def read_transactions(job: StreamJob) -> DataFrame:
        return live_transactions(job).read().select(*schemas.TRANSACTIONS_SCHEMA)

    def compact_and_read(
        name: str, table: CommitTable, read_output: Callable[[StreamJob], DataFrame]
    ) -> DataFrame:
        before, after = (
            F.lit(file_count).cast("bigint") for file_count in compact_output(table)
        )
        return read_output(job).withColumns(
            {"live_output": F.lit(name), "files_before": before, "files_after": after}
        )

    output_dfs = run_concurrently(
        spark,
        partial(
            compact_and_read, "transactions", live_transactions(job), read_transactions
        ),
        partial(compact_and_read, "scores", scoring.live_scores(job), scoring.verdicts),
        partial(
            compact_and_read, "alerts", scoring.live_alerts(job), scoring.decoded_alerts
        ),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), output_dfs
    )
    columns = [*schemas.TRANSACTIONS_SCHEMA, "record_key", *scoring.VERDICT_SCHEMA]
    return combined_df.select("live_output", *columns, "files_before", "files_after")
