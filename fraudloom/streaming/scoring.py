"""Score each streaming transaction on arrival, and publish scores and alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudloom.domain import VELOCITY_LIMIT, VELOCITY_SECONDS
from fraudloom.functions.logic import is_true
from fraudloom.functions.money import MONEY
from fraudloom.functions.rules import is_over_spend, decision_columns
from fraudloom.functions.times import time_bucket, utc_date
from fraudloom.operators.joins import lookup_join, semi_join
from fraudloom.plans.behaviour.cards import VELOCITY_WINDOW_MICROS, has_card_and_time
from fraudloom.plans.context import get_card_profiles
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.filesystem import join_path
from fraudloom.sources.schemas import to_ddl
from fraudloom.sources.scratch import cached, materialize
from fraudloom.sources.tables import Tables
from fraudloom.sources.topic import ARRIVAL_COLUMNS, record_columns
from fraudloom.streaming.ingest import (
    live_transactions,
    replay_through_stages,
    start_ingest,
)
from fraudloom.streaming.job import BatchData, StreamJob, current
from fraudloom.streaming.replay import TopicReplay

VERDICT_SCHEMA = {
    "triggered_rules": "array<string>",
    "risk_score": "int",
    "recommended_action": "string",
}
MESSAGE_SCHEMA = {"txn_id": "string", "card_id": "string", **VERDICT_SCHEMA}
RECORD_SCHEMA = {"record_key": "string", "record_value": "string"}
SCORES_SCHEMA = {
    **RECORD_SCHEMA,
    **MESSAGE_SCHEMA,
    "txn_time": "timestamp",
    "arrived_at": "timestamp",
}
CARD_FACTS_SCHEMA = {
    "card_id": "string",
    "avg_monthly_spend": MONEY,
    "first_date": "date",
    "first_date_abroad": "date",
}

_SCORES_OUTPUT = "fraud-scores"
_ALERTS_OUTPUT = "fraud-alerts"
_WINDOW_KEYS = ["card_id", "window"]


def live_scores(job: StreamJob) -> CommitTable:
    """Return the scores table: one record per transaction, keyed by card, plus its fields as columns."""
    return job.table(_SCORES_OUTPUT, SCORES_SCHEMA)


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scores a job has published so far, for consumers outside that job."""
    return CommitTable(
        spark, join_path(output_dir, _SCORES_OUTPUT), SCORES_SCHEMA
    ).read()


def live_alerts(job: StreamJob) -> CommitTable:
    """Return the table of alert records for transactions that triggered a rule."""
    return job.table(_ALERTS_OUTPUT, RECORD_SCHEMA)


def build_card_facts(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the batch features for stream scoring: monthly spend, first use and first use abroad."""
    txn_date = utc_date("txn_time")
    first_use_dates = (
        transactions.filter(has_card_and_time())
        .groupBy("card_id")
        .agg(
            F.min(txn_date).alias("first_date"),
            F.min(F.when(F.col("is_international"), txn_date)).alias(
                "first_date_abroad"
            ),
        )
    )
    return get_card_profiles(profiles, "avg_monthly_spend").join(
        first_use_dates, "card_id", "full"
    )


def _find_velocity_violations(
    batch_df: DataFrame, window_counts: DataFrame
) -> DataFrame:
    """Return the ids of the micro-batch's transactions that arrived after their window reached the limit.

    `window_counts` holds the cumulative count of each over-limit window across all batches so far.
    Only the first few arrivals per window are ranked. Spark applies this top-N limit in each task
    before the shuffle, so a hot card's rows are never all sorted in a single task.
    """
    candidates = batch_df.select("txn_id", *_WINDOW_KEYS, *ARRIVAL_COLUMNS).join(
        window_counts, _WINDOW_KEYS
    )
    prior_counts = candidates.groupBy(*_WINDOW_KEYS).agg(
        (F.max("total") - F.count("*")).alias("earlier")
    )
    arrival_rank = F.row_number().over(
        Window.partitionBy(*_WINDOW_KEYS).orderBy(*ARRIVAL_COLUMNS)
    )
    within_limit = (
        candidates.withColumn("place", arrival_rank)
        .filter(F.col("place") <= VELOCITY_LIMIT)
        .join(prior_counts, _WINDOW_KEYS)
        .filter(F.col("earlier") + F.col("place") <= VELOCITY_LIMIT)
    )
    return candidates.select("txn_id").join(within_limit, "txn_id", "left_anti")


def with_card_facts(df: DataFrame, batch_df: DataFrame, cards: DataFrame) -> DataFrame:
    """Join a lookup table with one row per card to rows derived from a micro-batch.

    The table is first filtered to the batch's cards to limit data movement.
    """
    return lookup_join(
        df, semi_join(cards, batch_df, "card_id"), "card_id", keys_like=batch_df
    )


def add_verdict(
    df: DataFrame, batch_df: DataFrame, window_counts: DataFrame
) -> DataFrame:
    """Add the `VERDICT_SCHEMA` columns to micro-batch rows that have the `CARD_FACTS_SCHEMA` columns."""
    violations = _find_velocity_violations(batch_df, window_counts).withColumn(
        "velocity", F.lit(True)
    )
    txn_date = utc_date("txn_time")
    was_domestic_only = (F.col("first_date") < txn_date) & ~is_true(
        F.col("first_date_abroad") < txn_date
    )
    rule_flags = {
        "over_spend": is_over_spend("amount", "avg_monthly_spend"),
        "domestic_only": F.col("is_international") & was_domestic_only,
    }
    return (
        df.join(violations, "txn_id", "left")
        .withColumns(rule_flags)
        .withColumns(decision_columns())
    )


def start_arrivals_stage(
    job: StreamJob,
    name: str,
    batch_handler: Callable[[DataFrame, DataFrame, int], None],
    more_than: int = VELOCITY_LIMIT,
) -> StreamingQuery:
    """Start a stage that passes each micro-batch's transactions, window counts and id to `batch_handler`.

    A `window` is a ten-minute tumbling window for one card. Its `total` counts all arrivals so far
    and is emitted only if it exceeds `more_than`. The state is one count per card and window.
    """
    transactions = live_transactions(job).stream()
    window_counts = (
        job.within_horizon(transactions.filter(has_card_and_time()), "txn_time")
        .groupBy("card_id", F.window("txn_time", f"{VELOCITY_SECONDS} seconds"))
        .agg(F.count("*").alias("total"))
        .filter(F.col("total") > more_than)
        .withColumn("window", time_bucket("window.start", VELOCITY_WINDOW_MICROS))
    )

    def split_batch(combined_df: DataFrame, batch_id: int) -> None:
        batch_df = combined_df.filter(F.col("total").isNull()).drop("total")
        batch_handler(
            batch_df,
            combined_df.filter(F.col("total").isNotNull()).select(
                *_WINDOW_KEYS, "total"
            ),
            batch_id,
        )

    bucketed = transactions.withColumn(
        "window", time_bucket("txn_time", VELOCITY_WINDOW_MICROS)
    )
    return job.on_each_batch(
        name, bucketed.unionByName(window_counts, allowMissingColumns=True), split_batch
    )


def start_scoring(job: StreamJob, cards: BatchData) -> StreamingQuery:
    """Score the ingested transactions using the latest card facts and streaming velocity counts.

    Velocity is counted in arrival order: verdicts are final, and late transactions are scored
    when they arrive.
    """

    def score_batch(
        batch_df: DataFrame, window_counts: DataFrame, batch_id: int
    ) -> None:
        scored = add_verdict(
            with_card_facts(batch_df, batch_df, current(cards)), batch_df, window_counts
        )
        records = scored.withColumns(
            record_columns("card_id", list(MESSAGE_SCHEMA))
        ).select(*SCORES_SCHEMA)
        with cached(records) as scores:
            live_scores(job).commit(scores, batch_id)
            alerts = scores.filter(F.size("triggered_rules") > 0)
            live_alerts(job).commit(alerts.hint("rebalance"), batch_id)

    return start_arrivals_stage(job, "scoring", score_batch)


def start_kafka_sinks(job: StreamJob, bootstrap_servers: str) -> list[StreamingQuery]:
    """Forward the stored score and alert records to the Kafka topics of the same names."""
    return [
        job.send(_SCORES_OUTPUT, live_scores(job).stream(), bootstrap_servers),
        job.send(_ALERTS_OUTPUT, live_alerts(job).stream(), bootstrap_servers),
    ]


def replay_scoring(
    tables: Tables, min_spans: int = 1, cards: DataFrame | None = None
) -> StreamJob:
    """Replay the recorded topic through ingest and scoring, using card facts from the stored tables.

    Pass a precomputed `build_card_facts` result as `cards` to avoid recomputing it.
    """

    def start_stage(job: StreamJob) -> StreamingQuery:
        if cards is not None:
            return start_scoring(job, cards)
        return start_scoring(
            job, materialize(build_card_facts(tables.transactions, tables.profiles))
        )

    return replay_through_stages(tables, start_stage, min_spans=min_spans)


def verdicts(job: StreamJob) -> DataFrame:
    """Return the verdict for every transaction the job has scored."""
    return (
        live_scores(job).read().select("txn_id", "card_id", "txn_time", *VERDICT_SCHEMA)
    )


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through stream scoring and return the verdict for every transaction."""
    return verdicts(replay_scoring(Tables(spark, data_dir)))


def decoded_alerts(job: StreamJob) -> DataFrame:
    """Deserialize the job's JSON alert records as a consumer would."""
    alert = F.from_json("record_value", to_ddl(MESSAGE_SCHEMA))
    return (
        live_alerts(job)
        .read()
        .select("record_key", alert.alias("alert"))
        .select("record_key", "alert.*")
        .select("txn_id", "record_key", "card_id", *VERDICT_SCHEMA)
    )


def stream_publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic with a stop and restart midway, and return the published alerts."""
    tables = Tables(spark, data_dir)
    job = StreamJob.in_scratch(spark)
    cards = materialize(build_card_facts(tables.transactions, tables.profiles))
    for records in TopicReplay(tables, min_spans=2):
        start_ingest(job, records)
        start_scoring(job, cards)
    return decoded_alerts(job)
