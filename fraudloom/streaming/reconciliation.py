"""End-of-day reconciliation of streaming verdicts against batch verdicts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.logic import is_true
from fraudloom.functions.times import MICROS_PER_DAY, utc_date
from fraudloom.plans.detection.scoring import BATCH_SCORES, batch_scores
from fraudloom.session import run_concurrently
from fraudloom.sources.filesystem import join_path
from fraudloom.sources.scratch import materialize, scratch_dir
from fraudloom.sources.tables import Tables, publish, read_table, overwrite_partitions
from fraudloom.sources.topic import first_arrival_date
from fraudloom.streaming.scoring import build_card_facts, live_scores, replay_scoring

RECONCILIATION = "reconciliation"
DISCREPANCIES_SCHEMA = {
    "txn_id": "string",
    "txn_date": "date",
    "stream_rules": "array<string>",
    "batch_rules": "array<string>",
    "outcome": "string",
}


def compare_verdicts(
    stream_df: DataFrame, batch_df: DataFrame, date_filter: Column
) -> DataFrame:
    """Compare the transactions flagged by either side whose `txn_date` matches `date_filter`.

    A side's rules are empty if the transaction triggered none, and null if it is missing from that side.
    """

    def prepare_scores(scores: DataFrame, prefix: str) -> DataFrame:
        if "txn_date" not in scores.columns:
            scores = scores.withColumn("txn_date", utc_date("txn_time"))
        return scores.filter(date_filter).selectExpr(
            "txn_id", f"txn_date AS {prefix}_date", f"triggered_rules AS {prefix}_rules"
        )

    stream_flagged = is_true(F.size("stream_rules") > 0)
    batch_flagged = is_true(F.size("batch_rules") > 0)
    outcome = (
        F.when(~batch_flagged, "stream_only")
        .when(~stream_flagged, "batch_only")
        .when(F.col("stream_rules") == F.col("batch_rules"), "agree")
        .otherwise("differ")
    )
    return (
        prepare_scores(stream_df, "stream")
        .join(prepare_scores(batch_df, "batch"), "txn_id", "full")
        .filter(stream_flagged | batch_flagged)
        .withColumns(
            {"txn_date": F.coalesce("batch_date", "stream_date"), "outcome": outcome}
        )
        .select(*DISCREPANCIES_SCHEMA)
    )


def reconcile_day(stream_df: DataFrame, analytics_dir: str, day: date) -> DataFrame:
    """Compare one day's streaming scores with the batch scores in `analytics_dir` and overwrite its report."""
    batch_df = stream_df.sparkSession.read.parquet(
        join_path(analytics_dir, BATCH_SCORES)
    )
    report = compare_verdicts(stream_df, batch_df, F.col("txn_date") == day).drop(
        "txn_date"
    )
    return publish(report, join_path(analytics_dir, RECONCILIATION), f"txn_date={day}")


def overwrite_due_days(
    report: DataFrame, analytics_dir: str, date_filter: Column
) -> DataFrame:
    """Overwrite all partitions matching `date_filter`, emptying those with no rows in `report`."""
    spark = report.sparkSession
    path = join_path(analytics_dir, RECONCILIATION)
    existing_dates = (
        read_table(spark, path, DISCREPANCIES_SCHEMA)
        .filter(date_filter)
        .select("txn_date")
    )
    for (day,) in existing_dates.subtract(report.select("txn_date")).collect():
        publish(report.drop("txn_date").limit(0), path, f"txn_date={day}")
    overwrite_partitions(report, path, ["txn_date"])
    return read_table(spark, path, DISCREPANCIES_SCHEMA).filter(date_filter)


def _midnight(day: Column) -> Column:
    return F.timestamp_micros(F.unix_date(day) * MICROS_PER_DAY)


def _build_compact_history(
    first_day: Column, transactions: DataFrame, cards: DataFrame
) -> DataFrame:
    """Build a minimal history that yields the same batch verdicts from `first_day` onward.

    The velocity lookback is only minutes long, so it reaches at most into the previous day. For older
    data, the rules only check whether the card was used and whether it was used abroad. Both are
    available from `build_card_facts`, so one summary row per card, with a null id, replaces that data.
    """
    previous_day = F.date_sub(first_day, 1)
    recent = transactions.filter(F.col("txn_time") >= _midnight(previous_day)).select(
        "txn_id", "card_id", "txn_time", "amount", "is_international"
    )
    history_summary = cards.filter(F.col("first_date") < previous_day).select(
        "card_id",
        _midnight(F.col("first_date")).alias("txn_time"),
        is_true(F.col("first_date_abroad") < previous_day).alias("is_international"),
    )
    return recent.unionByName(history_summary, allowMissingColumns=True)


def reconcile_stream_with_batch(
    spark: SparkSession, data_dir: str, analytics_dir: str | None = None
) -> DataFrame:
    """Run streaming and batch scoring, and reconcile every day since the topic's first arrival."""
    tables = Tables(spark, data_dir)
    first_day = first_arrival_date(tables.topic_records)
    date_filter = F.col("txn_date") >= first_day
    cards = materialize(build_card_facts(tables.transactions, tables.profiles))

    def score_in_batch() -> DataFrame:
        history = materialize(
            _build_compact_history(first_day, tables.transactions, cards)
        )
        return materialize(batch_scores(history, tables.profiles).filter(date_filter))

    stream_df, batch_df = run_concurrently(
        spark,
        lambda: live_scores(replay_scoring(tables, cards=cards)).read(),
        score_in_batch,
    )
    output_dir = analytics_dir or scratch_dir(spark, "zone")
    return overwrite_due_days(
        materialize(compare_verdicts(stream_df, batch_df, date_filter)),
        output_dir,
        date_filter,
    )
