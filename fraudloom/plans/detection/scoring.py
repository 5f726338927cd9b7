"""Apply the detection rules to the stored transactions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.domain import LARGE_AMOUNT, VELOCITY_LIMIT
from fraudloom.functions.codes import normalize_upper_code
from fraudloom.functions.logic import is_true, alias_columns, matching_condition_names
from fraudloom.functions.rules import RULE_WEIGHTS, is_over_spend, decision_columns
from fraudloom.functions.times import utc_date
from fraudloom.operators.timeline import (
    Timeline,
    transform_timelines,
    sum_strictly_earlier,
)
from fraudloom.plans.behaviour.cards import (
    transform_card_timelines,
    rolling_count,
    has_card_and_time,
)
from fraudloom.plans.context import get_card_profiles, with_review_flag
from fraudloom.sources.tables import Tables, publish

BATCH_SCORES = "batch-scores"
BLOCKED_COUNTRIES = ("ZZ",)
STATIC_RULES = ("over_limit", "blocked_country", "location_mismatch")


def _transform_missing_card_or_time(
    transactions: DataFrame,
    columns: Sequence[str],
    transform: Callable[[Timeline, DataFrame], DataFrame] = lambda _, df: df,
) -> DataFrame:
    """Deduplicate and transform the transactions that `transform_card_timelines` excludes."""
    excluded_df = transactions.filter(~has_card_and_time()).select(
        "txn_id", "card_id", "txn_time", *columns
    )
    return transform_timelines(
        excluded_df, ["card_id"], ["txn_id"], transform, drop_copies=True
    )


def evaluate_detection_rules(
    transactions: DataFrame, profiles: DataFrame, *keep_columns: str
) -> DataFrame:
    """Return deduplicated transactions with a boolean column for each detection rule.

    * `over_spend`: the amount is far above the cardholder's average monthly spend.
    * `velocity`: the card's payment count in the rolling window exceeds the velocity limit.
    * `domestic_only`: an international payment on a card with only domestic prior payments.
    """
    columns = ["amount", "is_international", *keep_columns]
    is_international = is_true("is_international")
    spend_profiles = get_card_profiles(profiles, "avg_monthly_spend")

    def with_monthly_spend(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.attach(df, spend_profiles, "card_id")

    def apply_timeline_rules(timeline: Timeline, df: DataFrame) -> DataFrame:
        counts_df = timeline.timed_sums(
            df,
            recent=rolling_count(),
            earlier=sum_strictly_earlier(F.lit(1)),
            earlier_abroad=sum_strictly_earlier(is_international.cast("int")),
        )
        rule_flags = {
            "velocity": F.col("recent") > VELOCITY_LIMIT,
            "domestic_only": is_international
            & (F.col("earlier") > 0)
            & (F.col("earlier_abroad") == 0),
        }
        return with_monthly_spend(timeline, counts_df.withColumns(rule_flags))

    incomplete_df = _transform_missing_card_or_time(
        transactions, columns, with_monthly_spend
    )
    return (
        transform_card_timelines(transactions, columns, apply_timeline_rules)
        .unionByName(incomplete_df, allowMissingColumns=True)
        .withColumn("over_spend", is_over_spend("amount", "avg_monthly_spend"))
        .fillna(False, list(RULE_WEIGHTS))
        .select("txn_id", "card_id", "txn_time", *columns, *RULE_WEIGHTS)
    )


def batch_scores(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return deduplicated transactions with the rule-based `decision_columns` and `txn_date`."""
    return evaluate_detection_rules(transactions, profiles).select(
        "txn_id",
        "card_id",
        "txn_time",
        *alias_columns(decision_columns()),
        utc_date("txn_time").alias("txn_date")
    )


def score_transactions_batch(
    spark: SparkSession, data_dir: str, analytics_dir: str | None = None
) -> DataFrame:
    """Write triggered rules, a risk score and a recommended action for every transaction."""
    tables = Tables(spark, data_dir)
    scores = batch_scores(tables.transactions, tables.profiles)
    return publish(scores, analytics_dir, BATCH_SCORES, ["txn_date"]).drop("txn_date")


def with_static_rules(
    df: DataFrame,
    sessions: DataFrame,
    amount_limit: int = LARGE_AMOUNT,
    blocked_countries: Sequence[str] = BLOCKED_COUNTRIES,
) -> DataFrame:
    """Add flags for `STATIC_RULES`, the manually defined rules that need no card history.

    A session IP in a different country is a proxy for a billing/shipping location mismatch.
    """
    # At least one session's country differs if and only if the minimum or maximum differs.
    ip_country = normalize_upper_code("ip_country")
    country = normalize_upper_code("country")
    session_countries = sessions.groupBy("txn_id").agg(
        F.min(ip_country).alias("least_origin"),
        F.max(ip_country).alias("greatest_origin"),
    )
    is_mismatch = (F.col("least_origin") != country) | (
        F.col("greatest_origin") != country
    )
    flags = {
        "over_limit": is_true(F.col("amount") > amount_limit),
        "blocked_country": is_true(country.isin(*blocked_countries)),
        "location_mismatch": is_true(is_mismatch),
    }
    return df.join(session_countries, "txn_id", "left").select(
        *df.columns, *alias_columns(flags)
    )


def evaluate_legacy_rules(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per transaction with static and velocity flags and whether any triggered."""
    columns = ["amount", "country"]
    velocity_df = transform_card_timelines(
        transactions,
        columns,
        lambda timeline, df: timeline.timed_sums(df, recent=rolling_count()),
    ).unionByName(
        _transform_missing_card_or_time(transactions, columns), allowMissingColumns=True
    )
    flags = ["over_limit", "blocked_country", "high_velocity", "location_mismatch"]
    return (
        with_static_rules(velocity_df, sessions)
        .withColumn("high_velocity", is_true(F.col("recent") > VELOCITY_LIMIT))
        .select("txn_id", *flags, F.greatest(*flags).alias("is_flagged"))
    )


def legacy_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each transaction by amount limit, blocked country, velocity and location mismatch."""
    tables = Tables(spark, data_dir)
    return evaluate_legacy_rules(tables.transactions, tables.sessions)


def merge_detector_alerts(tables: Tables) -> DataFrame:
    """Return each flagged transaction with the names of all detectors that flagged it."""
    rule_flags = evaluate_detection_rules(
        tables.transactions, tables.profiles, "country"
    )
    flags_df = with_review_flag(
        with_static_rules(rule_flags, tables.sessions), tables.review_flags
    )
    rule_columns = {rule: F.col(rule) for rule in (*RULE_WEIGHTS, *STATIC_RULES)}
    detectors = {**rule_columns, "current_engine": F.col("is_flagged")}
    return flags_df.filter(F.greatest(*detectors.values())).select(
        "txn_id",
        "card_id",
        "txn_time",
        "amount",
        matching_condition_names(detectors).alias("raised_by"),
    )


def combined_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge alerts from the new rules, static rules and current engine into one review queue."""
    return merge_detector_alerts(Tables(spark, data_dir))
