"""Enrich transactions from the other tables without dropping or duplicating rows.

Reports, sessions and flags are aggregated to one row per transaction before they are joined.
Those joins reuse the `txn_id` partitioning produced by transaction deduplication, so they should
run before the joins on card or merchant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.codes import (
    lower_code,
    normalize_lower_codes,
    standardize_codes,
)
from fraudloom.functions.logic import is_true
from fraudloom.functions.times import parse_utc
from fraudloom.operators.dedup import drop_copies, first_per_key
from fraudloom.operators.joins import lookup_join, sized_join
from fraudloom.sources.tables import Tables


def is_confirmed() -> Column:
    """Return whether a report was resolved as confirmed fraud."""
    return lower_code("resolution") == "confirmed_fraud"


def is_false_alarm() -> Column:
    return lower_code("resolution") == "false_alarm"


def payments(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions and standardize their codes."""
    return standardize_codes(drop_copies(transactions, "txn_id"))


def with_match_flag(rows: DataFrame, lookup_df: DataFrame, flag_col: str) -> DataFrame:
    """Add the boolean column `flag_col`, true if the `txn_id` exists in `lookup_df`."""
    flags_df = (
        lookup_df.select("txn_id").dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return rows.join(flags_df, "txn_id", "left").withColumn(flag_col, is_true(flag_col))


def with_fraud(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `is_fraud`: whether any report on the transaction was confirmed."""
    return with_match_flag(rows, reports.filter(is_confirmed()), "is_fraud")


def with_review_flag(rows: DataFrame, review_flags: DataFrame) -> DataFrame:
    """Add `is_flagged`: whether the current rule engine flagged the transaction."""
    return with_match_flag(rows, review_flags, "is_flagged")


def labelled_payments(tables: Tables) -> DataFrame:
    """Return `payments` labelled with `is_fraud`, the base dataset for most reports."""
    return with_fraud(payments(tables.transactions), tables.reports)


def confirmation_times(reports: DataFrame) -> DataFrame:
    """Return the earliest parseable confirmed report time per transaction as `reported_at`."""
    reported_at = F.min(parse_utc("report_time")).alias("reported_at")
    return reports.filter(is_confirmed()).groupBy("txn_id").agg(reported_at)


def derive_report_labels(reports: DataFrame) -> DataFrame:
    """Derive `label` per transaction from resolved reports; any confirmation takes precedence."""
    resolved_df = reports.filter(
        (is_confirmed() | is_false_alarm()) & F.col("txn_id").isNotNull()
    )
    label = F.when(F.bool_or(is_confirmed()), "confirmed").otherwise("false_alarm")
    return resolved_df.groupBy("txn_id").agg(label.alias("label"))


def with_label(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `label`, defaulting to 'unreported', which unlike 'false_alarm' means unreviewed."""
    labelled_df = rows.join(derive_report_labels(reports), "txn_id", "left")
    return labelled_df.withColumn("label", F.coalesce("label", F.lit("unreported")))


def with_device_features(
    rows: DataFrame, sessions: DataFrame, row_count: float = 0
) -> DataFrame:
    """Add the session aggregates `any_vpn`, `all_known`, `max_login_attempts` and `session_count`.

    If `rows` is not yet partitioned by `txn_id`, pass `row_count`; see `sized_join`.
    """
    device_features_df = sessions.groupBy("txn_id").agg(
        F.count_distinct("session_id").alias("session_count"),
        F.bool_or("is_vpn").alias("any_vpn"),
        F.bool_and("is_known_device").alias("all_known"),
        F.max("login_attempt_count").alias("max_login_attempts"),
    )
    return sized_join(rows, device_features_df, "txn_id", "left", row_count).fillna(
        {"session_count": 0}
    )


def get_card_profiles(profiles: DataFrame, *columns: str) -> DataFrame:
    """Return standardized profile columns per card, using the lowest customer ID for shared cards."""
    projected_df = profiles.select(*dict.fromkeys(["card_id", "customer_id", *columns]))
    cards_df = first_per_key(projected_df, ["card_id"], ["customer_id"]).select(
        "card_id", *columns
    )
    if "typical_categories" in columns:
        cards_df = cards_df.withColumn(
            "typical_categories", normalize_lower_codes("typical_categories")
        )
    return standardize_codes(cards_df)


def with_profile(
    rows: DataFrame,
    profiles: DataFrame,
    *columns: str,
    keys_like: DataFrame | None = None
) -> DataFrame:
    """Add card profile columns, null for unmatched cards. See `lookup_join` for `keys_like`."""
    return lookup_join(
        rows, get_card_profiles(profiles, *columns), "card_id", keys_like=keys_like
    )


def with_merchant_risk(
    rows: DataFrame, merchants: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add `merchant_risk_score` from the merchant directory, null for unmatched merchants."""
    scores_df = merchants.select(
        "merchant_id", F.col("risk_score").alias("merchant_risk_score")
    )
    return lookup_join(rows, scores_df, "merchant_id", keys_like=keys_like)
