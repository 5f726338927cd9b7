"""Common points of purchase: merchants at which card data may have been compromised."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.logic import is_true, ratio
from fraudloom.functions.times import micros_between, utc_month
from fraudloom.operators.joins import lookup_join, semi_join
from fraudloom.plans.behaviour.cards import has_card_and_time
from fraudloom.plans.context import is_confirmed
from fraudloom.sources.scratch import materialize
from fraudloom.sources.tables import Tables

MISUSE_WINDOW = timedelta(days=30)


def find_points_of_compromise(
    transactions: DataFrame, reports: DataFrame, lookback: timedelta = MISUSE_WINDOW
) -> DataFrame:
    """Compare actual and expected victim counts for each merchant-month with at least one victim.

    Payments at or after a card's first fraud are excluded. A card is a victim if it was used at
    the merchant within `lookback` before that fraud. Payments are pre-aggregated to one row per
    card before the merchant-month aggregation.
    """
    valid_txns = transactions.filter(has_card_and_time()).select(
        "txn_id", "card_id", "merchant_id", "txn_time"
    )
    fraud_txns = semi_join(valid_txns, reports.filter(is_confirmed()), "txn_id")
    first_fraud_times = materialize(
        fraud_txns.groupBy("card_id").agg(F.min("txn_time").alias("onset"))
    )
    micros_to_fraud = micros_between("txn_time", "onset")
    monthly_counts = materialize(
        lookup_join(
            valid_txns.dropna(subset="merchant_id"), first_fraud_times, "card_id"
        )
        .filter(~is_true(micros_to_fraud <= 0))
        .groupBy("merchant_id", utc_month("txn_time").alias("month_start"), "card_id")
        .agg(
            F.bool_or(micros_to_fraud <= lookback // timedelta(microseconds=1)).alias(
                "is_victim"
            )
        )
        .groupBy("merchant_id", "month_start")
        .agg(
            F.count("*").alias("card_count"),
            F.count_if("is_victim").alias("victim_count"),
        )
    )
    victim_rate = ratio(F.sum("victim_count"), F.sum("card_count")).alias("victim_rate")
    expected_victims = F.col("card_count") * F.col("victim_rate")
    return (
        lookup_join(
            monthly_counts,
            monthly_counts.groupBy("month_start").agg(victim_rate),
            "month_start",
        )
        .filter("victim_count > 0")
        .withColumns(
            {
                "expected_victims": expected_victims,
                "lift": ratio("victim_count", expected_victims),
            }
        )
        .drop("victim_rate")
    )


def find_card_leak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants whose customers were defrauded soon after paying, with lift over baseline."""
    tables = Tables(spark, data_dir)
    return find_points_of_compromise(tables.transactions, tables.reports)
