"""Fraud report analysis: losses by type, resolutions by reporter and label maturity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudloom.functions.codes import standardize_codes
from fraudloom.functions.logic import ratio
from fraudloom.functions.money import total
from fraudloom.functions.times import MICROS_PER_DAY, micros_between
from fraudloom.plans.context import confirmation_times, is_confirmed, is_false_alarm
from fraudloom.plans.risk.cases import confirmed_fraud
from fraudloom.sources.tables import Tables

LABEL_MATURITY_DAYS = (1, 3, 7, 14, 30, 60, 90)


def _deduplicate_reports(reports: DataFrame, *columns: str) -> DataFrame:
    return standardize_codes(reports.select("report_id", *columns).distinct())


def aggregate_losses_by_type(reports: DataFrame) -> DataFrame:
    """Aggregate confirmed report counts, transaction counts and disputed amounts by fraud type."""
    confirmed = _deduplicate_reports(
        reports.filter(is_confirmed()), "txn_id", "fraud_type", "amount_disputed"
    )
    losses = confirmed.groupBy("fraud_type").agg(
        F.count("*").alias("report_count"),
        F.count_distinct("txn_id").alias("txn_count"),
        total("amount_disputed").alias("disputed_amount"),
    )
    total_disputed = F.sum("disputed_amount").over(Window.partitionBy())
    return losses.withColumn("loss_share", ratio("disputed_amount", total_disputed))


def loss_by_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the disputed amounts of confirmed reports by fraud type."""
    return aggregate_losses_by_type(Tables(spark, data_dir).reports)


def count_reporter_outcomes(reports: DataFrame) -> DataFrame:
    """Count confirmed, false alarm and other (e.g. open) reports per reporter type."""
    confirmed_count = F.count_if(is_confirmed())
    false_alarm_count = F.count_if(is_false_alarm())
    return (
        _deduplicate_reports(reports, "reported_by", "resolution")
        .groupBy("reported_by")
        .agg(
            confirmed_count.alias("confirmed_count"),
            false_alarm_count.alias("false_alarm_count"),
            (F.count("*") - confirmed_count - false_alarm_count).alias("other_count"),
            ratio(confirmed_count, confirmed_count + false_alarm_count).alias(
                "confirmation_rate"
            ),
        )
    )


def resolution_by_reporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reports by reporter type and resolution."""
    return count_reporter_outcomes(Tables(spark, data_dir).reports)


def compute_label_maturity(
    transactions: DataFrame,
    reports: DataFrame,
    horizon_days: Sequence[int] = LABEL_MATURITY_DAYS,
) -> DataFrame:
    """Compute the share of confirmed fraud reported within each horizon in `horizon_days`.

    Fraud with a null or negative reporting delay is excluded. Payments younger than the horizon
    as of the latest confirmation are also excluded, since only the quickly reported ones are
    known and would bias the result. `observed_count` counts the remaining transactions.
    """
    confirmations = confirmation_times(reports)
    latest_report_time = confirmations.agg(F.max("reported_at")).scalar()
    delays = (
        confirmed_fraud(transactions, reports)
        .join(confirmations, "txn_id")
        .select(
            "amount",
            micros_between("txn_time", "reported_at").alias("delay"),
            micros_between("txn_time", latest_report_time).alias("observed_for"),
        )
        .filter(F.col("delay") >= 0)
    )
    is_reported = F.col("delay") <= F.col("days_waited") * MICROS_PER_DAY
    return (
        delays.withColumn("days_waited", F.explode(F.lit(list(horizon_days))))
        .filter(F.col("observed_for") >= F.col("days_waited") * MICROS_PER_DAY)
        .groupBy("days_waited")
        .agg(
            F.count("*").alias("observed_count"),
            F.count_if(is_reported).alias("known_count"),
            ratio(F.count_if(is_reported), F.count("*")).alias("known_share"),
            total("amount", where=~is_reported).alias("hidden_amount"),
        )
    )


def fraud_label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long fraud labels take to become reliable for training and quality gates."""
    tables = Tables(spark, data_dir)
    return compute_label_maturity(tables.transactions, tables.reports)
