"""Backtests of the detection rules against confirmed fraud.

These report precision, recall and financial impact. Accuracy is omitted because the classes are
so imbalanced that flagging nothing would score almost perfectly.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.domain import REVIEW_COST
from fraudloom.functions.codes import standardize_codes
from fraudloom.functions.logic import alias_columns, ratio, sum_where
from fraudloom.functions.money import MONEY_TOTAL, total
from fraudloom.functions.rules import RULE_WEIGHTS
from fraudloom.functions.times import MICROS_PER_SECOND
from fraudloom.plans.behaviour.cards import transform_card_timelines, rolling_count
from fraudloom.plans.context import with_fraud, with_review_flag
from fraudloom.plans.detection.scoring import evaluate_detection_rules
from fraudloom.sources.tables import Tables

CURRENT_ENGINE = "current"
DETECTORS = (*RULE_WEIGHTS, "any_rule", CURRENT_ENGINE)
SWEEP_SECONDS = (60, 600, 3600)
SWEEP_LIMITS = tuple(range(1, 9))


def aggregate_detector_outcomes(tables: Tables, *strata: str) -> DataFrame:
    """Aggregate payment counts and amounts by stratum, fraud label and detector flags."""
    rule_flags = evaluate_detection_rules(tables.transactions, tables.profiles, *strata)
    labelled_df = with_review_flag(
        with_fraud(rule_flags, tables.reports), tables.review_flags
    )
    return (
        standardize_codes(labelled_df)
        .groupBy(
            *strata,
            "is_fraud",
            *RULE_WEIGHTS,
            F.col("is_flagged").alias(CURRENT_ENGINE)
        )
        .agg(F.count("*").alias("payments"), total("amount").alias("amount"))
        .withColumn("any_rule", F.greatest(*RULE_WEIGHTS))
    )


def compute_detector_metrics(outcomes: DataFrame, *strata: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per detector and stratum."""
    is_flagged = F.col("flagged")
    is_fraud = F.col("is_fraud")
    confusion_matrix = {
        "true_positives": sum_where("payments", is_flagged & is_fraud),
        "false_positives": sum_where("payments", is_flagged & ~is_fraud),
        "false_negatives": sum_where("payments", ~is_flagged & is_fraud),
        "true_negatives": sum_where("payments", ~is_flagged & ~is_fraud),
    }
    tp, fp, fn, _ = map(F.col, confusion_matrix)
    return (
        outcomes.unpivot(
            [*strata, "is_fraud", "payments"], list(DETECTORS), "detector", "flagged"
        )
        .groupBy("detector", *strata)
        .agg(*alias_columns(confusion_matrix))
        .withColumns(
            {
                "flag_precision": ratio(tp, tp + fp),
                "flag_recall": ratio(tp, tp + fn),
                "f1": ratio(2 * tp, 2 * tp + fp + fn),
            }
        )
    )


def rule_metrics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per channel for each rule and the current engine."""
    return compute_detector_metrics(
        aggregate_detector_outcomes(Tables(spark, data_dir), "channel"), "channel"
    )


def compute_detector_costs(
    outcomes: DataFrame, review_cost: Decimal = REVIEW_COST
) -> DataFrame:
    """Compute each detector's prevented and missed fraud, review cost and savings.

    Savings are relative to the current engine.
    """
    is_fraud = F.col("is_fraud")

    def build_metrics(detector: str) -> dict[str, Column]:
        is_flagged = F.col(detector)
        false_positives = sum_where("payments", is_flagged & ~is_fraud)
        missed_amount = total("amount", where=~is_flagged & is_fraud)
        total_review_cost = (false_positives * F.lit(review_cost)).cast(MONEY_TOTAL)
        return {
            "detector": F.lit(detector),
            "caught_count": sum_where("payments", is_flagged & is_fraud),
            "false_positives": false_positives,
            "prevented_amount": total("amount", where=is_flagged & is_fraud),
            "missed_amount": missed_amount,
            "review_cost": total_review_cost,
            "total_cost": (total_review_cost + missed_amount).cast(MONEY_TOTAL),
        }

    costs = outcomes.agg(
        *[
            F.struct(alias_columns(build_metrics(name))).alias(name)
            for name in DETECTORS
        ]
    )
    saving = F.col(CURRENT_ENGINE)["total_cost"] - F.col("total_cost")
    return (
        costs.select(F.inline(F.array(*DETECTORS)), CURRENT_ENGINE)
        .withColumn("saving", saving.cast(MONEY_TOTAL))
        .drop(CURRENT_ENGINE)
    )


def rule_business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the financial impact of each detection rule with the current rule engine."""
    return compute_detector_costs(aggregate_detector_outcomes(Tables(spark, data_dir)))


def backtest_velocity_rules(
    transactions: DataFrame,
    reports: DataFrame,
    window_seconds: Sequence[int] = SWEEP_SECONDS,
    limits: Sequence[int] = SWEEP_LIMITS,
) -> DataFrame:
    """Backtest a velocity rule for each combination of window length and limit.

    A single pass builds a histogram of payment velocities, from which all rules are evaluated.
    """
    counts = {
        str(seconds): rolling_count(seconds * MICROS_PER_SECOND)
        for seconds in window_seconds
    }
    velocity_df = transform_card_timelines(
        transactions, ["amount"], lambda timeline, df: timeline.timed_sums(df, **counts)
    )
    count_cap = F.lit(max(limits) + 1)
    histogram = (
        with_fraud(velocity_df, reports)
        .groupBy("is_fraud", *[F.least(name, count_cap).alias(name) for name in counts])
        .agg(F.count("*").alias("payments"), total("amount").alias("amount"))
        .unpivot(
            ["is_fraud", "payments", "amount"], list(counts), "window_seconds", "recent"
        )
        .withColumn("window_seconds", F.col("window_seconds").cast("int"))
    )
    windows = transactions.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(window_seconds))).alias("window_seconds")
    )
    is_flagged = F.col("recent") > F.col("max_allowed")
    is_fraud = F.col("is_fraud")
    true_positives = sum_where("payments", is_flagged & is_fraud)
    return (
        windows.unionByName(histogram, allowMissingColumns=True)
        .withColumn("max_allowed", F.explode(F.lit(list(limits))))
        .groupBy("window_seconds", "max_allowed")
        .agg(
            true_positives.alias("true_positives"),
            sum_where("payments", is_flagged & ~is_fraud).alias("false_positives"),
            total("amount", where=is_flagged & is_fraud).alias("caught_amount"),
            ratio(true_positives, sum_where("payments", is_flagged)).alias(
                "flag_precision"
            ),
            ratio(true_positives, sum_where("payments", is_fraud)).alias("flag_recall"),
        )
    )


def velocity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest velocity rules over three window lengths and eight limits."""
    tables = Tables(spark, data_dir)
    return backtest_velocity_rules(tables.transactions, tables.reports)
