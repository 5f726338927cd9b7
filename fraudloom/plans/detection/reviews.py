"""Evaluate the current rule engine using its logged review flags."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudloom.functions.codes import null_if_empty
from fraudloom.functions.logic import is_true, alias_columns, ratio
from fraudloom.functions.money import total
from fraudloom.functions.rules import risk_indicators
from fraudloom.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_month,
)
from fraudloom.operators.dedup import drop_copies
from fraudloom.operators.joins import lookup_join
from fraudloom.plans.context import (
    confirmation_times,
    labelled_payments,
    with_device_features,
    with_profile,
    with_review_flag,
)
from fraudloom.sources.tables import Tables

REAL_TIME_THRESHOLD = 60 * MICROS_PER_SECOND
ESTABLISHED_MONTHS = 12


def compute_monthly_detection_metrics(
    transactions: DataFrame, reports: DataFrame, review_flags: DataFrame
) -> DataFrame:
    """Aggregate fraud flagged within a minute, missed amounts and reporting delays by month."""
    first_flags = review_flags.groupBy("txn_id").agg(
        F.min("flagged_at").alias("flagged_at")
    )
    deduplicated_df = drop_copies(transactions.dropna(subset="txn_time"), "txn_id")
    is_detected = is_true(
        micros_between("txn_time", "flagged_at") <= REAL_TIME_THRESHOLD
    )
    delay = micros_between("txn_time", "reported_at")
    return (
        deduplicated_df.join(confirmation_times(reports), "txn_id")
        .join(first_flags, "txn_id", "left")
        .groupBy(utc_month("txn_time").alias("month_start"))
        .agg(
            F.count("*").alias("fraud_count"),
            F.count_if(is_detected).alias("caught_count"),
            ratio(F.count_if(is_detected), F.count("*")).alias("detection_rate"),
            total("amount", where=~is_detected).alias("missed_amount"),
            F.count_if(delay < 0).alias("negative_delay_count"),
            F.avg(F.when(delay >= 0, delay / MICROS_PER_HOUR)).alias("avg_delay_hours"),
        )
    )


def detection_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current engine's real-time detection rate and missed fraud by month."""
    tables = Tables(spark, data_dir)
    return compute_monthly_detection_metrics(
        tables.transactions, tables.reports, tables.review_flags
    )


def aggregate_false_positives(
    labelled_df: DataFrame, *segment_columns: Column
) -> DataFrame:
    """Aggregate true and false positives per segment from `is_fraud` and `is_flagged`."""
    is_flagged = F.col("is_flagged")
    is_fraud = F.col("is_fraud")
    tp = F.count_if(is_flagged & is_fraud)
    fp = F.count_if(is_flagged & ~is_fraud)
    segments = labelled_df.groupBy(*segment_columns).agg(
        F.count("*").alias("txn_count"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        ratio(tp, F.count_if(is_flagged)).alias("flag_precision"),
        ratio(fp, F.count_if(~is_fraud)).alias("false_positive_rate"),
    )
    total_fp = F.sum("false_positives").over(Window.partitionBy())
    return segments.withColumn(
        "false_positive_share", ratio("false_positives", total_fp)
    )


def false_positives_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report false positive rates by cardholder income bracket and tenure."""
    tables = Tables(spark, data_dir)
    labelled_df = with_review_flag(labelled_payments(tables), tables.review_flags)
    age_months = F.col("account_age_months")
    tenure = F.when(age_months.isNull(), "unknown").when(
        age_months < ESTABLISHED_MONTHS, "new"
    )
    profile_columns = "income_bracket", "account_age_months"
    return aggregate_false_positives(
        with_profile(
            labelled_df,
            tables.profiles,
            *profile_columns,
            keys_like=tables.transactions
        ),
        F.coalesce(null_if_empty("income_bracket"), F.lit("unknown")).alias(
            "income_bracket"
        ),
        tenure.otherwise("established").alias("tenure"),
    )


def compare_risk_traits(flagged_df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compare the prevalence of each risk indicator among true and false positives."""
    is_fraud = F.col("is_fraud")

    def build_metrics(name: str, condition: Column) -> Column:
        tp = F.count_if(condition & is_fraud)
        fp = F.count_if(condition & ~is_fraud)
        metrics = {
            "trait": F.lit(name),
            "fraud_count": tp,
            "false_positive_count": fp,
            "fraud_share": ratio(tp, F.count_if(is_fraud)),
            "false_positive_share": ratio(fp, F.count_if(~is_fraud)),
            "trait_precision": ratio(tp, tp + fp),
        }
        return F.struct(alias_columns(metrics))

    stats = F.array(
        *[
            build_metrics(name, condition)
            for name, condition in risk_indicators().items()
        ]
    )
    return (
        with_device_features(flagged_df, sessions)
        .agg(stats.alias("traits"))
        .select(F.inline("traits"))
    )


def flagged_fraud_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which risk indicators separate fraud from false positives in flagged transactions."""
    tables = Tables(spark, data_dir)
    flagged_df = with_review_flag(
        labelled_payments(tables), tables.review_flags
    ).filter("is_flagged")
    return compare_risk_traits(flagged_df, tables.sessions)


def evaluate_review_rules(review_flags: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Count true and false positives per rule, overall and where no other rule triggered."""
    rule_hits = review_flags.select("rule_id", "txn_id").dropna().distinct()
    has_single_rule = F.min("rule_id") == F.max("rule_id")
    flagged_df = rule_hits.groupBy("txn_id").agg(has_single_rule.alias("is_sole"))
    outcomes = labelled_df.select("txn_id", "is_fraud").join(flagged_df, "txn_id")
    is_only_rule = F.col("is_sole")
    is_fraud = F.col("is_fraud")
    return (
        lookup_join(rule_hits, outcomes, "txn_id", "inner", keys_like=review_flags)
        .groupBy("rule_id")
        .agg(
            F.count_if(is_fraud).alias("true_positives"),
            F.count_if(~is_fraud).alias("false_positives"),
            ratio(F.count_if(is_fraud), F.count("*")).alias("flag_precision"),
            F.count_if(is_only_rule & is_fraud).alias("sole_true_positives"),
            F.count_if(is_only_rule & ~is_fraud).alias("sole_false_positives"),
        )
    )


def review_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current engine's rules to find any that can be removed without losing recall."""
    tables = Tables(spark, data_dir)
    return evaluate_review_rules(tables.review_flags, labelled_payments(tables))
