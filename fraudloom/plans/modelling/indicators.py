"""Univariate and multivariate analysis of how well basic features predict fraud."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudloom.functions.logic import alias_columns
from fraudloom.functions.rules import risk_indicators
from fraudloom.plans.context import (
    labelled_payments,
    with_device_features,
    with_profile,
)
from fraudloom.sources.tables import Tables, create_literal_df

SMALL_AMOUNT_THRESHOLD = 10
LARGE_AMOUNT_THRESHOLD = 500

INDICATORS = ("international", "online", "high_risk_category", "vpn", "unknown_device")
REGULARIZATION_STRENGTH = 0.005

_MAX_NEWTON_STEPS = 100


def compute_information_values(
    labelled_df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Compute weight of evidence (WoE) per feature bucket and information value (IV) per feature.

    Additive smoothing of 0.5 on every count keeps the WoE finite for buckets without fraud.
    """
    buckets = {name: bucket.cast("string") for name, bucket in features.items()}
    counts = (
        labelled_df.groupBy(*alias_columns(buckets))
        .agg(
            F.count_if("is_fraud").alias("frauds"),
            F.count_if(~F.col("is_fraud")).alias("others"),
        )
        .unpivot(["frauds", "others"], list(features), "feature", "bucket")
        .groupBy("feature", "bucket")
        .agg(F.sum("frauds").alias("fraud_count"), F.sum("others").alias("other_count"))
    )
    window = Window.partitionBy("feature")

    def smoothed_share(count_column: str) -> Column:
        return (F.col(count_column) + 0.5) / F.sum(F.col(count_column) + 0.5).over(
            window
        )

    fraud_share = F.col("of_fraud")
    non_fraud_share = F.col("of_others")
    woe = F.log(fraud_share / non_fraud_share)
    return (
        counts.withColumns(
            {
                "of_fraud": smoothed_share("fraud_count"),
                "of_others": smoothed_share("other_count"),
            }
        )
        .withColumn("weight_of_evidence", woe)
        .withColumn(
            "information_value",
            F.sum((fraud_share - non_fraud_share) * woe).over(window),
        )
        .drop("of_fraud", "of_others")
    )


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each transaction, customer and device feature predicts fraud."""
    tables = Tables(spark, data_dir)
    df = with_device_features(labelled_payments(tables), tables.sessions)
    amount = F.col("amount")
    amount_bucket = F.when(amount < SMALL_AMOUNT_THRESHOLD, "small").when(
        amount < LARGE_AMOUNT_THRESHOLD, "medium"
    )
    categorical_columns = ("channel", "merchant_category", "income_bracket")
    flag_columns = ("is_international", "any_vpn", "all_known")
    features = {name: F.col(name) for name in (*categorical_columns, *flag_columns)}
    features["amount"] = amount_bucket.when(amount >= LARGE_AMOUNT_THRESHOLD, "large")
    enriched_df = with_profile(
        df, tables.profiles, "income_bracket", keys_like=tables.transactions
    )
    return compute_information_values(enriched_df, features)


def _fit_balanced_logit(
    design: np.ndarray, fraud: np.ndarray, non_fraud: np.ndarray
) -> np.ndarray:
    """Minimize class-balanced, L2-regularized log loss using Newton's method with backtracking."""
    fraud, non_fraud = fraud / (2 * fraud.sum()), non_fraud / (2 * non_fraud.sum())
    penalty = np.full(design.shape[1], REGULARIZATION_STRENGTH)
    penalty[0] = 0

    def loss(weights: np.ndarray) -> float:
        margin = design @ weights
        log_loss = fraud @ np.logaddexp(0, -margin) + non_fraud @ np.logaddexp(
            0, margin
        )
        return log_loss + penalty @ weights**2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ ((fraud + non_fraud) * probability - fraud)
            + 2 * penalty * weights
        )
        hessian = (
            design.T * ((fraud + non_fraud) * probability * (1 - probability))
        ) @ design
        step = np.linalg.solve(hessian + np.diag(2 * penalty), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def fit_indicator_model(
    labelled_df: DataFrame, indicators: Mapping[str, Column]
) -> DataFrame:
    """Fit a logistic regression on a few binary indicators; return no rows if a class is missing.

    The loss depends only on the class counts per indicator combination. These are aggregated in
    one pass (at most 32 rows for five indicators), so fitting never rescans the payments.
    """
    combinations = labelled_df.groupBy(*alias_columns(indicators)).agg(
        F.count_if("is_fraud"), F.count_if(~F.col("is_fraud"))
    )
    contingency = np.array(combinations.collect(), dtype=float).reshape(
        -1, len(indicators) + 2
    )
    fraud_counts = contingency[:, -2]
    non_fraud_counts = contingency[:, -1]
    terms = []
    if fraud_counts.any() and non_fraud_counts.any():
        design = np.column_stack([np.ones(len(contingency)), contingency[:, :-2]])
        weights = _fit_balanced_logit(design, fraud_counts, non_fraud_counts).tolist()
        terms = list(zip(["intercept", *indicators], weights))
    return create_literal_df(
        labelled_df.sparkSession, {"term": "string", "weight": "double"}, terms
    )


def fit_risk_indicator_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each main risk indicator's effect on fraud log odds, controlling for the others."""
    tables = Tables(spark, data_dir)
    indicators = risk_indicators()
    df = with_device_features(labelled_payments(tables), tables.sessions)
    return fit_indicator_model(df, {name: indicators[name] for name in INDICATORS})
