"""Unsupervised anomaly detection for payments.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature is binned
over all payments, and a payment's score is the summed surprisal, -log(probability), of its bins.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.logic import alias_columns
from fraudloom.plans.modelling.signals import (
    build_point_in_time_features,
    payment_feature_columns,
)
from fraudloom.sources.scratch import materialize
from fraudloom.sources.tables import Tables


def compute_anomaly_scores(
    df: DataFrame, features: Mapping[str, Column], *keep_columns: str
) -> DataFrame:
    """Return `keep_columns` and an `anomaly_score`. Features must be non-null and non-negative.

    Each feature has one bin per integer. Features are binary or log2-scaled, so the model holds
    at most a few dozen counts per feature regardless of table size.
    """
    bins = {name: F.floor(feature).cast("int") for name, feature in features.items()}
    binned_df = materialize(df.select(*keep_columns, *alias_columns(bins)))
    histogram = (
        binned_df.groupBy(*bins)
        .count()
        .unpivot("count", list(bins), "signal", "bin")
        .groupBy("signal", "bin")
        .sum("count")
    )
    counts = {
        (feature, bin_index): count for feature, bin_index, count in histogram.collect()
    }

    def compute_surprisal(feature: str) -> Column:
        max_bin = max(
            (bin_index for name, bin_index in counts if name == feature), default=0
        )
        smoothed = [
            counts.get((feature, bin_index), 0) + 1 for bin_index in range(max_bin + 1)
        ]
        return F.lit([math.log(sum(smoothed) / count) for count in smoothed])[
            F.col(feature)
        ]

    return binned_df.select(
        *keep_columns, sum(map(compute_surprisal, bins)).alias("anomaly_score")
    )


def score_behaviour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions for anomalous behaviour to surface patterns that no rule covers."""
    features_df = build_point_in_time_features(Tables(spark, data_dir))
    return compute_anomaly_scores(
        features_df, payment_feature_columns(), "txn_id", "card_id"
    )
