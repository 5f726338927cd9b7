"""Behavioural customer segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.codes import is_online
from fraudloom.functions.logic import alias_columns, ratio
from fraudloom.functions.times import is_night
from fraudloom.plans.context import labelled_payments, with_review_flag
from fraudloom.sources.scratch import materialize
from fraudloom.sources.tables import Tables

NUM_SEGMENTS = 5

_SHARE_COLUMNS = ("online_share", "international_share", "night_share")
_SEED = 1


def aggregate_card_usage(payments: DataFrame) -> DataFrame:
    """Aggregate the payment count, usage shares and false positive count per card."""
    conditions = (is_online("channel"), F.col("is_international"), is_night("txn_time"))
    shares = {
        name: ratio(F.count_if(cond), F.count("*"))
        for name, cond in zip(_SHARE_COLUMNS, conditions)
    }
    return (
        payments.dropna(subset="card_id")
        .groupBy("card_id")
        .agg(
            F.count("*").alias("txn_count"),
            *alias_columns(shares),
            F.count_if(F.col("is_flagged") & ~F.col("is_fraud")).alias(
                "false_positives"
            ),
        )
    )


def with_segment(usage: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add `segment` by clustering cards on their standardized log payment count and usage shares."""
    usage = materialize(usage)
    features = [F.log("txn_count"), *map(F.col, _SHARE_COLUMNS)]
    stats = usage.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled_features:
        return usage.withColumn("segment", F.lit(0))
    vectors = usage.withColumn("point", array_to_vector(F.array(scaled_features)))
    kmeans = KMeans(
        k=num_segments, seed=_SEED, featuresCol="point", predictionCol="segment"
    )
    return kmeans.fit(vectors).transform(vectors).drop("point")


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards by usage so that false positives can be compared across segments."""
    tables = Tables(spark, data_dir)
    payments = with_review_flag(labelled_payments(tables), tables.review_flags)
    return with_segment(aggregate_card_usage(payments))
