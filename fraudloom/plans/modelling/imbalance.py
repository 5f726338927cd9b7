"""Class weights and downsampling to handle class imbalance (about 2% of payments are fraud)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudloom.functions.logic import ratio
from fraudloom.plans.context import labelled_payments, with_match_flag
from fraudloom.sources.tables import Tables

NON_FRAUD_DOWNSAMPLE_FACTOR = 20


def compute_class_weights(labelled_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the size, share, weight and unreported transaction count of each class."""
    counts = (
        with_match_flag(labelled_df, reports, "is_reported")
        .groupBy("is_fraud")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(~F.col("is_reported")).alias("unreported_count"),
        )
    )
    n_total = F.sum("txn_count").over(Window.partitionBy())
    weight = ratio(n_total, 2 * F.col("txn_count"))
    return counts.withColumns(
        {"class_share": ratio("txn_count", n_total), "class_weight": weight}
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class distribution and balanced class weights."""
    tables = Tables(spark, data_dir)
    return compute_class_weights(labelled_payments(tables), tables.reports)


def downsample_non_fraud(
    labelled_df: DataFrame, factor: int = NON_FRAUD_DOWNSAMPLE_FACTOR
) -> DataFrame:
    """Keep all fraud and one in `factor` non-fraud payments, and add a `sample_weight`.

    Sampling uses a hash of `txn_id`, so it is deterministic regardless of partitioning or task
    retries.
    """
    is_sampled = F.pmod(F.xxhash64("txn_id"), F.lit(factor)) == 0
    weight = F.when(F.col("is_fraud"), 1).otherwise(factor)
    return labelled_df.filter(F.col("is_fraud") | is_sampled).withColumn(
        "sample_weight", weight
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample containing all fraud and 5% of non-fraud transactions."""
    return downsample_non_fraud(labelled_payments(Tables(spark, data_dir))).select(
        "txn_id", "txn_time", "card_id", "amount", "is_fraud", "sample_weight"
    )
