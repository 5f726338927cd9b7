"""Fraud rates of labelled payments by category, channel and country."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from fraudloom.functions.codes import is_high_risk
from fraudloom.functions.logic import ratio
from fraudloom.functions.money import total
from fraudloom.plans.context import labelled_payments, with_profile
from fraudloom.sources.tables import Tables

MIN_CORRIDOR_SIZE = 30
RATE_COLUMNS = ("txn_count", "fraud_count", "fraud_rate")

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def aggregate_fraud_rates(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Compute `txn_count`, `fraud_count`, `fraud_rate` and any extra aggregates per group."""
    txn_count = F.count("*")
    fraud_count = F.count_if("is_fraud")
    return grouped.agg(
        txn_count.alias("txn_count"),
        fraud_count.alias("fraud_count"),
        ratio(fraud_count, txn_count).alias("fraud_rate"),
        *extra_aggs,
    )


def fraud_amount() -> Column:
    return total("amount", where="is_fraud").alias("fraud_amount")


def compute_category_fraud_rates(payments: DataFrame) -> DataFrame:
    """Compute fraud rates by count and amount per merchant category, dense-ranked by `fraud_rate`."""
    rates = aggregate_fraud_rates(
        payments.groupBy("merchant_category"),
        total("amount").alias("total_amount"),
        fraud_amount(),
    )
    return rates.select(
        "merchant_category",
        is_high_risk("merchant_category").alias("is_high_risk"),
        *RATE_COLUMNS,
        "total_amount",
        "fraud_amount",
        ratio("fraud_amount", "total_amount").alias("amount_rate"),
        F.dense_rank().over(Window.orderBy(F.desc("fraud_rate"))).alias("risk_rank"),
    )


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by fraud rate, reporting rates by both count and amount."""
    return compute_category_fraud_rates(labelled_payments(Tables(spark, data_dir)))


def build_fraud_rate_cube(payments: DataFrame, *dimensions: str) -> DataFrame:
    """Build a cube of fraud rates; `rolled_up` is a bitmask of the aggregated-out dimensions."""
    base_counts = aggregate_fraud_rates(payments.groupBy(*dimensions))
    txn_count = F.sum("txn_count")
    fraud_count = F.sum("fraud_count")
    return (
        base_counts.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            txn_count.alias("txn_count"),
            fraud_count.alias("fraud_count"),
            ratio(fraud_count, txn_count).alias("fraud_rate"),
        )
        .select("rolled_up", *dimensions, *RATE_COLUMNS)
    )


def fraud_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates for every combination of category, channel and country, with subtotals."""
    payments = labelled_payments(Tables(spark, data_dir))
    return build_fraud_rate_cube(payments, "merchant_category", "channel", "country")


def compute_corridor_fraud_rates(
    tables: Tables, min_size: int = MIN_CORRIDOR_SIZE
) -> DataFrame:
    """Compute fraud rates per cardholder-merchant country pair with at least `min_size` payments."""
    corridor_keys = ["home_country", "txn_country"]
    payments = with_profile(
        labelled_payments(tables),
        tables.profiles,
        "home_country",
        keys_like=tables.transactions,
    ).withColumn("txn_country", F.col("country"))
    rates = aggregate_fraud_rates(
        payments.dropna(subset=corridor_keys).groupBy(*corridor_keys), fraud_amount()
    )
    is_cross_border = F.col("home_country") != F.col("txn_country")
    return rates.filter(F.col("txn_count") >= min_size).select(
        *corridor_keys,
        is_cross_border.alias("is_cross_border"),
        *RATE_COLUMNS,
        "fraud_amount",
    )


def country_corridor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and losses for each pair of cardholder and transaction country."""
    return compute_corridor_fraud_rates(Tables(spark, data_dir))


def least_likely_rate(
    fraud_count: Column, txn_count: Column, z: float = CONFIDENCE_Z
) -> Column:
    """Return the Wilson score lower bound, which is robust to small samples and rare events."""
    margin = z * F.sqrt(fraud_count * (1 - fraud_count / txn_count) + z**2 / 4)
    return (fraud_count + z**2 / 2 - margin) / (txn_count + z**2)


def find_high_risk_corridors(
    corridors: DataFrame, min_size: int = MIN_CORRIDOR_SIZE
) -> DataFrame:
    """Return cross-border corridors whose fraud rate is significantly above the overall rate.

    Expects the output of `compute_corridor_fraud_rates`.
    """
    global_window = Window.partitionBy()
    overall_rate = ratio(
        F.sum("fraud_count").over(global_window), F.sum("txn_count").over(global_window)
    )
    lower_bound = least_likely_rate(F.col("fraud_count"), F.col("txn_count"))
    return (
        corridors.withColumns(
            {"least_likely_rate": lower_bound, "overall_rate": overall_rate}
        )
        .filter(F.col("is_cross_border") & (F.col("txn_count") >= min_size))
        .filter(
            (F.col("fraud_count") > 0)
            & (F.col("least_likely_rate") > F.col("overall_rate"))
        )
        .drop("is_cross_border")
    )


def corridor_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-border corridors whose fraud rate warrants closer monitoring."""
    return find_high_risk_corridors(
        compute_corridor_fraud_rates(Tables(spark, data_dir), min_size=1)
    )
