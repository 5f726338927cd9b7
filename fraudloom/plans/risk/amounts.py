"""Transaction amount distributions, for use in setting quality gate thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.codes import standardize_codes
from fraudloom.functions.money import MONEY, from_cents, to_cents
from fraudloom.operators.quantiles import exact_percentiles
from fraudloom.sources.tables import Tables

PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Maximum rank error of an approximate percentile, as a fraction of a merchant's payment count.
_RANK_ERROR = 1 / 2500


def _positive_amounts(transactions: DataFrame, group_key: str) -> DataFrame:
    return (
        transactions.filter(F.col("amount") > 0)
        .select("txn_id", group_key, "amount")
        .distinct()
    )


def compute_category_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute the count, min, max and interpolated `PERCENTILES` of positive amounts per category."""
    amounts = standardize_codes(_positive_amounts(transactions, "merchant_category"))
    stats = exact_percentiles(amounts, ["merchant_category"], "amount", PERCENTILES)
    return stats.withColumnsRenamed(
        {"row_count": "txn_count", "least": "min_amount", "greatest": "max_amount"}
    )


def amount_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and exact percentiles of positive amounts per merchant category."""
    return compute_category_percentiles(Tables(spark, data_dir).transactions)


def estimate_merchant_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate percentiles per merchant with mergeable sketches; each is an observed amount."""
    amounts = _positive_amounts(
        transactions.dropna(subset="merchant_id"), "merchant_id"
    )
    percentile_cents = F.percentile_approx(
        to_cents("amount"), list(PERCENTILES.values()), round(1 / _RANK_ERROR)
    )
    estimates = [
        from_cents(F.col("cents")[index]).cast(MONEY).alias(name)
        for index, name in enumerate(PERCENTILES)
    ]
    return (
        amounts.groupBy("merchant_id")
        .agg(F.count("*").alias("txn_count"), percentile_cents.alias("cents"))
        .select("merchant_id", "txn_count", *estimates)
    )


def amount_ranges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of positive amounts per merchant. Scales to high-volume merchants."""
    return estimate_merchant_percentiles(Tables(spark, data_dir).transactions)
