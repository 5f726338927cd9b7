"""Spend and diversity metrics per card and calendar month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudloom.functions.codes import lower_code
from fraudloom.functions.logic import ColumnOrName, alias_columns
from fraudloom.functions.money import MONEY_TOTAL, total
from fraudloom.functions.times import utc_month
from fraudloom.operators.dedup import distinct_counts, distinct_rows
from fraudloom.operators.skew import transform_by_key
from fraudloom.plans.behaviour.cards import has_card_and_time
from fraudloom.sources.tables import Tables

TRAILING_MONTHS = 6

# 2^11 registers: at most about 2 KB per sketch, and a standard error of 2.3%.
_SKETCH_BITS = 11


def _select_card_months(transactions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    month = utc_month("txn_time").alias("month_start")
    return transactions.filter(has_card_and_time()).select("card_id", month, *columns)


def trailing_spend(transactions: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Compute spend per card and active month, and its trailing average over `months` months."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    trailing_window = (
        Window.partitionBy("card_id").orderBy(month_index).rangeBetween(1 - months, 0)
    )
    trailing_cols = {
        "trailing_spend": F.sum("month_spend").over(trailing_window).cast(MONEY_TOTAL),
        "active_months": F.count("*").over(trailing_window).cast("int"),
    }

    def aggregate_spend(df: DataFrame) -> DataFrame:
        card_months = df.groupBy("card_id", "month_start")
        return card_months.agg(total("amount").alias("month_spend")).withColumns(
            trailing_cols
        )

    spend_df = transform_by_key(
        _select_card_months(transactions, "txn_id", "amount"),
        ["card_id"],
        lambda regular_df: aggregate_spend(regular_df.distinct()),
        lambda hot_df, _: aggregate_spend(distinct_rows(hot_df)),
    )
    return spend_df.withColumn(
        "avg_monthly_spend", F.col("trailing_spend").cast("double") / months
    )


def trailing_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's trailing six-month average spend from its transactions."""
    return trailing_spend(Tables(spark, data_dir).transactions)


def compute_monthly_diversity(transactions: DataFrame) -> DataFrame:
    """Compute exact distinct counts of merchants, categories and countries per card and month."""
    count_cols = {
        "txn_count": F.col("txn_id"),
        "merchant_count": F.col("merchant_id"),
        "category_count": lower_code("merchant_category"),
        "country_count": lower_code("country"),
    }
    return distinct_counts(
        _select_card_months(transactions, *alias_columns(count_cols)),
        ["card_id", "month_start"],
    )


def merchant_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct merchants, categories and countries per card and month."""
    return compute_monthly_diversity(Tables(spark, data_dir).transactions)


def estimate_distinct_merchants(transactions: DataFrame) -> DataFrame:
    """Estimate monthly and overall distinct merchants per card with mergeable HyperLogLog sketches.

    Sketches ignore duplicates, so the transactions need no deduplication.
    """
    sketches_df = (
        _select_card_months(
            transactions, F.concat(F.lit("#"), "merchant_id").alias("merchant")
        )
        .groupBy("card_id", "month_start")
        .agg(F.hll_sketch_agg("merchant", _SKETCH_BITS).alias("sketch"))
    )
    month = F.left(F.col("month_start").cast("string"), F.lit(len("yyyy-MM")))
    return (
        sketches_df.withColumn("time_span", F.explode(F.array(month, F.lit("all"))))
        .groupBy("card_id", "time_span")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("merchant_estimate")
        )
    )


def merchant_diversity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's distinct merchant count per month and overall, in bounded memory."""
    return estimate_distinct_merchants(Tables(spark, data_dir).transactions)
