"""Detect surges in a merchant's daily payment volume relative to its baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudloom.functions.logic import ratio
from fraudloom.functions.times import utc_date
from fraudloom.plans.context import labelled_payments
from fraudloom.plans.risk.rates import RATE_COLUMNS, aggregate_fraud_rates
from fraudloom.sources.tables import Tables

BASELINE_DAYS = 28
SURGE_FACTOR = 5
MIN_SURGE_PAYMENTS = 5


def find_surge_days(
    payments: DataFrame,
    merchants: DataFrame,
    factor: int = SURGE_FACTOR,
    min_payments: int = MIN_SURGE_PAYMENTS,
) -> DataFrame:
    """Find merchant-days whose payment count exceeds `factor` times the trailing 28-day average.

    For newer merchants, the baseline covers the days since their first payment. A surge requires
    at least `min_payments`, since even one or two can far exceed a low-volume merchant's average.
    `ticket_ratio` is the day's mean amount divided by the average in the merchant directory.
    The window runs over daily aggregates, so high-volume merchants do not cause skew.
    """
    txn_date = utc_date("txn_time").alias("txn_date")
    daily_stats = aggregate_fraud_rates(
        payments.dropna(subset=["merchant_id", "txn_time"]).groupBy(
            "merchant_id", txn_date
        ),
        ratio(F.sum("amount"), F.count("amount")).alias("ticket"),
    )
    window = Window.partitionBy("merchant_id").orderBy(F.unix_date("txn_date"))
    baseline_count = F.zeroifnull(
        F.sum("txn_count").over(window.rangeBetween(-BASELINE_DAYS, -1))
    )
    history_days = F.datediff("txn_date", F.min("txn_date").over(window))
    txn_count = F.col("txn_count")
    avg_amount = F.col("avg_transaction_amount")
    return (
        daily_stats.withColumns(
            {
                "before": baseline_count,
                "days": F.least(history_days, F.lit(BASELINE_DAYS)),
            }
        )
        .filter(
            (txn_count >= min_payments)
            & (txn_count * F.col("days") > F.col("before") * factor)
        )
        .join(merchants, "merchant_id", "left")
        .select(
            "merchant_id",
            "txn_date",
            *RATE_COLUMNS,
            ratio("before", "days").alias("usual_count"),
            F.when(avg_amount > 0, ratio("ticket", avg_amount)).alias("ticket_ratio"),
        )
    )


def merchant_volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant volume surges, which can reveal an attack before any fraud report is filed."""
    tables = Tables(spark, data_dir)
    return find_surge_days(labelled_payments(tables), tables.merchants)
