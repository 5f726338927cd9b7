"""Cost-benefit analysis of step-up authentication."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.domain import REVIEW_COST
from fraudloom.functions.money import MONEY_TOTAL
from fraudloom.functions.rules import risk_indicators
from fraudloom.plans.context import labelled_payments, with_device_features
from fraudloom.plans.risk.rates import fraud_amount, aggregate_fraud_rates
from fraudloom.sources.tables import Tables


def compute_challenge_tradeoff(
    labelled_df: DataFrame, sessions: DataFrame, challenge_cost: Decimal = REVIEW_COST
) -> DataFrame:
    """Compare fraud losses with the cost of challenging all payments, by channel and device state.

    Assumes a challenge always prevents fraud and costs `challenge_cost` per legitimate payment.
    """
    indicators = risk_indicators()
    grouped = with_device_features(labelled_df, sessions).groupBy(
        "channel",
        indicators["vpn"].alias("uses_vpn"),
        indicators["unknown_device"].alias("uses_unknown_device"),
    )
    non_fraud_count = F.col("txn_count") - F.col("fraud_count")
    return (
        aggregate_fraud_rates(grouped, fraud_amount())
        .withColumn(
            "friction_cost", (non_fraud_count * F.lit(challenge_cost)).cast(MONEY_TOTAL)
        )
        .withColumn("should_challenge", F.col("fraud_amount") > F.col("friction_cost"))
    )


def step_up_authentication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend which channels and device states should require step-up authentication."""
    tables = Tables(spark, data_dir)
    return compute_challenge_tradeoff(labelled_payments(tables), tables.sessions)
