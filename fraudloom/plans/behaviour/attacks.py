"""Detect card fraud patterns that transaction counts alone do not reveal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.domain import CARD_PRESENT_CHANNELS, CARD_TESTING_AMOUNT
from fraudloom.functions.codes import standardize_codes
from fraudloom.functions.logic import is_true
from fraudloom.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from fraudloom.operators.timeline import DerivedColumns, lag_measure, rolling_sum
from fraudloom.plans.behaviour.cards import transform_card_timelines, derive_per_card
from fraudloom.plans.context import with_fraud
from fraudloom.sources.tables import Tables

MIN_PROBES = 3
PROBE_WINDOW = MICROS_PER_HOUR
TRAVEL_WINDOW = 2 * MICROS_PER_HOUR


def is_probe() -> Column:
    """Return whether the amount is positive and small enough to be a card-testing probe."""
    return is_true((F.col("amount") > 0) & (F.col("amount") <= CARD_TESTING_AMOUNT))


def find_purchases_after_probes(
    transactions: DataFrame,
    min_probes: int = MIN_PROBES,
    window_micros: int = PROBE_WINDOW,
) -> DataFrame:
    """Find payments above the probe amount after at least `min_probes` probes in `window_micros`."""
    probe_count = rolling_sum(is_probe().cast("int"), window_micros)
    probe_counts_df = transform_card_timelines(
        transactions,
        ["amount"],
        lambda timeline, df: timeline.timed_sums(df, probe_count=probe_count),
    )
    return probe_counts_df.filter(
        (F.col("amount") > CARD_TESTING_AMOUNT) & (F.col("probe_count") >= min_probes)
    ).select("txn_id", "card_id", "txn_time", "amount", "probe_count")


def card_testing_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases made shortly after several low-value card-testing payments."""
    tables = Tables(spark, data_dir)
    return with_fraud(find_purchases_after_probes(tables.transactions), tables.reports)


def find_rapid_country_changes(
    transactions: DataFrame, window_micros: int = TRAVEL_WINDOW
) -> DataFrame:
    """Find country changes between a card's consecutive card-present payments within `window_micros`."""
    card_present_df = standardize_codes(transactions).filter(
        F.col("channel").isin(*CARD_PRESENT_CHANNELS) & (F.col("country") != "")
    )
    previous_txn_spec = DerivedColumns(
        {"before": lag_measure(F.struct("txn_id", "micros", "country"))},
        {
            "previous_txn_id": F.col("before.txn_id"),
            "previous_country": F.col("before.country"),
            "gap_seconds": (F.col("micros") - F.col("before.micros"))
            / MICROS_PER_SECOND,
        },
    )
    return (
        derive_per_card(card_present_df, ["country"], previous_txn_spec)
        .filter(F.col("country") != F.col("previous_country"))
        .filter(F.col("gap_seconds") <= window_micros / MICROS_PER_SECOND)
        .select("txn_id", "card_id", "txn_time", "country", *previous_txn_spec.columns)
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cards presented in two countries within two hours, an indicator of card cloning."""
    tables = Tables(spark, data_dir)
    return with_fraud(find_rapid_country_changes(tables.transactions), tables.reports)
