"""Group confirmed fraud into cases for analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.times import utc_date
from fraudloom.operators.components import connected_components
from fraudloom.operators.dedup import drop_copies, deduplicate_hot_keys
from fraudloom.operators.joins import lookup_join
from fraudloom.plans.context import is_confirmed
from fraudloom.sources.scratch import materialize
from fraudloom.sources.tables import Tables


def confirmed_fraud(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return deduplicated transactions that have a confirmed report, with columns unchanged."""
    confirmed_ids = reports.filter(is_confirmed()).select("txn_id").distinct()
    return drop_copies(transactions, "txn_id").join(
        confirmed_ids, "txn_id", "left_semi"
    )


def confirmed_fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that an investigation confirmed as fraud."""
    tables = Tables(spark, data_dir)
    return confirmed_fraud(tables.transactions, tables.reports)


def find_hotspot_cards(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the defrauded cards at each hotspot, with its minimum card ID as `anchor`.

    A hotspot is a merchant-day with fraud on multiple cards and on at least half its payments.
    The first condition is highly selective, so payments are counted only for those candidates.
    """
    merchant_day = F.concat_ws(
        "/", F.unix_date(utc_date("txn_time")), "merchant_id"
    ).alias("spot")
    valid_txns = transactions.dropna(subset=["card_id", "merchant_id", "txn_time"])
    keyed_txns = valid_txns.select("txn_id", "card_id", merchant_day)
    fraud_cards = materialize(
        confirmed_fraud(keyed_txns, reports).groupBy("spot", "card_id").count()
    )
    candidates = (
        fraud_cards.groupBy("spot")
        .agg(
            F.min("card_id").alias("anchor"),
            F.count("*").alias("cards"),
            F.sum("count").alias("frauds"),
        )
        .filter(F.col("cards") > 1)
    )
    hotspots = (
        lookup_join(
            deduplicate_hot_keys(keyed_txns, "txn_id"), candidates, "spot", "inner"
        )
        .groupBy("spot", "anchor", "frauds")
        .agg(F.count_distinct("txn_id").alias("payments"))
        .filter(F.col("frauds") * 2 >= F.col("payments"))
    )
    return lookup_join(fraud_cards, hotspots, "spot", "inner").select(
        "spot", "card_id", "anchor"
    )


def build_fraud_cases(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Group cards into cases by computing connected components over shared hotspots.

    Linking each card to its hotspot's anchor yields the same components as linking all pairs.
    """
    hotspot_cards = materialize(find_hotspot_cards(transactions, reports))
    cases = connected_components(hotspot_cards, "card_id", "anchor").toDF(
        "card_id", "case_id"
    )
    case_sizes = cases.groupBy("case_id").agg(F.count("*").alias("case_size"))
    hotspot_counts = hotspot_cards.groupBy("card_id").agg(
        F.count("*").alias("hotspot_count")
    )
    return lookup_join(
        cases.join(hotspot_counts, "card_id"), case_sizes, "case_id"
    ).select("card_id", "case_id", "case_size", "hotspot_count")


def linked_fraud_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group defrauded cards into cases linked by shared merchant-day hotspots."""
    tables = Tables(spark, data_dir)
    return build_fraud_cases(tables.transactions, tables.reports)
