"""Standardize stored profiles and reports, and validate source values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.domain import FRAUD_TYPES, REPORTERS, RESOLUTIONS
from fraudloom.functions.codes import (
    lower_code,
    normalize_lower_codes,
    null_if_empty,
    standardize_codes,
)
from fraudloom.functions.logic import ColumnOrName, is_true, matching_condition_names
from fraudloom.functions.times import parse_utc
from fraudloom.operators.dedup import drop_copies, nulls_last
from fraudloom.plans.context import is_confirmed, is_false_alarm, payments, with_profile
from fraudloom.plans.curation.datasets import quarantine_path
from fraudloom.sources.scratch import cached, scratch_dir
from fraudloom.sources.tables import Tables, overwrite_table, publish

CLEAN_PROFILES = "clean-customer-profiles"
CLEAN_REPORTS = "clean-fraud-reports"


def _distinct_codes(codes: ColumnOrName) -> Column:
    return F.array_distinct(
        F.filter(normalize_lower_codes(codes), lambda code: code != "")
    )


def standardize_profiles(profiles: DataFrame) -> DataFrame:
    """Standardize codes, sort the category list and fill a missing income bracket."""
    income_bracket = null_if_empty("income_bracket")
    categories = F.sort_array(_distinct_codes("typical_categories"))
    return standardize_codes(profiles).withColumns(
        {
            "income_bracket": F.coalesce(income_bracket, F.lit("unknown")),
            "home_country": null_if_empty("home_country"),
            "typical_categories": F.coalesce(categories, F.array()),
            "income_was_null": income_bracket.isNull(),
        }
    )


def clean_customer_profiles(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Write the standardized profiles, flagging rows whose income bracket was missing."""
    return publish(
        standardize_profiles(Tables(spark, data_dir).profiles),
        curated_dir,
        CLEAN_PROFILES,
    )


def explode_categories(profiles: DataFrame) -> DataFrame:
    """Explode to one row per customer and typical category; customers with none get a null category."""
    list_position = F.array_position(
        normalize_lower_codes("typical_categories"), F.col("category")
    )
    return profiles.withColumn(
        "category", F.explode_outer(_distinct_codes("typical_categories"))
    ).select(
        "customer_id",
        "category",
        "card_id",
        list_position.cast("int").alias("list_position"),
    )


def flatten_typical_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each customer's typical merchant categories into rows with their array position."""
    return explode_categories(Tables(spark, data_dir).profiles)


def validate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate, parse and standardize reports, listing validation failures in `failed_rules`."""
    parsed_df = standardize_codes(reports.distinct()).withColumn(
        "report_time", parse_utc("report_time")
    )
    rules = {
        "missing_txn_id": F.col("txn_id").isNotNull(),
        "bad_time": F.col("report_time").isNotNull(),
        "bad_reporter": F.col("reported_by").isin(*REPORTERS),
        "bad_fraud_type": F.col("fraud_type").isin(*FRAUD_TYPES),
        "bad_amount": F.col("amount_disputed") > 0,
        "bad_resolution": F.col("resolution").isin(*RESOLUTIONS),
    }
    failed_rules = matching_condition_names(
        {name: ~is_true(condition) for name, condition in rules.items()}
    )
    return parsed_df.withColumn("failed_rules", failed_rules)


def clean_fraud_reports(
    spark: SparkSession, data_dir: str, curated_dir: str | None = None
) -> DataFrame:
    """Write valid reports to the curated zone, quarantine invalid ones, and return both."""
    curated_dir = curated_dir or scratch_dir(spark, "curated")
    is_valid = F.size("failed_rules") == 0
    with cached(validate_reports(Tables(spark, data_dir).reports)) as reports:
        valid_df = publish(reports.filter(is_valid), curated_dir, CLEAN_REPORTS)
        invalid_df = reports.filter(~is_valid).hint("rebalance")
        quarantined_df = overwrite_table(
            invalid_df, quarantine_path(curated_dir, CLEAN_REPORTS)
        )
    return valid_df.unionByName(quarantined_df)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per transaction, with a report count and a conflict flag."""
    parsed_df = (
        reports.filter(F.col("txn_id").isNotNull())
        .select(
            "txn_id",
            "report_id",
            parse_utc("report_time").alias("report_time"),
            lower_code("resolution").alias("resolution"),
            "amount_disputed",
        )
        .transform(drop_copies, "report_id")
    )
    report_struct = F.struct(
        "report_id", "report_time", "resolution", "amount_disputed"
    )
    sort_key = F.struct(*nulls_last(-F.unix_micros("report_time")), "report_id")
    return (
        parsed_df.groupBy("txn_id")
        .agg(
            F.min_by(report_struct, sort_key).alias("latest"),
            F.count("*").alias("report_count"),
            is_true(F.bool_or(is_confirmed()) & F.bool_or(is_false_alarm())).alias(
                "is_conflicting"
            ),
        )
        .select("txn_id", "latest.*", "report_count", "is_conflicting")
    )


def latest_report_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest report for each transaction and flag conflicting resolutions."""
    return get_latest_reports(Tables(spark, data_dir).reports)


def compute_international_flags(
    transactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Flag payments outside the cardholder's home country and compare with the source flag."""
    enriched_df = with_profile(
        payments(transactions), profiles, "home_country", keys_like=transactions
    )
    country = null_if_empty("country")
    home_country = null_if_empty("home_country")
    derived_flag = country != home_country
    source_flag = F.col("is_international")
    return enriched_df.select(
        "txn_id",
        country.alias("country"),
        home_country.alias("home_country"),
        derived_flag.alias("derived_international"),
        source_flag.alias("stated_international"),
        is_true(derived_flag != source_flag).alias("is_mismatch"),
    )


def derive_international_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each transaction's international flag against the cardholder's home country."""
    tables = Tables(spark, data_dir)
    return compute_international_flags(tables.transactions, tables.profiles)
