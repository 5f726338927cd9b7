"""Audit the stored tables for unknown codes, malformed IDs, orphan records and duplicates."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom import domain
from fraudloom.functions import ids
from fraudloom.functions.codes import lower_code
from fraudloom.functions.money import MONEY_TOTAL
from fraudloom.functions.times import utc_date
from fraudloom.operators.dedup import deduplicate_hot_keys
from fraudloom.operators.joins import anti_join
from fraudloom.sources.tables import Tables

TRANSACTION_CODES = {
    "currency": domain.CURRENCIES,
    "channel": domain.CHANNELS,
    "country": domain.COUNTRIES,
}
SESSION_CODES = {
    "device_type": domain.DEVICE_TYPES,
    "os": domain.OPERATING_SYSTEMS,
    "browser": domain.BROWSERS,
    "ip_country": domain.COUNTRIES,
}

TRANSACTION_ID_FORMATS = {
    "txn_id": ids.TRANSACTION_ID,
    "card_id": ids.CARD_ID,
    "merchant_id": ids.MERCHANT_ID,
}
REPORT_ID_FORMATS = {"report_id": ids.REPORT_ID, "txn_id": ids.TRANSACTION_ID}
SESSION_ID_FORMATS = {"session_id": ids.SESSION_ID, "txn_id": ids.TRANSACTION_ID}


def summarize_unknown_codes(
    df: DataFrame, id_column: str, allowed_codes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each column's unknown codes, lower-cased, with a record count and an example ID."""

    def extract_unknown_code(column: str) -> Column:
        code = lower_code(column)
        return F.when(~code.isin(*map(str.lower, allowed_codes[column])), code).alias(
            column
        )

    return (
        df.select(id_column, *map(extract_unknown_code, allowed_codes))
        .dropna(how="all", subset=list(allowed_codes))
        .distinct()
        .unpivot(id_column, list(allowed_codes), "column_name", "code_value")
        .dropna(subset="code_value")
        .groupBy("column_name", "code_value")
        .agg(F.count("*").alias("record_count"), F.min(id_column).alias("example_id"))
    )


def find_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown codes in transactions and sessions, which can indicate an upstream change."""
    tables = Tables(spark, data_dir)
    txn_summary = summarize_unknown_codes(
        tables.transactions, "txn_id", TRANSACTION_CODES
    )
    return txn_summary.union(
        summarize_unknown_codes(tables.sessions, "session_id", SESSION_CODES)
    )


def build_id_format_report(
    df: DataFrame, table_name: str, formats: Mapping[str, ids.IdFormat]
) -> DataFrame:
    """Compute one row of format statistics per ID column in a single pass over the table."""

    def build_column_stats(column: str) -> Column:
        number_column = f"{column}_number"
        return F.struct(
            F.lit(f"{table_name}.{column}").alias("id_column"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count(number_column).alias("well_formed_count"),
            (F.count(column) - F.count(number_column)).alias("malformed_count"),
            F.min(number_column).alias("min_number"),
            F.max(number_column).alias("max_number"),
        )

    id_numbers = {
        f"{column}_number": id_format.number(column)
        for column, id_format in formats.items()
    }
    report = df.withColumns(id_numbers).agg(
        F.array(*map(build_column_stats, formats)).alias("columns")
    )
    return report.select(F.inline("columns"))


def audit_id_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, well-formed and malformed IDs per key column, and report their numeric range."""
    tables = Tables(spark, data_dir)
    return (
        build_id_format_report(
            tables.transactions, "card_transactions", TRANSACTION_ID_FORMATS
        )
        .union(
            build_id_format_report(tables.reports, "fraud_reports", REPORT_ID_FORMATS)
        )
        .union(
            build_id_format_report(
                tables.sessions, "device_fingerprints", SESSION_ID_FORMATS
            )
        )
    )


def find_orphans(
    relation: str,
    children: DataFrame,
    id_column: str,
    parents: DataFrame,
    join_key: str,
) -> DataFrame:
    """Return the distinct child records whose `join_key` is null or has no match in `parents`."""
    references = children.select(F.col(id_column).alias("record_id"), join_key)
    return (
        anti_join(references, parents, join_key)
        .distinct()
        .select(
            F.lit(relation).alias("relation"),
            "record_id",
            F.col(join_key).alias("missing_id"),
        )
    )


def find_orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports and sessions with no transaction, and transactions missing a card or merchant."""
    tables = Tables(spark, data_dir)
    transactions = deduplicate_hot_keys(tables.transactions, "txn_id")
    reports = deduplicate_hot_keys(tables.reports, "report_id")
    sessions = deduplicate_hot_keys(tables.sessions, "session_id")
    orphan_dfs = [
        find_orphans(
            "report_transaction", reports, "report_id", transactions, "txn_id"
        ),
        find_orphans(
            "session_transaction", sessions, "session_id", transactions, "txn_id"
        ),
        find_orphans(
            "transaction_card", transactions, "txn_id", tables.profiles, "card_id"
        ),
        find_orphans(
            "transaction_merchant",
            transactions,
            "txn_id",
            tables.merchants,
            "merchant_id",
        ),
    ]
    return reduce(DataFrame.union, orphan_dfs)


def summarize_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return each duplicated `txn_id` with its row count and the excess amount from duplicates."""
    row_count = F.count("*")
    return (
        transactions.groupBy("txn_id")
        .agg(
            utc_date(F.min("txn_time")).alias("txn_date"),
            row_count.alias("row_count"),
            (F.min("amount") * (row_count - 1))
            .cast(MONEY_TOTAL)
            .alias("excess_amount"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stored transactions and the amount by which they inflate totals."""
    return summarize_duplicate_transactions(Tables(spark, data_dir).transactions)
