"""Fraud costs: direct losses, false positive reviews and chargeback fees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.domain import REVIEW_COST
from fraudloom.functions.logic import alias_columns, ratio
from fraudloom.functions.money import coalesce_zero, total
from fraudloom.functions.times import utc_month
from fraudloom.operators.dedup import drop_copies
from fraudloom.operators.joins import unseen
from fraudloom.plans.context import with_fraud, with_review_flag
from fraudloom.plans.curation.landing import land_dataset
from fraudloom.plans.curation.storage import REPORTS_WITH_FEE
from fraudloom.plans.curation.transactions import checked_records, winning_versions
from fraudloom.sources.datasets import REPORTS, TRANSACTIONS
from fraudloom.sources.landing import parse_json_objects
from fraudloom.sources.scratch import materialize
from fraudloom.sources.tables import Tables


def with_fees(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Add each payment's total chargeback `fees`, deduplicating reports by their highest fee."""
    grouped_reports = reports.dropna(subset=["txn_id", "chargeback_fee"]).groupBy(
        "txn_id", "report_id"
    )
    report_fees = grouped_reports.agg(F.max("chargeback_fee").alias("fee"))
    txn_fees = report_fees.groupBy("txn_id").agg(F.sum("fee").alias("fees"))
    return payments.join(txn_fees, "txn_id", "left")


def costs_by_month(payments: DataFrame) -> DataFrame:
    """Aggregate costs by UTC month. Requires the `is_fraud`, `is_flagged` and `fees` columns."""
    is_fraud = F.col("is_fraud")
    false_positives = F.count_if(F.col("is_flagged") & ~is_fraud)
    loss = total("amount", where=is_fraud)
    review_cost = false_positives * REVIEW_COST
    fees = total("fees")
    metrics = {
        "total_amount": total("amount"),
        "fraud_count": F.count_if(is_fraud),
        "fraud_loss": loss,
        "false_positives": false_positives,
        "review_cost": coalesce_zero(review_cost),
        "chargeback_fees": fees,
        "total_cost": coalesce_zero(loss + review_cost + fees),
        "loss_rate": ratio(loss, total("amount")),
    }
    return payments.groupBy(utc_month("txn_time").alias("month_start")).agg(
        *alias_columns(metrics)
    )


def monthly_fraud_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly losses, review costs and chargeback fees over stored and landed payments."""
    tables = Tables(spark, data_dir)
    zone = land_dataset(spark, data_dir, TRANSACTIONS, REPORTS)
    columns = ["txn_id", "txn_time", "amount"]
    stored_txns = tables.transactions.select(columns)
    landed_txns = materialize(winning_versions(checked_records(zone)).select(columns))
    landed_reports = parse_json_objects(
        zone.json_objects(REPORTS), REPORTS_WITH_FEE
    ).dropna(subset="report_id")
    landed_reports = materialize(landed_reports.select(*REPORTS_WITH_FEE.schema))
    new_reports = unseen(landed_reports, tables.reports, "report_id")
    return (
        drop_copies(
            stored_txns.union(unseen(landed_txns, stored_txns, "txn_id")), "txn_id"
        )
        .transform(
            with_fraud,
            tables.reports.unionByName(new_reports, allowMissingColumns=True),
        )
        .transform(with_review_flag, tables.review_flags)
        .transform(with_fees, landed_reports)
        .transform(costs_by_month)
    )
