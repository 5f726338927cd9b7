"""Compare live transactions with baselines that were computed in batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudloom.functions.codes import is_not_in_codes, lower_code
from fraudloom.functions.logic import ratio
from fraudloom.functions.times import utc_date
from fraudloom.operators.dedup import distinct_rows
from fraudloom.operators.skew import transform_by_key
from fraudloom.sources.scratch import materialize
from fraudloom.sources.tables import Tables
from fraudloom.sources.topic import first_arrival_date
from fraudloom.streaming.ingest import live_transactions, replay_through_stages
from fraudloom.streaming.job import BatchData, StreamJob, current
from fraudloom.streaming.scoring import with_card_facts

DEVIATIONS_SCHEMA = {
    "txn_id": "string",
    "card_id": "string",
    "baseline_count": "bigint",
    "amount_zscore": "double",
    "is_new_category": "boolean",
}
SPENDING_BASELINE_SCHEMA = {
    "card_id": "string",
    "baseline_count": "bigint",
    "mean": "double",
    "spread": "double",
    "categories": "array<string>",
}

_STAGE_NAME = "deviations"


def read_live_deviations(job: StreamJob) -> DataFrame:
    """Read the deviations that the job has committed so far."""
    return job.table(_STAGE_NAME, DEVIATIONS_SCHEMA).read()


def compute_spending_baselines(transactions: DataFrame) -> DataFrame:
    """Compute each card's transaction count, amount mean and stddev, and merchant categories."""
    category = lower_code("merchant_category").alias("merchant_category")
    txns_df = transactions.dropna(subset="card_id").select(
        "txn_id", "card_id", "amount", category
    )
    has_variance = F.min("amount") < F.max("amount")
    return (
        transform_by_key(
            txns_df,
            ["card_id"],
            DataFrame.distinct,
            lambda hot_df, _: distinct_rows(hot_df),
        )
        .groupBy("card_id")
        .agg(
            F.count("*").alias("baseline_count"),
            ratio(F.sum("amount"), F.count("amount")).alias("mean"),
            F.when(has_variance, F.stddev_samp("amount")).alias("spread"),
            F.collect_set("merchant_category").alias("categories"),
        )
    )


def deviations(transactions: DataFrame, habits: DataFrame) -> DataFrame:
    """Compute each transaction's amount z-score and new-category flag from its card's baseline."""
    return with_card_facts(transactions, transactions, habits).select(
        "txn_id",
        "card_id",
        F.zeroifnull("baseline_count").alias("baseline_count"),
        ratio(F.col("amount") - F.col("mean"), "spread").alias("amount_zscore"),
        is_not_in_codes("merchant_category", "categories").alias("is_new_category"),
    )


def start_deviations(job: StreamJob, habits: BatchData) -> StreamingQuery:
    """Start a stage that writes each transaction's deviation from its card's latest baseline."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.table(_STAGE_NAME, DEVIATIONS_SCHEMA).commit(
            deviations(batch_df, current(habits)), batch_id
        )

    return job.on_each_batch(
        _STAGE_NAME, live_transactions(job).stream(), process_batch
    )


def stream_deviation_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic against baselines built from transactions before its first arrival date."""
    tables = Tables(spark, data_dir)
    is_historical = utc_date("txn_time") < first_arrival_date(tables.topic_records)
    baselines_df = materialize(
        compute_spending_baselines(tables.transactions.filter(is_historical))
    )
    return read_live_deviations(
        replay_through_stages(tables, partial(start_deviations, habits=baselines_df))
    )
