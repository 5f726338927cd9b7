"""Check that task count, not task size, grows with the input. All transactions are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudloom.catalog import all_queries
from fraudloom.operators.skew import (
    HOT_ROWS_CONF_KEY,
    TASK_ROWS_CONF_KEY,
    hot_key_filter,
)
from fraudloom.operators.timeline import transform_timelines, sum_strictly_earlier
from fraudloom.plans.behaviour.compromise import compute_compromise_signals
from fraudloom.plans.context import with_fraud
from fraudloom.sources.tables import Tables
from tests.support import collect_by_key, payment, report, settings, write_tables

PAYMENTS, TASK_ROWS = 240, 20

PER_CARD_QUERIES = [
    "merchant_diversity",
    "account_compromise_signals",
    "score_transactions_batch",
]


@pytest.fixture
def most_tasks(spark, widest_stage):
    """Yield `widest_stage` with a low rows-per-task target configured."""
    with settings(spark, {TASK_ROWS_CONF_KEY: TASK_ROWS}):
        yield widest_stage


@pytest.mark.parametrize("name", PER_CARD_QUERIES)
def test_per_card_query_task_count_scales_with_row_count(
    spark, tmp_path, most_tasks, name
):
    payments = [payment(f"T{n}", n, card=f"C{n % 80}") for n in range(PAYMENTS)]
    all_queries()[name](
        spark, write_tables(tmp_path, card_transactions=payments)
    ).collect()
    assert most_tasks() >= PAYMENTS / TASK_ROWS


def test_session_and_report_joins_keep_partition_size_bounded(spark, tmp_path):
    indices = range(PAYMENTS)
    data_dir = write_tables(
        tmp_path,
        card_transactions=[payment(f"T{n}", n, card=f"C{n % 80}") for n in indices],
        device_fingerprints=[
            {"session_id": f"S{n}", "txn_id": f"T{n}", "is_known_device": False}
            for n in indices[::2]
        ],
        fraud_reports=[report(f"R{n}", f"T{n}") for n in indices[::3]],
    )
    tables = Tables(spark, data_dir)
    large_table_conf = {
        TASK_ROWS_CONF_KEY: TASK_ROWS,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, large_table_conf):
        signals_df = compute_compromise_signals(tables.transactions, tables.sessions)
        labelled_df = with_fraud(signals_df, tables.reports).withColumn(
            "task", F.spark_partition_id()
        )
        rows_by_txn_id = collect_by_key(
            labelled_df, "txn_id", "task", "unknown_device", "is_fraud"
        )
    flags = {txn_id: row[1:] for txn_id, row in rows_by_txn_id.items()}
    assert flags == {f"T{n}": (n % 2 == 0, n % 3 == 0) for n in indices}
    assert (
        max(
            Counter(
                partition_id for partition_id, *_ in rows_by_txn_id.values()
            ).values()
        )
        <= 2 * TASK_ROWS
    )


def test_key_spanning_multiple_tasks_is_hot_even_below_average_partition_size(spark):
    df = spark.range(1000).withColumn("key", F.greatest("id", F.lit(99)))
    with settings(spark, {HOT_ROWS_CONF_KEY: 10, TASK_ROWS_CONF_KEY: TASK_ROWS}):
        assert df.filter(hot_key_filter(df, ["key"])).count() == 100


def test_hot_key_slice_count_scales_with_row_count(spark, most_tasks):
    def count_earlier_rows(timeline, subset_df):
        return timeline.timed_sums(subset_df, earlier=sum_strictly_earlier(F.lit(1)))

    df = spark.range(PAYMENTS, numPartitions=1).withColumn("key", F.lit("hot"))
    with settings(spark, {HOT_ROWS_CONF_KEY: 10}):
        counts_df = transform_timelines(df, ["key"], ["id"], count_earlier_rows)
    assert collect_by_key(counts_df, "id", "earlier") == {n: n for n in range(PAYMENTS)}
    assert most_tasks() >= 2 * PAYMENTS / TASK_ROWS
