"""Data skew tests: a hot card increases task count, not task size. All payments are synthetic."""

from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from fraudloom.operators.dedup import distinct_rows
from fraudloom.operators.skew import HOT_ROWS_CONF_KEY, TASK_ROWS_CONF_KEY
from fraudloom.plans.behaviour.monthly import merchant_diversity, trailing_monthly_spend
from fraudloom.plans.detection.scoring import batch_scores
from fraudloom.sources.tables import Tables
from fraudloom.streaming.deviation import compute_spending_baselines
from tests.support import at, collect_by_key, payment, settings, write_tables

PAYMENTS, TASK_ROWS = 240, 20


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {HOT_ROWS_CONF_KEY: 10, TASK_ROWS_CONF_KEY: TASK_ROWS}):
        yield


@pytest.fixture
def busy_dir(tmp_path):
    """Write payments of amount n at second n for one card, duplicating every tenth row."""
    rows = [
        payment(f"T{n}", n, amount=n, merchant_id=f"M{n % 7}") for n in range(PAYMENTS)
    ]
    return write_tables(tmp_path, card_transactions=rows + rows[::10])


@pytest.fixture
def fleet_dir(tmp_path):
    """Write payments of amount n at second n, cycling over four cards; duplicate the first 20."""
    rows = [payment(f"T{n}", n, card=f"C{n % 4}", amount=n) for n in range(PAYMENTS)]
    return write_tables(tmp_path, card_transactions=rows + rows[:20])


def add_partition_id(df):
    return df.withColumn("task", F.spark_partition_id())


def max_partition_size(df, key="txn_id"):
    return max(Counter(collect_by_key(df, key, "task").values()).values())


def test_distinct_rows_bounds_partition_size(spark):
    skewed_id = F.when(F.col("id") < PAYMENTS, F.col("id"))
    df = add_partition_id(
        distinct_rows(spark.range(1000).select(skewed_id.alias("id")))
    )
    assert set(collect_by_key(df, "id", "task")) == {None, *range(PAYMENTS)}
    assert max_partition_size(df, "id") <= 2 * TASK_ROWS


def test_merchant_diversity_splits_hot_card_across_tasks(spark, busy_dir, widest_stage):
    diversity_df = merchant_diversity(spark, busy_dir)
    actual = collect_by_key(
        diversity_df, "card_id", "txn_count", "merchant_count", "country_count"
    )
    assert actual == {"A": (PAYMENTS, 7, 0)}
    assert widest_stage() >= PAYMENTS / TASK_ROWS


def test_monthly_spend_splits_hot_card_across_tasks(spark, busy_dir, widest_stage):
    actual = collect_by_key(
        trailing_monthly_spend(spark, busy_dir), "card_id", "month_spend"
    )
    assert actual == {"A": sum(range(PAYMENTS))}
    assert widest_stage() >= PAYMENTS / TASK_ROWS


def test_spending_baselines_split_hot_card_across_tasks(spark, busy_dir, widest_stage):
    baselines_df = compute_spending_baselines(Tables(spark, busy_dir).transactions)
    actual = collect_by_key(baselines_df, "card_id", "baseline_count", "mean")
    assert actual == {"A": (PAYMENTS, (PAYMENTS - 1) / 2)}
    assert widest_stage() >= PAYMENTS / TASK_ROWS


@pytest.mark.parametrize("cards", [[None], ["C0"], [f"C{n}" for n in range(PAYMENTS)]])
def test_scoring_bounds_partition_size_for_null_timestamps(spark, tmp_path, cards):
    card_by_txn = {f"T{n}": cards[n % len(cards)] for n in range(PAYMENTS)}
    rows = [payment(txn_id, None, card) for txn_id, card in card_by_txn.items()]
    data_dir = write_tables(
        tmp_path,
        card_transactions=rows + rows[::10],
        customer_profiles=[
            {"customer_id": "U", "card_id": "C0", "avg_monthly_spend": 1}
        ],
    )
    tables = Tables(spark, data_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scores_df = add_partition_id(batch_scores(tables.transactions, tables.profiles))
        expected = {
            txn_id: ["over_spend"] * (card == "C0")
            for txn_id, card in card_by_txn.items()
        }
        assert collect_by_key(scores_df, "txn_id", "triggered_rules") == expected
        assert max_partition_size(scores_df) <= 2 * TASK_ROWS
