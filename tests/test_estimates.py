"""Tests that sketches and samples stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fraudloom.plans.behaviour.monthly import (
    estimate_distinct_merchants,
    merchant_diversity_approx,
)
from fraudloom.plans.modelling.imbalance import stratified_sample
from fraudloom.plans.risk.amounts import (
    PERCENTILES,
    amount_ranges_approx,
    estimate_merchant_percentiles,
)
from fraudloom.statements import load_sql_statement
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    collect_rows,
    run_sql,
    settings,
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def payments(data_dir):
    return run_sql(data_dir, load_sql_statement("labelled_payments"))


def test_distinct_merchant_estimates_are_within_tolerance(spark, data_dir, payments):
    merchants = defaultdict(set)
    for row in payments:
        if row["card_id"] and row["txn_time"]:
            for time_span in (row["txn_time"].strftime("%Y-%m"), "all"):
                merchants[row["card_id"], time_span] |= {row["merchant_id"]} - {None}
    estimates = collect_rows(merchant_diversity_approx(spark, data_dir))
    assert len(estimates) == len(merchants)
    for row in estimates:
        exact_count = len(merchants[row["card_id"], row["time_span"]])
        assert row["merchant_estimate"] == pytest.approx(exact_count, rel=0.1)


def test_percentile_estimates_are_within_rank_error(spark, data_dir, payments):
    amounts = defaultdict(list)
    for row in payments:
        if row["merchant_id"] is not None and (row["amount"] or 0) > 0:
            amounts[row["merchant_id"]].append(row["amount"])
    estimates = collect_rows(amount_ranges_approx(spark, data_dir))
    assert len(estimates) == len(amounts)
    for row in estimates:
        sorted_amounts = sorted(amounts[row["merchant_id"]])
        assert row["txn_count"] == len(sorted_amounts)
        for name, quantile in PERCENTILES.items():
            min_rank = bisect_left(sorted_amounts, row[name]) + 1
            max_rank = bisect_right(sorted_amounts, row[name])
            error = 0.001 * len(sorted_amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - error
                <= quantile * len(sorted_amounts)
                <= max_rank + error
            )


def test_sketches_are_accurate_for_a_single_hot_key(spark):
    row_count = 200_000
    id_col = F.col("id").cast("string")
    df = spark.range(1, row_count + 1, numPartitions=8).withColumns(
        {
            "txn_id": id_col,
            "card_id": F.lit("A"),
            "txn_time": F.lit(at()),
            "amount": F.col("id").cast("decimal(12,2)"),
        }
    )
    merchant_counts_df = estimate_distinct_merchants(
        df.withColumn("merchant_id", id_col)
    )
    estimates = collect_by_key(merchant_counts_df, "time_span", "merchant_estimate")
    assert estimates == pytest.approx({"2025-03": row_count, "all": row_count}, rel=0.1)
    (percentiles,) = collect_rows(
        estimate_merchant_percentiles(df.withColumn("merchant_id", F.lit("M")))
    )
    for name, quantile in PERCENTILES.items():
        assert (
            abs(percentiles[name] - Decimal(quantile * row_count))
            <= 0.001 * row_count + 1
        )


def test_sample_keeps_all_fraud_and_five_percent_of_non_fraud_per_month(
    spark, data_dir, payments
):
    def count_non_fraud_by_month(rows):
        times = [row["txn_time"] for row in rows if not row["is_fraud"]]
        return Counter(time and time.month for time in times) + Counter(all=len(times))

    def get_fraud_ids(rows):
        return sorted(row["txn_id"] for row in rows if row["is_fraud"])

    sample = collect_rows(stratified_sample(spark, data_dir))
    assert get_fraud_ids(sample) == get_fraud_ids(payments)
    assert len({row["txn_id"] for row in sample}) == len(sample)
    assert all(row["sample_weight"] == (1 if row["is_fraud"] else 20) for row in sample)
    sampled_counts = count_non_fraud_by_month(sample)
    for month, count in count_non_fraud_by_month(payments).items():
        assert abs(sampled_counts[month] - 0.05 * count) <= 1 + 5 * math.sqrt(
            0.0475 * count
        )
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert_same_rows(collect_rows(stratified_sample(spark, data_dir)), sample)
