"""Tests that pair generation scales by adding partitions rather than increasing their size."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from fraudloom.operators.pairs import pairs_within
from fraudloom.operators.skew import TASK_ROWS_CONF_KEY
from tests.support import settings

TASK_ROWS, SPAN = 40, 10


def test_partition_size_is_bounded_with_many_keys(spark):
    df = spark.range(480).selectExpr("id", "id div 2 AS key", "id + 1 AS time")
    with settings(spark, {TASK_ROWS_CONF_KEY: TASK_ROWS}):
        pairs_df = pairs_within(df, "key", "time", "id", SPAN)
        actual = pairs_df.select(
            "first.id", "second.id", F.spark_partition_id()
        ).collect()
    assert sorted(row[:2] for row in actual) == [(n, n + 1) for n in range(0, 480, 2)]
    assert 2 * max(Counter(row[2] for row in actual).values()) <= TASK_ROWS


def test_partition_count_scales_with_tiles_in_skewed_time_bucket(spark):
    row_count, tile_rows = 40, 2
    df = spark.range(row_count).selectExpr("id", "'hot' AS key", "0L AS time")
    with settings(spark, {TASK_ROWS_CONF_KEY: TASK_ROWS}):
        pairs_df = pairs_within(df, "key", "time", "id", SPAN, tile_rows)
        pairs_df = pairs_df.select("first.id", "second.id")
        assert sorted(map(tuple, pairs_df.collect())) == list(
            combinations(range(row_count), 2)
        )
        assert (
            pairs_df.rdd.getNumPartitions()
            >= row_count * (row_count / tile_rows) / TASK_ROWS
        )
