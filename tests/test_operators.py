"""Operator tests against brute-force results on synthetic data where one key has half the rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudloom.errors import DuplicateKeyError
from fraudloom.operators import timeline
from fraudloom.operators.arrival_sums import sums_on_arrival
from fraudloom.operators.asof import max_as_of
from fraudloom.operators.components import connected_components
from fraudloom.operators.dedup import (
    distinct_counts,
    deduplicate_hot_keys,
    first_per_key,
    nulls_last,
    require_unique,
)
from fraudloom.operators.joins import lookup_join, unseen
from fraudloom.operators.pairs import pairs_within
from fraudloom.operators.skew import HOT_ROWS_CONF_KEY, hot_key_filter, spread
from fraudloom.session import run_concurrently
from tests.support import (
    assert_same_table,
    at,
    collect_by_key,
    make_df,
    collect_rows,
    settings,
)

EVENTS_SCHEMA = {"id": "int", "key": "string", "time": "bigint", "value": "bigint"}
SPAN = 6


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    return [
        {
            "id": event_id,
            "key": rng.choice(["hot"] * 5 + ["a", "b", "c", "", None]),
            "time": rng.randrange(-20, 20),
            "value": rng.choice([None, -3, 0, 1, 50]),
        }
        for event_id in range(300)
    ]


@pytest.fixture(params=[1_000_000, 10], ids=["whole keys", "sliced keys"])
def hot_rows(request, spark):
    with settings(spark, {HOT_ROWS_CONF_KEY: request.param}):
        yield


def place(event):
    return event["time"], event["id"]


def get_same_key_events(events, event):
    return sorted(
        (other for other in events if other["key"] == event["key"]), key=place
    )


def sum_values(events):
    return sum(event["value"] or 0 for event in events)


def get_partition_sizes(df):
    return Counter(
        row["task"]
        for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    )


def test_hot_key_filter_matches_only_keys_above_threshold(spark, events):
    df = make_df(spark, EVENTS_SCHEMA, events)
    assert hot_key_filter(df, ["key"]) is None
    with settings(spark, {HOT_ROWS_CONF_KEY: 10}):
        hot_df = df.filter(hot_key_filter(df, ["key"]))
    assert {row["key"] for row in collect_rows(hot_df)} == {"hot"}


def test_timeline_scan_computes_running_aggregates_lag_and_lead(
    spark, events, hot_rows
):
    def add_measures(key_timeline, timeline_df):
        return key_timeline.scan(
            timeline_df,
            total=timeline.sum_preceding("value"),
            most=timeline.max_preceding("value"),
            last=timeline.lag_measure("id"),
            next=timeline.lead_measure("id"),
        )

    def compute_expected(event):
        preceding = [
            other
            for other in get_same_key_events(events, event)
            if place(other) < place(event)
        ]
        following = [
            other
            for other in get_same_key_events(events, event)
            if place(other) > place(event)
        ]
        max_value = max(
            (other["value"] for other in preceding if other["value"] is not None),
            default=None,
        )
        prev_id = preceding[-1]["id"] if preceding else None
        next_id = following[0]["id"] if following else None
        return sum_values(preceding), max_value, prev_id, next_id

    df = make_df(spark, EVENTS_SCHEMA, events + events[:40])
    result_df = timeline.transform_timelines(
        df, ["key"], ["time", "id"], add_measures, drop_copies=True
    )
    actual = collect_by_key(result_df, "id", "total", "most", "last", "next")
    assert actual == {event["id"]: compute_expected(event) for event in events}


def test_range_sums_are_equal_for_tied_timestamps(spark, events, hot_rows):
    def add_sums(key_timeline, timeline_df):
        value = F.col("value")
        return key_timeline.timed_sums(
            timeline_df,
            recent=timeline.rolling_sum(value, SPAN),
            earlier=timeline.sum_strictly_earlier(value),
        )

    def compute_expected(event):
        ages = [
            (event["time"] - other["time"], other)
            for other in get_same_key_events(events, event)
        ]
        window_sum = sum_values(other for age, other in ages if 0 <= age <= SPAN)
        return window_sum, sum_values(other for age, other in ages if age > 0)

    df = make_df(spark, EVENTS_SCHEMA, events)
    result_df = timeline.transform_timelines(df, ["key"], ["time", "id"], add_sums)
    actual = collect_by_key(result_df, "id", "recent", "earlier")
    assert actual == {event["id"]: compute_expected(event) for event in events}


def test_hot_key_with_single_timestamp_is_split_across_partitions(spark):
    df = spark.range(4000).withColumns({"key": F.lit("hot"), "time": F.lit(0)})
    with settings(spark, {HOT_ROWS_CONF_KEY: 10}):
        result_df = timeline.transform_timelines(
            df,
            ["key"],
            ["time", "id"],
            lambda key_timeline, timeline_df: key_timeline.scan(
                timeline_df, before=timeline.sum_preceding(F.lit(1))
            ),
        )
    assert collect_by_key(result_df, "id", "before") == {n: n for n in range(4000)}
    assert max(get_partition_sizes(result_df).values()) < 1500


def test_as_of_join_matches_latest_event_at_or_before_row_time(spark, events, hot_rows):
    left_events = events[:200]
    right_events = events[200:]

    def make_timestamped_df(rows):
        schema = {**EVENTS_SCHEMA, "time": "timestamp"}
        null_time_row = {"id": -1, "key": "hot"}
        return make_df(
            spark,
            schema,
            [null_time_row, *[{**row, "time": at(row["time"])} for row in rows]],
        )

    def compute_expected(event):
        matches = [
            other
            for other in get_same_key_events(right_events, event)
            if other["time"] <= event["time"]
        ]
        return matches[-1]["id"] if matches and event["key"] is not None else None

    result_df = max_as_of(
        make_timestamped_df(left_events),
        make_timestamped_df(right_events),
        key="key",
        row_time="time",
        event_time="time",
        value=F.struct("time", "id"),
        name="latest",
    )
    actual = collect_by_key(
        result_df.withColumn("latest", F.col("latest.id")), "id", "latest"
    )
    assert actual == {
        -1: None,
        **{event["id"]: compute_expected(event) for event in left_events},
    }


@pytest.mark.parametrize("tile_rows", [3, 1000])
def test_each_pair_within_span_is_returned_once(spark, events, tile_rows):
    keyed_events = [event for event in events if event["key"] is not None]
    pairs_df = pairs_within(
        make_df(spark, EVENTS_SCHEMA, keyed_events),
        "key",
        "time",
        "id",
        SPAN,
        tile_rows,
    )
    assert sorted(
        (row["first"]["id"], row["second"]["id"]) for row in collect_rows(pairs_df)
    ) == sorted(
        (first["id"], second["id"])
        for first in keyed_events
        for second in get_same_key_events(keyed_events, first)
        if place(first) < place(second) and second["time"] - first["time"] <= SPAN
    )


@pytest.mark.parametrize("span", [0, 6, 7, 8])
def test_sums_on_arrival_ignore_later_arrivals(spark, events, span):
    history = [{**event, "id": None} for event in events[:30]]
    arrivals = events[30:]

    def compute_expected(event):
        arrived_events = history + [
            other for other in arrivals if other["id"] <= event["id"]
        ]
        return sum_values(
            other
            for other in arrived_events
            if other["key"] == event["key"]
            and 0 <= event["time"] - other["time"] <= span
        )

    df = make_df(spark, EVENTS_SCHEMA, history + arrivals).withColumn(
        "arrival", F.col("id")
    )
    result_df = sums_on_arrival(
        df,
        key="key",
        time="time",
        row_id="id",
        arrival=["arrival"],
        span=span,
        values=["value"],
    )
    assert collect_by_key(result_df, "id", "value") == {
        event["id"]: compute_expected(event) for event in arrivals
    }


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = [f"n{n:03}" for n in random.Random(7).sample(range(80), 80)]
    star = [f"s{n:03}" for n in range(40)]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[-1], node) for node in star],
        ("alone", "alone"),
    ]
    edges_df = make_df(
        spark, {"a": "string", "b": "string"}, [{"a": a, "b": b} for a, b in edges * 2]
    )
    actual = collect_by_key(
        connected_components(edges_df, "a", "b"), "node", "component"
    )
    assert actual == dict.fromkeys(chain, "n000") | dict.fromkeys(star, "s000")


def test_distinct_counts_skip_nulls(spark, events, hot_rows):
    def count_distinct(event, column):
        return len(
            {other[column] for other in get_same_key_events(events, event)} - {None}
        )

    df = make_df(spark, EVENTS_SCHEMA, [*events, {"key": "blank"}]).drop("id")
    actual = collect_by_key(distinct_counts(df, ["key"]), "key", "time", "value")
    assert actual.pop("blank") == (0, 0)
    assert actual == {
        row["key"]: (count_distinct(row, "time"), count_distinct(row, "value"))
        for row in events
    }


def test_deduplicates_only_hot_keys(spark, events):
    df = make_df(spark, EVENTS_SCHEMA, events + events[:1] * 200 + events[1:2])
    with settings(spark, {HOT_ROWS_CONF_KEY: 10}):
        result_rows = collect_rows(deduplicate_hot_keys(df, "id"))
    assert sorted(row["id"] for row in result_rows) == sorted([1, *range(300)])


def test_first_per_key_with_nulls_last_prefers_non_null_values(spark):
    rows = [
        {"id": 1, "key": "a"},
        {"id": 2, "key": "a", "value": 9},
        {"id": 3, "key": None},
    ]
    deduplicated_df = first_per_key(
        make_df(spark, EVENTS_SCHEMA, rows), ["key"], nulls_last("value")
    )
    assert collect_by_key(deduplicated_df, "key", "id") == {"a": 2, None: 3}


def test_require_unique_raises_on_duplicate_keys(spark, events):
    require_unique(make_df(spark, EVENTS_SCHEMA, events), "id")
    with pytest.raises(DuplicateKeyError, match="2 values of id"):
        require_unique(make_df(spark, EVENTS_SCHEMA, events + events[:2]), "id")


def test_anti_join_keeps_rows_with_null_keys(spark, events):
    existing_df = make_df(
        spark, EVENTS_SCHEMA, [{"key": key} for key in ("hot", "hot", "", None)]
    )
    unmatched_rows = collect_rows(
        unseen(make_df(spark, EVENTS_SCHEMA, events), existing_df, "key")
    )
    assert {row["key"] for row in unmatched_rows} == {"a", "b", "c", None}


def test_lookup_join_splits_hot_key_when_broadcast_is_disabled(spark):
    join_key = (
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500).cast("string")
    )
    df = spark.range(40_000, numPartitions=10).withColumn("key", join_key)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 20,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, large_table_conf):
        partition_sizes = get_partition_sizes(
            lookup_join(df, df.groupBy("key").count(), "key")
        )
    assert partition_sizes.total() == 40_000
    assert max(partition_sizes.values()) < 10_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_balances_hot_and_null_keys_without_aqe(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 2).when(
        F.col("id") % 3 == 1, F.col("id") % 1000
    )
    df = spark.range(30_000, numPartitions=5).withColumn("key", join_key)
    dimension_df = spark.range(0, 1000, 2).selectExpr(
        "id AS key", "nullif(id, 4) AS detail"
    )
    no_aqe_conf = {
        HOT_ROWS_CONF_KEY: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, no_aqe_conf):
        joined_df = lookup_join(df, dimension_df, "key", how)
        partition_sizes = sorted(get_partition_sizes(joined_df).values())
        actual = joined_df.toArrow()
    assert partition_sizes[-1] < 3 * partition_sizes[len(partition_sizes) // 2]
    assert_same_table(
        actual, df.join(dimension_df, "key", how).select(joined_df.columns).toArrow()
    )


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        len(get_partition_sizes(spread(spark.range(1000, numPartitions=1))))
        == parallelism
    )
    assert (
        len(
            get_partition_sizes(
                spread(spark.range(1000, numPartitions=parallelism + 1))
            )
        )
        == parallelism + 1
    )
