"""Exact, skew-safe window computations that never send all rows of a hot key to one task.

A window partitioned by card sorts all payments of a card in one task, and a corporate card can
account for a large share of the table. `transform_timelines` therefore splits the keys:

* regular keys use standard windows that share a single shuffle (`Timeline`);
* hot keys are range-partitioned. Each partition is windowed independently, then merged with
  partial aggregates from the other partitions (`PartitionedTimeline`).

Rolling sums are computed as the difference of two cumulative sums. Spark's sliding frames would
re-aggregate the whole frame for every row, which is quadratic for a high-volume key.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fraudloom.functions.logic import ColumnOrName, as_column, alias_columns
from fraudloom.operators.dedup import distinct_rows
from fraudloom.operators.skew import (
    get_shuffle_partitions,
    estimate_task_count,
    transform_by_key,
)
from fraudloom.sources.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window computation over a key's ordered rows that can be merged across partitions.

    `over` evaluates it over a window of either rows or partial aggregates. `summarize` builds a
    partition's partial aggregate from its values and sort keys. `merge` combines the
    within-partition result with the cross-partition result, which is null if the key spans only
    one partition.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_preceding(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the sum over all preceding rows, or 0 if there are none."""
    return WindowMeasure(
        as_column(value),
        over=lambda values, window: _coalesce_zero(
            F.sum(values).over(_preceding_rows_frame(window))
        ),
        summarize=lambda values, _: F.sum(values),
        merge=lambda local_sum, offset: local_sum + _coalesce_zero(offset),
    )


def max_preceding(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the maximum non-null value over all preceding rows."""
    return WindowMeasure(
        as_column(value),
        over=lambda values, window: F.max(values).over(_preceding_rows_frame(window)),
        summarize=lambda values, _: F.max(values),
        merge=F.greatest,
    )


def lag_measure(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the previous row's value. Wrap nullable values in a struct."""
    return WindowMeasure(
        as_column(value),
        over=lambda values, window: F.lag(values).over(window),
        summarize=F.max_by,
        merge=F.coalesce,
    )


def lead_measure(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the next row's value. Wrap nullable values in a struct."""
    return WindowMeasure(
        as_column(value),
        over=lambda values, window: F.lead(values).over(window),
        summarize=F.min_by,
        merge=F.coalesce,
    )


@dataclass(frozen=True)
class DerivedColumns:
    """Derived column expressions and the window measures they reference by name."""

    measures: Mapping[str, WindowMeasure]
    columns: Mapping[str, Column]


# Maps a delay to the integer delta that each row adds to a sum, effective at its time + delay.
TimeRangeSum = dict[int, Column]


def rolling_sum(
    value: Column, window_size: int, evicted_value: Column | None = None
) -> TimeRangeSum:
    """Define a rolling sum over the inclusive range [time - `window_size`, time].

    `evicted_value` is subtracted when a row leaves the window and defaults to `value`.
    """
    return {
        0: value,
        window_size + 1: -(value if evicted_value is None else evicted_value),
    }


def sum_strictly_earlier(value: Column) -> TimeRangeSum:
    """Define a cumulative sum over rows with a strictly earlier timestamp."""
    return {1: value}


@dataclass(frozen=True)
class Timeline:
    """Partition keys and sort order for windows: an integer timestamp, then tie-breakers."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def per(self, *extra_keys: str) -> "Timeline":
        """Return a timeline with additional partition keys and the same sort order."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add a column for each measure."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        measure_cols = {
            name: measure.over(measure.value, window)
            for name, measure in measures.items()
        }
        return df.withColumns(measure_cols)

    def derive(self, df: DataFrame, *specs: DerivedColumns) -> DataFrame:
        """Add the derived columns of all specs in a single scan."""
        measures = {
            name: measure for spec in specs for name, measure in spec.measures.items()
        }
        columns = {name: expr for spec in specs for name, expr in spec.columns.items()}
        return self.scan(df, **measures).withColumns(columns).drop(*measures)

    def attach(
        self, df: DataFrame, dimension_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Left join a dimension table that is unique on the timeline's key."""
        return df.join(dimension_df, join_key, "left")

    def timed_sums(self, df: DataFrame, **sums: TimeRangeSum) -> DataFrame:
        """Add a column for each time-range sum. Rows with equal timestamps get equal values."""
        window = Window.partitionBy(*self.keys).orderBy(self.order[0])

        def build_cumulative_sum(delay: int, value: Column) -> Column:
            frame = window.rangeBetween(Window.unboundedPreceding, -delay)
            return _coalesce_zero(F.sum(value).over(frame))

        sum_cols = {
            name: reduce(
                operator.add, [build_cumulative_sum(*term) for term in terms.items()]
            )
            for name, terms in sums.items()
        }
        # Sort by the full ordering so that a subsequent scan can skip its own sort.
        return df.sortWithinPartitions(*self.keys, *self.order).withColumns(sum_cols)


@dataclass(frozen=True)
class PartitionedTimeline(Timeline):
    """A timeline that range-partitions rows evenly across tasks, regardless of key skew.

    `row_count` is an estimate used to scale the number of partitions.
    """

    row_count: float

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        spark = df.sparkSession
        num_partitions = max(
            get_shuffle_partitions(spark), estimate_task_count(spark, self.row_count)
        )
        partitioned_df = (
            df.repartitionByRange(num_partitions, *self.keys, *self.order)
            .withColumn("_slice", F.spark_partition_id())
            .repartitionById(num_partitions, "_slice")
        )
        # Range bounds are resampled on every evaluation, so materialize to keep partitions stable.
        local_measures = {
            f"_within_{name}": measure for name, measure in measures.items()
        }
        scanned_df = materialize(
            Timeline(("_slice", *self.keys), self.order).scan(
                partitioned_df, **local_measures
            )
        )

        merged_cols = {
            name: measure.merge(F.col(f"_within_{name}"), F.col(f"_across_{name}"))
            for name, measure in measures.items()
        }
        join_condition = F.struct("_slice", *self.keys) == F.col("_part")
        return (
            scanned_df.join(
                F.broadcast(self._across_slices(scanned_df, measures)),
                join_condition,
                "left",
            )
            .withColumns(merged_cols)
            .select(*dict.fromkeys([*df.columns, *measures]))
        )

    def attach(
        self, df: DataFrame, dimension_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Broadcast join the matching dimension rows; there are fewer hot keys than tasks."""
        matched_df = dimension_df.join(
            F.broadcast(df.select(join_key).distinct()), join_key, "left_semi"
        )
        return df.join(F.broadcast(matched_df), join_key, "left")

    def _across_slices(
        self, df: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the cross-partition results for each `_part`, a (partition, key) pair.

        Only the first and last key of a partition can span other partitions, so the result has
        at most two rows per task.
        """
        sort_key = F.struct(*self.order)
        key_window = Window.partitionBy(*self.keys)
        partial_aggs, cross_partition_cols = {}, {}
        for name, measure in measures.items():
            partial_aggs[f"_all_{name}"] = measure.summarize(measure.value, sort_key)
            cross_partition_cols[f"_across_{name}"] = measure.over(
                F.col(f"_all_{name}"), key_window.orderBy("_slice")
            )
        return (
            df.groupBy("_slice", *self.keys)
            .agg(*alias_columns(partial_aggs))
            .withColumns(
                {**cross_partition_cols, "_parts": F.count("*").over(key_window)}
            )
            .filter(F.col("_parts") > 1)
            .select(
                F.struct("_slice", *self.keys).alias("_part"), *cross_partition_cols
            )
        )

    def timed_sums(self, df: DataFrame, **sums: TimeRangeSum) -> DataFrame:
        """Explode each term into a delta event at its effective time and take a cumulative sum.

        Delta events sort before data rows with the same timestamp.
        """
        time_col, *tie_breakers = self.order
        delays = sorted({delay for terms in sums.values() for delay in terms})
        payload_cols = [
            name for name in df.columns if name not in (*self.keys, *self.order)
        ]

        def build_event(delay: int, is_data_row: bool) -> Column:
            deltas = {
                f"_change_{name}": (
                    F.lit(0) if is_data_row else terms.get(delay, F.lit(0))
                )
                for name, terms in sums.items()
            }
            return F.struct(
                (F.col(time_col) + delay).alias(time_col),
                F.lit(is_data_row).alias("_is_row"),
                *[
                    F.when(F.lit(is_data_row), F.col(name)).alias(name)
                    for name in payload_cols
                ],
                *[delta.cast("bigint").alias(name) for name, delta in deltas.items()],
            )

        event_array = F.array(
            build_event(0, True), *[build_event(delay, False) for delay in delays]
        )
        events_df = df.select(*self.keys, *tie_breakers, F.inline(event_array))
        cumulative_sums = {name: sum_preceding(f"_change_{name}") for name in sums}
        event_count = self.row_count * (1 + len(delays))
        event_timeline = replace(
            self, order=(time_col, "_is_row", *tie_breakers), row_count=event_count
        )
        summed_df = event_timeline.scan(events_df, **cumulative_sums)
        return summed_df.filter("_is_row").select(*df.columns, *sums)


def transform_timelines(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[Timeline, DataFrame], DataFrame],
    drop_copies: bool = False,
) -> DataFrame:
    """Apply `transform(timeline, df)` to regular and hot keys separately and union the results.

    `order_by` must be unique within a key, except for exact duplicates, which `drop_copies` removes.
    """
    timeline_args = ("_hash", *keys), tuple(order_by)

    def apply_transform(timeline: Timeline, subset_df: DataFrame) -> DataFrame:
        # Sort on a hash first: IDs share a prefix, and Spark's fast sort path only compares prefixes.
        return transform(
            timeline, subset_df.withColumn("_hash", F.xxhash64(*keys))
        ).drop("_hash")

    def transform_regular_keys(regular_df: DataFrame) -> DataFrame:
        return apply_transform(
            Timeline(*timeline_args),
            regular_df.distinct() if drop_copies else regular_df,
        )

    def transform_hot_keys(hot_df: DataFrame, row_count: float) -> DataFrame:
        return apply_transform(
            PartitionedTimeline(*timeline_args, row_count),
            distinct_rows(hot_df) if drop_copies else hot_df,
        )

    return transform_by_key(df, keys, transform_regular_keys, transform_hot_keys)
