"""Point-in-time rolling sums for rows that arrive out of event-time order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.timeline import Timeline, transform_timelines, sum_preceding


def sums_on_arrival(
    df: DataFrame,
    *,
    key: str,
    time: str,
    row_id: str,
    arrival: Sequence[str],
    span: int,
    values: Sequence[str],
) -> DataFrame:
    """Compute per-key rolling sums of `values` over rows that arrived no later than each row.

    The window is [time - span, time], where `time` is an integer column. Rows with a null id and
    arrival represent history: they count as already arrived and produce no output row.

    A single window function cannot order by both event time and arrival, and a self-join would be
    quadratic. Instead, time is split into dyadic intervals: aligned blocks of 1, 2, 4, ... units.
    Each row updates the block containing it at every level, and queries at most two blocks per
    level that together cover its window exactly. Each block then only needs a running sum in
    arrival order.
    """
    event_time = F.col(time)

    def build_event(level: int, block: Column, is_query: bool) -> Column:
        return F.struct(
            F.lit(level).alias("_level"),
            block.alias("_block"),
            F.lit(is_query).alias("_reads"),
        )

    def build_level_events(level: int) -> list[Column]:
        start = F.shiftright(event_time - span + (2**level - 1), level)
        end = F.shiftright(event_time + 1, level)
        can_query = F.col(row_id).isNotNull() & (start < end)
        return [
            build_event(level, F.shiftright(event_time, level), is_query=False),
            build_event(
                level,
                F.when(can_query & (start.bitwiseAND(1) == 1), start),
                is_query=True,
            ),
            build_event(
                level,
                F.when(can_query & (end.bitwiseAND(1) == 1), end - 1),
                is_query=True,
            ),
        ]

    levels = range((span + 1).bit_length())
    all_events = F.inline(
        F.array(*[event for level in levels for event in build_level_events(level)])
    )
    exploded = df.select(key, time, row_id, *arrival, *values, all_events).dropna(
        subset="_block"
    )

    def add_running_sums(timeline: Timeline, block_events: DataFrame) -> DataFrame:
        running_sums = {
            f"_{name}": sum_preceding(F.when(~F.col("_reads"), F.col(name)))
            for name in values
        }
        return timeline.scan(block_events, **running_sums)

    return (
        transform_timelines(
            exploded, [key, "_level", "_block"], [*arrival, "_reads"], add_running_sums
        )
        .filter("_reads")
        .groupBy(row_id, key, time)
        .agg(*[F.sum(f"_{name}").alias(name) for name in values])
    )
