"""As-of join for point-in-time lookups by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.timeline import Timeline, transform_timelines, max_preceding


def max_as_of(
    df: DataFrame,
    events: DataFrame,
    *,
    key: str,
    row_time: str,
    event_time: str,
    value: Column,
    name: str,
) -> DataFrame:
    """For each distinct row, add the maximum `value` of its key's events at or before its time.

    To get the latest event, pass a struct whose first field is the event time. The result is null
    if no event matches or the row's key or time is null. Rows and events are unioned into one
    timeline to avoid joining each row to every event of its key.
    """
    query_rows = df.withColumns(
        {
            "_time": F.unix_micros(row_time),
            "_is_row": F.lit(True),
            "_tie": F.xxhash64(*df.columns),
        }
    )
    event_rows = events.dropna(subset=[key, event_time]).select(
        key,
        F.unix_micros(event_time).alias("_time"),
        F.lit(False).alias("_is_row"),
        F.xxhash64(value).alias("_tie"),
        value.alias("_value"),
    )

    def add_running_max(timeline: Timeline, merged: DataFrame) -> DataFrame:
        return timeline.scan(merged, **{name: max_preceding("_value")})

    merged = query_rows.unionByName(event_rows, allowMissingColumns=True)
    order_by = ["_time", "_is_row", "_tie"]
    with_running_max = transform_timelines(
        merged, [key], order_by, add_running_max, drop_copies=True
    )
    return with_running_max.filter("_is_row").select(*df.columns, name)
