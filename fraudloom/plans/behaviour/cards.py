"""Window helpers for each card's time-ordered transactions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.domain import VELOCITY_SECONDS
from fraudloom.functions.times import MICROS_PER_SECOND
from fraudloom.operators.timeline import (
    DerivedColumns,
    TimeRangeSum,
    Timeline,
    transform_timelines,
    rolling_sum,
)

VELOCITY_WINDOW_MICROS = VELOCITY_SECONDS * MICROS_PER_SECOND


def has_card_and_time() -> Column:
    """Return whether `card_id` and `txn_time` are both non-null."""
    return F.col("card_id").isNotNull() & F.col("txn_time").isNotNull()


def transform_card_timelines(
    transactions: DataFrame,
    columns: Sequence[str],
    transform: Callable[[Timeline, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to each card's transactions, ordered by time and then by ID.

    `transform` receives deduplicated transactions with a non-null card and time. Their columns are
    `txn_id`, `card_id`, `txn_time`, `micros` (the time in epoch microseconds) and `columns`.
    """
    id_cols = ["txn_id", "card_id"]
    # Shuffle only one representation of the timestamp, since a task buffers every row it reads.
    projected_df = transactions.filter(has_card_and_time()).select(
        *id_cols, F.unix_micros("txn_time").alias("micros"), *columns
    )

    def transform_with_timestamp(timeline: Timeline, df: DataFrame) -> DataFrame:
        txn_time = F.timestamp_micros("micros").alias("txn_time")
        return transform(
            timeline, df.select(*id_cols, txn_time, *df.drop(*id_cols).columns)
        )

    return transform_timelines(
        projected_df,
        ["card_id"],
        ["micros", "txn_id"],
        transform_with_timestamp,
        drop_copies=True,
    )


def derive_per_card(
    transactions: DataFrame, columns: Sequence[str], *specs: DerivedColumns
) -> DataFrame:
    """Add derived columns to each card's transactions using `transform_card_timelines`."""
    return transform_card_timelines(
        transactions, columns, lambda timeline, df: timeline.derive(df, *specs)
    )


def rolling_count(window_micros: int = VELOCITY_WINDOW_MICROS) -> TimeRangeSum:
    """Define a rolling transaction count over [time - `window_micros`, time], including ties."""
    return rolling_sum(F.lit(1), window_micros)
