"""Deduplication by key.

These operators use aggregations rather than window functions, so map-side partial aggregation
reduces the rows of hot keys before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.errors import DuplicateKeyError
from fraudloom.functions.logic import ColumnOrName, as_column
from fraudloom.operators.skew import hot_key_filter, transform_by_key


def drop_copies(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by id, assuming rows that share an id are identical.

    The result is partitioned by the id, so a join on it needs no further shuffle.
    """
    return rows.dropDuplicates([id_column])


def deduplicate_hot_keys(rows: DataFrame, id_column: str) -> DataFrame:
    """Drop exact duplicates only for ids frequent enough to overload a task.

    Ahead of a highly selective join, full deduplication would waste a shuffle.
    """
    is_hot = hot_key_filter(rows, [id_column])
    return (
        rows
        if is_hot is None
        else rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Run `distinct` with partitions sized by row count, deduplicating hot rows map-side."""
    return transform_by_key(rows, rows.columns, DataFrame.distinct)


def nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Build ascending, nulls-last sort expressions for `first_per_key`."""
    return [
        expr for column in map(as_column, columns) for expr in (column.isNull(), column)
    ]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, in ascending order of `order_by`."""
    return _select_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, in ascending order of `order_by`."""
    return _select_per_key(rows, keys, order_by, F.max_by)


def _select_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(*[name for name in rows.columns if name not in keys])
    selected = rows.groupBy(*keys).agg(
        agg_fn(value_struct, F.struct(*order_by)).alias("winner")
    )
    return selected.select(*keys, "winner.*").select(*rows.columns)


def distinct_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the distinct non-null values of each non-key column, per key.

    The non-key columns must share a type. Multiple `count_distinct` aggregates would shuffle every
    row once per column; this shuffles it once.
    """
    columns = [name for name in rows.columns if name not in keys]
    value = F.col("_value")
    column_idx = F.col("_place")
    counts = [
        F.count(F.when(column_idx == i, value)).alias(name)
        for i, name in enumerate(columns)
    ]

    def unpivot(df: DataFrame) -> DataFrame:
        return df.select(
            *keys, F.posexplode(F.array(*columns)).alias("_place", "_value")
        )

    return transform_by_key(
        rows,
        keys,
        lambda ordinary_df: unpivot(ordinary_df).distinct().groupBy(*keys).agg(*counts),
        lambda hot_df, _: distinct_rows(unpivot(hot_df)).groupBy(*keys).agg(*counts),
        fan_out=len(columns),
    )


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError` if any key value appears in more than one row."""
    duplicates = rows.groupBy(key).count().filter(F.col("count") > 1)
    duplicate_key_count, example = duplicates.agg(F.count("*"), F.min(key)).first()
    if duplicate_key_count:
        raise DuplicateKeyError(
            f"{duplicate_key_count} values of {key} are on several rows, such as {example!r}"
        )
