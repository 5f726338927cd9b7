"""Aggregation and join helpers that avoid single-partition shuffles and hot-key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.operators.joins import get_broadcast_threshold
from fraudloom.operators.skew import get_shuffle_partitions
from fraudloom.sources.scratch import materialize

_ROW_BYTES = 64
_LEVELS_PER_DOUBLING = 4
_TIE_BREAK_LEVELS = 16

# An aggregate function that can merge its partial results (e.g. sum or min) and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def prepare_for_text_join(
    lookup_df: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Add a hint for joining a materialized table of ids and results to the much wider text table.

    Uses a broadcast join if the estimated size is within the session's threshold, to avoid
    shuffling the text. Otherwise it is the build side of a shuffle hash join, to avoid sorting
    the text. `payload_bytes` is the size of a row's variable-width columns.
    """
    threshold = get_broadcast_threshold(lookup_df.sparkSession)
    estimated_bytes = (
        lookup_df.agg(F.sum(F.lit(_ROW_BYTES) + payload_bytes)).first()[0] or 0
    )
    return lookup_df.hint(
        "broadcast" if estimated_bytes <= threshold else "shuffle_hash"
    )


def with_key_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-key aggregates to each row. Keys must not be null.

    Unlike a plain window, this salts by `salt_by` to spread each key across all tasks. Only the
    partial aggregates, at most one per task, are merged in a single partition.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("salt", salt)
    subtotals = salted.groupBy(*keys, "salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    key_window = Window.partitionBy(*keys)
    totals = {
        name: agg_fn(name).over(key_window) for name, (agg_fn, _) in aggregates.items()
    }
    return salted.join(subtotals.withColumns(totals), [*keys, "salt"]).drop("salt")


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], **sums: Column
) -> DataFrame:
    """Add global running sums that include the current row. `order_by` must be a total order.

    Rows are range-partitioned and materialized so the sampled boundaries are stable across retries.
    Each partition is then summed by its own task, starting from an offset (one row per partition).
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("part", F.spark_partition_id())
    )
    offset_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned.groupBy("part").agg(
        *[
            F.zeroifnull(F.sum(F.sum(value)).over(offset_window)).alias(name)
            for name, value in sums.items()
        ]
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), "part")
        .repartitionById(get_shuffle_partitions(df.sparkSession), "part")
        .withColumns(
            {
                name: F.col(name) + F.sum(sums[name]).over(running_window)
                for name in sums
            }
        )
        .drop("part")
    )


def most_frequent(
    counts: DataFrame, item_col: str, limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return at most `limit` rows with the highest `count` per group, without ranking every row.

    Counts are binned into a few thousand log-scale buckets, which are selected whole, highest first.
    """
    log_bucket = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    bucket = log_bucket * _TIE_BREAK_LEVELS + F.pmod(
        F.xxhash64(item_col), F.lit(_TIE_BREAK_LEVELS)
    )
    bucketed = counts.withColumn("level", bucket)
    window = Window.partitionBy(*per).orderBy(F.desc("level"))
    running_counts = bucketed.groupBy(*per, "level").agg(
        F.sum(F.count("*")).over(window).alias("rows")
    )
    top_buckets = F.broadcast(running_counts.filter(F.col("rows") <= limit))
    return bucketed.join(top_buckets, [*per, "level"], "left_semi").select(
        *counts.columns
    )
