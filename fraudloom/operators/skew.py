"""Hot key detection and partition sizing to balance tasks under key skew or uneven input splits."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_ROWS_CONF_KEY = "spark.fraudloom.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000
TASK_ROWS_CONF_KEY = "spark.fraudloom.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS = 32
_SAMPLE_SEED = 1
# A key that fills more than this many tasks is hot regardless of its share of the table.
_ALWAYS_HOT_TASKS = 4

Transform = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_CONF_KEY, str(DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the number of tasks needed to process `row_count` rows."""
    return math.ceil(row_count / get_target_rows_per_task(spark))


class KeySample(NamedTuple):
    """Estimated row counts for ordinary and hot keys, plus the `hot_key_filter` predicate."""

    ordinary_rows: float
    hot_rows: float
    is_hot: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], hot_tasks: int = _ALWAYS_HOT_TASKS
    ) -> Self:
        """Sample the keys. A key filling over `hot_tasks` tasks is hot regardless of its share."""
        spark = df.sparkSession
        min_hot_rows = int(spark.conf.get(HOT_ROWS_CONF_KEY, str(DEFAULT_HOT_ROWS)))
        fraction = min(
            1.0, _SAMPLED_ROWS / min(min_hot_rows, get_target_rows_per_task(spark))
        )
        key_hash = F.xxhash64(*keys)
        sample_counts = (
            df.sample(fraction, _SAMPLE_SEED)
            .select(key_hash.alias("key"))
            .rollup("key")
            .count()
        )
        candidates = sample_counts.filter(
            F.col("key").isNull() | (F.col("count") > min_hot_rows * fraction)
        )
        estimated_counts = {
            value: count / fraction for value, count in candidates.collect()
        }
        total_rows = estimated_counts.pop(None, 0)
        threshold = min(
            total_rows / get_shuffle_partitions(spark),
            hot_tasks * get_target_rows_per_task(spark),
        )
        hot_counts = {
            value: count
            for value, count in estimated_counts.items()
            if count > threshold
        }
        hot_rows = sum(hot_counts.values())
        return cls(
            total_rows - hot_rows,
            hot_rows,
            key_hash.isin(sorted(hot_counts)) if hot_counts else None,
        )


def hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A key is hot if it exceeds the average partition size or fills several tasks, and also exceeds
    the row count set by `HOT_ROWS_CONF_KEY`. There are therefore fewer hot keys than tasks. Hot keys
    are estimated from a sample, so the predicate must only affect the execution strategy, never
    the result.
    """
    return KeySample.of(df, keys).is_hot


def estimate_shuffle_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Round `estimate_task_count` up to full task waves, or return None if one wave is enough."""
    tasks_per_wave = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    num_waves = math.ceil(estimate_task_count(spark, row_count) / tasks_per_wave)
    return num_waves * tasks_per_wave if num_waves > 1 else None


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition `row_count` rows by key, with up to about `get_target_rows_per_task` per task.

    Spark sizes partitions by compressed bytes and never increases their number, so chained sorts
    and aggregations could exceed task memory. For small inputs, Spark picks the partition count.
    """
    num_partitions = estimate_shuffle_partitions(df.sparkSession, row_count)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def transform_by_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Callable[[DataFrame, float], DataFrame] | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Apply a transform that processes each key independently, sharing one shuffle across its steps.

    The partition count scales with the row count times `fan_out`, the rows produced per input row.
    Rows with hot keys bypass that shuffle. They are passed to `hot_transform` with their estimated
    count if it is given, or else to `transform` without repartitioning, so that partial aggregation
    reduces them map-side. Hot key detection needs an extra scan, so `df` should be cheap to read.
    """
    # Ordinary keys are never split and may share a partition, so each must fit within one task.
    ordinary_rows, hot_rows, is_hot = KeySample.of(df, keys, hot_tasks=1)
    if is_hot is None:
        return transform(repartition_by_keys(df, keys, ordinary_rows * fan_out))
    ordinary_result = transform(
        repartition_by_keys(df.filter(~is_hot), keys, ordinary_rows * fan_out)
    )
    hot_df = df.filter(is_hot)
    return ordinary_result.unionByName(
        hot_transform(hot_df, hot_rows) if hot_transform else transform(hot_df)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores when the input has too few splits, as with gzip files."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 <= cores else df
