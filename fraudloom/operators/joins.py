"""Joins that handle skewed keys and oversized partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.operators.skew import hot_key_filter, estimate_shuffle_partitions

# Whether each join type keeps matched rows (True) or unmatched rows (False).
_NEEDS_MATCH = {"inner": True, "left_semi": True, "left_anti": False}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _opaque_key(key: str) -> Column:
    """Return an expression equal to the key that the optimizer does not recognize as the key."""
    return F.greatest(key, key)


def _join_with_isolated_shuffle(
    df: DataFrame, dimension: DataFrame, key: str, how: str
) -> DataFrame:
    """Join with a shuffle no other operator relies on, so AQE can still split skewed partitions."""
    right = dimension.withColumn("_key", _opaque_key(key)).drop(key)
    joined = df.join(right, F.col(key) == F.col("_key"), how)
    return joined.drop("_key").withColumn(key, _opaque_key(key))


def _skew_join(
    df: DataFrame, dimension: DataFrame, key: str, how: str, is_hot: Column
) -> DataFrame:
    row_id = next((name for name in df.columns if name != key), key)
    dim_struct = F.struct(*dimension.columns)
    ordinary_dim = dimension.filter(~is_hot).select(
        F.col(key).alias("_key"),
        F.xxhash64(key).alias("_lane"),
        dim_struct.alias("_ordinary"),
    )
    hot_dim = dimension.filter(is_hot).select(
        F.col(key).alias("_hot_key"), dim_struct.alias("_hot")
    )
    salt = F.when(is_hot, F.xxhash64(row_id)).otherwise(F.xxhash64(key))
    joined = df.join(
        ordinary_dim, (salt == F.col("_lane")) & (F.col(key) == F.col("_key")), "left"
    )
    joined = joined.join(F.broadcast(hot_dim), F.col(key) == F.col("_hot_key"), "left")
    match = F.coalesce("_ordinary", "_hot")
    if how in _NEEDS_MATCH:
        joined = joined.filter(match.isNotNull() == _NEEDS_MATCH[how])
    dim_columns = (
        [name for name in dimension.columns if name != key]
        if how in ("left", "inner")
        else []
    )
    return joined.select(
        *df.columns, *[match[name].alias(name) for name in dim_columns]
    )


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a dimension table that has one row per key, handling key skew.

    Rows with hot keys, which can include null, are salted across all tasks by the first non-key
    column, which should be the row id. Only the dimension rows for those keys are broadcast, and
    there are fewer of them than tasks. Hot key detection is skipped if either side is
    broadcastable. If `df` is expensive to compute, pass a stored table with a similar key
    distribution as `keys_like` to sample instead.
    """
    sample_source = df if keys_like is None else keys_like
    can_broadcast = _is_broadcastable(dimension) or _is_broadcastable(sample_source)
    is_hot = None if can_broadcast else hot_key_filter(sample_source, [key])
    if is_hot is None:
        return _join_with_isolated_shuffle(df, dimension, key, how)
    return _skew_join(df, dimension, key, how, is_hot)


def sized_join(
    left: DataFrame, right: DataFrame, key: str, how: str, row_count: float
) -> DataFrame:
    """Join on a non-skewed key, deriving the number of partitions from `row_count`.

    Both sides are repartitioned, since Spark would otherwise match one side to the other's lower
    partition count. Small inputs use Spark's default partitioning.
    """
    if num_partitions := estimate_shuffle_partitions(left.sparkSession, row_count):
        left = left.repartition(num_partitions, key)
        right = right.repartition(num_partitions, key)
    return left.join(right, key, how)


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return rows of `left` whose key exists in `right`. Both sides may have duplicate keys."""
    return lookup_join(left, right.select(key).distinct(), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return rows of `left` whose key is null or has no match in `right`."""
    return lookup_join(left, right.select(key).distinct(), key, "left_anti")


def unseen(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Run `anti_join` against a much larger table, which a small batch scans but never shuffles."""
    return anti_join(incoming, semi_join(stored, incoming, key), key)
