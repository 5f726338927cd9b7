"""Band self-join that pairs rows with the same key within a time range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.times import floor_div
from fraudloom.operators.skew import (
    get_shuffle_partitions,
    repartition_by_keys,
    estimate_task_count,
)

TILE_ROWS = 256


def pairs_within(
    df: DataFrame,
    key: str,
    time: str,
    row_id: str,
    span: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return all same-key row pairs at most `span` apart, as the structs `first` and `second`.

    Each pair is ordered by the integer `time` column, then by id. Rows are only joined within the
    same or an adjacent time bucket, so the cost is proportional to the output size rather than
    quadratic in the rows per key. Large buckets are salted into tiles that run in separate tasks.
    The input is counted to size the partitions, so it should be cheap to read.
    """
    spark, row_count = df.sparkSession, df.count()
    bucket = floor_div(time, span)
    exploded = df.select(
        key,
        F.posexplode(F.array(bucket, bucket - 1)).alias("_cells_back", "_cell"),
        F.struct("*").alias("_row"),
    )
    is_own_bucket = F.col("_cells_back") == 0
    num_tiles = F.ceil(
        F.count_if(is_own_bucket).over(Window.partitionBy(key, "_cell")) / tile_rows
    )
    bucketed = repartition_by_keys(exploded, [key, "_cell"], 2 * row_count).withColumn(
        "_tiles", num_tiles
    )
    left = (
        bucketed.filter(is_own_bucket)
        .withColumn("_tile", F.pmod(F.xxhash64(f"_row.{row_id}"), "_tiles"))
        .withColumnRenamed("_row", "first")
    )
    right = (
        bucketed.filter(F.col("_tiles") > 0)
        .withColumn("_tile", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
        .withColumnRenamed("_row", "second")
    )

    # The join output is larger than its input, so partitions must not be coalesced by input size.
    num_partitions = max(
        get_shuffle_partitions(spark),
        estimate_task_count(spark, row_count + right.count()),
    )
    join_keys = [key, "_cell", "_tile"]
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    gap = F.col(f"second.{time}") - F.col(f"first.{time}")
    in_order = (gap > 0) | (
        (gap == 0) & (F.col(f"first.{row_id}") < F.col(f"second.{row_id}"))
    )
    return joined.filter(in_order & (gap <= span)).select("first", "second")
