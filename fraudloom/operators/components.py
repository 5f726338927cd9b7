"""Connected components by alternating star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and a node's
neighbours are only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.joins import lookup_join
from fraudloom.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` with the smallest reachable node as its `component`."""
    edges = (
        df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    nodes = F.explode(F.array("high", "low")).alias("node")
    return edges.select(nodes, F.col("low").alias("component")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    new_edges = lookup_join(edges, min_neighbours, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing (high to low) edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
