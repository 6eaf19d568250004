"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and path lengths halve in each iteration. Each neighbourhood's minimum is computed by
aggregation, so no neighbourhood is collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tidemark.operators.skew import skew_join
from tidemark.operators.staging import is_broadcastable, stage


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root (smallest node)."""
    high = greatest(src_col, dst_col).alias("high")
    low = least(src_col, dst_col).alias("low")
    edges = stage(
        pairs.where(col(src_col) != col(dst_col)).select(high, low).distinct()
    )
    while not _is_star_forest(edges):
        relinked = _large_star(edges)
        edges = stage(
            _small_star(relinked if is_broadcastable(edges) else stage(relinked))
        )
    return edges.toDF("node", "component")


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min(edges["low"]).alias("lowest")
    )
    return skew_join(edges, min_neighbours, endpoint_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = _with_min_neighbour(edges, "high")
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
