"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step
aggregates a minimum per node and joins it back, so adjacency lists are never collected, and the number
of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.llm.joins import join_aggregate
from rimcast.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest reachable node, given a two-column integer edge list.

    The smallest node of each component is omitted. Edges with a null endpoint are ignored.
    """
    src_col, dst_col = edge_list.columns
    oriented = edge_list.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(oriented.filter("high > low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_aggregate(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return join_aggregate(edges, min_neighbours, "high").selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND degree > 1").count() == 0
