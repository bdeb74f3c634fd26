"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.session import truncate_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = edges.join(min_neighbours, "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the edge list (`a`, `b`) with its `component`, the minimum connected node.

    The minimum node of each component is omitted. The iteration count is logarithmic in the length
    of the longest path, the edge count never increases, and no adjacency lists are collected.
    """
    canonical_edges = input_edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = truncate_lineage(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = truncate_lineage(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")
