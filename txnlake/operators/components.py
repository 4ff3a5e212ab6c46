"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A step never
increases the edge count, and long paths shrink geometrically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from txnlake.operators.joins import join_on_values
from txnlake.session import materialize


def connected_components_by_links(
    memberships: DataFrame, node_col: str, link_cols: Sequence[str], component_col: str
) -> DataFrame:
    """Find connected components, treating nodes with the same values in ``link_cols`` as connected.

    Returns ``(node_col, component_col)``, where the component id is its smallest node. That node itself
    is omitted, as are isolated nodes. Nodes that share a link are connected to the smallest of them
    rather than pairwise, so n nodes on one link produce n edges.
    """
    members = materialize(
        memberships.select(*link_cols, col(node_col).alias("high")).distinct()
    )
    min_nodes = members.groupBy(*link_cols).agg(F.min("high").alias("low"))
    return connected_components(
        join_on_values(members, min_nodes, link_cols).select("high", "low"),
        node_col,
        component_col,
    )


def connected_components(
    pairs: DataFrame, node_col: str, component_col: str
) -> DataFrame:
    """Like :func:`connected_components_by_links`, but for a two-column undirected edge list."""
    oriented_edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = materialize(_distinct_oriented_edges(oriented_edges))
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias(node_col), col("low").alias(component_col))


def _distinct_oriented_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("high > low").select("high", "low").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_on_values(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = join_on_values(edges, _min_neighbours(edges), ["high"])
    return _distinct_oriented_edges(
        joined_df.select(new_high.alias("high"), col("lowest").alias("low"))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("degree")
    )
    return nodes.filter("points_down AND degree > 1").isEmpty()
