"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step needs only the
minimum neighbor of each node, which is an aggregate, so no task has to collect the adjacency list
of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from neighborframe.operators.keyed import null_safe_join
from neighborframe.sources.shared import checkpoint_df


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the nodes of a two-column edge list.

    ``component_id`` is the minimum id in the component; that node itself is omitted from the
    output. Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint
    are ignored.
    """
    src, dst = links.columns
    edges = links.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    edges = checkpoint_df(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_df(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS doc_id", "low AS component_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
    min_nodes = endpoints.groupBy("node").agg(F.min("low").alias("low"))
    return null_safe_join(
        edges.selectExpr("high", "low AS node"), min_nodes, ["node"]
    ).drop("node")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = null_safe_join(edges, min_nodes, ["high"])
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "high")
    nodes = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND any(node = high) AS inner_node")
    )
    return nodes.filter("inner_node").count() == 0
