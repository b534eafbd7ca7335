"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size rather than with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from bounceback.sources.scratch import stored


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("smallest")
    )
    return edges.join(min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr("neighbour AS node", "smallest AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edge_exprs = [
        "if(neighbour = smallest, node, neighbour) AS node",
        "smallest AS neighbour",
    ]
    return _with_min_neighbour(edges).selectExpr(*edge_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return nodes.where("smallest < node AND degree > 1").isEmpty()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the component's smallest node."""
    oriented_columns = greatest(src, dst).alias("node"), least(src, dst).alias(
        "neighbour"
    )
    edges = edges.select(*oriented_columns).where("node > neighbour")
    while True:
        edges = stored(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.selectExpr(
                "explode(array(node, neighbour)) AS node", "neighbour AS component"
            ).distinct()
