"""Connected components for graphs made up mostly of star subgraphs, some of them very large.

Each node is linked to its smallest neighbour, the resulting trees are path-compressed, and the edges between trees form
the next, contracted graph. Two rounds at least halve the node count, and stars need just one. Every join is between
materialized tables, so Spark can split the skewed join keys of high-degree nodes across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from bounceback.llm.frames import materialize


def with_component(
    df: DataFrame, node_col: str, components_df: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of the node in ``node_col``, defaulting to the node itself."""
    lookup_df = components_df.selectExpr(
        f"node AS {node_col}", "component AS _component"
    )
    return (
        df.join(lookup_df, node_col, "left")
        .withColumn(output_col, coalesce("_component", node_col))
        .drop("_component")
    )


def compose_components(components_df: DataFrame, contracted_df: DataFrame) -> DataFrame:
    """Compose two component mappings, where the nodes of ``contracted_df`` are the components of ``components_df``."""
    return materialize(
        contracted_df.unionByName(
            with_component(components_df, "component", contracted_df, "component")
        )
    )


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    while True:
        grandparents_df = materialize(
            with_component(parents_df, "component", parents_df, "above")
        )
        parents_df = grandparents_df.selectExpr("node", "above AS component")
        if grandparents_df.where("above != component").isEmpty():
            return parents_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable from it. Those root nodes are omitted.

    ``edges_df`` has the columns ``one`` and ``other``. Edges are undirected and may contain duplicates.
    """
    oriented_df = edges_df.where("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS component"
    )
    oriented_df = materialize(oriented_df)
    if oriented_df.isEmpty():
        return oriented_df.limit(0)
    roots_df = _compress_paths(
        materialize(
            oriented_df.groupBy("node").agg(F.min("component").alias("component"))
        )
    )
    root_edges_df = with_component(
        with_component(oriented_df, "node", roots_df, "one"),
        "component",
        roots_df,
        "other",
    )
    contracted_df = connected_components(
        root_edges_df.select("one", "other").where("one != other").distinct()
    )
    return (
        roots_df
        if contracted_df.isEmpty()
        else compose_components(roots_df, contracted_df)
    )
