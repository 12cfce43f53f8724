"""Connected components by hooking and pointer jumping (after Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.storage import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Given edges as two id columns, return each non-root `node` with its component's smallest id as `parent`.

    Edges point to their smaller endpoint. In each iteration, a node keeps only its smallest parent and
    hooks its other parents to that one, and every edge jumps to its grandparent. Iteration stops when
    every component is a star, which takes a number of rounds logarithmic in the component size.
    Adjacency lists are never collected and joins run on materialized tables, so the edges of a
    high-degree node are split across tasks.
    """
    edges = _orient_edges(edge_list)
    while True:
        parent_nodes = edges.selectExpr("parent AS node", "bigint(NULL) AS parent")
        agg_exprs = (F.min("parent").alias("lowest"), F.count("*").alias("degree"))
        node_stats = edges.union(parent_nodes).groupBy("node").agg(*agg_exprs)
        active_nodes = materialize(
            node_stats.filter("lowest IS NOT NULL AND degree > 1").drop("degree")
        )
        if active_nodes.isEmpty():
            return edges
        joined_df = edges.join(active_nodes, "node", "left").join(
            active_nodes.toDF("parent", "grandparent"), "parent", "left"
        )
        edges = _orient_edges(
            joined_df.selectExpr(
                "IF(parent > lowest, lowest, node)", "coalesce(grandparent, parent)"
            )
        )


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.toDF("one", "other").filter("one != other")
    return materialize(
        edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
