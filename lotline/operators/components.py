"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a chain of length n converges in about log n iterations rather than n.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lotline.operators.joins import lookup
from lotline.sources.scratch import stage, staged


def component_roots(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node in its component.

    Root nodes get no row. Each iteration releases the previous one's staged edges; the final edges stay staged.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(staged(_orient_edges(df, src_col, dst_col)))
        while not _is_star_forest(edges):
            with stack.pop_all():
                edges = stack.enter_context(staged(_small_star(_large_star(edges))))
        return stage(edges)


def _orient_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct edges directed from the larger ``node`` to the smaller ``root``, without self-loops."""
    edges = df.filter(f"{src_col} != {dst_col}")
    return edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        lookup(edges, min_neighbours, "root", "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (vertex, hangs)")
    vertex_status = endpoints.groupBy("vertex").agg(
        expr("bool_or(hangs) AND count(*) > 1 AS unsettled")
    )
    return vertex_status.filter("unsettled").isEmpty()
