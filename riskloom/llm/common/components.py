"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common.frames import materialize_compacted


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the ``(node, root)`` edges to the smallest node in its component.

    The component roots themselves get no row. Neighbourhoods are only aggregated to their minimum and
    each iteration is materialized, so neither a large component nor a long chain overloads one task.
    """
    edges = materialize_compacted(_canonicalise_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize_compacted(_small_star(_large_star(edges)))
    return edges


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping self-loops and duplicates."""
    oriented = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return oriented.where("node <> root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, has_root)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(has_root) - min(has_root) AS n"))
        .where("n > 0")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return (
        edges.join(min_roots, "root", "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_edges = edges.join(min_roots, "node").selectExpr(
        "explode(array(node, root)) AS node", "lowest AS root"
    )
    return _canonicalise_edges(new_edges)
