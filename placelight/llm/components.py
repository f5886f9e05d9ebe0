"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelight.operators.joins import lookup
from placelight.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``(left, right)`` pairs to ``root``, its component's smallest node.

    Roots have no row of their own. The iteration count is logarithmic in the longest path. Each
    iteration uses min aggregations and salted joins, so nodes of any degree are supported.
    """
    edges = pairs.filter(F.col("left") != F.col("right")).select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _hook_to_min_root(
            materialize(_shortcut_edges(edges).distinct(), "edges")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "end")
    )
    vertex_stats = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("edges")
    )
    return vertex_stats.filter("is_node = 1 AND edges > 1").count() == 0


def _min_roots(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_col)).agg(
        F.min("root").alias("lowest")
    )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum root, if it has one."""
    joined = lookup(edges, _min_roots(edges, "root"), ["root"], spread_by=["node"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _hook_to_min_root(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    joined = lookup(edges, _min_roots(edges, "node"), ["node"], spread_by=["root"])
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("root"))
