"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.operators.joins import allow_skew_join
from panelflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node with the smallest id in its component as ``parent``.

    Each ``(node, parent)`` edge must point to a smaller id. A component's smallest node has no output row.
    The steps never increase the edge count, compute each minimum with a map-side combine, and repeat
    until every component is a star, which takes about log(nodes) iterations.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return allow_skew_join(
        edges.groupBy(F.col("node").alias(join_key)).agg(
            F.min("parent").alias("lowest")
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    joined = edges.join(_get_min_parents(edges, "parent"), "parent", "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent, and connect its other parents to that one."""
    joined = edges.join(_get_min_parents(edges, "node"), "node")
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).count() == 0
