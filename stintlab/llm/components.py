"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.llm.selection import aggregate_by_key
from stintlab.session import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (smallest reachable id) from a two-column edge list.

    The smallest id in each component is omitted. Every step is a min with partial aggregation or
    a join that Spark can split on skew, so nodes may have any degree. Each iteration is
    materialized to keep the lineage short.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = edges.filter("node != parent")
    while True:
        edges = stage(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.toDF("doc_id", "component_id")


def _find_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return aggregate_by_key(edges, "node", F.min("parent")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_parents(edges, "parent"), "parent", "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_parents(edges, "node"), "node")
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and that parent is a root."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, is_parent)"
    )
    role_count = F.sum("parents") + F.max("is_parent")
    return (
        roles.groupBy("id").agg(role_count.alias("load")).filter("load > 1").count()
        == 0
    )
