"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node, the smallest node it can reach: ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b`` in any direction and order.  Each pass merges
    every node into its smallest neighbour, which leaves at most half of the nodes that still
    have links; a star is done in one pass.  Nodes without links are not in the result.
    """
    edges = stored(links.filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "component-links")
    merged: DataFrame | None = None
    while not edges.isEmpty():
        smallest = edges.unionByName(edges.selectExpr("b AS a", "a AS b")).groupBy("a").agg(F.min("b").alias("b"))
        step = stored(smallest.select(F.col("a").alias("node"), F.least("a", "b").alias("parent")), "component-parents")
        parents = step.filter("node != parent")
        left = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        moved = (
            edges.join(left, "a", "left").join(right, "b", "left")
            .select(F.coalesce("pa", "a").alias("a"), F.coalesce("pb", "b").alias("b"))
            .filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        if merged is None:
            merged = step.select("node", F.col("parent").alias("component"))
        else:
            further = step.select(F.col("node").alias("component"), "parent")
            merged = merged.join(further, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        edges = stored(moved, "component-links")
    if merged is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return merged
