"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollview.session import stored


def _hang_on_least(near: DataFrame) -> DataFrame:
    """(node, near) pairs with the least node around each ``node``, itself included."""
    least = near.groupBy("node").agg(F.min("near").alias("least")).select(F.col("node").alias("of"), F.least("node", "least").alias("least"))
    return near.join(least, F.col("node") == F.col("of")).select("node", "near", "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node of ``edges`` (a, b); the root is the least node of its component.

    Each round hangs the larger neighbours of every node, then the node and its
    smaller neighbours, on the least node around it, until every node hangs on
    its root. Rounds grow with the logarithm of the longest path; the edges of a
    round are stored, never collected.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = now
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        larger = _hang_on_least(both).filter("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _hang_on_least(larger.select(F.col("a").alias("node"), F.col("b").alias("near")))
        hung = smaller.select(F.col("near").alias("a"), F.col("least").alias("b")).union(smaller.select("node", "least"))
        edges = stored(hung.filter("a != b").distinct(), "edges")
