"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for each end of ``edges`` (``a``, ``b``); the root is the smallest node reachable.

    Rounds alternate between two steps: each node's larger, then smaller neighbours are linked to
    the smallest one.  Their number grows with the logarithm of a component's size, and a node
    with very many neighbours has them spread over both steps.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a")).where("a != b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.where("a != b").distinct(), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(least.select("a", F.col("m").alias("b"))).distinct()
        small = materialize(small, "edges")
        # Done when every node hangs on a root that hangs on nothing.
        open_nodes = small.select(F.col("b").alias("node")).distinct().join(small.select(F.col("a").alias("node")).distinct(), "node", "left_semi")
        forks = small.groupBy("a").count().where("count > 1")
        edges = small
        if open_nodes.isEmpty() and forks.isEmpty():
            roots = small.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(small.select("b", "b").distinct())
