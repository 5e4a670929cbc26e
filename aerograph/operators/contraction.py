"""Connected components of any set of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.iteration import cut


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) but the roots; root is the component's smallest node.

    Nodes are of any type that can be ordered.  Two steps alternate: hang every
    larger neighbour, then every smaller one, on the smallest neighbour.  Paths
    shrink to stars in a logarithmic number of rounds.  Hubs are pre-aggregated,
    and their joins are split by adaptive execution.  Links with a null end and
    from a node to itself are skipped.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        if large:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy(F.col("a").alias("center")).agg(F.min("b").alias("least"))
        least = least.select("center", F.least("least", "center").alias("least"))
        hung = edges.join(least, edges["a"] == least["center"])
        if large:
            moved = hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select(F.col("center").alias("a"), F.col("least").alias("b"))
            )
        return moved.where(F.col("a") != F.col("b")).distinct()

    def summary(edges: DataFrame) -> tuple:
        digest = F.xxhash64("a", "b").cast("decimal(20,0)")
        return tuple(edges.agg(F.count("*"), F.sum(digest)).first())

    edges = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before, now = None, summary(edges)
    while now != before:
        edges = cut(star(star(edges, large=True), large=False))
        before, now = now, summary(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
