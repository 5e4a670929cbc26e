"""From links between distinct texts to a named component for every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.contraction import connected
from aerograph.operators.skew import skew_join

# A text with at least this share of all rows is hot; there can be only as many as its inverse.
HOT_SHARE = 0.002


def name_components(rows: DataFrame, nodes: DataFrame, links: DataFrame, node: str) -> DataFrame:
    """``rows`` with ``component``, the smallest key that links lead to.

    ``nodes`` has one row per value of the column ``node``: its smallest key,
    ``first_key``, and how many ``rows`` have it, ``n_rows``.  It is read several
    times, so it should be stored.  ``links`` (a, b) join such values.  A null key
    is never the smallest unless its whole component has no other.
    """
    # Nodes are ordered by their keys, so a component's root names it without another grouping.
    names = nodes.select(node, F.struct(F.col("first_key").isNull().alias("unnamed"), F.col("first_key").alias("key"), node).alias("name"))
    for end in "ab":
        links = links.join(names.toDF(end, f"name_{end}"), end)
    roots = connected(links.select(F.col("name_a").alias("a"), F.col("name_b").alias("b")))
    moved = roots.select(F.col(f"node.{node}").alias(node), F.col("root.key").alias("smallest"))
    of_node = nodes.join(moved, node, "left").select(node, F.coalesce("smallest", "first_key").alias("component"))
    total = nodes.agg(F.sum("n_rows")).first()[0] or 0
    hot = [row[node] for row in nodes.where(F.col("n_rows") >= max(2, HOT_SHARE * total)).select(node).collect()]
    return skew_join(rows, of_node, node, node, how="left", hot=hot)
