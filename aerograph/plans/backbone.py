"""The shortest set of routes that keeps the network as connected as it is.

Links have a strict order, so the result is unique.  Two steps alternate:

* Each task takes a share of the links in order and drops those whose ends its
  earlier ones connect.  Such a link closes a cycle as the last one in order, so
  it can't belong to the result.
* Every group of airports picks the first of the links that leave it.  Groups
  joined by picked links merge, and links inside a merged group drop out.  The
  number of groups at least halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.iteration import RouteNetwork, cut, is_empty

# Links that one task looks at; there are always several tasks.
LINKS_PER_TASK = 200_000


def _without_own_cycles(between: DataFrame, n_tasks: int) -> DataFrame:
    """``between`` (left, right, link) without links whose ends earlier links of the same task connect."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: dict[int, int] = {}

        def top(node: int) -> int:
            while (above := group.setdefault(node, node)) != node:
                group[node] = group[above]
                node = above
            return node

        for batch in batches:
            taken = []
            for left, right in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                left, right = top(left), top(right)
                taken.append(left != right)
                group[left] = right
            yield batch.filter(pa.array(taken, pa.bool_()))

    ordered = between.select("left", "right", "link").repartition(n_tasks, "link").sortWithinPartitions("link")
    return ordered.mapInArrow(take, f"left bigint, right bigint, link {between.schema['link'].dataType.simpleString()}")


def _merged_groups(picks: DataFrame) -> DataFrame:
    """(group, merged) from each group's picked neighbour (group, other).

    Following the picks ends in two groups that picked each other; the smaller
    one names the merged group.  Each pass doubles the length of the steps.
    """
    back = picks.select(F.col("group").alias("other"), F.col("other").alias("picked_back"))
    mutual = (F.col("picked_back") == F.col("group")) & (F.col("group") < F.col("other"))
    steps = cut(
        picks.join(back, "other").select("group", F.when(mutual, F.col("group")).otherwise(F.col("other")).alias("merged"))
    )
    while True:
        onward = steps.select(F.col("group").alias("merged"), F.col("merged").alias("next"))
        longer = cut(steps.join(onward, "merged").select("group", "merged", "next"))
        if is_empty(longer.where("next != merged")):
            return steps
        steps = longer.select("group", F.col("next").alias("merged"))


def route_backbone(g: Graph, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """(a, b, dist) per link of the backbone, a < b.

    A link joins two airports with a route either way; dist is its shortest
    stated distance.  Links are taken by dist (unknown last), then a, then b,
    unless earlier ones already connect their ends.
    """
    legs = RouteNetwork(g).legs.where("src != dst")
    links = legs.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.min("dist").alias("dist"))
    order = F.struct(F.col("dist").isNull().alias("unknown"), "dist", "a", "b")
    between = cut(links.select(F.col("a").alias("left"), F.col("b").alias("right"), order.alias("link")))
    picked = [between.select("link").limit(0)]
    while n_links := between.count():
        between = cut(_without_own_cycles(between, max(2, -(-n_links // links_per_task))))
        both = between.unionByName(between.select(F.col("right").alias("left"), F.col("left").alias("right"), "link"))
        first = both.groupBy(F.col("left").alias("group")).agg(F.min(F.struct("link", "right")).alias("first"))
        picks = cut(first.select("group", F.col("first.right").alias("other"), F.col("first.link").alias("link")))
        picked.append(picks.select("link"))
        merged = _merged_groups(picks.select("group", "other"))
        for end in ("left", "right"):
            names = merged.select(F.col("group").alias(end), F.col("merged").alias(f"new_{end}"))
            between = between.join(names, end)
        ends = F.least("new_left", "new_right").alias("left"), F.greatest("new_left", "new_right").alias("right")
        between = cut(between.where("new_left != new_right").groupBy(*ends).agg(F.min("link").alias("link")))
    return reduce(DataFrame.unionByName, picked).distinct().select("link.a", "link.b", "link.dist")


# Reference SQL (DuckDB dialect) for the links in the order in which they are taken.
ROUTE_LINKS_SQL = """
WITH n AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport')
SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(dist) AS dist FROM graph_edge
WHERE labelE = 'route' AND src != dst AND src IN (FROM n) AND dst IN (FROM n)
GROUP BY 1, 2 ORDER BY dist NULLS LAST, a, b
"""
