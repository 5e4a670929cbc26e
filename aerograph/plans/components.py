"""Connected components of the airport route network.

Weak components come from star contraction, in a logarithmic number of rounds.
The largest strong one comes from two searches from one busy airport.  The others
propagate the smallest id along legs, frontier by frontier: a round only joins the
edges of nodes whose label changed in the previous round, and every round's labels
are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.contraction import connected
from aerograph.operators.iteration import RouteNetwork, cut, is_empty
from aerograph.operators.skew import selective_join, skew_join


LABEL_CUT_EVERY = 3


def propagate_min(
    edges: DataFrame, labels: DataFrame, hot: list, frontier: DataFrame | None = None
) -> DataFrame:
    """Push the smallest label along ``edges`` (a -> b) until nothing changes.

    ``labels`` is (id, label); returns the fixed point (id, label) in which
    each node holds the smallest label of any node that reaches it.
    """
    labels = cut(labels)
    frontier = labels if frontier is None else frontier
    rounds = 0
    while True:
        rounds += 1
        step = skew_join(
            edges, frontier.select(F.col("id").alias("a"), F.col("label").alias("offer")), "a", "a", hot=hot
        )
        offers = step.groupBy(F.col("b").alias("id")).agg(F.min("offer").alias("offer"))
        improved = cut(
            offers.join(labels, "id").where(F.col("offer") < F.col("label")).select("id", F.col("offer").alias("label"))
        )
        if is_empty(improved):
            return labels
        labels = labels.join(improved.withColumnRenamed("label", "better"), "id", "left").select(
            "id", F.coalesce("better", "label").alias("label")
        )
        # The changed labels are checkpointed every round; the whole label
        # table only every few rounds, which bounds its lineage.
        if rounds % LABEL_CUT_EVERY == 0:
            labels = cut(labels)
        frontier = improved


def weakly_connected_components(g: Graph) -> DataFrame:
    """Per node: the smallest node id of its component, direction ignored."""
    net = RouteNetwork(g)
    roots = connected(net.pairs.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return net.nodes.join(roots, F.col("id") == F.col("node"), "left").select("id", F.coalesce("root", "id").alias("component"))


def _trim(nodes: DataFrame, legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split off nodes with no incoming or no outgoing leg among ``nodes``.

    Such a node is alone in its strongly connected component.  Self-loops
    do not count.  Returns (trimmed ids, remaining ids).
    """
    inner = legs.where(F.col("a") != F.col("b"))
    has_out = inner.select(F.col("a").alias("id")).distinct()
    has_in = inner.select(F.col("b").alias("id")).distinct()
    both = has_out.join(has_in, "id")
    remaining = nodes.join(both, "id", "left_semi")
    trimmed = nodes.join(both, "id", "left_anti")
    return trimmed, remaining


def _core(legs: DataFrame, hot: list) -> DataFrame:
    """(id, component) for all nodes of the component that the node with most legs both in and out belongs to."""
    ends = legs.select(F.col("a").alias("id"), F.lit(1).alias("out")).unionByName(legs.select(F.col("b").alias("id"), F.lit(0).alias("out")))
    counts = ends.groupBy("id").agg(F.sum("out").alias("out"), F.sum(1 - F.col("out")).alias("in"))
    busiest = cut(counts.orderBy(F.least("out", "in").desc(), "id").limit(1).select("id", F.col("id").alias("label")))
    ahead = _reach(legs, busiest, hot)
    behind = _reach(legs.select(F.col("b").alias("a"), F.col("a").alias("b")), busiest, hot)
    members = cut(ahead.select("id").join(behind.select("id"), "id"))
    return members.select("id", F.lit(members.agg(F.min("id")).first()[0]).cast("bigint").alias("component"))


def strongly_connected_components(g: Graph, max_trim_rounds: int = 8) -> DataFrame:
    """Per node: the smallest node id among the nodes it can reach and be reached by.

    The component of the busiest node, which holds most of a route network, is
    found first by two searches from there.  The rest goes through
    forward-backward colouring: colour every node with the smallest id that
    reaches it; a node whose colour is its own id is the root of its
    component, and the component is the set of same-coloured nodes that reach
    the root.  Nodes without in- or out-legs are split off first (trimming).
    Assigned nodes leave the graph and the rest is coloured again.
    """
    net = RouteNetwork(g)
    legs = net.pairs.where("src != dst").select(F.col("src").alias("a"), F.col("dst").alias("b"))
    core = _core(legs, net.hot)
    assigned = [core]
    remaining = cut(net.nodes.join(core, "id", "left_anti"))
    while not is_empty(remaining):
        live = cut(
            legs.join(remaining.withColumnRenamed("id", "a"), "a", "left_semi").join(
                remaining.withColumnRenamed("id", "b"), "b", "left_semi"
            )
        )
        for _ in range(max_trim_rounds):
            trimmed, rest = _trim(remaining, live)
            trimmed = cut(trimmed)
            if is_empty(trimmed):
                break
            assigned.append(trimmed.select("id", F.col("id").alias("component")))
            remaining = cut(rest)
            live = live.join(remaining.withColumnRenamed("id", "a"), "a", "left_semi").join(
                remaining.withColumnRenamed("id", "b"), "b", "left_semi"
            )
        if is_empty(remaining):
            break
        live = cut(live)
        colours = propagate_min(live, remaining.select("id", F.col("id").alias("label")), net.hot)
        # Backward from each root, staying inside its colour.
        same = (
            live.join(colours.select(F.col("id").alias("a"), F.col("label").alias("ca")), "a")
            .join(colours.select(F.col("id").alias("b"), F.col("label").alias("cb")), "b")
            .where(F.col("ca") == F.col("cb"))
            .select(F.col("b").alias("a"), F.col("a").alias("b"))
        )
        roots = colours.where(F.col("id") == F.col("label"))
        members = cut(_reach(same, roots, net.hot))
        assigned.append(members.select("id", F.col("label").alias("component")))
        remaining = cut(remaining.join(members.select("id"), "id", "left_anti"))
    out = assigned[0]
    for part in assigned[1:]:
        out = out.unionByName(part)
    return out


def _reach(edges: DataFrame, seeds: DataFrame, hot: list) -> DataFrame:
    """Nodes reachable from ``seeds`` (id, label) along ``edges``, with the seed's label."""
    reached = cut(seeds.select("id", "label"))
    frontier = reached
    while True:
        step = selective_join(edges, frontier.select(F.col("id").alias("a"), "label"), "a", hot=hot)
        fresh = cut(
            step.select(F.col("b").alias("id"), "label").distinct().join(reached, "id", "left_anti")
        )
        if is_empty(fresh):
            return reached
        reached = cut(reached.unionByName(fresh))
        frontier = fresh


# Reference SQL (DuckDB dialect): smallest-id propagation as a keyed recursive
# CTE; each round keeps only the nodes whose label dropped.
WEAKLY_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport'),
legs AS (SELECT src, dst FROM graph_edge WHERE labelE = 'route' AND src <> dst
         AND src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes)),
und AS (SELECT src AS a, dst AS b FROM legs UNION SELECT dst, src FROM legs),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT u.b, min(c.component) FROM cc c JOIN und u ON u.a = c.id
  JOIN recurring.cc r ON r.id = u.b
  GROUP BY u.b, r.component
  HAVING min(c.component) < r.component
)
SELECT id, component FROM cc
"""
