"""Searches from and to the hub over the airport route network.

Breadth-first search runs level by level: each round joins the aggregated
(src, dst, copies) pairs with the current frontier only, removes nodes already
reached with an anti-join, and checkpoints the new level.  The number of
rounds is the depth of the search, not the size of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.iteration import RouteNetwork, cut, is_empty
from aerograph.operators.skew import skew_join
from aerograph.plans.routes import HUB_CODE
from aerograph.schema import AIRPORT

# Catchment buckets by number of legs to the hub.
BUCKETS = {0: "hub", 1: "direct", 2: "one_stop", 3: "two_stops"}


def bfs_levels(
    net: RouteNetwork, seeds: DataFrame, backward: bool, count_paths: bool
) -> DataFrame:
    """Fewest legs between the seed ids and every node they connect to.

    ``backward`` follows legs against their direction (who reaches the
    seeds); otherwise along it (whom the seeds reach).  With
    ``count_paths``, ``paths`` counts the distinct leg sequences of that
    least length.  Returns (id, hops[, paths]).
    """
    near, far = ("dst", "src") if backward else ("src", "dst")
    pairs = net.pairs.select(F.col(near).alias("near"), F.col(far).alias("far"), "copies")
    level = seeds.select("id", F.lit(0).alias("hops"), F.lit(1).cast("bigint").alias("paths"))
    level = cut(level)
    reached = [level]
    visited = level.select("id")
    hops = 0
    while True:
        hops += 1
        frontier = level.select(F.col("id").alias("near"), F.col("paths").alias("via"))
        step = skew_join(pairs, frontier, "near", "near", hot=net.hot)
        candidates = step.groupBy(F.col("far").alias("id")).agg(
            F.sum(F.col("copies") * F.col("via")).cast("bigint").alias("paths")
        )
        fresh = candidates.join(visited, "id", "left_anti")
        level = cut(fresh.select("id", F.lit(hops).alias("hops"), "paths"))
        if is_empty(level):
            break
        reached.append(level)
        visited = cut(visited.unionByName(level.select("id")))
    out = reached[0]
    for part in reached[1:]:
        out = out.unionByName(part)
    cols = ["id", F.col("hops").cast("int").alias("hops")]
    if count_paths:
        cols.append("paths")
    return out.select(*cols)


def min_stops_to_hub(g: Graph, code: str = HUB_CODE) -> DataFrame:
    """Per node that reaches a hub: fewest legs and the number of shortest walks."""
    net = RouteNetwork(g)
    return bfs_levels(net, net.hub_ids(code), backward=True, count_paths=True)


def hops_from_hub(g: Graph, code: str = HUB_CODE) -> DataFrame:
    """Per node the hub reaches: fewest legs from a hub id."""
    net = RouteNetwork(g)
    return bfs_levels(net, net.hub_ids(code), backward=False, count_paths=False)


def hub_catchment_by_country(g: Graph, code: str = HUB_CODE) -> DataFrame:
    """Airport rows per (country property, number of legs to the hub)."""
    hops = min_stops_to_hub(g, code).select("id", "hops")
    rows = g.vertices.where(F.col("labelV") == AIRPORT).select("id", "country")
    joined = rows.join(hops, "id", "left")
    bucket = F.when(F.col("hops").isNull(), "none")
    for n, name in BUCKETS.items():
        bucket = bucket.when(F.col("hops") == n, name)
    bucket = bucket.otherwise("more")
    return joined.groupBy("country", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("airports"))


def walks_to_hub_by_length(g: Graph, code: str = HUB_CODE) -> DataFrame:
    """Per node: leg sequences of exactly 1, 2 and 3 legs ending at a hub id.

    walks_k(v) = sum over pairs v -> m of copies * walks_(k-1)(m), with
    walks_0 = 1 at hub ids: three aggregated joins, no walk materialised.
    """
    net = RouteNetwork(g)
    counts = net.hub_ids(code).select(F.col("id").alias("near"), F.lit(1).cast("bigint").alias("via"))
    pairs = net.pairs.select(F.col("src").alias("far"), F.col("dst").alias("near"), "copies")
    layers = []
    for k in (1, 2, 3):
        step = skew_join(pairs, counts, "near", "near", hot=net.hot)
        walks = cut(
            step.groupBy(F.col("far").alias("id")).agg(
                F.sum(F.col("copies") * F.col("via")).cast("bigint").alias(f"walks{k}")
            )
        )
        layers.append(walks)
        counts = walks.select(F.col("id").alias("near"), F.col(f"walks{k}").alias("via"))
    out = layers[0].join(layers[1], "id", "full_outer").join(layers[2], "id", "full_outer")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "id",
        F.coalesce("walks1", zero).alias("walks1"),
        F.coalesce("walks2", zero).alias("walks2"),
        F.coalesce("walks3", zero).alias("walks3"),
    )
    return out.where(F.col("walks1") + F.col("walks2") + F.col("walks3") > 0)


def shortest_distance_to_hub(g: Graph, code: str = HUB_CODE) -> DataFrame:
    """Least total route distance to a hub id over legs with a known distance.

    Bellman-Ford relaxation driven by a frontier: only nodes whose distance
    improved in the last round propagate.  The shortest leg of each pair and every
    round's best distances are checkpointed.  Legs with NULL or negative distance are left out.
    """
    net = RouteNetwork(g)
    pairs = cut(
        net.legs.where(F.col("dist").isNotNull() & (F.col("dist") >= 0))
        .groupBy(F.col("src").alias("far"), F.col("dst").alias("near"))
        .agg(F.min("dist").cast("bigint").alias("d"))
    )
    best = cut(net.hub_ids(code).select("id", F.lit(0).cast("bigint").alias("miles")))
    frontier = best
    while True:
        step = skew_join(
            pairs, frontier.select(F.col("id").alias("near"), F.col("miles").alias("via")), "near", "near", hot=net.hot
        )
        offers = step.groupBy(F.col("far").alias("id")).agg(F.min(F.col("d") + F.col("via")).alias("offer"))
        improved = cut(
            offers.join(best, "id", "left")
            .where(F.col("miles").isNull() | (F.col("offer") < F.col("miles")))
            .select("id", F.col("offer").alias("miles"))
        )
        if is_empty(improved):
            break
        best = cut(
            best.join(improved.withColumnRenamed("miles", "better"), "id", "full_outer").select(
                "id", F.coalesce("better", "miles").alias("miles")
            )
        )
        frontier = improved
    return best


# Reference SQL (DuckDB dialect): walk counts are plain joins of counts.
WALKS_TO_HUB_BY_LENGTH_SQL = """
WITH nodes AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport'),
     legs AS (SELECT src, dst FROM graph_edge WHERE labelE = 'route'
              AND src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes)),
     hubs AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport' AND code = 'SEA'),
     w1 AS (SELECT src AS id, count(*) AS n FROM legs WHERE dst IN (SELECT id FROM hubs) GROUP BY 1),
     w2 AS (SELECT l.src AS id, sum(w1.n) AS n FROM legs l JOIN w1 ON w1.id = l.dst GROUP BY 1),
     w3 AS (SELECT l.src AS id, sum(w2.n) AS n FROM legs l JOIN w2 ON w2.id = l.dst GROUP BY 1),
     ids AS (SELECT id FROM w1 UNION SELECT id FROM w2 UNION SELECT id FROM w3)
SELECT ids.id, coalesce(w1.n, 0) AS walks1, coalesce(w2.n, 0) AS walks2, coalesce(w3.n, 0) AS walks3
FROM ids LEFT JOIN w1 ON w1.id = ids.id LEFT JOIN w2 ON w2.id = ids.id LEFT JOIN w3 ON w3.id = ids.id
"""

# Searches as keyed recursive CTEs: each round adds only ids not yet reached
# (or, for distances, ids whose distance improves).
_NETWORK_SQL = """
nodes AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport'),
legs AS (SELECT src, dst, dist FROM graph_edge WHERE labelE = 'route'
         AND src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes)),
pairs AS (SELECT src, dst, count(*) AS copies FROM legs GROUP BY ALL),
hubs AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport' AND code = 'SEA')
"""

_BACKWARD_SEARCH_SQL = """,
bfs(id, hops, paths) USING KEY (id) AS (
  SELECT id, 0, CAST(1 AS BIGINT) FROM hubs
  UNION
  SELECT p.src, min(b.hops) + 1, sum(b.paths * p.copies)
  FROM bfs b JOIN pairs p ON p.dst = b.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.id = p.src)
  GROUP BY p.src
)
"""

MIN_STOPS_TO_HUB_SQL = (
    "WITH RECURSIVE " + _NETWORK_SQL + _BACKWARD_SEARCH_SQL
    + "SELECT id, CAST(hops AS INTEGER) AS hops, paths FROM bfs"
)

HOPS_FROM_HUB_SQL = "WITH RECURSIVE " + _NETWORK_SQL + """,
bfs(id, hops) USING KEY (id) AS (
  SELECT id, 0 FROM hubs
  UNION
  SELECT p.dst, min(b.hops) + 1
  FROM bfs b JOIN pairs p ON p.src = b.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.id = p.dst)
  GROUP BY p.dst
)
SELECT id, CAST(hops AS INTEGER) AS hops FROM bfs
"""

HUB_CATCHMENT_BY_COUNTRY_SQL = (
    "WITH RECURSIVE " + _NETWORK_SQL + _BACKWARD_SEARCH_SQL
    + """
SELECT v.country, CASE WHEN b.hops IS NULL THEN 'none' WHEN b.hops = 0 THEN 'hub'
         WHEN b.hops = 1 THEN 'direct' WHEN b.hops = 2 THEN 'one_stop'
         WHEN b.hops = 3 THEN 'two_stops' ELSE 'more' END AS bucket,
       count(*) AS airports
FROM graph_vertex v LEFT JOIN bfs b ON b.id = v.id
WHERE v.labelV = 'airport'
GROUP BY 1, 2
"""
)

SHORTEST_DISTANCE_TO_HUB_SQL = "WITH RECURSIVE " + _NETWORK_SQL + """,
w AS (SELECT src, dst, min(dist) AS d FROM legs WHERE dist IS NOT NULL AND dist >= 0 GROUP BY ALL),
sp(id, miles) USING KEY (id) AS (
  SELECT id, CAST(0 AS BIGINT) FROM hubs
  UNION
  SELECT w.src, min(b.miles + w.d) FROM sp b JOIN w ON w.dst = b.id
  GROUP BY w.src
  HAVING NOT EXISTS (SELECT 1 FROM recurring.sp r WHERE r.id = w.src AND r.miles <= min(b.miles + w.d))
)
SELECT id, miles FROM sp
"""
