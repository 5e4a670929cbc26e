"""Approximate counts over the route network with mergeable sketches.

Distinct counts use HyperLogLog sketches (``approx_count_distinct`` and the
``hll_sketch_*`` functions).  Sketches merge, so the one-stop reach of an
airport is the union of a few fixed-size sketches instead of the set of all
two-leg walks, which through a hub would be quadratic in its degree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.iteration import RouteNetwork, cut
from aerograph.operators.skew import BROADCAST_ROWS, skew_join
from aerograph.schema import AIRPORT, ROUTE

# log2 of the number of HLL buckets: relative error about 1.04 / sqrt(2**12) = 1.6%,
# so 10% is six standard errors.  Small sets stay exact (list mode).
HLL_LG_K = 12
# Nodes whose sketches a task merges at the same time, each of at most 4 KB.
NODES_PER_TASK = 10_000
QUANTILES = [0.5, 0.9, 0.99, 0.999]
HEAVY_SHARE = 0.01


def _routes(g: Graph) -> DataFrame:
    return g.edges.where(F.col("labelE") == ROUTE)


def approx_distinct_destinations(g: Graph, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per route origin: estimated number of distinct destinations."""
    return _routes(g).groupBy(F.col("src").alias("id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dst", lg_k)).cast("bigint").alias("destinations")
    )


def approx_one_stop_reach(g: Graph, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per node: estimated distinct nodes reachable by one or two legs.

    reach(v) = |N(v) + union of N(u) for u in N(v)| where N is the set of
    leg targets.  Each node's N is summarised once as an HLL sketch; v's
    estimate is the union of its own sketch and its targets' sketches.
    """
    net = RouteNetwork(g)
    targets = net.pairs.select("src", "dst")
    sketches = cut(targets.groupBy(F.col("src").alias("id")).agg(F.hll_sketch_agg("dst", lg_k).alias("sk")))
    return _merged_reach(targets, sketches, net.hot)


def _merged_reach(targets: DataFrame, sketches: DataFrame, hot: list, shipped: int = BROADCAST_ROWS) -> DataFrame:
    """(id, reach) from the union of every node's own sketch and those of its targets.

    A few busy nodes have both the largest sketches and the most legs into them.
    The ``shipped`` sketches that would be moved most are sent to every task, so
    only small ones travel with the legs.
    """
    arrivals = targets.groupBy("dst").agg(F.count("*").alias("legs"))
    moved = sketches.join(arrivals, F.col("id") == F.col("dst")).orderBy(F.desc(F.length("sk") * F.col("legs")), "dst")
    busy = cut(moved.limit(shipped).select("dst", F.col("sk").alias("busy_sk")))
    small = sketches.join(F.broadcast(busy.select(F.col("dst").alias("id"))), "id", "left_anti").select(F.col("id").alias("dst"), "sk")
    own = sketches.select("id", F.lit(None).cast("bigint").alias("dst"), "sk")
    legs = skew_join(targets, small, "dst", "dst", how="left", hot=hot).select(F.col("src").alias("id"), "dst", "sk").unionByName(own)

    # All legs of a node are in one task, which merges their sketches as they come.
    tasks = max(targets.sparkSession.sparkContext.defaultParallelism, math.ceil(sketches.count() / NODES_PER_TASK))
    met = legs.repartition(tasks, "id").join(F.broadcast(busy), "dst", "left")
    merged = met.groupBy("id").agg(F.hll_union_agg(F.coalesce("busy_sk", "sk"), True).alias("sk"))
    reach = merged.select("id", F.round(F.hll_sketch_estimate("sk")).cast("bigint").alias("reach")).where("reach > 0")
    with _unsorted_merges(targets.sparkSession):
        return cut(reach)


@contextmanager
def _unsorted_merges(spark: SparkSession) -> Iterator[None]:
    """Keeps Spark from sorting all sketches of a task, on disk, once it merges those of more than a few nodes."""
    name = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, str(1 << 30))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def approx_in_route_quantiles(g: Graph, quantiles: list[float] = QUANTILES) -> DataFrame:
    """Quantiles of routes received per airport id, zeros included.

    The per-airport counts are folded into a histogram (value, airports).
    Degrees sum to the number of routes m, so the histogram has at most
    sqrt(2m) rows whatever the number of airports; the cumulative window
    over it is therefore small.  For each q the answer is the value whose
    rank - the fraction of airports at or below it - is closest to q (ties
    to the smaller value), which is within any tolerance that ties allow;
    q = 1.0 is the maximum.
    """
    airport_ids = g.ids_of_kind(AIRPORT)
    counts = _routes(g).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    per_airport = airport_ids.join(counts, "id", "left").select(F.coalesce("n", F.lit(0)).alias("n"))
    histogram = per_airport.groupBy("n").agg(F.count(F.lit(1)).alias("airports"))
    upto = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    ranked = histogram.select(
        "n", (F.sum("airports").over(upto) / F.sum("airports").over(everything)).alias("rank")
    )
    qs = F.array(*[F.lit(float(q)) for q in [*quantiles, 1.0]])
    per_q = ranked.select("n", "rank", F.explode(qs).alias("q"))
    best = per_q.groupBy("q").agg(
        F.min_by("n", F.struct(F.abs(F.col("rank") - F.col("q")), F.col("n"))).alias("value")
    )
    return best.select("q", F.col("value").cast("bigint").alias("value"))


def approx_top_hubs(g: Graph, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Destinations receiving at least ``min_share`` of all route rows.

    One scan of the edges with map-side combining gives the per-destination
    counts; the total is their sum, taken from the same checkpointed
    counts, so the edge table is read once.
    """
    counts = cut(_routes(g).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select("id", F.lit(None).cast("double").alias("share")).limit(0)
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "id", (F.col("n") / F.lit(float(total))).alias("share")
    )


# Reference SQL (DuckDB dialect), exact versions of the estimates.
EXACT_DISTINCT_DESTINATIONS_SQL = """
SELECT src AS id, count(DISTINCT dst) AS destinations FROM graph_edge WHERE labelE = 'route' GROUP BY src
"""

APPROX_TOP_HUBS_SQL = """
WITH c AS (SELECT dst AS id, count(*) AS n FROM graph_edge WHERE labelE = 'route' GROUP BY dst)
SELECT id, n / (SELECT sum(n) FROM c) AS share FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

APPROX_IN_ROUTE_QUANTILES_SQL = """
WITH ap AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport'),
     c AS (SELECT dst AS id, count(*) AS n FROM graph_edge WHERE labelE = 'route' GROUP BY dst),
     p AS (SELECT coalesce(c.n, 0) AS n FROM ap LEFT JOIN c ON c.id = ap.id),
     h AS (SELECT n, count(*) AS a FROM p GROUP BY n),
     r AS (SELECT n, sum(a) OVER (ORDER BY n ROWS UNBOUNDED PRECEDING) / sum(a) OVER () AS rank FROM h),
     qs AS (SELECT unnest([0.5, 0.9, 0.99, 0.999, 1.0]::DOUBLE[]) AS q)
SELECT q, n AS value FROM qs, r
QUALIFY row_number() OVER (PARTITION BY q ORDER BY abs(rank - q), n) = 1
"""
