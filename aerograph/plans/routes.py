"""Routes into (and out of) a hub airport with at most one stop.

The patterns are walks over airport vertex rows joined by ``route`` edge rows:
nothing is deduplicated, repeated vertex ids and repeated edge rows multiply
the matches, and a stop may be the origin or the hub itself.  Codes and labels
compare exactly.

Plans start at the selective end (the destination code) and filter the origin
airports before they meet the edges, instead of building every two-hop walk
of the graph and filtering afterwards.  The joins on an airport id go through
``skew_join`` because the hub is the endpoint of a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.functions.labels import route_label
from aerograph.graph import Graph
from aerograph.operators.skew import heavy_keys, selective_join, skew_join
from aerograph.schema import AIRPORT, ROUTE

HUB_CODE = "SEA"


def negative_quadrant(lat: Column, lon: Column) -> Column:
    """Both coordinates strictly below zero; NULL, NaN, 0.0 and -0.0 fail.

    Spark orders NaN above every number, so ``NaN < 0`` is false already.
    """
    return F.coalesce((lat < 0) & (lon < 0), F.lit(False))


def _airports(g: Graph) -> DataFrame:
    return g.vertices.where(F.col("labelV") == AIRPORT)


def _routes(g: Graph) -> DataFrame:
    return g.edges.where(F.col("labelE") == ROUTE)


def hot_ids(g: Graph) -> list:
    """Vertex ids that hold a large share of route ends (bounded list)."""
    ends = _routes(g).select(F.explode(F.array("src", "dst")).alias("id"))
    return heavy_keys(ends, "id")


def _origin_test(origin: Column | None) -> Column:
    return negative_quadrant(F.col("lat"), F.col("lon")) if origin is None else origin


def direct_routes(
    g: Graph, destination: str = HUB_CODE, origin: Column | None = None, hot: list | None = None
) -> DataFrame:
    """Non-stop routes from origin airports into airports coded ``destination``."""
    hot = hot_ids(g) if hot is None else hot
    airports = _airports(g)
    dest = airports.where(F.col("code") == destination).select(
        F.col("id").alias("b_id"), F.col("code").alias("b_code")
    )
    orig = airports.where(_origin_test(origin)).select(
        F.col("id").alias("a_id"), F.col("code").alias("a_code")
    )
    legs = _routes(g).select(F.col("src").alias("a_id"), F.col("dst").alias("b_id"))
    into = selective_join(legs, dest, "b_id", hot)
    matched = skew_join(into, orig, "a_id", "a_id", hot=hot)
    return matched.select(
        F.col("a_code").alias("airport"),
        route_label(F.col("a_code"), F.col("b_code")).alias("route"),
    )


def one_stop_routes(
    g: Graph, destination: str = HUB_CODE, origin: Column | None = None, hot: list | None = None
) -> DataFrame:
    """Routes through exactly one intermediate airport, located anywhere."""
    hot = hot_ids(g) if hot is None else hot
    airports = _airports(g)
    routes = _routes(g)
    dest = airports.where(F.col("code") == destination).select(
        F.col("id").alias("c_id"), F.col("code").alias("c_code")
    )
    stops = airports.select(F.col("id").alias("m_id"), F.col("code").alias("m_code"))
    orig = airports.where(_origin_test(origin)).select(
        F.col("id").alias("a_id"), F.col("code").alias("a_code")
    )
    # Second leg: stop -> destination, with the stop's airport rows.
    second = routes.select(F.col("src").alias("m_id"), F.col("dst").alias("c_id"))
    second = selective_join(second, dest, "c_id", hot)
    second = skew_join(second, stops, "m_id", "m_id", hot=hot).select("m_id", "m_code", "c_code")
    # First leg: origin -> stop, restricted to origins that pass the test.
    first = routes.select(F.col("src").alias("a_id"), F.col("dst").alias("m_id"))
    first = skew_join(first, orig, "a_id", "a_id", hot=hot)
    walks = skew_join(first, second, "m_id", "m_id", hot=hot)
    return walks.select(
        F.col("a_code").alias("airport"),
        route_label(F.col("a_code"), F.col("m_code"), F.col("c_code")).alias("route"),
    )


def routes_to(
    g: Graph, destination: str = HUB_CODE, origin: Column | None = None
) -> DataFrame:
    """Direct and one-stop routes together, repeats kept (a union all)."""
    hot = hot_ids(g)
    return direct_routes(g, destination, origin, hot).unionByName(
        one_stop_routes(g, destination, origin, hot)
    )


def routes_from(
    g: Graph, origin_code: str = HUB_CODE, destination: Column | None = None
) -> DataFrame:
    """The return direction: routes out of the hub with at most one stop.

    ``airport`` is the destination's code; the destination test defaults to
    strictly negative latitude and longitude.
    """
    hot = hot_ids(g)
    airports = _airports(g)
    routes = _routes(g)
    hub = airports.where(F.col("code") == origin_code).select(
        F.col("id").alias("a_id"), F.col("code").alias("a_code")
    )
    far = airports.where(_origin_test(destination)).select(
        F.col("id").alias("b_id"), F.col("code").alias("b_code")
    )
    out = selective_join(routes.select(F.col("src").alias("a_id"), F.col("dst").alias("b_id")), hub, "a_id", hot)
    direct = skew_join(out, far, "b_id", "b_id", hot=hot).select(
        F.col("b_code").alias("airport"),
        route_label(F.col("a_code"), F.col("b_code")).alias("route"),
    )
    stops = airports.select(F.col("id").alias("m_id"), F.col("code").alias("m_code"))
    first = selective_join(routes.select(F.col("src").alias("a_id"), F.col("dst").alias("m_id")), hub, "a_id", hot)
    first = skew_join(first, stops, "m_id", "m_id", hot=hot).select("m_id", "a_code", "m_code")
    last = skew_join(
        routes.select(F.col("src").alias("m_id"), F.col("dst").alias("b_id")), far, "b_id", "b_id", hot=hot
    )
    one_stop = skew_join(last, first, "m_id", "m_id", hot=hot).select(
        F.col("b_code").alias("airport"),
        route_label(F.col("a_code"), F.col("m_code"), F.col("b_code")).alias("route"),
    )
    return direct.unionByName(one_stop)


def hub_walk_counts(g: Graph, destination: str = HUB_CODE) -> DataFrame:
    """Per origin airport id, its direct and one-stop route walks into the hub.

    The same matches as ``direct_routes`` and ``one_stop_routes`` without the
    coordinate test, counted instead of listed.  Walks are counted by
    multiplying per-id multiplicities, so no walk is ever materialised: the
    plan aggregates edges to (src, dst, copies) first and then only joins
    one-row-per-id tables.
    """
    hot = hot_ids(g)
    airports = _airports(g)
    rows_per_id = airports.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    dest_rows = (
        airports.where(F.col("code") == destination)
        .groupBy(F.col("id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("dest_rows"))
    )
    pairs = _routes(g).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    # direct(m): route rows m -> destination row, per m.
    direct = (
        skew_join(pairs, dest_rows, "dst", "dst", hot=hot)
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum(F.col("copies") * F.col("dest_rows")).alias("direct"))
    )
    # one_stop(a): sum over a -> m of (airport rows of m) * direct(m).
    via = skew_join(direct, rows_per_id, "id", "id", hot=hot).select(
        F.col("id").alias("dst"), (F.col("direct") * F.col("rows")).alias("via")
    )
    one_stop = (
        skew_join(pairs, via, "dst", "dst", hot=hot)
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum(F.col("copies") * F.col("via")).alias("one_stop"))
    )
    counts = direct.join(one_stop, "id", "full_outer")
    result = counts.join(rows_per_id, "id").select(
        "id",
        (F.coalesce(F.col("direct"), F.lit(0)) * F.col("rows")).cast("bigint").alias("direct"),
        (F.coalesce(F.col("one_stop"), F.lit(0)) * F.col("rows")).cast("bigint").alias("one_stop"),
    )
    return result.where((F.col("direct") + F.col("one_stop")) > 0)


# Reference SQL (DuckDB dialect) over the tables graph_vertex and graph_edge.
# Used by the tests to check the DataFrame plans above.
DIRECT_ROUTES_SQL = """
SELECT a.code AS airport, a.code || '-' || b.code AS route
FROM graph_vertex a
JOIN graph_edge e ON e.src = a.id AND e.labelE = 'route'
JOIN graph_vertex b ON b.id = e.dst
WHERE a.labelV = 'airport' AND b.labelV = 'airport' AND b.code = 'SEA'
  AND a.lat < 0 AND a.lon < 0
"""

ONE_STOP_ROUTES_SQL = """
SELECT a.code AS airport, a.code || '-' || b.code || '-' || c.code AS route
FROM graph_vertex a
JOIN graph_edge e ON e.src = a.id AND e.labelE = 'route'
JOIN graph_vertex b ON b.id = e.dst
JOIN graph_edge e2 ON e2.src = b.id AND e2.labelE = 'route'
JOIN graph_vertex c ON c.id = e2.dst
WHERE a.labelV = 'airport' AND b.labelV = 'airport' AND c.labelV = 'airport'
  AND c.code = 'SEA' AND a.lat < 0 AND a.lon < 0
"""

ROUTES_TO_HUB_SQL = DIRECT_ROUTES_SQL + "UNION ALL" + ONE_STOP_ROUTES_SQL

ROUTES_FROM_HUB_SQL = """
SELECT b.code AS airport, a.code || '-' || b.code AS route
FROM graph_vertex a
JOIN graph_edge e ON e.src = a.id AND e.labelE = 'route'
JOIN graph_vertex b ON b.id = e.dst
WHERE a.labelV = 'airport' AND b.labelV = 'airport' AND a.code = 'SEA'
  AND b.lat < 0 AND b.lon < 0
UNION ALL
SELECT b.code AS airport, a.code || '-' || m.code || '-' || b.code AS route
FROM graph_vertex a
JOIN graph_edge e ON e.src = a.id AND e.labelE = 'route'
JOIN graph_vertex m ON m.id = e.dst
JOIN graph_edge e2 ON e2.src = m.id AND e2.labelE = 'route'
JOIN graph_vertex b ON b.id = e2.dst
WHERE a.labelV = 'airport' AND m.labelV = 'airport' AND b.labelV = 'airport'
  AND a.code = 'SEA' AND b.lat < 0 AND b.lon < 0
"""

HUB_ONE_STOP_COUNTS_SQL = """
WITH ap AS (SELECT * FROM graph_vertex WHERE labelV = 'airport'),
     rt AS (SELECT * FROM graph_edge WHERE labelE = 'route'),
     d AS (SELECT a.id, count(*) AS n FROM ap a JOIN rt e ON e.src = a.id
           JOIN ap b ON b.id = e.dst WHERE b.code = 'SEA' GROUP BY a.id),
     o AS (SELECT a.id, count(*) AS n FROM ap a JOIN rt e ON e.src = a.id
           JOIN ap b ON b.id = e.dst JOIN rt e2 ON e2.src = b.id
           JOIN ap c ON c.id = e2.dst WHERE c.code = 'SEA' GROUP BY a.id),
     ids AS (SELECT DISTINCT id FROM ap)
SELECT ids.id, coalesce(d.n, 0) AS direct, coalesce(o.n, 0) AS one_stop
FROM ids LEFT JOIN d ON d.id = ids.id LEFT JOIN o ON o.id = ids.id
WHERE coalesce(d.n, 0) + coalesce(o.n, 0) > 0
"""
