"""Degrees, subgraphs and per-airport summaries of the route network.

Everything here is a scan plus grouped aggregates with map-side combining, or
a join of an aggregate with a one-row-per-id table.  Hot ids (the hub) are
handled by partial aggregation; the few joins keyed by a possibly hot id go
through ``skew_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.skew import heavy_keys, skew_join
from aerograph.schema import AIRPORT, EDGE_COLUMNS, ROUTE

PREVIEW_ROWS = 20
LONGEST_ROUTES_K = 100
TOP_HUBS_K = 20


def degree_preview(g: Graph, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of the degree table ordered by id (a top-k)."""
    return g.degrees().orderBy("id").limit(n)


def route_subgraph(g: Graph) -> DataFrame:
    """Edges of the subgraph holding only ``route`` edges (all vertices kept)."""
    return g.filter_edges(F.col("labelE") == ROUTE).edges


def airport_subgraph_edges(g: Graph) -> DataFrame:
    """Edges, any label, between two airport ids; repeated rows kept."""
    hot = heavy_keys(g.edges.select(F.explode(F.array("src", "dst")).alias("id")), "id")
    return g.filter_vertices(F.col("labelV") == AIRPORT, hot=hot).edges.select(*EDGE_COLUMNS)


def edges_with_endpoints(g: Graph) -> DataFrame:
    """The one-hop pattern over the whole graph, flattened to named columns."""
    hot = heavy_keys(g.edges.select(F.explode(F.array("src", "dst")).alias("id")), "id")
    src_rows = g.vertices.select(
        F.col("id").alias("src"), F.col("labelV").alias("src_label"), F.col("code").alias("src_code")
    )
    dst_rows = g.vertices.select(
        F.col("id").alias("dst"), F.col("labelV").alias("dst_label"), F.col("code").alias("dst_code")
    )
    out = skew_join(g.edges, src_rows, "src", "src", hot=hot)
    out = skew_join(out, dst_rows, "dst", "dst", hot=hot)
    return out.select(*EDGE_COLUMNS, "src_label", "src_code", "dst_label", "dst_code")


def _routes(g: Graph) -> DataFrame:
    return g.edges.where(F.col("labelE") == ROUTE)


def airport_route_summary(g: Graph) -> DataFrame:
    """Per airport id: routes out and in, distinct partners, mean outgoing distance."""
    airport_ids = g.ids_of_kind(AIRPORT)
    routes = _routes(g)
    out = routes.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_routes"),
        F.countDistinct("dst").alias("destinations"),
        F.avg("dist").alias("avg_out_dist"),
    )
    into = routes.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_routes"),
        F.countDistinct("src").alias("origins"),
    )
    res = airport_ids.join(out, "id", "left").join(into, "id", "left")
    return res.select(
        "id",
        F.coalesce("out_routes", F.lit(0)).cast("bigint").alias("out_routes"),
        F.coalesce("in_routes", F.lit(0)).cast("bigint").alias("in_routes"),
        F.coalesce("destinations", F.lit(0)).cast("bigint").alias("destinations"),
        F.coalesce("origins", F.lit(0)).cast("bigint").alias("origins"),
        F.col("avg_out_dist").cast("double").alias("avg_out_dist"),
    )


def country_route_matrix(g: Graph) -> DataFrame:
    """Routes between countries (the airports' country property), with mean distance.

    Every route row is matched with every airport row at each end, so the
    route table is reduced to (src, dst, copies, distance sum and count)
    first; the counts are multiplied by the number of airport rows per
    (id, country) on each side.
    """
    hot = heavy_keys(_routes(g).select(F.explode(F.array("src", "dst")).alias("id")), "id")
    pairs = _routes(g).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("dist").alias("dist_sum"),
        F.count("dist").alias("dist_n"),
    )
    countries = (
        g.vertices.where(F.col("labelV") == AIRPORT)
        .groupBy("id", "country")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    src_side = countries.select(
        F.col("id").alias("src"), F.col("country").alias("origin_country"), F.col("rows").alias("src_rows")
    )
    dst_side = countries.select(
        F.col("id").alias("dst"), F.col("country").alias("destination_country"), F.col("rows").alias("dst_rows")
    )
    m = skew_join(pairs, src_side, "src", "src", hot=hot)
    m = skew_join(m, dst_side, "dst", "dst", hot=hot)
    weight = F.col("src_rows") * F.col("dst_rows")
    agg = m.groupBy("origin_country", "destination_country").agg(
        F.sum(F.col("copies") * weight).alias("routes"),
        F.sum(F.col("dist_sum") * weight).alias("dist_sum"),
        F.sum(F.col("dist_n") * weight).alias("dist_n"),
    )
    return agg.select(
        "origin_country",
        "destination_country",
        F.col("routes").cast("bigint").alias("routes"),
        F.when(F.col("dist_n") > 0, F.col("dist_sum") / F.col("dist_n")).cast("double").alias("avg_dist"),
    )


def longest_routes(g: Graph, k: int = LONGEST_ROUTES_K) -> DataFrame:
    """The ``k`` longest distinct route edges; a top-k, so each task keeps k rows."""
    distinct_routes = (
        _routes(g).where(F.col("dist").isNotNull()).select("id", "src", "dst", "dist").distinct()
    )
    top = distinct_routes.orderBy(
        F.col("dist").desc(), F.col("id").asc(), F.col("src").asc(), F.col("dst").asc()
    ).limit(k)
    # The window runs over at most k rows, after the global top-k.
    order = Window.orderBy(F.col("dist").desc(), "id", "src", "dst")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "id", "src", "dst", "dist")


def top_hubs(g: Graph, k: int = TOP_HUBS_K) -> DataFrame:
    """The ``k`` airport ids receiving the most route rows."""
    airport_ids = g.ids_of_kind(AIRPORT).select(F.col("id").alias("dst"))
    counts = _routes(g).groupBy("dst").agg(F.count(F.lit(1)).alias("in_routes"))
    ranked = counts.join(airport_ids, "dst", "left_semi").orderBy(
        F.col("in_routes").desc(), F.col("dst").asc()
    ).limit(k)
    order = Window.orderBy(F.col("in_routes").desc(), F.col("dst").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), F.col("dst").alias("id"), "in_routes"
    )


def two_hop_walk_counts(g: Graph) -> DataFrame:
    """Per airport id, the two-leg walks starting there: sum of out-legs of each next stop."""
    routes = _routes(g)
    hot = heavy_keys(routes.select(F.explode(F.array("src", "dst")).alias("id")), "id")
    legs = g.route_legs(hot=hot)
    pairs = legs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    out_legs = legs.groupBy(F.col("src").alias("dst")).agg(F.count(F.lit(1)).alias("next_legs"))
    walks = (
        skew_join(pairs, out_legs, "dst", "dst", hot=hot)
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum(F.col("copies") * F.col("next_legs")).cast("bigint").alias("walks"))
    )
    return walks.where(F.col("walks") > 0)


def reciprocal_routes(g: Graph) -> DataFrame:
    """Unordered id pairs with routes both ways, and the route rows each way."""
    routes = _routes(g).where(F.col("src") != F.col("dst"))
    per_pair = routes.groupBy(
        F.least("src", "dst").alias("low_id"), F.greatest("src", "dst").alias("high_id")
    ).agg(
        F.sum(F.when(F.col("src") < F.col("dst"), 1).otherwise(0)).cast("bigint").alias("forward"),
        F.sum(F.when(F.col("src") > F.col("dst"), 1).otherwise(0)).cast("bigint").alias("backward"),
    )
    return per_pair.where((F.col("forward") > 0) & (F.col("backward") > 0))


def parallel_routes(g: Graph) -> DataFrame:
    """Ordered pairs joined by two or more distinct route edge ids."""
    per_pair = _routes(g).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("edge_ids")
    )
    return per_pair.where(F.col("edge_ids") >= 2)


# Reference SQL (DuckDB dialect) over graph_vertex and graph_edge.
DEGREES_SQL = """
SELECT id, CAST(count(*) AS INTEGER) AS degree
FROM (SELECT src AS id FROM graph_edge UNION ALL SELECT dst FROM graph_edge) t GROUP BY id
"""

IN_DEGREES_SQL = "SELECT dst AS id, CAST(count(*) AS INTEGER) AS inDegree FROM graph_edge GROUP BY dst"

OUT_DEGREES_SQL = "SELECT src AS id, CAST(count(*) AS INTEGER) AS outDegree FROM graph_edge GROUP BY src"

DEGREE_PREVIEW_SQL = DEGREES_SQL + " ORDER BY id LIMIT 20"

ROUTE_SUBGRAPH_SQL = "SELECT * FROM graph_edge WHERE labelE = 'route'"

AIRPORT_SUBGRAPH_EDGES_SQL = """
SELECT e.* FROM graph_edge e
WHERE e.src IN (SELECT id FROM graph_vertex WHERE labelV = 'airport')
  AND e.dst IN (SELECT id FROM graph_vertex WHERE labelV = 'airport')
"""

EDGES_WITH_ENDPOINTS_SQL = """
SELECT e.id, e.src, e.dst, e.labelE, e.dist, a.labelV AS src_label, a.code AS src_code,
       b.labelV AS dst_label, b.code AS dst_code
FROM graph_edge e JOIN graph_vertex a ON a.id = e.src JOIN graph_vertex b ON b.id = e.dst
"""

AIRPORT_ROUTE_SUMMARY_SQL = """
WITH ap AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport'),
     rt AS (SELECT * FROM graph_edge WHERE labelE = 'route'),
     o AS (SELECT src AS id, count(*) AS n, count(DISTINCT dst) AS d, avg(dist) AS a FROM rt GROUP BY 1),
     i AS (SELECT dst AS id, count(*) AS n, count(DISTINCT src) AS d FROM rt GROUP BY 1)
SELECT ap.id, coalesce(o.n, 0) AS out_routes, coalesce(i.n, 0) AS in_routes,
       coalesce(o.d, 0) AS destinations, coalesce(i.d, 0) AS origins, o.a AS avg_out_dist
FROM ap LEFT JOIN o ON o.id = ap.id LEFT JOIN i ON i.id = ap.id
"""

COUNTRY_ROUTE_MATRIX_SQL = """
SELECT a.country AS origin_country, b.country AS destination_country,
       count(*) AS routes, avg(e.dist) AS avg_dist
FROM graph_edge e
JOIN graph_vertex a ON a.id = e.src AND a.labelV = 'airport'
JOIN graph_vertex b ON b.id = e.dst AND b.labelV = 'airport'
WHERE e.labelE = 'route'
GROUP BY 1, 2
"""

LONGEST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY dist DESC, id, src, dst) AS INTEGER) AS rank, id, src, dst, dist
FROM (SELECT DISTINCT id, src, dst, dist FROM graph_edge WHERE labelE = 'route' AND dist IS NOT NULL)
ORDER BY rank LIMIT 100
"""

TOP_HUBS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, dst) AS INTEGER) AS rank, dst AS id, n AS in_routes
FROM (SELECT dst, count(*) AS n FROM graph_edge WHERE labelE = 'route'
      AND dst IN (SELECT id FROM graph_vertex WHERE labelV = 'airport') GROUP BY dst)
ORDER BY rank LIMIT 20
"""

TWO_HOP_WALK_COUNTS_SQL = """
WITH ap AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport'),
     legs AS (SELECT src, dst FROM graph_edge WHERE labelE = 'route'
              AND src IN (SELECT id FROM ap) AND dst IN (SELECT id FROM ap))
SELECT e.src AS id, count(*) AS walks FROM legs e JOIN legs e2 ON e2.src = e.dst GROUP BY 1
"""

RECIPROCAL_ROUTES_SQL = """
WITH rt AS (SELECT src, dst FROM graph_edge WHERE labelE = 'route' AND src <> dst),
     p AS (SELECT least(src, dst) AS low_id, greatest(src, dst) AS high_id,
                  sum(CASE WHEN src < dst THEN 1 ELSE 0 END) AS forward,
                  sum(CASE WHEN src > dst THEN 1 ELSE 0 END) AS backward
           FROM rt GROUP BY 1, 2)
SELECT low_id, high_id, forward, backward FROM p WHERE forward > 0 AND backward > 0
"""

PARALLEL_ROUTES_SQL = """
SELECT src, dst, count(*) AS rows, count(DISTINCT id) AS edge_ids
FROM graph_edge WHERE labelE = 'route' GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
"""
