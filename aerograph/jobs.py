"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads ``graph_vertex`` / ``graph_edge`` (or the raw GraphML element
tables) from ``folder`` as Parquet and returns the lazy result DataFrame; the
caller decides whether to show, count or write it.  Jobs that write reports
or tables put them under ``aerograph.session.output_root``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions.labels import country_label, route_label
from aerograph.functions.labels import run_stamp as stamp_column
from aerograph.operators.skew import skew_join
from aerograph.plans import (
    approximate,
    backbone,
    cleaning,
    closeness,
    components,
    detours,
    distances,
    elevations,
    link_repair,
    nearest,
    network,
    prediction,
    quality,
    ranking,
    refresh,
    reports,
    routes,
    traversal,
    upsert,
)
from aerograph.schema import EDGE_COLUMNS, EDGE_SCHEMA, VERTEX_COLUMNS, VERTEX_SCHEMA, conform
from aerograph.session import output_root
from aerograph.sources import graphml, graphml_writer
from aerograph.sources.tables import (
    EDGE_ELEMENT_TABLE,
    EDGE_TABLE,
    FILE_TABLE,
    NODE_TABLE,
    SHARD_TABLE,
    read_graph,
    read_table,
)


def direct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Non-stop routes into SEA from airports with negative lat and lon."""
    return routes.direct_routes(read_graph(spark, folder))


def one_stop_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes into SEA through exactly one stop, same origin test."""
    return routes.one_stop_routes(read_graph(spark, folder))


def routes_to_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and one-stop routes into SEA together."""
    return routes.routes_to(read_graph(spark, folder))


def routes_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Routes out of SEA with at most one stop to negative-quadrant airports."""
    return routes.routes_from(read_graph(spark, folder))


def hub_one_stop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport id, direct and one-stop walks into SEA, no origin test."""
    return routes.hub_walk_counts(read_graph(spark, folder))


def elevations_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation texts per continent and country label, sorted as text."""
    return elevations.elevations_by_country(read_graph(spark, folder))


def elevations_by_country_id(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation texts per continent and country vertex id."""
    return elevations.elevations_by_country_id(read_graph(spark, folder))


def continent_country_links(spark: SparkSession, folder: str) -> DataFrame:
    """Continent/country id pairs linked through airports, with counts."""
    return elevations.continent_country_links(read_graph(spark, folder))


def continent_elevation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation summary of the airports each continent points at."""
    return elevations.continent_elevation_stats(read_graph(spark, folder))


def airports_missing_links(spark: SparkSession, folder: str) -> DataFrame:
    """Airports lacking a country or a continent edge."""
    return elevations.airports_missing_links(read_graph(spark, folder))


def airports_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Airports contained by each country vertex, zero included."""
    return elevations.airports_per_country(read_graph(spark, folder))


def degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Edge ends per vertex id over the whole edge table."""
    return read_graph(spark, folder).degrees()


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming edges per vertex id."""
    return read_graph(spark, folder).in_degrees()


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing edges per vertex id."""
    return read_graph(spark, folder).out_degrees()


def degree_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 degree rows by id, as the run prints them."""
    return network.degree_preview(read_graph(spark, folder))


def route_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Only route edges; every vertex stays."""
    return network.route_subgraph(read_graph(spark, folder))


def airport_subgraph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges whose two ends are airports."""
    return network.airport_subgraph_edges(read_graph(spark, folder))


def edges_with_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Each edge with the vertex rows at both ends."""
    return network.edges_with_endpoints(read_graph(spark, folder))


def airport_route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport: routes in and out, partners, mean distance."""
    return network.airport_route_summary(read_graph(spark, folder))


def country_route_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Routes between countries with their mean distance."""
    return network.country_route_matrix(read_graph(spark, folder))


def longest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 longest distinct route edges."""
    return network.longest_routes(read_graph(spark, folder))


def top_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 airports receiving the most routes."""
    return network.top_hubs(read_graph(spark, folder))


def two_hop_walk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Two-leg route walks starting at each airport."""
    return network.two_hop_walk_counts(read_graph(spark, folder))


def reciprocal_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Airport pairs with routes both ways."""
    return network.reciprocal_routes(read_graph(spark, folder))


def parallel_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs joined by several route edge ids."""
    return network.parallel_routes(read_graph(spark, folder))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row health summary of the typed graph."""
    return quality.graph_summary(read_graph(spark, folder))


def vertex_label_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex kinds as written, with near-misses."""
    return quality.vertex_label_profile(read_graph(spark, folder))


def edge_label_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Edge kinds as written, with near-misses."""
    return quality.edge_label_profile(read_graph(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, blank and NaN counts per column."""
    return quality.column_null_profile(read_graph(spark, folder))


def dangling_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges whose source or target matches no vertex."""
    return quality.dangling_edges(read_graph(spark, folder))


def self_loop_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges that start and end at the same vertex."""
    return quality.self_loop_edges(read_graph(spark, folder))


def duplicate_vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex ids held by several rows."""
    return quality.duplicate_vertex_ids(read_graph(spark, folder))


def duplicate_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes held by several ids."""
    return quality.duplicate_airport_codes(read_graph(spark, folder))


def code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Codes differing only in case or outer spaces."""
    return quality.code_variants(read_graph(spark, folder))


def coordinate_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Airport rows whose coordinates the origin test rejects."""
    return quality.coordinate_validity(read_graph(spark, folder))


def country_label_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Country labels shared by several country vertices."""
    return quality.country_label_collisions(read_graph(spark, folder))


def country_property_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Airports whose country property disagrees with their country."""
    return quality.country_property_mismatch(read_graph(spark, folder))


def elevation_outliers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Elevations beyond a country's quartile fences."""
    return quality.elevation_outliers_by_country(read_graph(spark, folder))


# -- GraphML exports ------------------------------------------------------------
def _graphml_tables(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, SHARD_TABLE),
        read_table(spark, folder, NODE_TABLE),
        read_table(spark, folder, EDGE_ELEMENT_TABLE),
    )


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def graphml_load_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Typed vertices of the closed GraphML files; invalid nodes quarantined.

    Writes ``outcome=valid`` and ``outcome=quarantine`` under a fresh run
    folder and returns the valid rows read back from it.
    """
    shards, nodes, _ = _graphml_tables(spark, folder)
    target = _run_folder(spark, "graphml_load_vertices")
    graphml.write_checked(graphml.load_vertices(shards, nodes), target)
    return graphml.read_written(spark, target, VERTEX_COLUMNS)[0]


def graphml_load_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Typed directed edges of the closed GraphML files; invalid edges quarantined."""
    shards, _, edges = _graphml_tables(spark, folder)
    target = _run_folder(spark, "graphml_load_edges")
    graphml.write_checked(graphml.load_edges(shards, edges), target)
    valid, _ = graphml.read_written(spark, target, EDGE_COLUMNS)
    return valid


def graphml_unknown_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of property entries whose key the fixed schema drops."""
    return graphml.unknown_properties(*_graphml_tables(spark, folder))


def graphml_shard_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per GraphML file: completeness, element counts and invalid elements."""
    return graphml.shard_check(*_graphml_tables(spark, folder))


def graphml_key_declaration_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key declarations that the fixed schema contradicts or ignores."""
    return graphml.key_declaration_check(read_table(spark, folder, SHARD_TABLE))


# -- the run's reports ------------------------------------------------------------
def _report_prefix(spark: SparkSession, job: str) -> str:
    return f"{_run_folder(spark, job)}/run-"


def routes_to_hub_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the b1 text folder of routes into SEA and return its lines."""
    return reports.routes_to_hub_report(
        read_graph(spark, folder), _report_prefix(spark, "routes_to_hub_report"), datetime.now(timezone.utc)
    )


def elevations_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ordered b2 text folder of elevations and return (n, line)."""
    return reports.elevations_report(
        read_graph(spark, folder), _report_prefix(spark, "elevations_report"), datetime.now(timezone.utc)
    )


def airport_graph_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run from the GraphML tables: load, degrees, views, b1 and b2."""
    shards, nodes, edges = _graphml_tables(spark, folder)
    return reports.airport_graph_report(
        spark, shards, nodes, edges, _report_prefix(spark, "airport_graph_report"), datetime.now(timezone.utc)
    )


def airport_graph_report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The elements that the whole run finds invalid, with the fields at fault."""
    prefix, run_time = _report_prefix(spark, "airport_graph_report"), datetime.now(timezone.utc)
    reports.airport_graph_report(spark, *_graphml_tables(spark, folder), prefix, run_time)
    return reports.quarantined_elements(spark, f"{prefix}{reports.stamp(run_time)}-graph")


def graphml_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run from the text of GraphML files: degrees, b1 and b2, as lines."""
    return reports.graphml_file_report(
        read_table(spark, folder, FILE_TABLE), _report_prefix(spark, "graphml_file_report"), datetime.now(timezone.utc)
    )


# -- graph algorithms over the airport route network ------------------------------
def min_stops_to_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest route legs to SEA and the number of shortest walks, per airport."""
    return traversal.min_stops_to_hub(read_graph(spark, folder))


def hops_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest route legs from SEA, per airport it reaches."""
    return traversal.hops_from_hub(read_graph(spark, folder))


def hub_catchment_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Airports per country and number of stops to SEA."""
    return traversal.hub_catchment_by_country(read_graph(spark, folder))


def walks_to_hub_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Route walks of one, two and three legs into SEA, per airport."""
    return traversal.walks_to_hub_by_length(read_graph(spark, folder))


def shortest_distance_to_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Least total route distance to SEA, per airport that reaches it."""
    return traversal.shortest_distance_to_hub(read_graph(spark, folder))


def weakly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the route network, direction ignored."""
    return components.weakly_connected_components(read_graph(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of airports that all reach each other along routes."""
    return components.strongly_connected_components(read_graph(spark, folder))


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of airports over routes, parallel routes weighing more."""
    return ranking.pagerank(read_graph(spark, folder))


def label_propagation_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Route communities by majority voting of neighbour labels."""
    return ranking.label_propagation(read_graph(spark, folder))


def triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles of mutually connected airports, per airport."""
    return ranking.triangle_count(read_graph(spark, folder))


def route_backbone(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest set of routes that keeps connected airports connected."""
    return backbone.route_backbone(read_graph(spark, folder))


def route_detours(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest one-stop detour for every pair of airports with a route."""
    return detours.route_detours(read_graph(spark, folder))


def airport_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of airports each airport reaches, and flights it takes on average."""
    return closeness.airport_closeness(read_graph(spark, folder))


def nearest_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The three nearest other airports of every airport."""
    return nearest.nearest_airports(read_graph(spark, folder))


# -- estimates and models -------------------------------------------------------
def approx_distinct_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct destinations per route origin."""
    return approximate.approx_distinct_destinations(read_graph(spark, folder))


def approx_one_stop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated airports reachable with at most one stop, per airport."""
    return approximate.approx_one_stop_reach(read_graph(spark, folder))


def approx_in_route_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of routes received per airport."""
    return approximate.approx_in_route_quantiles(read_graph(spark, folder))


def approx_top_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations receiving at least one percent of all routes."""
    return approximate.approx_top_hubs(read_graph(spark, folder))


def missing_distance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted distances for routes that state none."""
    return distances.missing_distance_model(read_graph(spark, folder))


def route_distance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Routes whose stated distance strays from the great-circle distance."""
    return distances.route_distance_check(read_graph(spark, folder))


def route_link_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Missing return routes scored by shared neighbours."""
    return prediction.route_link_prediction(read_graph(spark, folder))


# -- merging and exporting ------------------------------------------------------
def graph_upsert_from_graphml(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the GraphML export into the typed graph; returns the merged vertex table.

    Both merged tables are written under a fresh run folder and read back.
    """
    shards, nodes, edges = _graphml_tables(spark, folder)
    merged = upsert.upsert_from_graphml(read_graph(spark, folder), shards, nodes, edges)
    target = _run_folder(spark, "graph_upsert_from_graphml")
    upsert.write_graph(merged, target)
    return spark.read.parquet(f"{target}/graph_vertex")


def graph_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the GraphML export would add or change, per vertex and edge id."""
    return upsert.change_report(read_graph(spark, folder), upsert.exported_graph(*_graphml_tables(spark, folder)))


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the GraphML export, write both reports anew and return the lines that it adds or removes."""
    return refresh.report_refresh(
        read_graph(spark, folder), *_graphml_tables(spark, folder), _report_prefix(spark, "report_refresh"), datetime.now(timezone.utc)
    )


def clean_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write a cleaned copy of the typed graph and return its vertices and edges."""
    return cleaning.as_elements(cleaning.write_clean_graph(spark, read_graph(spark, folder), _run_folder(spark, "clean_graph")))


def airport_link_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write the edge table with missing country and continent links added; return what was found per missing link."""
    return link_repair.repair_links(read_graph(spark, folder), _run_folder(spark, "airport_link_repair"))


def graphml_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed graph as GraphML files and read them back.

    Returns, per written file, the node and edge elements the XML reader
    finds in it.
    """
    target = _run_folder(spark, "graphml_export")
    graphml_writer.export_graphml(read_graph(spark, folder), target)
    nodes = graphml.read_xml_elements(spark, target, "node")
    edges = graphml.read_xml_elements(spark, target, "edge")
    per_file = nodes.groupBy("shard").agg(F.count(F.lit(1)).alias("nodes")).join(
        edges.groupBy("shard").agg(F.count(F.lit(1)).alias("edges")), "shard", "full_outer"
    )
    return per_file.select(
        "shard",
        F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
        F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
    )


# -- building blocks, each run over the whole tables -------------------------------
def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """The vertex side of the typed graph."""
    return read_graph(spark, folder).vertices


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edge side of the typed graph."""
    return read_graph(spark, folder).edges


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table given the fixed edge schema; a NULL endpoint or label stops the job."""
    return conform(read_table(spark, folder, EDGE_TABLE), EDGE_SCHEMA)


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables as the SQL views ``vertex`` and ``edges``, queried with SQL.

    Returns the edge rows per (source kind, edge label).
    """
    read_graph(spark, folder).create_views("vertex", "edges")
    return spark.sql(
        "WITH leaving AS (SELECT src, labelE, count(*) AS edges FROM edges GROUP BY src, labelE) "
        "SELECT v.labelV AS source_kind, e.labelE AS label, sum(e.edges) AS edges "
        "FROM leaving e JOIN vertex v ON v.id = e.src GROUP BY v.labelV, e.labelE"
    )


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the edge table as ``[v1,...]`` text lines and return the lines read back."""
    target = _run_folder(spark, "text_sink")
    return reports.write_rows_text(read_graph(spark, folder).edges, target)


def widen_properties(spark: SparkSession, folder: str) -> DataFrame:
    """GraphML node properties turned into typed vertex columns (no validation)."""
    nodes = read_table(spark, folder, NODE_TABLE)
    fields = [f for f in VERTEX_SCHEMA.fields if f.name != "id"]
    scanned = nodes.select("shard", "seq", "node_id", graphml.scan_properties(fields).alias("p"))
    return scanned.select("shard", "seq", "node_id", *graphml.widen_properties(F.col("p"), VERTEX_SCHEMA, skip=("id",)))


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric GraphML node entry with its strict parse (NULL when malformed)."""
    nodes = read_table(spark, folder, NODE_TABLE)
    entries = nodes.select("shard", "seq", F.explode("data").alias("d")).select(
        "shard", "seq", F.col("d.key").alias("key"), F.col("d.value").alias("text")
    )
    numeric = entries.where(F.col("key").isin("runways", "longest", "elev", "lat", "lon"))
    parsed = F.when(
        F.col("key").isin("lat", "lon"), graphml.parse_decimal(F.col("text"))
    ).otherwise(graphml.parse_integer(F.col("text"), "int").cast("double"))
    return numeric.select("shard", "seq", "key", "text", parsed.alias("value"))


def filter_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices of the subgraph induced by airports."""
    return read_graph(spark, folder).filter_vertices(F.col("labelV") == "airport").vertices


def match_one_hop(spark: SparkSession, folder: str) -> DataFrame:
    """The generic one-hop pattern (a)-[e]->(b) over the whole graph, as ids and kinds."""
    m = read_graph(spark, folder).match(("a", "e", "b"))
    return m.select(
        F.col("a.id").alias("a_id"), F.col("a.labelV").alias("a_kind"), F.col("e.id").alias("e_id"),
        F.col("e.labelE").alias("e_label"), F.col("b.id").alias("b_id"), F.col("b.labelV").alias("b_kind"),
    )


def _direct_matches(spark: SparkSession, folder: str, origin: Column) -> DataFrame:
    """Route matches (a)-[e]->(b) between airports whose target is coded SEA."""
    airport = F.col("labelV") == "airport"
    where = {"a": airport & origin, "e": F.col("labelE") == "route", "b": airport & (F.col("code") == routes.HUB_CODE)}
    return read_graph(spark, folder).match(("a", "e", "b"), where=where)


def match_equality(spark: SparkSession, folder: str) -> DataFrame:
    """One-hop route matches between airports whose target is coded SEA."""
    m = _direct_matches(spark, folder, F.lit(True))
    return m.select(F.col("a.id").alias("a_id"), F.col("e.id").alias("e_id"), F.col("b.id").alias("b_id"))


def match_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """The same matches whose origin lies strictly south and west of zero."""
    m = _direct_matches(spark, folder, routes.negative_quadrant(F.col("lat"), F.col("lon")))
    return m.select(F.col("a.id").alias("a_id"), F.col("e.id").alias("e_id"), F.col("b.id").alias("b_id"))


def match_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Those matches projected to (airport, route) labels: the direct routes via the generic matcher."""
    m = _direct_matches(spark, folder, routes.negative_quadrant(F.col("lat"), F.col("lon")))
    return m.select(
        F.col("a.code").alias("airport"), route_label(F.col("a.code"), F.col("b.code")).alias("route")
    )


def match_two_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Every two-leg route walk into SEA from any airport, as route labels."""
    airport, route = F.col("labelV") == "airport", F.col("labelE") == "route"
    hub = airport & (F.col("code") == routes.HUB_CODE)
    m = read_graph(spark, folder).match(
        ("a", "e", "b"), ("b", "e2", "c"), where={"a": airport, "e": route, "b": airport, "e2": route, "c": hub}
    )
    return m.select(
        F.col("a.code").alias("airport"), route_label(F.col("a.code"), F.col("b.code"), F.col("c.code")).alias("route")
    )


def match_converging(spark: SparkSession, folder: str) -> DataFrame:
    """Converging matches continent -> airport <- country, as vertex ids."""
    kinds = {"a": "continent", "b": "airport", "c": "country"}
    m = read_graph(spark, folder).match(
        ("a", "e", "b"), ("c", "e2", "b"), where={name: F.col("labelV") == kind for name, kind in kinds.items()}
    )
    return m.select(F.col("a.id").alias("continent_id"), F.col("b.id").alias("airport_id"), F.col("c.id").alias("country_id"))


def country_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``code(name)`` labels of the country vertices; NULL when a part is NULL."""
    v = read_graph(spark, folder).vertices.where(F.col("labelV") == "country")
    return v.select("id", country_label(F.col("code"), F.col("desc")).alias("label"))


def route_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``AAA-BBB`` labels of every route between airport rows."""
    g = read_graph(spark, folder)
    airports = g.vertices.where(F.col("labelV") == "airport")
    a = airports.select(F.col("id").alias("src"), F.col("code").alias("a_code"))
    b = airports.select(F.col("id").alias("dst"), F.col("code").alias("b_code"))
    hot = routes.hot_ids(g)
    legs = g.edges.where(F.col("labelE") == "route").select("id", "src", "dst")
    joined = skew_join(skew_join(legs, a, "src", "src", hot=hot), b, "dst", "dst", hot=hot)
    return joined.select("id", route_label(F.col("a_code"), F.col("b_code")).alias("route"))


def sorted_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per country code property: the airport elevations as text, sorted as text."""
    v = read_graph(spark, folder).vertices.where(F.col("labelV") == "airport")
    return v.groupBy("country").agg(F.sort_array(F.collect_list(F.col("elev").cast("string"))).alias("elevations"))


def run_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """The ``yyyy-MM-dd-HHmmss`` stamp of each GraphML file's export time."""
    shards = read_table(spark, folder, SHARD_TABLE)
    return shards.select("shard", stamp_column(F.col("exported_at")).alias("stamp"))


# Reference SQL (DuckDB dialect) for the building blocks above.
def _text_or_null_sql(col: str) -> str:
    return f"coalesce(CAST(\"{col}\" AS VARCHAR), 'null')"


GRAPH_VERTICES_SQL = "SELECT * FROM graph_vertex"
GRAPH_EDGES_SQL = "SELECT * FROM graph_edge"
CONFORM_SCHEMA_SQL = "SELECT * FROM graph_edge"
SQL_VIEWS_SQL = (
    "SELECT v.labelV AS source_kind, e.labelE AS label, count(*) AS edges "
    "FROM graph_edge e JOIN graph_vertex v ON v.id = e.src GROUP BY 1, 2"
)
TEXT_SINK_SQL = (
    "SELECT '[' || " + " || ',' || ".join(_text_or_null_sql(c) for c in EDGE_COLUMNS) + " || ']' AS line FROM graph_edge"
)
PARSE_NUMBERS_SQL = (
    "SELECT shard, seq, d.key AS key, d.value AS text, CASE WHEN d.key IN ('lat', 'lon') THEN "
    f"(CASE WHEN {graphml.sql_decimal_ok('d.value')} THEN TRY_CAST(trim(d.value) AS DOUBLE) END) ELSE "
    f"(CASE WHEN {graphml.sql_integer_ok('d.value', 'INTEGER')} THEN CAST(TRY_CAST(d.value AS INTEGER) AS DOUBLE) END) "
    "END AS value FROM graphml_node, unnest(data) AS t(d) "
    "WHERE d.key IN ('runways', 'longest', 'elev', 'lat', 'lon')"
)
FILTER_VERTICES_SQL = "SELECT * FROM graph_vertex WHERE labelV = 'airport'"
MATCH_ONE_HOP_SQL = (
    "SELECT a.id AS a_id, a.labelV AS a_kind, e.id AS e_id, e.labelE AS e_label, b.id AS b_id, "
    "b.labelV AS b_kind FROM graph_edge e JOIN graph_vertex a ON a.id = e.src "
    "JOIN graph_vertex b ON b.id = e.dst"
)
MATCH_EQUALITY_SQL = (
    "SELECT a.id AS a_id, e.id AS e_id, b.id AS b_id FROM graph_edge e "
    "JOIN graph_vertex a ON a.id = e.src AND a.labelV = 'airport' "
    "JOIN graph_vertex b ON b.id = e.dst AND b.labelV = 'airport' "
    "WHERE e.labelE = 'route' AND b.code = 'SEA'"
)
MATCH_COORDINATES_SQL = MATCH_EQUALITY_SQL + " AND a.lat < 0 AND a.lon < 0"
MATCH_PROJECTION_SQL = routes.DIRECT_ROUTES_SQL
MATCH_TWO_HOP_SQL = routes.ONE_STOP_ROUTES_SQL.replace("AND a.lat < 0 AND a.lon < 0", "")
MATCH_CONVERGING_SQL = (
    "SELECT a.id AS continent_id, b.id AS airport_id, c.id AS country_id " + elevations.CONVERGING_FROM_SQL
)
COUNTRY_LABELS_SQL = (
    "SELECT id, code || '(' || \"desc\" || ')' AS label FROM graph_vertex WHERE labelV = 'country'"
)
ROUTE_LABELS_SQL = (
    "SELECT e.id, a.code || '-' || b.code AS route FROM graph_edge e "
    "JOIN graph_vertex a ON a.id = e.src AND a.labelV = 'airport' "
    "JOIN graph_vertex b ON b.id = e.dst AND b.labelV = 'airport' WHERE e.labelE = 'route'"
)
SORTED_LIST_SQL = (
    "SELECT country, coalesce(list_sort(list(CAST(elev AS VARCHAR)) FILTER (WHERE elev IS NOT NULL)), "
    "[]::VARCHAR[]) AS elevations FROM graph_vertex WHERE labelV = 'airport' GROUP BY country"
)
RUN_STAMP_SQL = "SELECT shard, strftime(exported_at, '%Y-%m-%d-%H%M%S') AS stamp FROM graphml_shard"


def _widened_column_sql(name: str, dtype) -> str:
    entries = f"list_filter(data, lambda d: d.key = '{name}')"
    last = f"{entries}[-1].value"
    if dtype == "string":
        return f"CASE WHEN len({entries}) > 0 THEN coalesce({last}, '') END AS \"{name}\""
    if dtype == "int":
        return f"CASE WHEN {graphml.sql_integer_ok(last, 'INTEGER')} THEN TRY_CAST({last} AS INTEGER) END AS \"{name}\""
    return f"CASE WHEN {graphml.sql_decimal_ok(last)} THEN TRY_CAST(trim({last}) AS DOUBLE) END AS \"{name}\""


WIDEN_PROPERTIES_SQL = (
    "SELECT shard, seq, node_id, "
    + ", ".join(_widened_column_sql(name, dtype) for name, dtype in graphml.NODE_KEY_TYPES.items())
    + " FROM graphml_node"
)
