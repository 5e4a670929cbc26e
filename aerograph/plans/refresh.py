"""Refreshing both reports after an export: merge it, report anew, and say which lines differ."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.plans import reports, upsert
from aerograph.plans.elevations import elevations_by_country
from aerograph.plans.routes import HUB_CODE, routes_to
from aerograph.schema import EDGE_COLUMNS, VERTEX_COLUMNS
from aerograph.sources import graphml


def report_refresh(
    g: Graph, shards: DataFrame, nodes: DataFrame, edges: DataFrame, prefix: str, run_time: datetime, destination: str = HUB_CODE
) -> DataFrame:
    """Merges the export into ``g`` and writes both reports; returns (output, line, old_count, new_count).

    There is a row for each report line that the old and the new graph don't give
    equally often.  The run leaves ``<prefix><stamp>-load`` with the typed elements and
    the quarantine, ``-graph`` with the merged tables, and the two report folders.  None
    of them may exist before.
    """
    spark, run = g.edges.sparkSession, prefix + reports.stamp(run_time)
    merged = _merge_checked(spark, g, shards, nodes, edges, run)
    before = _lines(reports.route_lines(routes_to(g, destination)), reports.elevation_lines(elevations_by_country(g)))
    after = _lines(reports.routes_to_hub_report(merged, prefix, run_time, destination), reports.elevations_report(merged, prefix, run_time))
    counted = before.withColumn("change", F.lit(-1)).unionByName(after.withColumn("change", F.lit(1)))
    counts = counted.groupBy("output", "line").agg(
        F.count_if(F.col("change") < 0).alias("old_count"), F.count_if(F.col("change") > 0).alias("new_count")
    )
    return counts.where("old_count != new_count")


def _merge_checked(spark: SparkSession, g: Graph, shards: DataFrame, nodes: DataFrame, edges: DataFrame, run: str) -> Graph:
    """Writes the checked export and the merged tables; returns the merged graph as written."""
    loads = (
        ("vertices", graphml.load_vertices(shards, nodes), g.vertices, VERTEX_COLUMNS),
        ("edges", graphml.load_edges(shards, edges), g.edges, EDGE_COLUMNS),
    )
    tables = []
    for name, checked, current, columns in loads:
        graphml.write_checked(checked, f"{run}-load/{name}")
        valid, _ = graphml.read_written(spark, f"{run}-load/{name}", ["shard", "seq", *columns])
        tables.append(upsert.merge_by_key(current, upsert.latest_versions(valid, shards, "id", columns), "id", columns))
    upsert.write_graph(Graph(*tables), f"{run}-graph")
    return Graph(spark.read.parquet(f"{run}-graph/graph_vertex"), spark.read.parquet(f"{run}-graph/graph_edge"))


def _lines(routes: DataFrame, elevations: DataFrame) -> DataFrame:
    return routes.select(F.lit("b1").alias("output"), "line").unionByName(elevations.select(F.lit("b2").alias("output"), "line"))


def _reference_sql() -> str:
    both = (
        f"SELECT 'b1' AS output, line FROM ({reports.ROUTES_TO_HUB_REPORT_SQL}) b1 "
        f"UNION ALL SELECT 'b2' AS output, line FROM ({reports.ELEVATIONS_REPORT_SQL}) b2"
    )
    return f"""
WITH merged_vertex AS ({upsert.GRAPH_UPSERT_FROM_GRAPHML_SQL}), merged_edge AS ({upsert.MERGED_EDGES_SQL}),
     before AS ({both}),
     after AS (WITH graph_vertex AS (SELECT * FROM merged_vertex), graph_edge AS (SELECT * FROM merged_edge) {both}),
     counts AS (SELECT output, line, count(*) FILTER (WHERE NOT is_new) AS old_count, count(*) FILTER (WHERE is_new) AS new_count
                FROM (SELECT *, false AS is_new FROM before UNION ALL SELECT *, true FROM after) GROUP BY output, line)
SELECT * FROM counts WHERE old_count <> new_count
"""


# Reference SQL (DuckDB dialect) for the report lines that a merge adds or removes.
REPORT_REFRESH_SQL = _reference_sql()
