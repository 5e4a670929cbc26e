"""The run's text outputs and the whole run from a GraphML export.

A run writes two folders that share one run stamp: ``<prefix><stamp>-b1.txt``
with one line per route into the hub (at most one stop) and
``<prefix><stamp>-b2.txt`` with one line per continent/country group of
elevations, in order.  Lines are unescaped; NULL prints as ``null``; lists
print as ``WrappedArray(a, b)``.  An existing folder is an error: nothing is
ever overwritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.functions.labels import bracket_line, text_or_null, wrapped_array
from aerograph.graph import Graph
from aerograph.operators.ordering import number_sorted_rows
from aerograph.plans.elevations import elevations_by_country
from aerograph.plans.routes import HUB_CODE, routes_to
from aerograph.schema import EDGE_COLUMNS, VERTEX_COLUMNS
from aerograph.sources import graphml, graphml_files, graphml_text

ROUTES_SUFFIX = "-b1.txt"
ELEVATIONS_SUFFIX = "-b2.txt"
PREVIEW_ROWS = 20


def stamp(run_time: datetime) -> str:
    """The run stamp, ``yyyy-MM-dd-HHmmss``."""
    return run_time.strftime("%Y-%m-%d-%H%M%S")


def route_lines(routes: DataFrame) -> DataFrame:
    """``[airport,route]`` per route row."""
    return routes.select(bracket_line(F.col("airport"), F.col("route")).alias("line"))


def elevation_lines(elevations: DataFrame) -> DataFrame:
    """``[continent,country,WrappedArray(...)]`` per group, numbered in report order."""
    line = F.concat(
        F.lit("["),
        text_or_null(F.col("continent")),
        F.lit(","),
        text_or_null(F.col("country")),
        F.lit(","),
        wrapped_array(F.col("elevations")),
        F.lit("]"),
    )
    order = [F.col("continent").asc_nulls_first(), F.col("country").asc_nulls_first()]
    numbered = number_sorted_rows(elevations.select("continent", "country", line.alias("line")), order)
    return numbered.select("n", "line")


def write_lines(lines: DataFrame, folder: str, ordered: bool = False) -> None:
    """Write a folder of text part files; fails if the folder exists.

    With ``ordered`` the lines are range-partitioned on ``n`` and sorted, so
    part files follow one another in line order.
    """
    if ordered:
        lines = lines.repartitionByRange("n").sortWithinPartitions("n")
    lines.select("line").write.mode("errorifexists").text(folder)


def routes_to_hub_report(
    g: Graph, prefix: str, run_time: datetime, destination: str = HUB_CODE
) -> DataFrame:
    """Write the b1 folder and return its lines."""
    lines = route_lines(routes_to(g, destination))
    folder = prefix + stamp(run_time) + ROUTES_SUFFIX
    write_lines(lines, folder)
    return lines.sparkSession.read.text(folder).select(F.col("value").alias("line"))


def elevations_report(g: Graph, prefix: str, run_time: datetime) -> DataFrame:
    """Write the b2 folder (lines in order) and return (n, line)."""
    lines = elevation_lines(elevations_by_country(g))
    folder = prefix + stamp(run_time) + ELEVATIONS_SUFFIX
    write_lines(lines, folder, ordered=True)
    return lines


def _show(df: DataFrame, title: str) -> None:
    """Print the first rows of a table."""
    print(title)
    df.show(PREVIEW_ROWS)


def airport_graph_report(
    spark: SparkSession,
    shards: DataFrame,
    nodes: DataFrame,
    edges: DataFrame,
    prefix: str,
    run_time: datetime,
    destination: str = HUB_CODE,
    load_folder: str | None = None,
) -> DataFrame:
    """The whole run: load, show degrees, expose views, write both reports.

    The loaded tables (with their quarantines) are written to ``load_folder``
    (default ``prefix + stamp + '-graph'``) and the rest of the run reads them
    back, so loading happens once however many queries follow.  Returns
    (output, line): one row per written line, 'b1' or 'b2'.
    """
    run = stamp(run_time)
    load_folder = load_folder or f"{prefix}{run}-graph"
    graphml.write_checked(graphml.load_vertices(shards, nodes), f"{load_folder}/vertices")
    graphml.write_checked(graphml.load_edges(shards, edges), f"{load_folder}/edges")
    vertices, _ = graphml.read_written(spark, f"{load_folder}/vertices", VERTEX_COLUMNS)
    typed_edges, _ = graphml.read_written(spark, f"{load_folder}/edges", EDGE_COLUMNS)
    g = Graph(vertices, typed_edges)

    _show(vertices, "vertices")
    _show(typed_edges, "edges")
    _show(g.degrees(), "degrees")
    _show(g.in_degrees(), "inDegrees")
    _show(g.out_degrees(), "outDegrees")
    g.create_views("vertex", "edges")

    b1 = routes_to_hub_report(g, prefix, run_time, destination).select(F.lit("b1").alias("output"), "line")
    b2 = elevations_report(g, prefix, run_time).select(F.lit("b2").alias("output"), "line")
    return b1.unionByName(b2)


def quarantined_elements(spark: SparkSession, load_folder: str) -> DataFrame:
    """(element, shard, seq, reason) of the invalid elements that a run left beside its tables.

    ``reason`` names the fields at fault.
    """
    kinds = {"node": ("vertices", VERTEX_COLUMNS), "edge": ("edges", EDGE_COLUMNS)}
    nodes, edges = [
        graphml.read_written(spark, f"{load_folder}/{table}", columns)[1].select(F.lit(kind).alias("element"), "shard", "seq", "reason")
        for kind, (table, columns) in kinds.items()
    ]
    return nodes.unionByName(edges)


def graphml_file_report(files: DataFrame, prefix: str, run_time: datetime, destination: str = HUB_CODE) -> DataFrame:
    """The whole run from GraphML files given as (shard, content) rows.

    The parsed elements stay in ``<prefix><stamp>-elements``.  For the rest see
    ``graphml_path_report``.
    """
    spark, run = files.sparkSession, prefix + stamp(run_time)
    graphml_text.parse_files(files).write.mode("errorifexists").parquet(f"{run}-elements")
    found = graphml_text.element_tables(files, spark.read.parquet(f"{run}-elements"))
    return _report_with_degrees(spark, *found, prefix, run_time, destination)


def graphml_path_report(spark: SparkSession, path: str, prefix: str, run_time: datetime, destination: str = HUB_CODE) -> DataFrame:
    """The whole run from the GraphML files at ``path``, of any size.

    Files that aren't well-formed are rejected whole and listed in
    ``<prefix><stamp>-rejected``.  Returns (output, line): the lines of both
    reports and one ``[id,count]`` line per row of the three degree tables.
    """
    found = graphml_files.read_elements(spark, path)
    return _report_with_degrees(spark, found.shards, found.nodes, found.edges, prefix, run_time, destination)


def _report_with_degrees(
    spark: SparkSession, shards: DataFrame, nodes: DataFrame, edges: DataFrame, prefix: str, run_time: datetime, destination: str
) -> DataFrame:
    run = prefix + stamp(run_time)
    shards.where("NOT closed").select("shard").write.mode("errorifexists").parquet(f"{run}-rejected")
    lines = airport_graph_report(spark, shards, nodes, edges, prefix, run_time, destination)
    loaded, _ = graphml.read_written(spark, f"{run}-graph/edges", EDGE_COLUMNS)
    ends = Graph(loaded, loaded)
    for output, table in (("degree", ends.degrees()), ("in_degree", ends.in_degrees()), ("out_degree", ends.out_degrees())):
        lines = lines.unionByName(rows_as_lines(table).select(F.lit(output).alias("output"), "line"))
    return lines


# Reference SQL (DuckDB dialect) over graph_vertex and graph_edge.
def _routes_lines_sql(routes_sql: str) -> str:
    return (
        "SELECT '[' || coalesce(airport, 'null') || ',' || coalesce(route, 'null') || ']' AS line "
        f"FROM ({routes_sql}) r"
    )


def _elevation_lines_sql(elevations_sql: str) -> str:
    return (
        "SELECT row_number() OVER (ORDER BY continent NULLS FIRST, country NULLS FIRST) AS n, "
        "'[' || coalesce(continent, 'null') || ',' || coalesce(country, 'null') || ',WrappedArray(' "
        "|| array_to_string(elevations, ', ') || ')]' AS line "
        f"FROM ({elevations_sql}) x"
    )


def _reference_sql():
    from aerograph.plans.elevations import ELEVATIONS_BY_COUNTRY_SQL
    from aerograph.plans.routes import ROUTES_TO_HUB_SQL
    from aerograph.sources.graphml import GRAPHML_LOAD_EDGES_SQL, GRAPHML_LOAD_VERTICES_SQL

    routes_report = _routes_lines_sql(ROUTES_TO_HUB_SQL)
    elevations = _elevation_lines_sql(ELEVATIONS_BY_COUNTRY_SQL)
    whole_run = (
        f"WITH graph_vertex AS ({GRAPHML_LOAD_VERTICES_SQL}), graph_edge AS ({GRAPHML_LOAD_EDGES_SQL}) "
        f"SELECT 'b1' AS output, line FROM ({routes_report}) b1 "
        f"UNION ALL SELECT 'b2' AS output, line FROM ({elevations}) b2"
    )
    return routes_report, elevations, whole_run


ROUTES_TO_HUB_REPORT_SQL, ELEVATIONS_REPORT_SQL, AIRPORT_GRAPH_REPORT_SQL = _reference_sql()


def rows_as_lines(df: DataFrame) -> DataFrame:
    """Every row as one unescaped ``[v1,v2,...]`` line, NULL as ``null``."""
    return df.select(bracket_line(*[F.col(f"`{c}`") for c in df.columns]).alias("line"))


def write_rows_text(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a folder of text part files, one line per row; returns the lines read back."""
    rows_as_lines(df).write.mode("errorifexists").text(folder)
    return df.sparkSession.read.text(folder).select(F.col("value").alias("line"))
