"""A cleaned copy of the typed graph.

Kinds and codes are spelled one way, every vertex id has one row, and edges are
neither repeated nor dangling.  Cleaning a clean graph changes nothing.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.skew import heavy_keys, skew_join
from aerograph.schema import EDGE_COLUMNS, EDGE_SCHEMA, VERTEX_COLUMNS, VERTEX_SCHEMA

_KINDS, _CODES = ("type", "labelV", "labelE"), ("code", "icao")


def _spelled(name: str, dtype: str) -> Column:
    """Kinds in lower case, codes in upper case, both without outer spaces; -0.0 as 0.0."""
    value = F.col(name)
    if name in _KINDS:
        value = F.translate(F.trim(value), ascii_uppercase, ascii_lowercase)
    elif name in _CODES:
        value = F.translate(F.trim(value), ascii_lowercase, ascii_uppercase)
    elif dtype == "double":
        value = value + F.lit(0.0)
    return value.alias(name)


def clean_vertices(vertices: DataFrame) -> DataFrame:
    """One row per id, with the columns whose values disagree listed in ``conflicts``.

    A column keeps the value on which all non-NULL values of the id agree.
    """
    rows = vertices.select(*[_spelled(f.name, f.dataType.simpleString()) for f in VERTEX_SCHEMA])
    others = [c for c in VERTEX_COLUMNS if c != "id"]
    ranges = [F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in others]
    agree = {c: F.col(f"{c}.low").eqNullSafe(F.col(f"{c}.high")) for c in others}
    return rows.groupBy("id").agg(*ranges).select(
        "id",
        *[F.when(agree[c], F.col(f"{c}.low")).alias(c) for c in others],
        F.array_compact(F.array(*[F.when(~agree[c], F.lit(c)) for c in others])).alias("conflicts"),
    )


def clean_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Each distinct edge once, with ``dangling`` true if an end is no vertex id."""
    rows = edges.select(*[_spelled(f.name, f.dataType.simpleString()) for f in EDGE_SCHEMA]).distinct()
    hot = heavy_keys(edges.select(F.explode(F.array("src", "dst")).alias("id")), "id")
    ids = vertices.select("id").distinct()
    for end in ("src", "dst"):
        rows = skew_join(rows, ids.select(F.col("id").alias(end), F.lit(True).alias(f"{end}_known")), end, end, how="left", hot=hot)
    return rows.select(*EDGE_COLUMNS, (F.col("src_known").isNull() | F.col("dst_known").isNull()).alias("dangling"))


def write_clean_graph(spark: SparkSession, g: Graph, folder: str) -> Graph:
    """Write the cleaned tables under ``folder`` and return them.

    ``vertices`` and ``edges/dangling=false`` hold the graph,
    ``edges/dangling=true`` the dropped edges, and ``conflicts`` the
    (id, column) pairs whose values disagree.  No folder may exist yet.
    """
    clean_vertices(g.vertices).write.mode("errorifexists").parquet(f"{folder}/vertices")
    vertices = spark.read.parquet(f"{folder}/vertices")
    conflicts = vertices.select("id", F.explode("conflicts").alias("column"))
    conflicts.write.mode("errorifexists").parquet(f"{folder}/conflicts")
    clean_edges(g.edges, vertices).write.mode("errorifexists").partitionBy("dangling").parquet(f"{folder}/edges")
    schema = "id bigint, src bigint, dst bigint, labelE string, dist int, dangling boolean"
    edges = spark.read.schema(schema).parquet(f"{folder}/edges").where("NOT dangling")
    return Graph(vertices.select(*VERTEX_COLUMNS), edges.select(*EDGE_COLUMNS))


def as_elements(g: Graph) -> DataFrame:
    """Vertices and edges in one table, told apart by ``element``."""
    vertices = g.vertices.select(F.lit("vertex").alias("element"), *VERTEX_COLUMNS)
    edges = g.edges.select(F.lit("edge").alias("element"), *EDGE_COLUMNS)
    both = vertices.unionByName(edges, allowMissingColumns=True)
    return both.select("element", *VERTEX_COLUMNS, *[c for c in EDGE_COLUMNS if c != "id"])


def _reference_sql() -> str:
    def spelled(name: str, dtype: str) -> str:
        case = {**dict.fromkeys(_KINDS, (ascii_uppercase, ascii_lowercase)), **dict.fromkeys(_CODES, (ascii_lowercase, ascii_uppercase))}
        if name in case:
            return f"translate(trim(\"{name}\", ' '), '{case[name][0]}', '{case[name][1]}') AS \"{name}\""
        return f'"{name}" + 0.0 AS "{name}"' if dtype == "double" else f'"{name}"'

    v = ", ".join(spelled(f.name, f.dataType.simpleString()) for f in VERTEX_SCHEMA)
    e = ", ".join(spelled(f.name, f.dataType.simpleString()) for f in EDGE_SCHEMA)
    one = ", ".join(
        f'CASE WHEN count(DISTINCT "{c}") = 1 THEN min("{c}") END AS "{c}"' for c in VERTEX_COLUMNS if c != "id"
    )
    return f"""
WITH v AS (SELECT {v} FROM graph_vertex), e AS (SELECT DISTINCT {e} FROM graph_edge)
SELECT 'vertex' AS element, id, {one}, NULL AS src, NULL AS dst, NULL AS labelE, NULL AS dist FROM v GROUP BY id
UNION ALL
SELECT 'edge', id, {"NULL, " * (len(VERTEX_COLUMNS) - 1)} src, dst, labelE, dist FROM e
WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
"""


# Reference SQL (DuckDB dialect) for the cleaned elements.
CLEAN_GRAPH_SQL = _reference_sql()
