"""Merging a GraphML export into the typed graph.

Exported vertices replace every row of the typed vertex table with the same
id; ids the export does not mention keep all their rows.  When an id was
exported several times, the version from the latest export wins (ties: the
greater shard name, then the greater position in the file).  Edges merge the
same way by edge id.  Merging the same export again changes nothing.

The latest version per id is a grouped ``max_by`` with partial aggregation,
and the replacement is an anti-join plus a union: no window over an id's
rows, no row-by-row loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.iteration import cut
from aerograph.schema import EDGE_COLUMNS, VERTEX_COLUMNS
from aerograph.sources import graphml


def latest_versions(rows: DataFrame, shards: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the version with the greatest (exported_at, shard, seq)."""
    dated = rows.join(shards.select("shard", "exported_at"), "shard")
    version = F.struct("exported_at", "shard", "seq")
    payload = F.struct(*[F.col(f"`{c}`") for c in columns])
    best = dated.groupBy(key).agg(F.max_by(payload, version).alias("row"))
    return best.select(*[F.col(f"row.`{c}`").alias(c) for c in columns])


def merge_by_key(current: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``current`` whose key ``updates`` lacks, plus all of ``updates``."""
    kept = current.join(updates.select(key), key, "left_anti")
    return kept.select(*columns).unionByName(updates.select(*columns))


def exported_graph(shards: DataFrame, nodes: DataFrame, edges: DataFrame) -> Graph:
    """The latest valid version of every exported vertex and edge, parsed once and stored."""
    v_checked = graphml.load_vertices(shards, nodes).valid
    e_checked = graphml.load_edges(shards, edges).valid
    return Graph(
        cut(latest_versions(v_checked, shards, "id", VERTEX_COLUMNS)),
        cut(latest_versions(e_checked, shards, "id", EDGE_COLUMNS)),
    )


def upsert_from_graphml(
    g: Graph, shards: DataFrame, nodes: DataFrame, edges: DataFrame
) -> Graph:
    """The typed graph with a GraphML export merged in."""
    new = exported_graph(shards, nodes, edges)
    return Graph(
        merge_by_key(g.vertices, new.vertices, "id", VERTEX_COLUMNS),
        merge_by_key(g.edges, new.edges, "id", EDGE_COLUMNS),
    )


def _changes(element: str, current: DataFrame, updates: DataFrame, columns: list[str]) -> DataFrame:
    others = [c for c in columns if c != "id"]
    old = current.select("id", F.struct(*others).alias("old"))
    new = updates.select("id", F.struct(*others).alias("new"))
    differs = [F.max(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))).alias(c) for c in others]
    compared = new.join(old, "id", "left").groupBy("id").agg(F.count("old").alias("rows"), F.struct(*differs).alias("differs"))
    changed = F.array_compact(F.array(*[F.when((F.col("rows") > 0) & F.col(f"differs.{c}"), F.lit(c)) for c in others]))
    change = F.when(F.col("rows") == 0, "added").when(F.size("changed_columns") == 0, "same").otherwise("changed")
    return compared.select("id", "rows", changed.alias("changed_columns")).select(
        F.lit(element).alias("element"), "id", change.alias("change"), "changed_columns"
    )


def change_report(g: Graph, new: Graph) -> DataFrame:
    """What merging ``new`` would do to each of its ids: (element, id, change, changed_columns).

    An id is ``added`` if ``g`` lacks it, ``same`` if all its rows equal the new
    one, else ``changed`` in the columns where any row differs.
    """
    return _changes("vertex", g.vertices, new.vertices, VERTEX_COLUMNS).unionByName(
        _changes("edge", g.edges, new.edges, EDGE_COLUMNS)
    )


def write_graph(g: Graph, folder: str) -> None:
    """Write both tables as Parquet under ``folder`` (which must not exist)."""
    g.vertices.write.mode("errorifexists").parquet(f"{folder}/graph_vertex")
    g.edges.write.mode("errorifexists").parquet(f"{folder}/graph_edge")


def _load_sql_with_position(load_sql: str) -> str:
    return load_sql.replace("SELECT TRY_CAST(", "SELECT shard, seq, TRY_CAST(", 1)


def _change_report_sql() -> str:
    def changes(element: str, load_sql: str, table: str, columns: list[str]) -> str:
        others = [c for c in columns if c != "id"]
        names = ", ".join(f"CASE WHEN count(o.id) > 0 AND bool_or(o.\"{c}\" IS DISTINCT FROM n.\"{c}\") THEN '{c}' END" for c in others)
        return f"""
SELECT '{element}' AS element, id, CASE WHEN n_rows = 0 THEN 'added' WHEN len(cols) = 0 THEN 'same' ELSE 'changed' END AS change,
       cols AS changed_columns
FROM (SELECT n.id, count(o.id) AS n_rows, list_filter([{names}], lambda c: c IS NOT NULL) AS cols
      FROM (SELECT x.* FROM ({_load_sql_with_position(load_sql)}) x JOIN graphml_shard s USING (shard)
            QUALIFY row_number() OVER (PARTITION BY x.id ORDER BY s.exported_at DESC, x.shard DESC, x.seq DESC) = 1) n
      LEFT JOIN {table} o ON o.id = n.id GROUP BY n.id)"""

    return (
        changes("vertex", graphml.GRAPHML_LOAD_VERTICES_SQL, "graph_vertex", VERTEX_COLUMNS)
        + "\nUNION ALL"
        + changes("edge", graphml.GRAPHML_LOAD_EDGES_SQL, "graph_edge", EDGE_COLUMNS)
    )


# Reference SQL (DuckDB dialect) for the changes that a merge would make.
GRAPH_CHANGE_REPORT_SQL = _change_report_sql()


def _merged_sql(load_sql: str, table: str, columns: list[str]) -> str:
    cols = ", ".join(f'"{c}"' for c in columns)
    return f"""
WITH x AS ({_load_sql_with_position(load_sql)}),
     latest AS (SELECT x.* FROM x JOIN graphml_shard s USING (shard)
                QUALIFY row_number() OVER (PARTITION BY x.id ORDER BY s.exported_at DESC, x.shard DESC, x.seq DESC) = 1)
SELECT {cols} FROM {table} WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT {cols} FROM latest
"""


# Reference SQL (DuckDB dialect) for the merged tables.
GRAPH_UPSERT_FROM_GRAPHML_SQL = _merged_sql(graphml.GRAPHML_LOAD_VERTICES_SQL, "graph_vertex", VERTEX_COLUMNS)
MERGED_EDGES_SQL = _merged_sql(graphml.GRAPHML_LOAD_EDGES_SQL, "graph_edge", EDGE_COLUMNS)
