"""Fills in the country and continent links that airports lack.

The elevation reports leave out an airport unless a country and a continent point
at it.  A missing country is found by the airport's country code, a missing
continent through the airport's countries.  A link is added only where there is
exactly one candidate, so a repair never guesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.operators.iteration import cut
from aerograph.operators.skew import selective_join
from aerograph.plans.elevations import airports_missing_links
from aerograph.schema import AIRPORT, CONTAINS, CONTINENT, COUNTRY


def _only_parent(candidates: DataFrame) -> DataFrame:
    """(id, parent) for the ids that have a single distinct candidate (id, parent)."""
    ends = candidates.groupBy("id").agg(F.min("parent").alias("parent"), F.max("parent").alias("last"))
    return ends.where("parent = last").select("id", "parent")


def missing_parents(g: Graph) -> DataFrame:
    """(id, kind, parent) per airport id and missing link; parent is NULL without a single candidate.

    Codes compare exactly as written.
    """
    missing = cut(airports_missing_links(g))
    no_country, no_continent = (missing.where(f"NOT has_{kind}").select("id") for kind in ("country", "continent"))
    countries = g.vertices.where((F.col("labelV") == COUNTRY) & F.col("code").isNotNull()).select(F.col("id").alias("parent"), "code")
    airports = g.vertices.where(F.col("labelV") == AIRPORT).select("id", F.col("country").alias("code"))
    new_countries = cut(_only_parent(selective_join(airports, no_country, "id").join(countries, "code")))

    into = selective_join(g.edges.select("src", F.col("dst").alias("id")), no_continent, "id")
    known = selective_join(into, g.ids_of_kind(COUNTRY).withColumnRenamed("id", "src"), "src").select("id", F.col("src").alias("country"))
    found = new_countries.join(no_continent, "id").select("id", F.col("parent").alias("country"))
    continents = g.ids_of_kind(CONTINENT).withColumnRenamed("id", "src")
    above = selective_join(g.edges.select("src", "dst"), continents, "src").select(F.col("dst").alias("country"), F.col("src").alias("parent"))
    owners = known.unionByName(found).distinct().join(above.distinct(), "country")
    new_continents = _only_parent(owners.select("id", "parent"))

    row = lambda ids, parents, kind: ids.join(parents, "id", "left").select("id", F.lit(kind).alias("kind"), "parent")
    return row(no_country, new_countries, COUNTRY).unionByName(row(no_continent, new_continents, CONTINENT))


def repair_links(g: Graph, target: str) -> DataFrame:
    """Writes the edge table with the links found to the new folder ``target``; returns ``missing_parents``."""
    parents = cut(missing_parents(g))
    last = g.edges.agg(F.max("id")).first()[0] or 0
    added = parents.where("parent IS NOT NULL").select(
        (F.monotonically_increasing_id() + last + 1).alias("id"),
        F.col("parent").alias("src"),
        F.col("id").alias("dst"),
        F.lit(CONTAINS).alias("labelE"),
        F.lit(None).cast("int").alias("dist"),
    )
    g.edges.unionByName(added).write.mode("errorifexists").parquet(target)
    return parents


# Reference SQL (DuckDB dialect) over graph_vertex and graph_edge.
AIRPORT_LINK_REPAIR_SQL = """
WITH ap AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport'),
     c AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'country'),
     k AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'continent'),
     no_c AS (SELECT id FROM ap WHERE id NOT IN (SELECT dst FROM graph_edge WHERE src IN (SELECT id FROM c))),
     no_k AS (SELECT id FROM ap WHERE id NOT IN (SELECT dst FROM graph_edge WHERE src IN (SELECT id FROM k))),
     by_code AS (SELECT a.id, min(v.id) AS parent FROM graph_vertex a
                 JOIN graph_vertex v ON v.labelV = 'country' AND v.code = a.country
                 WHERE a.labelV = 'airport' AND a.id IN (SELECT id FROM no_c)
                 GROUP BY a.id HAVING count(DISTINCT v.id) = 1),
     owner AS (SELECT dst AS id, src AS country FROM graph_edge WHERE src IN (SELECT id FROM c)
               UNION SELECT id, parent FROM by_code),
     above AS (SELECT o.id, min(e.src) AS parent FROM owner o JOIN graph_edge e ON e.dst = o.country
               WHERE e.src IN (SELECT id FROM k) GROUP BY o.id HAVING count(DISTINCT e.src) = 1)
SELECT no_c.id, 'country' AS kind, by_code.parent FROM no_c LEFT JOIN by_code ON by_code.id = no_c.id
UNION ALL
SELECT no_k.id, 'continent', above.parent FROM no_k LEFT JOIN above ON above.id = no_k.id
"""
