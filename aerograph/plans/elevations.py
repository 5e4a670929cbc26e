"""Continents, countries and the airports both of them point at.

The converging pattern continent -> airport <- country is built edge-side
first: the edges leaving continent rows and the edges leaving country rows are
each reduced to (owner, airport id) before the two are joined on the airport.
Joining every pair of edges into the same vertex first would square the
in-degree of the hub.  Edge labels play no part in the pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions.labels import country_label, elevation_text
from aerograph.graph import Graph
from aerograph.operators.skew import selective_join
from aerograph.schema import AIRPORT, CONTAINS, CONTINENT, COUNTRY


def _owner_edges(g: Graph, kind: str, prefix: str) -> DataFrame:
    """Edge rows (any label) leaving vertex rows of ``kind``: one row per pair.

    Columns ``{prefix}_id`` plus the owner's ``code``/``desc`` and ``b_id``.
    """
    owners = g.vertices.where(F.col("labelV") == kind).select(
        F.col("id").alias(f"{prefix}_id"),
        F.col("code").alias(f"{prefix}_code"),
        F.col("desc").alias(f"{prefix}_desc"),
    )
    edges = g.edges.select(F.col("src").alias(f"{prefix}_id"), F.col("dst").alias("b_id"))
    return selective_join(edges, owners, f"{prefix}_id")


def converging_matches(g: Graph) -> DataFrame:
    """Every (continent row, edge, airport row, edge, country row) match.

    Columns: a_id, a_code, a_desc (continent), c_id, c_code, c_desc (country),
    b_id and elev (airport).
    """
    continent_edges = _owner_edges(g, CONTINENT, "a")
    country_edges = _owner_edges(g, COUNTRY, "c")
    airports = g.vertices.where(F.col("labelV") == AIRPORT).select(
        F.col("id").alias("b_id"), "elev"
    )
    # Airport ids that are heavy edge targets are rare; the airport side joins
    # on b_id, where AQE's skew handling suffices.
    with_airport = continent_edges.join(airports, "b_id")
    return with_airport.join(country_edges, "b_id")


def elevations_by_country(g: Graph) -> DataFrame:
    """Sorted elevation texts per (continent label, country label).

    Elevations are cast to text before sorting, so they sort as text; NULL
    elevations vanish and an all-NULL group keeps an empty list.  Groups are
    labels, so equal labels of different vertices merge.  Ordered by
    continent, then country, NULLs first.  One group's list is one row, so it
    must fit in a task's memory; that is the shape of the result.
    """
    m = converging_matches(g)
    grouped = m.groupBy(
        F.col("a_desc").alias("continent"),
        country_label(F.col("c_code"), F.col("c_desc")).alias("country"),
    ).agg(F.sort_array(F.collect_list(elevation_text(F.col("elev")))).alias("elevations"))
    return grouped.orderBy(F.col("continent").asc_nulls_first(), F.col("country").asc_nulls_first())


def elevations_by_country_id(g: Graph) -> DataFrame:
    """The same matches grouped by vertex ids too, so equal labels stay apart."""
    m = converging_matches(g)
    return m.groupBy(
        F.col("a_id").alias("continent_id"),
        F.col("c_id").alias("country_id"),
        F.col("a_desc").alias("continent"),
        country_label(F.col("c_code"), F.col("c_desc")).alias("country"),
    ).agg(F.sort_array(F.collect_list(elevation_text(F.col("elev")))).alias("elevations"))


def _owner_counts(g: Graph, kind: str, prefix: str) -> DataFrame:
    """Per (owner id, airport id): the number of edge rows between them.

    Owner ids are ids with a vertex row of ``kind`` (each counted once).
    """
    owner_ids = g.ids_of_kind(kind).select(F.col("id").alias(f"{prefix}_id"))
    edges = g.edges.select(F.col("src").alias(f"{prefix}_id"), F.col("dst").alias("b_id"))
    linked = selective_join(edges, owner_ids, f"{prefix}_id")
    return linked.groupBy(f"{prefix}_id", "b_id").agg(F.count(F.lit(1)).alias(f"{prefix}_edges"))


def continent_country_links(g: Graph) -> DataFrame:
    """Continent and country ids linked through airport ids both point at."""
    continents = _owner_counts(g, CONTINENT, "a")
    countries = _owner_counts(g, COUNTRY, "c")
    airport_ids = g.ids_of_kind(AIRPORT).select(F.col("id").alias("b_id"))
    linked = continents.join(airport_ids, "b_id", "left_semi").join(countries, "b_id")
    return linked.groupBy(
        F.col("a_id").alias("continent_id"), F.col("c_id").alias("country_id")
    ).agg(
        F.count(F.lit(1)).alias("airports"),
        F.sum(F.col("a_edges") * F.col("c_edges")).alias("matches"),
    )


def continent_elevation_stats(g: Graph) -> DataFrame:
    """Per continent (id, desc): linked airport rows and their elevation summary.

    A continent id and an airport row are linked when at least one edge runs
    from the id to the row's id; each linked pair counts once.
    """
    continents = (
        g.vertices.where(F.col("labelV") == CONTINENT)
        .select(F.col("id").alias("a_id"), F.col("desc").alias("continent"))
        .distinct()
    )
    continent_ids = continents.select("a_id").distinct()
    edges = g.edges.select(F.col("src").alias("a_id"), F.col("dst").alias("b_id"))
    links = selective_join(edges, continent_ids, "a_id").distinct()
    airports = g.vertices.where(F.col("labelV") == AIRPORT).select(
        F.col("id").alias("b_id"), "elev"
    )
    per_continent = (
        links.join(airports, "b_id")
        .groupBy("a_id")
        .agg(
            F.count(F.lit(1)).alias("airports"),
            F.count("elev").alias("with_elev"),
            F.min("elev").alias("min_elev"),
            F.max("elev").alias("max_elev"),
            F.avg("elev").alias("avg_elev"),
        )
    )
    out = continents.join(per_continent, "a_id", "left")
    return out.select(
        F.col("a_id").alias("continent_id"),
        "continent",
        F.coalesce("airports", F.lit(0)).alias("airports"),
        F.coalesce("with_elev", F.lit(0)).alias("with_elev"),
        F.col("min_elev").cast("int").alias("min_elev"),
        F.col("max_elev").cast("int").alias("max_elev"),
        F.col("avg_elev").cast("double").alias("avg_elev"),
    )


def airports_missing_links(g: Graph) -> DataFrame:
    """Airport ids that no country id or no continent id points at."""
    airport_ids = g.ids_of_kind(AIRPORT)
    country_ids = g.ids_of_kind(COUNTRY).select(F.col("id").alias("src"))
    continent_ids = g.ids_of_kind(CONTINENT).select(F.col("id").alias("src"))
    edges = g.edges.select("src", "dst")
    from_country = selective_join(edges, country_ids, "src").select(
        F.col("dst").alias("id")
    ).distinct().withColumn("has_country", F.lit(True))
    from_continent = selective_join(edges, continent_ids, "src").select(
        F.col("dst").alias("id")
    ).distinct().withColumn("has_continent", F.lit(True))
    out = airport_ids.join(from_country, "id", "left").join(from_continent, "id", "left")
    out = out.select(
        "id",
        F.coalesce("has_country", F.lit(False)).alias("has_country"),
        F.coalesce("has_continent", F.lit(False)).alias("has_continent"),
    )
    return out.where(~(F.col("has_country") & F.col("has_continent")))


def airports_per_country(g: Graph) -> DataFrame:
    """Airport ids each country vertex contains, listing countries with none."""
    countries = (
        g.vertices.where(F.col("labelV") == COUNTRY)
        .select(F.col("id").alias("country_id"), "code", F.col("desc").alias("name"))
        .distinct()
    )
    airport_ids = g.ids_of_kind(AIRPORT).select(F.col("id").alias("dst"))
    contains = g.edges.where(F.col("labelE") == CONTAINS).select(F.col("src").alias("country_id"), "dst")
    contained = (
        selective_join(contains, countries.select("country_id").distinct(), "country_id")
        .distinct()
        .join(airport_ids, "dst", "left_semi")
        .groupBy("country_id")
        .agg(F.count("dst").alias("airports"))
    )
    out = countries.join(contained, "country_id", "left")
    return out.select(
        "country_id", "code", "name", F.coalesce("airports", F.lit(0)).cast("bigint").alias("airports")
    )


# Reference SQL (DuckDB dialect).  DuckDB's list() keeps NULLs, so NULL
# elevations are filtered inside the aggregate, and its sort puts NULLs last,
# so the ORDER BY names NULLS FIRST.
CONVERGING_FROM_SQL = """
FROM graph_vertex a
JOIN graph_edge e ON e.src = a.id
JOIN graph_vertex b ON b.id = e.dst
JOIN graph_edge e2 ON e2.dst = b.id
JOIN graph_vertex c ON c.id = e2.src
WHERE a.labelV = 'continent' AND b.labelV = 'airport' AND c.labelV = 'country'
"""

ELEVATIONS_BY_COUNTRY_SQL = (
    "SELECT a.desc AS continent, c.code || '(' || c.desc || ')' AS country,\n"
    "  coalesce(list_sort(list(CAST(b.elev AS VARCHAR)) FILTER (WHERE b.elev IS NOT NULL)),"
    " []::VARCHAR[]) AS elevations\n"
    + CONVERGING_FROM_SQL
    + "GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"
)

ELEVATIONS_BY_COUNTRY_ID_SQL = (
    "SELECT a.id AS continent_id, c.id AS country_id, a.desc AS continent,\n"
    "  c.code || '(' || c.desc || ')' AS country,\n"
    "  coalesce(list_sort(list(CAST(b.elev AS VARCHAR)) FILTER (WHERE b.elev IS NOT NULL)),"
    " []::VARCHAR[]) AS elevations\n"
    + CONVERGING_FROM_SQL
    + "GROUP BY 1, 2, 3, 4"
)

CONTINENT_COUNTRY_LINKS_SQL = """
WITH cont AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'continent'),
     ctry AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'country'),
     ap AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport'),
     ce AS (SELECT e.src AS a_id, e.dst AS b_id, count(*) AS n FROM graph_edge e
            JOIN cont ON cont.id = e.src GROUP BY 1, 2),
     ke AS (SELECT e.src AS c_id, e.dst AS b_id, count(*) AS n FROM graph_edge e
            JOIN ctry ON ctry.id = e.src GROUP BY 1, 2)
SELECT ce.a_id AS continent_id, ke.c_id AS country_id, count(*) AS airports,
       sum(ce.n * ke.n) AS matches
FROM ce JOIN ke ON ke.b_id = ce.b_id JOIN ap ON ap.id = ce.b_id
GROUP BY 1, 2
"""

CONTINENT_ELEVATION_STATS_SQL = """
WITH cont AS (SELECT DISTINCT id, "desc" FROM graph_vertex WHERE labelV = 'continent'),
     links AS (SELECT DISTINCT e.src AS a_id, e.dst AS b_id FROM graph_edge e
               WHERE e.src IN (SELECT id FROM cont)),
     stats AS (SELECT l.a_id, count(*) AS airports, count(b.elev) AS with_elev,
                      min(b.elev) AS min_elev, max(b.elev) AS max_elev,
                      avg(b.elev) AS avg_elev
               FROM links l JOIN graph_vertex b ON b.id = l.b_id AND b.labelV = 'airport'
               GROUP BY 1)
SELECT cont.id AS continent_id, cont."desc" AS continent,
       coalesce(stats.airports, 0) AS airports, coalesce(stats.with_elev, 0) AS with_elev,
       stats.min_elev, stats.max_elev, stats.avg_elev
FROM cont LEFT JOIN stats ON stats.a_id = cont.id
"""

AIRPORTS_MISSING_LINKS_SQL = """
WITH ap AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport'),
     has_c AS (SELECT DISTINCT dst AS id FROM graph_edge
               WHERE src IN (SELECT id FROM graph_vertex WHERE labelV = 'country')),
     has_k AS (SELECT DISTINCT dst AS id FROM graph_edge
               WHERE src IN (SELECT id FROM graph_vertex WHERE labelV = 'continent'))
SELECT ap.id, has_c.id IS NOT NULL AS has_country, has_k.id IS NOT NULL AS has_continent
FROM ap LEFT JOIN has_c ON has_c.id = ap.id LEFT JOIN has_k ON has_k.id = ap.id
WHERE has_c.id IS NULL OR has_k.id IS NULL
"""

AIRPORTS_PER_COUNTRY_SQL = """
WITH ctry AS (SELECT DISTINCT id, code, "desc" FROM graph_vertex WHERE labelV = 'country'),
     ap AS (SELECT DISTINCT id FROM graph_vertex WHERE labelV = 'airport'),
     n AS (SELECT e.src, count(DISTINCT e.dst) AS airports FROM graph_edge e
           JOIN ap ON ap.id = e.dst WHERE e.labelE = 'contains' GROUP BY 1)
SELECT ctry.id AS country_id, ctry.code, ctry."desc" AS name, coalesce(n.airports, 0) AS airports
FROM ctry LEFT JOIN n ON n.src = ctry.id
"""
