"""Data-quality profiles and validations of the typed graph.

The loaders never validate ids, labels, codes or coordinates, and the queries
compare everything exactly.  These jobs show where that matters: repeated
rows and ids, dangling and looping edges, near-miss labels and codes,
coordinates the origin test rejects, and merged or mismatched country labels.

All are aggregates with map-side combining; where a query needs the rows
behind a group it first collapses repeats to (row, copies).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.functions.labels import country_label
from aerograph.graph import Graph
from aerograph.operators.skew import heavy_keys, skew_join
from aerograph.schema import (
    AIRPORT,
    CONTAINS,
    COUNTRY,
    EDGE_COLUMNS,
    EDGE_SCHEMA,
    KNOWN_VERTEX_KINDS,
    ROUTE,
    VERTEX_COLUMNS,
    VERTEX_SCHEMA,
)

# Outlier fence: values beyond q1 - k*IQR or q3 + k*IQR.
OUTLIER_FENCE = 3

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper_trimmed(value: Column) -> Column:
    """Spaces trimmed at both ends and ASCII letters upper-cased, nothing else."""
    return F.translate(F.trim(value), _LOWER, _UPPER)


def _null_safe_key(value: Column) -> Column:
    """An injective text key in which NULL is a value of its own."""
    return F.when(value.isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), value.cast("string")))


def _zero_if_null(name: str) -> Column:
    """Sums over empty tables are NULL; the summary reports them as 0."""
    return F.coalesce(F.col(name), F.lit(0))


def _one_row(metrics: dict[str, Column], source: DataFrame) -> DataFrame:
    return source.agg(*[expr.cast("bigint").alias(name) for name, expr in metrics.items()])


def graph_summary(g: Graph) -> DataFrame:
    """One row: sizes, repeated rows and ids, self-loops, dangling and parallel edges.

    Each figure is its own aggregate; the one-row results are stacked as
    (metric, value) rows and pivoted into one row, so no cross join is needed.
    """
    v, e = g.vertices, g.edges
    ids = v.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    known = ids.select("id")
    hot = heavy_keys(e.select(F.explode(F.array("src", "dst")).alias("id")), "id")
    both_known = skew_join(
        skew_join(e.select("src", "dst"), known.withColumnRenamed("id", "src"), "src", "src", hot=hot),
        known.withColumnRenamed("id", "dst"),
        "dst",
        "dst",
        hot=hot,
    )
    parts = [
        _one_row({"vertex_rows": F.count(F.lit(1))}, v),
        _one_row(
            {"vertex_ids": F.count(F.lit(1)), "repeated_vertex_ids": F.sum((F.col("n") >= 2).cast("int"))},
            ids,
        ),
        _one_row({"edge_rows": F.count(F.lit(1)), "self_loops": F.sum((F.col("src") == F.col("dst")).cast("int"))}, e),
        _one_row({"distinct_edge_rows": F.count(F.lit(1))}, e.groupBy(*EDGE_COLUMNS).count()),
        _one_row({"distinct_triples": F.count(F.lit(1))}, e.groupBy("src", "dst", "labelE").count()),
        _one_row({"both_known": F.count(F.lit(1))}, both_known),
    ]
    stacked = reduce(
        DataFrame.unionByName,
        [
            p.select(F.explode(F.map_from_arrays(
                F.array(*[F.lit(c) for c in p.columns]), F.array(*[F.col(c) for c in p.columns])
            )).alias("metric", "value"))
            for p in parts
        ],
    )
    names = [
        "vertex_rows", "vertex_ids", "repeated_vertex_ids", "edge_rows", "self_loops",
        "distinct_edge_rows", "distinct_triples", "both_known",
    ]
    wide = stacked.groupBy().pivot("metric", names).agg(F.first("value"))
    return wide.select(
        _zero_if_null("vertex_rows").alias("vertex_rows"),
        _zero_if_null("vertex_ids").alias("vertex_ids"),
        _zero_if_null("repeated_vertex_ids").alias("repeated_vertex_ids"),
        _zero_if_null("edge_rows").alias("edge_rows"),
        (_zero_if_null("edge_rows") - _zero_if_null("distinct_edge_rows")).alias("repeated_edge_rows"),
        _zero_if_null("self_loops").alias("self_loops"),
        (_zero_if_null("edge_rows") - _zero_if_null("both_known")).alias("dangling"),
        (_zero_if_null("edge_rows") - _zero_if_null("distinct_triples")).alias("extra_parallel"),
    )


def vertex_label_profile(g: Graph) -> DataFrame:
    """Rows and distinct ids per (labelV, type) as written, flagging near-misses."""
    prof = g.vertices.groupBy("labelV", "type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")
    )
    known = F.col("labelV").isin(KNOWN_VERTEX_KINDS)
    folded = F.lower(F.trim(F.col("labelV")))
    near = F.when(~known & folded.isin(KNOWN_VERTEX_KINDS), folded)
    return prof.select(
        "labelV", "type", "rows", "ids", F.coalesce(known, F.lit(False)).alias("known"), near.alias("near")
    )


def edge_label_profile(g: Graph) -> DataFrame:
    """Rows, ids, distance coverage and self-loops per labelE as written."""
    prof = g.edges.groupBy("labelE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("ids"),
        F.count("dist").alias("with_dist"),
        F.sum((F.col("src") == F.col("dst")).cast("long")).alias("self_loops"),
    )
    folded = F.lower(F.trim(F.col("labelE")))
    near = F.when(
        ~F.col("labelE").isin(ROUTE, CONTAINS) & folded.isin(ROUTE, CONTAINS), folded
    )
    return prof.select(
        "labelE", "rows", "ids", "with_dist", F.coalesce("self_loops", F.lit(0)).alias("self_loops"),
        near.alias("near"),
    )


def _column_profile(df: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            empty = F.coalesce(F.trim(c) == "", F.lit(False))
        else:
            empty = F.lit(False)
        aggs.append(F.sum(empty.cast("long")).alias(f"{f.name}__empty"))
        if isinstance(f.dataType, T.DoubleType):
            nan = F.coalesce(F.isnan(c), F.lit(False))
        else:
            nan = F.lit(False)
        aggs.append(F.sum(nan.cast("long")).alias(f"{f.name}__nan"))
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"`{f.name}__nulls`").alias("nulls"),
            F.col(f"`{f.name}__empty`").alias("empty"),
            F.col(f"`{f.name}__nan`").alias("nan"),
        )
        for f in schema.fields
    ])
    return one.select(F.col("__rows").alias("rows"), F.explode(entries).alias("c")).select(
        F.lit(table).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(F.col("c.nulls"), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.col("c.empty"), F.lit(0)).cast("bigint").alias("empty"),
        F.coalesce(F.col("c.nan"), F.lit(0)).cast("bigint").alias("nan"),
    )


def column_null_profile(g: Graph, vertex_table: str = "graph_vertex", edge_table: str = "graph_edge") -> DataFrame:
    """NULL, blank and NaN counts for every column of both tables."""
    return _column_profile(g.vertices, vertex_table, VERTEX_SCHEMA).unionByName(
        _column_profile(g.edges, edge_table, EDGE_SCHEMA)
    )


def dangling_edges(g: Graph) -> DataFrame:
    """Distinct edge rows whose source or target no vertex row has, with copies."""
    rows = g.edges.groupBy(*EDGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = g.vertices.select("id").distinct()
    hot = g.hot_ids
    with_src = skew_join(
        rows, known.select(F.col("id").alias("src"), F.lit(True).alias("src_ok")), "src", "src", how="left", hot=hot
    )
    with_both = skew_join(
        with_src, known.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok")), "dst", "dst", how="left", hot=hot
    )
    src_missing = F.col("src_ok").isNull()
    dst_missing = F.col("dst_ok").isNull()
    missing = (
        F.when(src_missing & dst_missing, "both").when(src_missing, "src").when(dst_missing, "dst")
    )
    return with_both.where(src_missing | dst_missing).select(*EDGE_COLUMNS, missing.alias("missing"), "copies")


def self_loop_edges(g: Graph) -> DataFrame:
    """Distinct edge rows with src = dst, any label, with how often each occurs."""
    loops = g.edges.where(F.col("src") == F.col("dst"))
    return loops.groupBy(*EDGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_vertex_ids(g: Graph) -> DataFrame:
    """Ids held by two or more vertex rows, and how many distinct versions they have.

    Rows are first collapsed to (distinct row, copies), so the per-id step
    only sees distinct versions.  Grouping treats NULL as equal to NULL and
    NaN as equal to NaN.
    """
    versions = g.vertices.groupBy(*VERTEX_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.sort_array(F.collect_set("labelV")).alias("labels"),
    )
    return per_id.where(F.col("rows") >= 2)


def duplicate_airport_codes(g: Graph) -> DataFrame:
    """Exact airport codes held by two or more distinct ids."""
    pairs = (
        g.vertices.where((F.col("labelV") == AIRPORT) & F.col("code").isNotNull())
        .select("code", "id")
        .distinct()
    )
    per_code = pairs.groupBy("code").agg(
        F.count(F.lit(1)).cast("bigint").alias("airports"), F.sort_array(F.collect_list("id")).alias("ids")
    )
    return per_code.where(F.col("airports") >= 2)


def code_variants(g: Graph) -> DataFrame:
    """Airport codes spelled several ways that differ only in case or outer spaces."""
    rows = g.vertices.where((F.col("labelV") == AIRPORT) & F.col("code").isNotNull()).select(
        ascii_upper_trimmed(F.col("code")).alias("normalized"), "code", "id"
    )
    # Spellings per normalised code are few; ids are counted, never gathered.
    spellings = (
        rows.select("normalized", "code").distinct()
        .groupBy("normalized").agg(F.sort_array(F.collect_list("code")).alias("spellings"))
        .where(F.size("spellings") >= 2)
    )
    airports = rows.select("normalized", "id").distinct().groupBy("normalized").agg(
        F.count(F.lit(1)).cast("bigint").alias("airports")
    )
    return spellings.join(airports, "normalized")


def coordinate_validity(g: Graph) -> DataFrame:
    """Airport rows whose coordinates the strict origin test silently rejects."""
    lat, lon = F.col("lat"), F.col("lon")
    problem = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when(F.isnan(lat) | F.isnan(lon), "nan")
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range")
        .when((lat == 0) | (lon == 0), "zero")
    )
    airports = g.vertices.where(F.col("labelV") == AIRPORT)
    return airports.select("id", "lat", "lon", problem.alias("problem")).where(F.col("problem").isNotNull())


def country_label_collisions(g: Graph) -> DataFrame:
    """Country labels, as the elevations report prints them, shared by several ids."""
    labels = (
        g.vertices.where(F.col("labelV") == COUNTRY)
        .select(country_label(F.col("code"), F.col("desc")).alias("label"), "id")
        .where(F.col("label").isNotNull())
        .distinct()
    )
    per_label = labels.groupBy("label").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return per_label.where(F.size("ids") >= 2)


def country_property_mismatch(g: Graph) -> DataFrame:
    """Airports whose country property disagrees with a containing country's code."""
    countries = g.vertices.where(F.col("labelV") == COUNTRY).select(
        F.col("id").alias("country_id"), F.col("code").alias("country_code")
    )
    contains = g.edges.where(F.col("labelE") == CONTAINS).select(
        F.col("src").alias("country_id"), F.col("dst").alias("airport_id")
    )
    hot = heavy_keys(contains, "country_id")
    links = skew_join(contains, countries, "country_id", "country_id", hot=hot).distinct()
    airports = g.vertices.where(F.col("labelV") == AIRPORT).select(
        F.col("id").alias("airport_id"), F.col("country").alias("airport_country")
    )
    pairs = links.join(airports, "airport_id")
    differs = (
        F.col("airport_country").isNull()
        | F.col("country_code").isNull()
        | (F.col("airport_country") != F.col("country_code"))
    )
    return pairs.where(differs).select("airport_id", "airport_country", "country_id", "country_code").distinct()


def elevation_outliers_by_country(g: Graph, fence: float = OUTLIER_FENCE) -> DataFrame:
    """Airport rows whose elevation lies beyond the country's quartile fences.

    Quartiles are exact: the smallest value with at least a quarter (three
    quarters) of the group's rows at or below it.  The rows are first
    collapsed to (country, elevation, copies), so the window that finds the
    quartiles sees at most one row per distinct elevation of a country, never
    a country's raw rows.
    """
    rows = g.vertices.where((F.col("labelV") == AIRPORT) & F.col("elev").isNotNull()).select(
        "id", "country", "elev", _null_safe_key(F.col("country")).alias("ckey")
    )
    counts = rows.groupBy("ckey", "elev").agg(F.count(F.lit(1)).alias("n"))
    w_total = Window.partitionBy("ckey")
    w_cum = Window.partitionBy("ckey").orderBy("elev").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(
        "ckey", "elev", F.sum("n").over(w_cum).alias("cum"), F.sum("n").over(w_total).alias("total")
    )
    quart = cum.groupBy("ckey").agg(
        F.min(F.when(F.col("cum") >= 0.25 * F.col("total"), F.col("elev"))).alias("q1"),
        F.min(F.when(F.col("cum") >= 0.75 * F.col("total"), F.col("elev"))).alias("q3"),
    )
    hot = heavy_keys(rows, "ckey")
    joined = skew_join(rows, quart, "ckey", "ckey", hot=hot)
    iqr = F.col("q3").cast("bigint") - F.col("q1")  # differences and fences may exceed an int
    outlier = (F.col("elev") < F.col("q1") - fence * iqr) | (F.col("elev") > F.col("q3") + fence * iqr)
    return joined.where(outlier).select(
        "id", "country", "elev", F.col("q1").cast("int").alias("q1"), F.col("q3").cast("int").alias("q3")
    )


# Reference SQL (DuckDB dialect) over graph_vertex and graph_edge.
GRAPH_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM graph_vertex) AS vertex_rows,
       (SELECT count(DISTINCT id) FROM graph_vertex) AS vertex_ids,
       (SELECT count(*) FROM (SELECT id FROM graph_vertex GROUP BY id HAVING count(*) >= 2)) AS repeated_vertex_ids,
       (SELECT count(*) FROM graph_edge) AS edge_rows,
       (SELECT count(*) FROM graph_edge) - (SELECT count(*) FROM (SELECT DISTINCT * FROM graph_edge)) AS repeated_edge_rows,
       (SELECT count(*) FROM graph_edge WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM graph_edge WHERE src NOT IN (SELECT id FROM graph_vertex)
                                           OR dst NOT IN (SELECT id FROM graph_vertex)) AS dangling,
       (SELECT count(*) FROM graph_edge)
         - (SELECT count(*) FROM (SELECT DISTINCT src, dst, labelE FROM graph_edge)) AS extra_parallel
"""

VERTEX_LABEL_PROFILE_SQL = """
SELECT labelV, type, count(*) AS rows, count(DISTINCT id) AS ids,
       coalesce(labelV IN ('airport', 'country', 'continent', 'version'), false) AS known,
       CASE WHEN NOT coalesce(labelV IN ('airport', 'country', 'continent', 'version'), false)
             AND lower(trim(labelV)) IN ('airport', 'country', 'continent', 'version')
            THEN lower(trim(labelV)) END AS near
FROM graph_vertex GROUP BY labelV, type
"""

EDGE_LABEL_PROFILE_SQL = """
SELECT labelE, count(*) AS rows, count(DISTINCT id) AS ids, count(dist) AS with_dist,
       sum(CASE WHEN src = dst THEN 1 ELSE 0 END) AS self_loops,
       CASE WHEN labelE NOT IN ('route', 'contains') AND lower(trim(labelE)) IN ('route', 'contains')
            THEN lower(trim(labelE)) END AS near
FROM graph_edge GROUP BY labelE
"""

DANGLING_EDGES_SQL = """
WITH known AS (SELECT DISTINCT id FROM graph_vertex),
     r AS (SELECT id, src, dst, labelE, dist, count(*) AS copies FROM graph_edge GROUP BY ALL)
SELECT r.id, r.src, r.dst, r.labelE, r.dist,
       CASE WHEN s.id IS NULL AND d.id IS NULL THEN 'both' WHEN s.id IS NULL THEN 'src' ELSE 'dst' END AS missing,
       r.copies
FROM r LEFT JOIN known s ON s.id = r.src LEFT JOIN known d ON d.id = r.dst
WHERE s.id IS NULL OR d.id IS NULL
"""

SELF_LOOP_EDGES_SQL = """
SELECT id, src, dst, labelE, dist, count(*) AS copies FROM graph_edge WHERE src = dst GROUP BY ALL
"""

DUPLICATE_VERTEX_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM graph_vertex GROUP BY ALL)
SELECT id, sum(copies) AS rows, count(*) AS versions,
       coalesce(list_sort(list(DISTINCT labelV) FILTER (WHERE labelV IS NOT NULL)), []::VARCHAR[]) AS labels
FROM v GROUP BY id HAVING sum(copies) >= 2
"""

DUPLICATE_AIRPORT_CODES_SQL = """
SELECT code, count(DISTINCT id) AS airports, list_sort(list(DISTINCT id)) AS ids
FROM graph_vertex WHERE labelV = 'airport' AND code IS NOT NULL
GROUP BY code HAVING count(DISTINCT id) >= 2
"""

CODE_VARIANTS_SQL = """
WITH r AS (SELECT translate(trim(code), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalized,
                  code, id
           FROM graph_vertex WHERE labelV = 'airport' AND code IS NOT NULL)
SELECT normalized, list_sort(list(DISTINCT code)) AS spellings, count(DISTINCT id) AS airports
FROM r GROUP BY normalized HAVING count(DISTINCT code) >= 2
"""

COORDINATE_VALIDITY_SQL = """
SELECT id, lat, lon, CASE
    WHEN lat IS NULL OR lon IS NULL THEN 'missing'
    WHEN isnan(lat) OR isnan(lon) THEN 'nan'
    WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range'
    WHEN lat = 0 OR lon = 0 THEN 'zero' END AS problem
FROM graph_vertex
WHERE labelV = 'airport' AND (lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
   OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 OR lat = 0 OR lon = 0)
"""

COUNTRY_LABEL_COLLISIONS_SQL = """
SELECT code || '(' || "desc" || ')' AS label, list_sort(list(DISTINCT id)) AS ids
FROM graph_vertex WHERE labelV = 'country' AND code IS NOT NULL AND "desc" IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

COUNTRY_PROPERTY_MISMATCH_SQL = """
SELECT DISTINCT a.id AS airport_id, a.country AS airport_country, c.id AS country_id, c.code AS country_code
FROM graph_edge e
JOIN graph_vertex c ON c.id = e.src AND c.labelV = 'country'
JOIN graph_vertex a ON a.id = e.dst AND a.labelV = 'airport'
WHERE e.labelE = 'contains' AND (a.country IS NULL OR c.code IS NULL OR a.country <> c.code)
"""

ELEVATION_OUTLIERS_BY_COUNTRY_SQL = """
WITH r AS (SELECT id, country, elev FROM graph_vertex WHERE labelV = 'airport' AND elev IS NOT NULL),
     c AS (SELECT country, elev, count(*) AS n FROM r GROUP BY ALL),
     cum AS (SELECT country, elev,
                    sum(n) OVER (PARTITION BY country ORDER BY elev ROWS UNBOUNDED PRECEDING) AS cum,
                    sum(n) OVER (PARTITION BY country) AS total FROM c),
     q AS (SELECT country, min(elev) FILTER (WHERE cum >= 0.25 * total) AS q1,
                  min(elev) FILTER (WHERE cum >= 0.75 * total) AS q3 FROM cum GROUP BY country)
SELECT r.id, r.country, r.elev, q.q1, q.q3
FROM r JOIN q ON q.country IS NOT DISTINCT FROM r.country
WHERE r.elev < q.q1 - 3 * (q.q3 - q.q1) OR r.elev > q.q3 + 3 * (q.q3 - q.q1)
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    [
        f"SELECT 'graph_vertex' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
        f"count(*) - count(\"{f.name}\") AS nulls, "
        + (
            f"count(*) FILTER (WHERE trim(\"{f.name}\") = '') AS empty, "
            if isinstance(f.dataType, T.StringType)
            else "0 AS empty, "
        )
        + (f"count(*) FILTER (WHERE isnan(\"{f.name}\")) AS nan " if isinstance(f.dataType, T.DoubleType) else "0 AS nan ")
        + "FROM graph_vertex"
        for f in VERTEX_SCHEMA.fields
    ]
    + [
        f"SELECT 'graph_edge' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
        f"count(*) - count(\"{f.name}\") AS nulls, "
        + (
            f"count(*) FILTER (WHERE trim(\"{f.name}\") = '') AS empty, "
            if isinstance(f.dataType, T.StringType)
            else "0 AS empty, "
        )
        + "0 AS nan FROM graph_edge"
        for f in EDGE_SCHEMA.fields
    ]
)

