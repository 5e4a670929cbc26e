"""GraphML exports: from raw elements to the typed vertex and edge tables.

An export is a set of GraphML files (shards).  A row-tag XML reader turns each
``node`` and ``edge`` element into one row holding its attributes as text and
its ``data`` children as an ordered key/value list; ``read_xml_elements``
does that with Spark's XML source, and the element tables of an export can
also be stored as Parquet.  From there everything is column expressions over
the key/value arrays, so loading is a map-only job apart from removing
repeated elements.

Rules:

* only files that were written completely (``closed``) load;
* elements repeated with the same (shard, seq) count once;
* each property takes its last entry; keys match exactly, case included;
  unknown keys, key declarations and their defaults are ignored;
* an entry with no text is ``''`` for a string property;
* ids and integers are an optional sign and ASCII digits, no spaces, within
  range; decimals are sign, digits, optional fraction and exponent, or NaN or
  Infinity, with surrounding spaces allowed;
* an element whose id is missing or malformed, or any of whose numeric
  entries (not only the last) is missing or malformed, goes to quarantine
  with its shard, seq and the fields at fault instead of the typed table;
* an edge without a ``labelE`` entry is quarantined too, since ``labelE`` is
  required; edges stay directed whatever ``edgedefault`` says.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.schema import EDGE_COLUMNS, EDGE_SCHEMA, VERTEX_COLUMNS, VERTEX_SCHEMA

# Patterns of numeric text the loaders accept.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A *[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z"

# Property keys the fixed schemas know, with the type each is declared as.
NODE_KEY_TYPES = {
    f.name: {T.IntegerType(): "int", T.DoubleType(): "double"}.get(f.dataType, "string")
    for f in VERTEX_SCHEMA.fields
    if f.name != "id"
}
EDGE_KEY_TYPES = {"labelE": "string", "dist": "int"}

# Schemas an XML reader uses for node and edge elements: everything as text.
RAW_NODE_XML_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField(
            "data",
            T.ArrayType(T.StructType([T.StructField("_key", T.StringType()), T.StructField("_VALUE", T.StringType())])),
        ),
    ]
)
RAW_EDGE_XML_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("_source", T.StringType()),
        T.StructField("_target", T.StringType()),
        RAW_NODE_XML_SCHEMA["data"],
    ]
)


@dataclass
class Checked:
    """Elements with their typed columns and, for invalid ones, a reason."""

    rows: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNull())

    @property
    def quarantined(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNotNull()).select("shard", "seq", "reason")


# -- text parsing -----------------------------------------------------------
def parse_integer(text: Column, dtype: str) -> Column:
    """Strict integer text to ``int``/``bigint``; NULL when malformed or out of range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def parse_decimal(text: Column) -> Column:
    """Strict decimal text to double; NULL when malformed."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def _parse(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return parse_integer(text, "bigint")
    if isinstance(dtype, T.IntegerType):
        return parse_integer(text, "int")
    if isinstance(dtype, T.DoubleType):
        return parse_decimal(text)
    return text


# -- property access ----------------------------------------------------------
def _is_numeric(dtype: T.DataType) -> bool:
    return not isinstance(dtype, T.StringType)


def scan_properties(fields: list[T.StructField], column: str = "data") -> Column:
    """One pass over an element's key/value list.

    For each field the result struct holds ``<name>__has`` (the key occurs),
    ``<name>__last`` (text of its last entry) and, for numeric fields,
    ``<name>__bad`` (some entry has no text or text that does not parse).
    Keys compare exactly.  A single ``aggregate`` replaces one scan of the
    list per property and check.
    """
    init = []
    for f in fields:
        init.append(F.lit(False).alias(f"{f.name}__has"))
        init.append(F.lit(None).cast("string").alias(f"{f.name}__last"))
        if _is_numeric(f.dataType):
            init.append(F.lit(False).alias(f"{f.name}__bad"))

    def step(acc: Column, entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        parts = []
        for f in fields:
            hit = key.isNotNull() & (key == F.lit(f.name))
            parts.append((acc[f"{f.name}__has"] | hit).alias(f"{f.name}__has"))
            parts.append(F.when(hit, value).otherwise(acc[f"{f.name}__last"]).alias(f"{f.name}__last"))
            if _is_numeric(f.dataType):
                broken = value.isNull() | _parse(value, f.dataType).isNull()
                parts.append((acc[f"{f.name}__bad"] | (hit & broken)).alias(f"{f.name}__bad"))
        return F.struct(*parts)

    return F.aggregate(F.col(column), F.struct(*init), step)


def widen_properties(scanned: Column, schema: T.StructType, skip: tuple[str, ...] = ()) -> list[Column]:
    """One typed column per schema field from a ``scan_properties`` struct.

    Absent keys give NULL; the last entry wins; an entry without text gives
    ``''`` for strings.
    """
    cols = []
    for f in schema.fields:
        if f.name in skip:
            continue
        last = scanned[f"{f.name}__last"]
        if isinstance(f.dataType, T.StringType):
            value = F.when(scanned[f"{f.name}__has"], F.coalesce(last, F.lit("")))
        else:
            value = _parse(last, f.dataType)
        cols.append(value.cast(f.dataType).alias(f.name))
    return cols


def _fields_at_fault(faults: dict[str, Column]) -> Column:
    """The names of the fields at fault, in order and joined by commas; NULL if there are none."""
    names = F.array(*[F.when(faults[name], F.lit(name)) for name in sorted(faults)])
    return F.nullif(F.array_join(names, ","), F.lit(""))


# -- element selection -----------------------------------------------------------
def distinct_elements(elements: DataFrame) -> DataFrame:
    """Each (shard, seq) once; elements without a position (seq NULL) all stay.

    Rows with one position are copies of each other, so whole rows are compared:
    that needs one pass and no sort.
    """
    own = F.when(F.col("seq").isNull(), F.monotonically_increasing_id())
    return elements.withColumn("_own", own).distinct().drop("_own")


def closed_elements(shards: DataFrame, elements: DataFrame, dedupe: bool = True) -> DataFrame:
    """Elements of completely written files, each (shard, seq) once."""
    closed = shards.where(F.col("closed")).select("shard")
    kept = elements.join(closed, "shard", "left_semi")
    return distinct_elements(kept) if dedupe else kept


# -- typing -------------------------------------------------------------------
def check_nodes(nodes: DataFrame) -> Checked:
    """Typed vertex columns plus ``reason`` (NULL when valid), ``shard`` and ``seq``."""
    fields = [f for f in VERTEX_SCHEMA.fields if f.name != "id"]
    scanned = nodes.select("shard", "seq", "node_id", scan_properties(fields).alias("p"))
    p = F.col("p")
    node_id = F.col("node_id")
    faults = {f.name: p[f"{f.name}__bad"] for f in fields if _is_numeric(f.dataType)}
    faults["node_id"] = parse_integer(node_id, "bigint").isNull()
    typed = scanned.select(
        "shard",
        "seq",
        parse_integer(node_id, "bigint").alias("id"),
        *widen_properties(p, VERTEX_SCHEMA, skip=("id",)),
        _fields_at_fault(faults).alias("reason"),
    )
    return Checked(typed.select("shard", "seq", *VERTEX_COLUMNS, "reason"))


_EDGE_PROPERTY_FIELDS = [T.StructField("labelE", T.StringType()), T.StructField("dist", T.IntegerType())]


def check_edges(edges: DataFrame) -> Checked:
    """Typed edge columns plus ``reason`` (NULL when valid), ``shard`` and ``seq``."""
    scanned = edges.select(
        "shard", "seq", "edge_id", "source", "target", scan_properties(_EDGE_PROPERTY_FIELDS).alias("p")
    )
    p = F.col("p")
    faults = {attr: parse_integer(F.col(attr), "bigint").isNull() for attr in ("edge_id", "source", "target")}
    faults |= {"labelE": ~p["labelE__has"], "dist": p["dist__bad"]}
    typed = scanned.select(
        "shard",
        "seq",
        parse_integer(F.col("edge_id"), "bigint").alias("id"),
        parse_integer(F.col("source"), "bigint").alias("src"),
        parse_integer(F.col("target"), "bigint").alias("dst"),
        F.coalesce(p["labelE__last"], F.lit("")).alias("labelE"),
        parse_integer(p["dist__last"], "int").alias("dist"),
        _fields_at_fault(faults).alias("reason"),
    )
    return Checked(typed)


def load_vertices(shards: DataFrame, nodes: DataFrame, dedupe: bool = True) -> Checked:
    return check_nodes(closed_elements(shards, nodes, dedupe))


def load_edges(shards: DataFrame, edges: DataFrame, dedupe: bool = True) -> Checked:
    return check_edges(closed_elements(shards, edges, dedupe))


def typed_vertices(checked: Checked) -> DataFrame:
    return checked.valid.select(*VERTEX_COLUMNS)


def typed_edges(checked: Checked) -> DataFrame:
    valid = checked.valid.select(*EDGE_COLUMNS)
    return valid.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in EDGE_SCHEMA.fields]
    )


def write_checked(checked: Checked, folder: str) -> None:
    """Write valid rows and the quarantine in one pass, as two partitions.

    ``folder/outcome=valid`` holds typed rows and ``folder/outcome=quarantine``
    holds (shard, seq, reason); both keep every column so a single scan
    writes them.  The folder must not exist yet.
    """
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    checked.rows.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy(
        "outcome"
    ).parquet(folder)


def read_written(spark: SparkSession, folder: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The valid rows (given columns) and the quarantine of a written load."""
    rows = spark.read.parquet(folder)
    valid = rows.where(F.col("outcome") == "valid").select(*columns)
    quarantine = rows.where(F.col("outcome") == "quarantine").select("shard", "seq", "reason")
    return valid, quarantine


# -- reports over the raw elements ---------------------------------------------
def unknown_properties(shards: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per (element kind, key): entries whose key the fixed schema does not know."""

    def count(elements: DataFrame, kind: str, known: list[str]) -> DataFrame:
        entries = closed_elements(shards, elements).select(F.explode("data").alias("d"))
        unknown = entries.where(~F.coalesce(F.col("d.key").isin(known), F.lit(False)))
        return unknown.groupBy(F.lit(kind).alias("element"), F.col("d.key").alias("key")).agg(
            F.count(F.lit(1)).alias("n")
        )

    return count(nodes, "node", list(NODE_KEY_TYPES)).unionByName(
        count(edges, "edge", list(EDGE_KEY_TYPES))
    )


def shard_check(shards: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per file: element counts, invalid elements and a status."""
    node_counts = (
        check_nodes(distinct_elements(nodes))
        .rows.groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("nodes"),
            F.count("reason").alias("bad_nodes"),
        )
    )
    edge_counts = (
        check_edges(distinct_elements(edges))
        .rows.groupBy("shard")
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.count("reason").alias("bad_edges"),
        )
    )
    out = shards.select("shard", "closed").join(node_counts, "shard", "left").join(edge_counts, "shard", "left")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "shard",
        "closed",
        F.coalesce("nodes", zero).alias("nodes"),
        F.coalesce("edges", zero).alias("edges"),
        F.coalesce("bad_nodes", zero).alias("bad_nodes"),
        F.coalesce("bad_edges", zero).alias("bad_edges"),
    )
    status = (
        F.when(~F.col("closed"), "rejected")
        .when(F.col("bad_nodes") + F.col("bad_edges") == 0, "clean")
        .otherwise("partial")
    )
    return out.withColumn("status", status)


def key_declaration_check(shards: DataFrame) -> DataFrame:
    """Key declarations the fixed schema contradicts or ignores.

    'unknown' for a domain other than node/edge or a name the domain does not
    know; else 'type' when the declared type differs; else 'default' when a
    default is given (loading never applies it).
    """
    decl = shards.select("shard", F.explode("keys").alias("k")).select(
        "shard",
        F.col("k.domain").alias("domain"),
        F.col("k.id").alias("id"),
        F.col("k.name").alias("name"),
        F.col("k.type").alias("type"),
        F.col("k.default").alias("default"),
    )
    node_types = F.create_map(*[x for kv in NODE_KEY_TYPES.items() for x in map(F.lit, kv)])
    edge_types = F.create_map(*[x for kv in EDGE_KEY_TYPES.items() for x in map(F.lit, kv)])
    known_type = (
        F.when(F.col("domain") == "node", F.element_at(node_types, F.col("name")))
        .when(F.col("domain") == "edge", F.element_at(edge_types, F.col("name")))
    )
    issue = (
        F.when(F.col("name").isNull() | known_type.isNull(), "unknown")
        .when(~F.col("type").eqNullSafe(known_type), "type")
        .when(F.col("default").isNotNull(), "default")
    )
    per_decl = decl.groupBy("domain", "id", "name", "type", "default").agg(
        F.countDistinct("shard").alias("shards")
    )
    return per_decl.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "domain", "id", "name", "type", "default", "issue", "shards"
    )


# -- reading GraphML files ------------------------------------------------------
def read_xml_elements(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read ``node`` or ``edge`` elements of GraphML files into element rows.

    Uses Spark's XML source with an explicit all-text schema, padding kept and
    malformed records failing the job.  ``shard`` is the file's full path (base
    names can repeat across folders); ``seq`` is
    NULL because the reader does not expose an element's position, so repeats
    are not removed for files read this way.
    """
    schema = RAW_NODE_XML_SCHEMA if kind == "node" else RAW_EDGE_XML_SCHEMA
    raw = (
        spark.read.format("xml")
        .option("rowTag", kind)
        .option("mode", "FAILFAST")
        .option("ignoreSurroundingSpaces", "false")
        .option("valueTag", "_VALUE")
        .option("attributePrefix", "_")
        .schema(schema)
        .load(path)
    )
    data = F.transform(
        F.coalesce(F.col("data"), F.array().cast(schema["data"].dataType)),
        lambda d: F.struct(d["_key"].alias("key"), d["_VALUE"].alias("value")),
    )
    shard = F.input_file_name()
    if kind == "node":
        return raw.select(shard.alias("shard"), F.lit(None).cast("int").alias("seq"),
                          F.col("_id").alias("node_id"), data.alias("data"))
    return raw.select(
        shard.alias("shard"),
        F.lit(None).cast("int").alias("seq"),
        F.col("_id").alias("edge_id"),
        F.col("_source").alias("source"),
        F.col("_target").alias("target"),
        data.alias("data"),
    )


# Reference SQL (DuckDB dialect) over graphml_shard, graphml_node and graphml_edge.
GRAPHML_UNKNOWN_PROPERTIES_SQL = """
WITH n AS (SELECT DISTINCT ON (shard, seq) * FROM graphml_node
           WHERE shard IN (SELECT shard FROM graphml_shard WHERE closed)),
     e AS (SELECT DISTINCT ON (shard, seq) * FROM graphml_edge
           WHERE shard IN (SELECT shard FROM graphml_shard WHERE closed)),
     nk AS (SELECT unnest(data) AS d FROM n),
     ek AS (SELECT unnest(data) AS d FROM e)
SELECT 'node' AS element, d.key AS key, count(*) AS n FROM nk
WHERE d.key IS NULL OR d.key NOT IN ('type', 'code', 'icao', 'desc', 'region', 'runways', 'longest', 'elev',
                                     'country', 'city', 'lat', 'lon', 'author', 'date', 'labelV')
GROUP BY 1, 2
UNION ALL
SELECT 'edge', d.key, count(*) FROM ek
WHERE d.key IS NULL OR d.key NOT IN ('labelE', 'dist')
GROUP BY 1, 2
"""

GRAPHML_KEY_DECLARATION_CHECK_SQL = """
WITH d AS (SELECT shard, unnest(keys) AS k FROM graphml_shard),
     f AS (SELECT k.domain AS domain, k.id AS id, k.name AS name, k.type AS type, k."default" AS "default",
                  count(DISTINCT shard) AS shards FROM d GROUP BY ALL),
     t AS (SELECT *, CASE
             WHEN domain = 'node' AND name IN ('runways', 'longest', 'elev') THEN 'int'
             WHEN domain = 'node' AND name IN ('lat', 'lon') THEN 'double'
             WHEN domain = 'node' AND name IN ('type', 'code', 'icao', 'desc', 'region', 'country', 'city',
                                               'author', 'date', 'labelV') THEN 'string'
             WHEN domain = 'edge' AND name = 'labelE' THEN 'string'
             WHEN domain = 'edge' AND name = 'dist' THEN 'int' END AS known FROM f)
SELECT domain, id, name, type, "default",
       CASE WHEN known IS NULL THEN 'unknown' WHEN type IS DISTINCT FROM known THEN 'type' ELSE 'default' END
         AS issue, shards
FROM t WHERE known IS NULL OR type IS DISTINCT FROM known OR "default" IS NOT NULL
"""


def _sql_entries(key: str) -> str:
    return f"list_filter(data, lambda d: d.key = '{key}')"


def sql_integer_ok(value: str, sql_type: str) -> str:
    return f"(regexp_full_match({value}, '[+-]?[0-9]+') AND TRY_CAST({value} AS {sql_type}) IS NOT NULL)"


def sql_decimal_ok(value: str) -> str:
    pattern = DECIMAL_TEXT.strip("^$")
    return f"regexp_full_match({value}, '{pattern}')"


def _sql_vertex_select() -> str:
    cols = ["TRY_CAST(node_id AS BIGINT) AS id"]
    bad = ["node_id IS NULL", f"NOT {sql_integer_ok('node_id', 'BIGINT')}"]
    for f in VERTEX_SCHEMA.fields:
        if f.name == "id":
            continue
        last = f"{_sql_entries(f.name)}[-1].value"
        present = f"len({_sql_entries(f.name)}) > 0"
        if isinstance(f.dataType, T.StringType):
            cols.append(f"CASE WHEN {present} THEN coalesce({last}, '') END AS \"{f.name}\"")
        elif isinstance(f.dataType, T.IntegerType):
            cols.append(f"TRY_CAST({last} AS INTEGER) AS \"{f.name}\"")
            bad.append(
                f"len(list_filter(data, lambda d: d.key = '{f.name}' AND (d.value IS NULL OR NOT "
                f"{sql_integer_ok('d.value', 'INTEGER')}))) > 0"
            )
        else:
            cols.append(f"TRY_CAST(trim({last}) AS DOUBLE) AS \"{f.name}\"")
            bad.append(
                f"len(list_filter(data, lambda d: d.key = '{f.name}' AND (d.value IS NULL OR NOT "
                f"{sql_decimal_ok('d.value')}))) > 0"
            )
    return ", ".join(cols), " OR ".join(bad)


_VERTEX_COLS_SQL, _VERTEX_BAD_SQL = _sql_vertex_select()

GRAPHML_LOAD_VERTICES_SQL = f"""
WITH n AS (SELECT DISTINCT ON (shard, seq) * FROM graphml_node
           WHERE shard IN (SELECT shard FROM graphml_shard WHERE closed))
SELECT {_VERTEX_COLS_SQL} FROM n WHERE NOT ({_VERTEX_BAD_SQL})
"""

GRAPHML_LOAD_EDGES_SQL = f"""
WITH e AS (SELECT DISTINCT ON (shard, seq) * FROM graphml_edge
           WHERE shard IN (SELECT shard FROM graphml_shard WHERE closed))
SELECT TRY_CAST(edge_id AS BIGINT) AS id, TRY_CAST(source AS BIGINT) AS src, TRY_CAST(target AS BIGINT) AS dst,
       coalesce({_sql_entries('labelE')}[-1].value, '') AS labelE,
       TRY_CAST({_sql_entries('dist')}[-1].value AS INTEGER) AS dist
FROM e
WHERE edge_id IS NOT NULL AND source IS NOT NULL AND target IS NOT NULL
  AND {sql_integer_ok('edge_id', 'BIGINT')} AND {sql_integer_ok('source', 'BIGINT')} AND {sql_integer_ok('target', 'BIGINT')}
  AND len({_sql_entries('labelE')}) > 0
  AND len(list_filter(data, lambda d: d.key = 'dist' AND (d.value IS NULL OR NOT {sql_integer_ok('d.value', 'INTEGER')}))) = 0
"""

GRAPHML_SHARD_CHECK_SQL = f"""
WITH n AS (SELECT DISTINCT ON (shard, seq) * FROM graphml_node),
     e AS (SELECT DISTINCT ON (shard, seq) * FROM graphml_edge),
     nc AS (SELECT shard, count(*) AS nodes, count(*) FILTER (WHERE {_VERTEX_BAD_SQL}) AS bad FROM n GROUP BY 1),
     ec AS (SELECT shard, count(*) AS edges, count(*) FILTER (WHERE
              edge_id IS NULL OR source IS NULL OR target IS NULL
              OR NOT {sql_integer_ok('edge_id', 'BIGINT')} OR NOT {sql_integer_ok('source', 'BIGINT')}
              OR NOT {sql_integer_ok('target', 'BIGINT')} OR len({_sql_entries('labelE')}) = 0
              OR len(list_filter(data, lambda d: d.key = 'dist' AND (d.value IS NULL OR NOT
                     {sql_integer_ok('d.value', 'INTEGER')}))) > 0) AS bad FROM e GROUP BY 1)
SELECT s.shard, s.closed, coalesce(nc.nodes, 0) AS nodes, coalesce(ec.edges, 0) AS edges,
       coalesce(nc.bad, 0) AS bad_nodes, coalesce(ec.bad, 0) AS bad_edges,
       CASE WHEN NOT s.closed THEN 'rejected'
            WHEN coalesce(nc.bad, 0) + coalesce(ec.bad, 0) = 0 THEN 'clean' ELSE 'partial' END AS status
FROM graphml_shard s LEFT JOIN nc ON nc.shard = s.shard LEFT JOIN ec ON ec.shard = s.shard
"""
