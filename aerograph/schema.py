"""The fixed vertex and edge schemas of the airport property graph.

Every kind of vertex (airport, country, continent, version record) lives in one
wide, sparse table; every edge is directed and labelled.  Column order and
types are fixed for every loader and query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("desc", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("runways", T.IntegerType()),
        T.StructField("longest", T.IntegerType()),
        T.StructField("elev", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("author", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("labelV", T.StringType()),
    ]
)

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("src", T.LongType(), nullable=False),
        T.StructField("dst", T.LongType(), nullable=False),
        T.StructField("labelE", T.StringType(), nullable=False),
        T.StructField("dist", T.IntegerType()),
    ]
)

VERTEX_COLUMNS = [f.name for f in VERTEX_SCHEMA.fields]
EDGE_COLUMNS = [f.name for f in EDGE_SCHEMA.fields]

# Vertex kinds the queries name, exactly as written in labelV.
AIRPORT = "airport"
COUNTRY = "country"
CONTINENT = "continent"
VERSION = "version"
KNOWN_VERTEX_KINDS = [AIRPORT, COUNTRY, CONTINENT, VERSION]

# Edge kinds the queries name, exactly as written in labelE.
ROUTE = "route"
CONTAINS = "contains"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give rows the declared column names, order and types.

    Missing columns become typed NULLs and extra columns are dropped.  A NULL
    in a column declared NOT NULL stops the job with a clear error instead of
    slipping into the table.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(f"`{field.name}`").cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        if not field.nullable:
            value = F.when(value.isNull(), F.raise_error(
                F.lit(f"NULL in required column {field.name}")
            ).cast(field.dataType)).otherwise(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)
