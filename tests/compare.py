"""Multiset comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck(folder: str, sql: str, tables=("graph_vertex", "graph_edge")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def assert_same(spark_rows, duck_rows):
    left, right = normalise(spark_rows), normalise(duck_rows)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(
            f"{sum(left.values())} vs {sum(right.values())} rows; "
            f"only in Spark: {only_left}; only in SQL: {only_right}"
        )
