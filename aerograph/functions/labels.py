"""Column expressions that build the labels and text lines of the reports.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the run stamp that names the two report folders.
RUN_STAMP_FORMAT = "yyyy-MM-dd-HHmmss"


def route_label(*codes: Column) -> Column:
    """``AAA-SEA`` or ``AAA-BBB-SEA``; NULL as soon as one code is NULL."""
    parts: list[Column] = []
    for i, code in enumerate(codes):
        if i:
            parts.append(F.lit("-"))
        parts.append(code)
    return F.concat(*parts)


def country_label(code: Column, name: Column) -> Column:
    """``XA(Aland)`` with no space; NULL when either part is NULL."""
    return F.concat(code, F.lit("("), name, F.lit(")"))


def text_or_null(value: Column) -> Column:
    """A value as text, with NULL printed as the four letters ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def wrapped_array(values: Column) -> Column:
    """Print a string array as ``WrappedArray(a, b)``; NULL entries as ``null``."""
    shown = F.transform(values, lambda v: text_or_null(v))
    return F.concat(F.lit("WrappedArray("), F.array_join(shown, ", "), F.lit(")"))


def bracket_line(*values: Column) -> Column:
    """``[v1,v2,...]``: a row as one unescaped text line."""
    return F.concat(F.lit("["), F.concat_ws(",", *[text_or_null(v) for v in values]), F.lit("]"))


def run_stamp(ts: Column) -> Column:
    """Format a run time as ``yyyy-MM-dd-HHmmss``."""
    return F.date_format(ts, RUN_STAMP_FORMAT)


def elevation_text(elev: Column) -> Column:
    """An elevation as decimal text, the form in which elevations sort."""
    return elev.cast("string")
