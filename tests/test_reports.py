"""Text reports: exact lines, order, and refusal to overwrite."""

import os
from collections import Counter
from datetime import datetime

import pytest

from aerograph.plans import reports
from tests.small_graph import small_graph


def _read_folder(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                lines.extend(fh.read().splitlines())
    return lines


RUN = datetime(2024, 5, 6, 7, 8, 9)


def test_routes_report_lines(spark, scratch_dir):
    g = small_graph(spark)
    prefix = os.path.join(scratch_dir, "out-")
    got = reports.routes_to_hub_report(g, prefix, RUN).collect()
    folder = prefix + "2024-05-06-070809-b1.txt"
    expected = Counter(
        ["[AAA,AAA-SEA]", "[AAA,AAA-SEA]", "[BBB,BBB-SEA]", "[null,null]", "[AAA,AAA-BBB-SEA]", "[BBB,BBB-BBB-SEA]"]
    )
    assert Counter(_read_folder(folder)) == expected
    assert Counter(r.line for r in got) == expected
    with pytest.raises(Exception):
        reports.routes_to_hub_report(g, prefix, RUN).collect()


def test_elevations_report_lines_in_order(spark, scratch_dir):
    g = small_graph(spark)
    prefix = os.path.join(scratch_dir, "out-")
    got = reports.elevations_report(g, prefix, RUN).orderBy("n").collect()
    expected = [
        "[North,null,WrappedArray()]",
        "[North,XB(Bland),WrappedArray(433)]",
        "[South,XA(Aland),WrappedArray(-3, 100, 20, 20, 5)]",
    ]
    assert [r.line for r in got] == expected
    assert [r.n for r in got] == [1, 2, 3]
    assert _read_folder(prefix + "2024-05-06-070809-b2.txt") == expected


def test_elevation_lines_numbering_spans_partitions(spark):
    rows = [(f"c{i % 7}", f"k{i:04d}", [str(i)]) for i in range(500)]
    df = spark.createDataFrame(rows, "continent string, country string, elevations array<string>").repartition(5)
    got = reports.elevation_lines(df).orderBy("n").collect()
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    assert [r.n for r in got] == list(range(1, 501))
    assert [r.line for r in got] == [f"[{c},{k},WrappedArray({e[0]})]" for c, k, e in ordered]
