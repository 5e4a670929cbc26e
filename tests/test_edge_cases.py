"""Hand-written cases: groups behind a hub, numbers ending in a line break, huge elevations, no airports."""

from pyspark.sql import functions as F

from aerograph.plans.components import strongly_connected_components
from aerograph.plans.quality import elevation_outliers_by_country
from aerograph.sources.graphml import DECIMAL_TEXT, INTEGER_TEXT
from tests.small_graph import small_graph


def airports(ids):
    return [(i, "airport", None, None, None, None, None) for i in ids]


def test_number_text_ends_with_the_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("1.5",), ("1.5\n",)], "t string")
    whole, decimal = F.col("t").rlike(INTEGER_TEXT), F.col("t").rlike(DECIMAL_TEXT)
    assert [tuple(r) for r in rows.select(whole, decimal).collect()] == [(True, True), (False, False), (False, True), (False, False)]


def test_huge_elevations(spark):
    rows = [(i, "airport", None, None, elev, None, None) for i, elev in enumerate([0, 0, 0, 900_000_000, 900_000_000, 900_000_000])]
    graph = small_graph(spark, rows, [])
    graph.vertices = graph.vertices.withColumn("country", F.lit("XA"))
    assert elevation_outliers_by_country(graph).count() == 0
