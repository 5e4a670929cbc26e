"""Missing country and continent links: against the reference SQL, and the repaired edge table itself."""

import os

import pytest

from aerograph.graph import Graph
from aerograph.plans import link_repair
from aerograph.plans.elevations import airports_missing_links
from aerograph.sources.tables import read_graph
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_airports_lack_nothing(spark, data_root, scratch_dir, scale):
    folder, target = f"{data_root}/{scale}", os.path.join(scratch_dir, scale)
    graph = read_graph(spark, folder)
    links = link_repair.repair_links(graph, target).collect()
    assert_same(links, duck(folder, link_repair.AIRPORT_LINK_REPAIR_SQL))
    edges = spark.read.parquet(target)
    found = [link for link in links if link["parent"] is not None]
    assert found and edges.count() == graph.edges.count() + len(found)
    still_open = {row["id"] for row in airports_missing_links(Graph(graph.vertices, edges)).collect()}
    assert still_open == {link["id"] for link in links if link["parent"] is None}
