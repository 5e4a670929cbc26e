"""GraphML files: the sample document, export round trips and the upsert merge."""

import os

import pytest

from aerograph import jobs
from aerograph.plans import upsert
from aerograph.schema import VERTEX_COLUMNS
from aerograph.sources import graphml
from aerograph.sources.tables import read_graph, read_table
from tests.compare import assert_same, duck, normalise

# A made-up GraphML document with a comment, an entity, a self-closing node,
# a repeated key, an unknown key, a key default and an undirected declaration.
SAMPLE = """<?xml version="1.0" encoding="UTF-8"?>
<graphml xmlns="http://graphml.graphdrawing.org/xmlns">
  <key id="runways" for="node" attr.name="runways" attr.type="int"><default>1</default></key>
  <graph edgedefault="undirected">
    <!-- <node id="9"></node> -->
    <node id="1"><data key="labelV">airport</data><data key="code">SEA</data><data key="city"></data></node>
    <node id="2">
      <data key="labelV">airport</data><data key="code">007</data><data key="desc"> A &amp; B </data>
      <data key="elev">1</data><data key="elev">5</data>
      <data key="lat">-34.5</data><data key="lon">-58.5</data><data key="gates">4</data>
    </node>
    <node id="3"/>
    <edge id="10" source="2" target="1"><data key="labelE">route</data><data key="dist">6900</data></edge>
    <edge id="11" source="3" target="2"><data key="labelE">contains</data><data key="note">x</data></edge>
  </graph>
</graphml>
"""


def _shards_for(spark, names):
    return spark.createDataFrame([(n, True) for n in names], "shard string, closed boolean")


def test_sample_document(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sample.graphml")
    with open(path, "w") as fh:
        fh.write(SAMPLE)
    nodes = graphml.read_xml_elements(spark, path, "node")
    edges = graphml.read_xml_elements(spark, path, "edge")
    shards = _shards_for(spark, [r.shard for r in nodes.select("shard").distinct().collect()])
    v = graphml.typed_vertices(graphml.load_vertices(shards, nodes, dedupe=False))
    rows = {r.id: r for r in v.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].city == "" and rows[1].code == "SEA"
    assert rows[2].code == "007" and rows[2].desc == " A & B " and rows[2].elev == 5
    assert rows[2].lat == -34.5 and rows[2].runways is None
    assert all(getattr(rows[3], c) is None for c in VERTEX_COLUMNS if c != "id")
    e = graphml.typed_edges(graphml.load_edges(shards, edges, dedupe=False)).collect()
    assert sorted(tuple(r) for r in e) == [(10, 2, 1, "route", 6900), (11, 3, 2, "contains", None)]
    unknown = graphml.unknown_properties(shards, nodes, edges).collect()
    assert sorted(tuple(r) for r in unknown) == [("edge", "note", 1), ("node", "gates", 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_matches_sql_and_is_idempotent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    tables = ("graph_vertex", "graph_edge", "graphml_shard", "graphml_node", "graphml_edge")
    got = jobs.graph_upsert_from_graphml(spark, folder).collect()
    assert_same(got, duck(folder, upsert.GRAPH_UPSERT_FROM_GRAPHML_SQL, tables))
    shards, nodes, edges = (read_table(spark, folder, t) for t in tables[2:])
    once = upsert.upsert_from_graphml(read_graph(spark, folder), shards, nodes, edges)
    twice = upsert.upsert_from_graphml(once, shards, nodes, edges)
    assert normalise(twice.vertices.collect()) == normalise(once.vertices.collect())
    assert normalise(twice.edges.collect()) == normalise(once.edges.collect())


def test_export_job_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = jobs.graphml_export(spark, folder).collect()
    con_counts = duck(folder, "SELECT (SELECT count(*) FROM graph_vertex), (SELECT count(*) FROM graph_edge)")[0]
    assert sum(r.nodes for r in got) == con_counts[0]
    assert sum(r.edges for r in got) == con_counts[1]
