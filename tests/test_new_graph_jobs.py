"""The cleaned graph, change report, nearest airports, backbone and runs from GraphML text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerograph import jobs
from aerograph.cli import main
from aerograph.plans import backbone, cleaning, nearest, reports, upsert
from aerograph.sources.tables import read_graph
from tests.compare import assert_same, duck, normalise
from tests.small_graph import small_graph

TABLES = ("graph_vertex", "graph_edge", "graphml_shard", "graphml_node", "graphml_edge")
CASES = [
    (jobs.clean_graph, cleaning.CLEAN_GRAPH_SQL),
    (jobs.graph_change_report, upsert.GRAPH_CHANGE_REPORT_SQL),
    (jobs.nearest_airports, nearest.NEAREST_AIRPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder).collect(), duck(folder, sql, TABLES))


def test_cleaning_again_changes_nothing(spark, data_root, scratch_dir):
    once = cleaning.write_clean_graph(spark, read_graph(spark, f"{data_root}/odd"), f"{scratch_dir}/once")
    twice = cleaning.write_clean_graph(spark, once, f"{scratch_dir}/twice")
    assert normalise(cleaning.as_elements(twice).collect()) == normalise(cleaning.as_elements(once).collect())


@pytest.mark.parametrize("scale,links_per_task", [("odd", backbone.LINKS_PER_TASK), ("sf0.001", 50)])
def test_backbone_takes_links_in_order(spark, data_root, scale, links_per_task):
    folder, group, expected = f"{data_root}/{scale}", {}, []

    def top(node):
        while group.setdefault(node, node) != node:
            node = group[node]
        return node

    for a, b, dist in duck(folder, backbone.ROUTE_LINKS_SQL):
        if top(a) != top(b):
            group[top(a)] = top(b)
            expected.append((a, b, dist))
    assert_same(backbone.route_backbone(read_graph(spark, folder), links_per_task).collect(), expected)


def test_no_airports(spark):
    graph = small_graph(spark, [], [])
    assert backbone.route_backbone(graph).count() == 0
    assert nearest.nearest_airports(graph).count() == 0


def test_neighbours_across_the_date_line_and_at_one_place(spark):
    places = [(1, 10.0, 179.9), (2, 10.0, -179.9), (3, 10.0, 170.0), (4, 10.0, 179.9), (5, -80.0, 0.0)]
    graph = small_graph(spark, [(i, "airport", None, None, None, lat, lon) for i, lat, lon in places], [])
    found = {(r["id"], r["rank"]): r["neighbour"] for r in nearest.nearest_airports(graph).collect()}
    assert [found[1, rank] for rank in (1, 2, 3)] == [4, 2, 3]
    assert [found[2, rank] for rank in (1, 2, 3)] == [1, 4, 3]


def test_files_give_the_same_reports_as_their_elements(spark, data_root):
    folder = f"{data_root}/sf0.001"
    from_files = jobs.graphml_file_report(spark, folder)
    from_tables = jobs.airport_graph_report(spark, folder)
    assert_same(from_files.where("output in ('b1', 'b2')").collect(), from_tables.collect())


def test_quarantine_names_all_fields_at_fault(spark, scratch_dir):
    shards = spark.createDataFrame([("f", True), ("cut", False)], "shard string, closed boolean")
    data = "data array<struct<key:string,value:string>>"
    nodes = spark.createDataFrame(
        [("f", 1, "1", [("elev", "7")]), ("f", 2, "12\n", [("lat", "x"), ("elev", "1.5"), ("elev", "3")]), ("cut", 1, None, [])],
        f"shard string, seq int, node_id string, {data}",
    )
    edges = spark.createDataFrame(
        [("f", 3, "1", None, "1", [("dist", None)]), ("f", 4, "2", "1", "1", [("labelE", None)])],
        f"shard string, seq int, edge_id string, source string, target string, {data}",
    )
    reports.airport_graph_report(spark, shards, nodes, edges, f"{scratch_dir}/", jobs.datetime(2024, 1, 2), load_folder=f"{scratch_dir}/graph")
    found = [tuple(r) for r in reports.quarantined_elements(spark, f"{scratch_dir}/graph").collect()]
    assert sorted(found) == [("edge", "f", 3, "dist,labelE,source"), ("node", "f", 2, "elev,lat,node_id")]


def test_run_from_graphml_files(spark, scratch_dir, capsys):
    node = '<node id="{}"><data key="labelV">airport</data><data key="code">{}</data><data key="lat">-1</data><data key="lon">-2</data></node>'
    edge = "<edge target='1' source='2' id='9'><!-- <data key='labelE'>x</data> --><data key='labelE'><![CDATA[route]]></data></edge>"
    text = f'<graphml xmlns="urn:g"><graph>{node.format(1, "SEA")}\n{node.format(2, "A&amp;B ")}{edge}</graph></graphml>'
    for name, content in (("whole", text), ("cut", text[:-10])):
        with open(f"{scratch_dir}/{name}.graphml", "w", encoding="utf-8") as file:
            file.write(content)
    main(["graphml", f"{scratch_dir}/*.graphml", "--output-prefix", f"{scratch_dir}/run-", "--write", f"{scratch_dir}/lines"])
    lines = Counter((r["output"], r["line"]) for r in spark.read.parquet(f"{scratch_dir}/lines").collect())
    assert lines == Counter([
        ("b1", "[A&B ,A&B -SEA]"), ("degree", "[1,1]"), ("degree", "[2,1]"), ("in_degree", "[1,1]"), ("out_degree", "[2,1]")
    ])
    rejected = spark.read.parquet(f"{scratch_dir}/run-*-rejected").select(F.element_at(F.split("shard", "/"), -1)).collect()
    assert [r[0] for r in rejected] == ["cut.graphml"]
    assert "inDegree" in capsys.readouterr().out
