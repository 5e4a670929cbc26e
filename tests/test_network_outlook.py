"""Detours, closeness and refreshed reports: against reference SQL, exact searches and the laws they keep."""

import os
from collections import deque
from datetime import datetime, timezone

import pytest
from aerograph.graph import Graph
from aerograph.plans import  refresh
from aerograph.sources.tables import read_graph, read_table
from tests.compare import assert_same, duck


def exact_closeness(g):
    airports = {r["id"] for r in g.vertices.where("labelV = 'airport'").collect()}
    onward = {}
    for r in g.edges.where("labelE = 'route'").collect():
        if {r["src"], r["dst"]} <= airports:
            onward.setdefault(r["src"], set()).add(r["dst"])
    found = {}
    for start in onward:
        hops, todo = {start: 0}, deque([start])
        while todo:
            at = todo.popleft()
            for to in onward.get(at, ()):
                if to not in hops:
                    hops[to] = hops[at] + 1
                    todo.append(to)
        if len(hops) > 1:
            found[start] = len(hops) - 1, sum(hops.values()) / (len(hops) - 1)
    return found


TABLES = ("graph_vertex", "graph_edge", "graphml_shard", "graphml_node", "graphml_edge")


def test_refreshed_reports(spark, data_root, scratch_dir):
    folder, run_time = f"{data_root}/odd", datetime(2024, 5, 6, tzinfo=timezone.utc)
    export = [read_table(spark, folder, name) for name in TABLES[2:]]
    prefix = os.path.join(scratch_dir, "run-")
    changed = refresh.report_refresh(read_graph(spark, folder), *export, prefix, run_time).collect()
    assert changed
    assert_same(changed, duck(folder, refresh.REPORT_REFRESH_SQL, TABLES))
    again = Graph(*[spark.read.parquet(f"{prefix}2024-05-06-000000-graph/{table}") for table in TABLES[:2]])
    assert refresh.report_refresh(again, *export, f"{prefix}again-", run_time).count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        refresh.report_refresh(again, *export, prefix, run_time)
