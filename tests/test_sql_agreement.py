"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from aerograph import jobs
from aerograph.plans import  elevations, network, reports
from tests.compare import assert_same, duck


REPORT_CASES = [
    (jobs.routes_to_hub_report, reports.ROUTES_TO_HUB_REPORT_SQL, ("graph_vertex", "graph_edge")),
    (jobs.elevations_report, reports.ELEVATIONS_REPORT_SQL, ("graph_vertex", "graph_edge")),
    (jobs.airport_graph_report, reports.AIRPORT_GRAPH_REPORT_SQL, ("graphml_shard", "graphml_node", "graphml_edge")),
]


@pytest.mark.parametrize("job,sql,tables", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
def test_reports_match_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/odd"
    assert_same(job(spark, folder).collect(), duck(folder, sql, tables))


BLOCKS = [
    "graph_vertices", "graph_edges", "conform_schema", "sql_views", "text_sink", "parse_numbers", "widen_properties",
    "filter_vertices", "match_one_hop", "match_equality", "match_coordinates", "match_projection",
    "match_two_hop", "match_converging", "country_labels", "route_labels", "sorted_list", "run_stamp",
]
BLOCK_TABLES = ("graph_vertex", "graph_edge", "graphml_shard", "graphml_node", "graphml_edge")


@pytest.mark.parametrize("name", BLOCKS)
def test_building_blocks_match_sql(spark, data_root, name):
    folder = f"{data_root}/odd"
    job = getattr(jobs, name)
    assert_same(job(spark, folder).collect(), duck(folder, getattr(jobs, f"{name.upper()}_SQL"), BLOCK_TABLES))
