"""GraphML element tables against reference SQL."""

import pytest

from aerograph import jobs
from aerograph.sources import graphml
from tests.compare import assert_same, duck

TABLES = ("graphml_shard", "graphml_node", "graphml_edge")
CASES = [
    (jobs.graphml_load_vertices, graphml.GRAPHML_LOAD_VERTICES_SQL),
    (jobs.graphml_load_edges, graphml.GRAPHML_LOAD_EDGES_SQL),
    (jobs.graphml_unknown_properties, graphml.GRAPHML_UNKNOWN_PROPERTIES_SQL),
    (jobs.graphml_shard_check, graphml.GRAPHML_SHARD_CHECK_SQL),
    (jobs.graphml_key_declaration_check, graphml.GRAPHML_KEY_DECLARATION_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder).collect(), duck(folder, sql, TABLES))
