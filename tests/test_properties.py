"""Degree and pattern laws on random multigraphs (unique ids, no dangling ends)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerograph.graph import Graph
from aerograph.schema import EDGE_SCHEMA, VERTEX_SCHEMA


@st.composite
def multigraphs(draw):
    n = draw(st.integers(min_value=1, max_value=8))
    pairs = draw(st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, n - 1)), max_size=25))
    return n, pairs


def _graph(spark, n, pairs):
    # id, type, code, twelve NULL properties, labelV
    vertices = [(i, "airport", f"C{i}") + (None,) * 12 + ("airport",) for i in range(n)]
    edges = [(k, s, d, "route", None) for k, (s, d) in enumerate(pairs)]
    return Graph(spark.createDataFrame(vertices, VERTEX_SCHEMA), spark.createDataFrame(edges, EDGE_SCHEMA))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph=multigraphs())
def test_degree_and_pattern_laws(spark, graph):
    n, pairs = graph
    g = _graph(spark, n, pairs)
    m = len(pairs)
    ins, outs = Counter(d for _, d in pairs), Counter(s for s, _ in pairs)
    assert sum(r.inDegree for r in g.in_degrees().collect()) == m
    assert sum(r.outDegree for r in g.out_degrees().collect()) == m
    assert sum(r.degree for r in g.degrees().collect()) == 2 * m
    assert g.match(("a", "e", "b")).count() == m
    assert g.match(("a", "e", "b"), ("b", "e2", "c")).count() == sum(ins[v] * outs[v] for v in range(n))
    assert g.match(("a", "e", "b"), ("c", "e2", "b")).count() == sum(ins[v] ** 2 for v in range(n))
