"""Exact results on the fixture graph: walks, multiplicities, NULLs, text sort."""

from collections import Counter

from pyspark.sql import functions as F

from aerograph.graph import Graph
from aerograph.plans import elevations, network, routes
from tests.small_graph import EDGES, VERTICES, small_graph


def _routes(g):
    return Counter(tuple(r) for r in routes.routes_to(g).collect())


def test_routes_to_hub(spark):
    assert _routes(small_graph(spark)) == Counter(
        {("AAA", "AAA-SEA"): 2, ("BBB", "BBB-SEA"): 1, (None, None): 1, ("AAA", "AAA-BBB-SEA"): 1, ("BBB", "BBB-BBB-SEA"): 1}
    )


def test_hub_self_loop_adds_walks(spark):
    got = _routes(small_graph(spark, edges=EDGES + [(25, 1, 1, "route")]))
    assert sum(got.values()) == 10
    assert got[("AAA", "AAA-SEA-SEA")] == 2
    assert got[("BBB", "BBB-SEA-SEA")] == 1
    assert got[(None, None)] == 2


def test_elevations_sorted_as_text(spark):
    rows = elevations.elevations_by_country(small_graph(spark)).collect()
    assert [tuple(r) for r in rows] == [
        ("North", None, []),
        ("North", "XB(Bland)", ["433"]),
        ("South", "XA(Aland)", ["-3", "100", "20", "20", "5"]),
    ]


def test_country_under_two_continents(spark):
    rows = elevations.elevations_by_country(small_graph(spark, edges=EDGES + [(25, 31, 2, "contains")])).collect()
    assert ("North", "XA(Aland)", ["5"]) in [tuple(r) for r in rows]


def test_equal_labels_merge(spark):
    renamed = [v if v[0] != 31 else (31, "continent", "NO", "South", None, None, None) for v in VERTICES]
    g = small_graph(spark, vertices=renamed, edges=EDGES + [(25, 31, 2, "contains")])
    rows = {(r.continent, r.country): r.elevations for r in elevations.elevations_by_country(g).collect()}
    assert len(rows) == 3
    assert rows[("South", "XA(Aland)")].count("5") == 2


def test_degrees(spark):
    g = small_graph(spark)
    deg = {r.id: r.degree for r in g.degrees().collect()}
    ins = {r.id: r.inDegree for r in g.in_degrees().collect()}
    outs = {r.id: r.outDegree for r in g.out_degrees().collect()}
    assert deg == {1: 9, 2: 7, 3: 6, 4: 5, 5: 3, 6: 3, 20: 5, 21: 1, 22: 1, 30: 4, 31: 2, 99: 2}
    assert ins == {1: 9, 2: 2, 3: 4, 4: 4, 5: 2, 6: 2, 99: 1}
    assert outs == {2: 5, 3: 2, 4: 1, 5: 1, 6: 1, 20: 5, 21: 1, 22: 1, 30: 4, 31: 2, 99: 1}


def test_generic_match_agrees_with_plans(spark):
    g = small_graph(spark)
    airports = g.filter_edges(F.col("labelE") == "route").filter_vertices(F.col("labelV") == "airport")
    two_hop = airports.match(("a", "e", "b"), ("b", "e2", "c"))
    got = two_hop.where((F.col("c.code") == "SEA") & (F.col("a.lat") < 0) & (F.col("a.lon") < 0)).count()
    assert got == routes.one_stop_routes(g).count() == 2
    converging = g.match(("a", "e", "b"), ("c", "e2", "b"))
    assert converging.columns == ["a", "e", "b", "c", "e2"]
    known = {v[0] for v in VERTICES}
    in_known = Counter(d for _, s, d, _ in EDGES if s in known and d in known)
    assert converging.count() == sum(n * n for n in in_known.values())


def test_two_hop_law(spark):
    g = small_graph(spark)
    legs = g.route_legs()
    ins = Counter(r.dst for r in legs.collect())
    outs = Counter(r.src for r in legs.collect())
    total = sum(r.walks for r in network.two_hop_walk_counts(g).collect())
    assert total == sum(ins[b] * outs[b] for b in ins)


def test_match_conditions_equal_filtering_afterwards(spark):
    vertices = spark.createDataFrame([(i, "AB"[i % 2]) for i in range(8)] + [(3, "B")], "id bigint, kind string")
    edges = spark.createDataFrame([(i % 8, (i * 5 + i // 8) % 8) for i in range(30)] + [(2, 2)], "src bigint, dst bigint")
    g = Graph(vertices, edges)
    for steps in ((("a", "e", "b"), ("b", "e2", "c")), (("a", "e", "b"), ("c", "e2", "b")), (("a", "e", "b"), ("b", "e2", "a")), (("a", "e", "a"),)):
        where = {"a": F.col("kind") == "A", "e": F.col("src") > 0}
        filtered = g.match(*steps, where=where)
        after = g.match(*steps).where("a.kind = 'A' AND e.src > 0")
        assert filtered.count() > 0
        assert filtered.exceptAll(after).isEmpty() and after.exceptAll(filtered).isEmpty()
