"""Graph algorithms against plain-Python versions on the small tables."""

import pytest

from aerograph import jobs
from tests import bruteforce

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, bruteforce.network(folder)


def test_min_stops_to_hub(spark, case):
    folder, (nodes, legs, hubs) = case
    hops, paths = bruteforce.bfs(nodes, legs, hubs, backward=True)
    got = {r.id: (r.hops, r.paths) for r in jobs.min_stops_to_hub(spark, folder).collect()}
    assert got == {x: (hops[x], paths[x]) for x in hops}


def test_hops_from_hub(spark, case):
    folder, (nodes, legs, hubs) = case
    hops, _ = bruteforce.bfs(nodes, legs, hubs, backward=False)
    assert {r.id: r.hops for r in jobs.hops_from_hub(spark, folder).collect()} == hops


def test_shortest_distance(spark, case):
    folder, (nodes, legs, hubs) = case
    expected = bruteforce.dijkstra_to(nodes, legs, hubs)
    assert {r.id: r.miles for r in jobs.shortest_distance_to_hub(spark, folder).collect()} == expected


def test_weak_components(spark, case):
    folder, (nodes, legs, _) = case
    expected = bruteforce.wcc(nodes, legs)
    assert {r.id: r.component for r in jobs.weakly_connected_components(spark, folder).collect()} == expected


def test_strong_components(spark, case):
    folder, (nodes, legs, _) = case
    expected = bruteforce.scc(nodes, legs)
    got = jobs.strongly_connected_components(spark, folder).collect()
    assert len(got) == len(expected)
    assert {r.id: r.component for r in got} == expected


def test_pagerank_within_tolerance(spark, case):
    folder, (nodes, legs, _) = case
    expected = bruteforce.pagerank(nodes, legs)
    got = {r.id: r.rank for r in jobs.airport_pagerank(spark, folder).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    worst = max(abs(got[x] - expected[x]) / expected[x] for x in expected)
    assert worst < 1e-3


def test_triangles(spark, case):
    folder, (nodes, legs, _) = case
    expected = bruteforce.triangles(nodes, legs)
    got = {r.id: r.triangles for r in jobs.triangle_count(spark, folder).collect()}
    assert got == expected
    assert sum(got.values()) % 3 == 0


def test_label_propagation_labels_are_nodes(spark, case):
    folder, (nodes, legs, _) = case
    got = {r.id: r.community for r in jobs.label_propagation_communities(spark, folder).collect()}
    assert set(got) == nodes
    assert set(got.values()) <= nodes
    linked = {s for s, d, _ in legs if s != d} | {d for s, d, _ in legs if s != d}
    assert all(got[x] == x for x in nodes - linked)


def test_hub_catchment(spark, case):
    folder, (nodes, legs, hubs) = case
    import duckdb
    from collections import Counter

    hops, _ = bruteforce.bfs(nodes, legs, hubs, backward=True)
    rows = duckdb.connect().execute(
        f"SELECT id, country FROM '{folder}/graph_vertex.parquet' WHERE labelV = 'airport'"
    ).fetchall()
    names = {0: "hub", 1: "direct", 2: "one_stop", 3: "two_stops"}
    expected = Counter(
        (country, "none" if vid not in hops else names.get(hops[vid], "more")) for vid, country in rows
    )
    got = {(r.country, r.bucket): r.airports for r in jobs.hub_catchment_by_country(spark, folder).collect()}
    assert got == dict(expected)
