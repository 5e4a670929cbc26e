"""Sketch-based estimates and the distance model against exact answers."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from aerograph import jobs
from aerograph.operators.iteration import RouteNetwork
from aerograph.plans import approximate, distances
from aerograph.sources.tables import read_graph
from tests import bruteforce


def _within(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.10 * exact)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_destinations(spark, folder):
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT src, count(DISTINCT dst) FROM '{folder}/graph_edge.parquet' WHERE labelE = 'route' GROUP BY src"
    ).fetchall())
    got = {r.id: r.destinations for r in jobs.approx_distinct_destinations(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_one_stop_reach(spark, folder):
    nodes, legs, _ = bruteforce.network(folder)
    out = defaultdict(set)
    for s, d, _ in legs:
        out[s].add(d)
    exact = {}
    for v in nodes:
        reach = set(out[v])
        for u in out[v]:
            reach |= out[u]
        if reach:
            exact[v] = len(reach)
    got = {r.id: r.reach for r in jobs.approx_one_stop_reach(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_in_route_quantiles(spark, folder):
    con = duckdb.connect()
    ids = [r[0] for r in con.execute(
        f"SELECT DISTINCT id FROM '{folder}/graph_vertex.parquet' WHERE labelV = 'airport'"
    ).fetchall()]
    into = Counter(r[0] for r in con.execute(
        f"SELECT dst FROM '{folder}/graph_edge.parquet' WHERE labelE = 'route'"
    ).fetchall())
    values = sorted(into[i] for i in ids)
    n = len(values)
    got = {r.q: r.value for r in jobs.approx_in_route_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert got[1.0] == values[-1]
    ranks = {v: sum(x <= v for x in values) / n for v in set(values)}
    for q, v in got.items():
        assert v in ranks
        best = min(abs(r - q) for r in ranks.values())
        assert abs(ranks[v] - q) <= max(0.01, best)


def test_top_hubs(spark, folder):
    con = duckdb.connect()
    counts = dict(con.execute(
        f"SELECT dst, count(*) FROM '{folder}/graph_edge.parquet' WHERE labelE = 'route' GROUP BY dst"
    ).fetchall())
    total = sum(counts.values())
    got = {r.id: r.share for r in jobs.approx_top_hubs(spark, folder).collect()}
    assert {k for k, c in counts.items() if c / total >= 0.01} <= set(got)
    assert all(counts[k] / total >= 0.009 for k in got)
    assert all(abs(got[k] - counts[k] / total) <= 0.01 * counts[k] / total for k in got)


def test_distance_model_holdout(spark, folder):
    assert distances.holdout_error(read_graph(spark, folder)) <= 0.03


def test_distance_model_rows(spark, folder):
    g = read_graph(spark, folder)
    expected = {tuple(r) for r in distances.routes_with_geometry(g, with_dist=False).select("id", "src", "dst").collect()}
    got = jobs.missing_distance_model(spark, folder).collect()
    assert len(got) == len(expected)
    assert {(r.id, r.src, r.dst) for r in got} == expected
    assert all(r.predicted_dist is not None and r.predicted_dist >= 0 for r in got)


def test_distance_check_against_python(spark, folder):
    got = jobs.route_distance_check(spark, folder).collect()
    for r in got:
        assert abs(r.dist - r.great_circle_miles) > 0.10 * r.great_circle_miles - 1


def test_haversine():
    import pyspark.sql.functions as F
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    row = spark.range(1).select(
        distances.great_circle_miles(F.lit(47.45), F.lit(-122.31), F.lit(-33.95), F.lit(151.18)).alias("d")
    ).first()
    assert math.isclose(row.d, 7740, rel_tol=0.01)


def test_link_prediction_candidates(spark, folder):
    nodes, legs, _ = bruteforce.network(folder)
    directed = {(s, d) for s, d, _ in legs if s != d}
    expected = {(d, s) for s, d in directed if (d, s) not in directed}
    got = jobs.route_link_prediction(spark, folder).collect()
    assert len(got) == len(expected)
    assert {(r.src, r.dst) for r in got} == expected
    near = {x: set() for x in nodes}
    for s, d in directed:
        near[s].add(d)
        near[d].add(s)
    for r in got:
        common = len(near[r.src] & near[r.dst])
        assert r.common_neighbours == common
        assert math.isclose(r.jaccard, common / len(near[r.src] | near[r.dst]))


def test_reach_is_the_same_whichever_sketches_are_shipped(spark, sf_tiny):
    net = RouteNetwork(read_graph(spark, sf_tiny))
    targets = net.pairs.select("src", "dst")
    sketches = targets.groupBy(F.col("src").alias("id")).agg(F.hll_sketch_agg("dst", approximate.HLL_LG_K).alias("sk"))
    few, all_of_them = (
        {r.id: r.reach for r in approximate._merged_reach(targets, sketches, net.hot, shipped).collect()} for shipped in (3, 50_000)
    )
    assert few and few == all_of_them
