"""Physical plans: filters reach the scans, columns are pruned, no Cartesian products."""

import contextlib
import io
import re

import pytest

from aerograph import jobs
from aerograph.plans import nearest


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _scans(plan: str):
    """(pushed filters, read schema) of every Parquet scan in a formatted plan."""
    scans = []
    for block in re.split(r"\n\(\d+\) ", plan):
        if block.startswith("Scan parquet"):
            pushed = re.search(r"PushedFilters: \[(.*)\]", block)
            schema = re.search(r"ReadSchema: struct<(.*)>", block)
            scans.append((pushed.group(1) if pushed else "", schema.group(1) if schema else ""))
    return scans


NO_PRODUCTS = [
    jobs.routes_to_hub,
    jobs.one_stop_routes,
    jobs.routes_from_hub,
    jobs.hub_one_stop_counts,
    jobs.elevations_by_country,
    jobs.elevations_by_country_id,
    jobs.continent_country_links,
    jobs.edges_with_endpoints,
    jobs.country_route_matrix,
    jobs.two_hop_walk_counts,
    jobs.graph_summary,
    jobs.dangling_edges,
    jobs.triangle_count,
    jobs.approx_one_stop_reach,
]


@pytest.mark.parametrize("job", NO_PRODUCTS, ids=[j.__name__ for j in NO_PRODUCTS])
def test_no_cartesian_product(spark, sf_tiny, job):
    plan = _plan(job(spark, sf_tiny))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_routes_push_filters_and_prune(spark, sf_tiny):
    scans = _scans(_plan(jobs.routes_to_hub(spark, sf_tiny)))
    assert scans
    edge_scans = [s for s in scans if "labelE" in s[1]]
    vertex_scans = [s for s in scans if "labelV" in s[1]]
    assert edge_scans and vertex_scans
    assert all("EqualTo(labelE,route)" in pushed for pushed, _ in edge_scans)
    assert all(schema == "src:bigint,dst:bigint,labelE:string" for _, schema in edge_scans)
    assert all("EqualTo(labelV,airport)" in pushed for pushed, _ in vertex_scans)
    assert any("EqualTo(code,SEA)" in pushed for pushed, _ in vertex_scans)
    assert all("icao" not in schema and "desc" not in schema for _, schema in vertex_scans)


def test_degrees_read_two_columns(spark, sf_tiny):
    scans = _scans(_plan(jobs.degrees(spark, sf_tiny)))
    assert [schema for _, schema in scans] == ["src:bigint,dst:bigint"]


def test_elevations_prune_vertex_columns(spark, sf_tiny):
    scans = _scans(_plan(jobs.elevations_by_country(spark, sf_tiny)))
    for _, schema in scans:
        assert "icao" not in schema and "runways" not in schema and "lat" not in schema


@pytest.mark.parametrize("job", [jobs.direct_routes, jobs.match_equality, jobs.elevations_by_country], ids=lambda j: j.__name__)
def test_edges_meet_a_few_vertices_before_any_shuffle(spark, sf_tiny, job):
    tree = _plan(job(spark, sf_tiny)).split("\n\n")[0].splitlines()
    scan = next(i for i, line in enumerate(tree) if "Scan parquet" in line)
    above = [line for line in tree[:scan] if "Exchange" in line or "BroadcastHashJoin" in line]
    assert "BroadcastHashJoin" in above[-1]


def test_places_in_many_cells_are_not_sent_to_every_task(spark):
    places = spark.createDataFrame([(1, 10.0, 20.0), (2, 10.1, 20.1)], "id bigint, lat double, lon double")
    pairs = nearest._pairs(places.select("lat", "lon"), places, 0.1)
    plan = _plan(pairs)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {(row.lat, row.neighbour) for row in pairs.collect()} == {(10.0, 1), (10.0, 2), (10.1, 1), (10.1, 2)}
