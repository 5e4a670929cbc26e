"""Streaming jobs: exactly-once batch log and a stop/restart over landed files."""

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.schema import VERTEX_SCHEMA
from aerograph.sources import graphml
from aerograph.sources.tables import read_table
from aerograph.streaming import graphml_streams as gs
from aerograph.streaming.batch_log import BatchLog
from tests.compare import normalise

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_batch_log_appends_each_batch_once(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "log")
    log = BatchLog(folder, SCHEMA)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    assert log.append(rows, 0)
    assert not log.append(rows, 0)
    # An attempt that never reached the ledger, as after a crash mid-batch.
    rows.write.parquet(os.path.join(folder, "batch_id=1", "attempt=lost"))
    again = BatchLog(folder, SCHEMA)
    assert not again.append(rows, 0)
    assert sorted(tuple(r) for r in again.read(spark).collect()) == [(1, "a"), (2, "b")]
    assert again.append(rows.limit(1), 1)
    assert again.read(spark).count() == 3


def _land(spark, folder, landing, shards, order):
    rows = read_table(spark, folder, "graphml_edge")
    for shard in shards:
        target = os.path.join(landing, f"{order.index(shard):05d}")
        rows.where(F.col("shard") == shard).coalesce(1).write.parquet(target)
        for path in glob.glob(os.path.join(target, "*.parquet")):
            os.utime(path, (1_700_000_000 + order.index(shard),) * 2)


def test_edge_degrees_survive_restart(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    shards = read_table(spark, folder, "graphml_shard")
    order = [r.shard for r in shards.orderBy("arrived_at", "shard").collect()]
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    edges = read_table(spark, folder, "graphml_edge")
    loaded = graphml.typed_edges(graphml.load_edges(shards, edges))
    ends = loaded.select(F.explode(F.array("src", "dst")).alias("id"))
    expected = normalise(ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree")).collect())

    _land(spark, folder, landing, order[: len(order) // 2], order)
    gs.stream_edge_degrees(spark, landing, shards, state).collect()
    _land(spark, folder, landing, order[len(order) // 2:], order)
    first = gs.stream_edge_degrees(spark, landing, shards, state).collect()
    again = gs.stream_edge_degrees(spark, landing, shards, state).collect()
    assert normalise(first) == expected
    assert normalise(again) == expected


FILES = 4
JOBS = {
    "edge_degrees": (lambda spark, nodes, edges, shards, vertices, state: gs.stream_edge_degrees(spark, edges, shards, state), ["degree_increments"]),
    "hub_arrivals": (lambda spark, nodes, edges, shards, vertices, state: gs.stream_hub_arrivals(spark, edges, shards, vertices, state), ["hourly"]),
    "unknown_properties": (
        lambda spark, nodes, edges, shards, vertices, state: gs.stream_unknown_properties(spark, nodes, edges, shards, state),
        ["unknown_nodes", "unknown_edges"],
    ),
    "vertex_upsert": (lambda spark, nodes, edges, shards, vertices, state: gs.stream_vertex_upsert(spark, nodes, shards, vertices, state), ["versions"]),
    "incremental_load": (
        lambda spark, nodes, edges, shards, vertices, state: gs.IncrementalLoad(state).run(spark, nodes, edges, shards),
        ["vertices", "edges"],
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_small_files_share_a_batch(spark, scratch_dir, job):
    """Batches follow the bytes that have landed, not the number of files; the elements are made up for the test."""
    nodes, edges, state = (os.path.join(scratch_dir, name) for name in ("nodes", "edges", "state"))
    for n in range(FILES):
        data = [("labelV", "airport"), ("colour", "red")]
        spark.createDataFrame([(f"file-{n}", 1, str(n), data)], gs.NODE_ELEMENT_SCHEMA).coalesce(1).write.parquet(f"{nodes}/{n}")
        spark.createDataFrame([(f"file-{n}", 1, str(n), "1", "2", data)], gs.EDGE_ELEMENT_SCHEMA).coalesce(1).write.parquet(f"{edges}/{n}")
    day = datetime(2026, 1, 1)
    shards = spark.createDataFrame([(f"file-{n}", True, day, day) for n in range(FILES)], "shard string, closed boolean, exported_at timestamp, arrived_at timestamp")
    run, logs = JOBS[job]
    run(spark, nodes, edges, shards, spark.createDataFrame([], VERTEX_SCHEMA), state)
    for name in logs:
        assert list(BatchLog(f"{state}/{name}", SCHEMA).committed(spark)) == [0]


@pytest.mark.parametrize("job", ["incremental_load", "edge_degrees", "hub_arrivals", "vertex_upsert"])
def test_small_batches_are_written_in_few_files(spark, scratch_dir, job):
    """A small batch isn't spread over all shuffle partitions; the elements are made up for the test."""
    nodes, edges, state = (os.path.join(scratch_dir, name) for name in ("nodes", "edges", "state"))
    data = "array(struct('labelV' AS key, 'airport' AS value), struct('labelE' AS key, 'route' AS value)) AS data"
    elements = spark.range(500).selectExpr("concat('file-', id % 100) AS shard", "int(id) AS seq", "if(id % 2 = 0, string(id), 'x') AS node_id", data)
    elements.repartition(4).write.parquet(nodes)
    elements.selectExpr("shard", "seq", "node_id AS edge_id", "node_id AS source", "'x' AS target", "data").repartition(4).write.parquet(edges)
    day = datetime(2026, 1, 1)
    shards = spark.createDataFrame([(f"file-{n}", True, day, day) for n in range(100)], "shard string, closed boolean, exported_at timestamp, arrived_at timestamp")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        JOBS[job][0](spark, nodes, edges, shards, spark.createDataFrame([], VERTEX_SCHEMA), state)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    written = "vertices" if job == "incremental_load" else "quarantine"
    files = glob.glob(f"{state}/{written}/batch_id=0/*/*.parquet")
    assert 1 <= len(files) <= spark.sparkContext.defaultParallelism
