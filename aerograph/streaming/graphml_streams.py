"""Streaming jobs over GraphML element files as they land.

Element files (one per GraphML file of an export, holding its ``node`` or
``edge`` element rows) land in a folder.  Each job reads the folder as a file
stream in the order the files arrived (oldest modification time first).  A
micro-batch takes as many whole files as fit ``BYTES_PER_BATCH``, so its fixed
costs don't grow with the number of files.  The file metadata (``closed``, ``exported_at``, ``arrived_at``) is a static table
joined to each batch.

Per micro-batch the job applies the loading rules (closed files only, one row
per (shard, seq), invalid elements to quarantine) and appends its partial
result to a ``BatchLog`` under ``state``.  Progress lives in the streaming
checkpoint under ``state``; together they make a stopped and restarted job
neither skip nor repeat a file.  The final tables are aggregates over the
committed partial results, so they do not depend on arrival order or on how
often the job restarted.

A file is never split over batches, so repeated (shard, seq) rows - copies
within one file - are removed within the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerograph.operators.iteration import cut
from aerograph.plans.upsert import merge_by_key
from aerograph.schema import AIRPORT, EDGE_COLUMNS, ROUTE, VERTEX_COLUMNS, VERTEX_SCHEMA
from aerograph.sources import graphml
from aerograph.streaming.batch_log import BatchLog

NODE_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("node_id", T.StringType()),
        T.StructField(
            "data",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])),
        ),
    ]
)
EDGE_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("edge_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        NODE_ELEMENT_SCHEMA["data"],
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("shard", T.StringType()), T.StructField("seq", T.IntegerType()), T.StructField("reason", T.StringType())]
)
LATE_AFTER_HOURS = 24
BYTES_PER_BATCH = 256 << 20
# Files are taken however long after each other they land.
MAX_FILE_AGE = "36500d"


def element_stream(spark: SparkSession, landing: str, kind: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """A file stream of element rows with an explicit schema, oldest files first.

    Files are looked up in sub-folders too, so each landed file may sit in a
    folder of its own.
    """
    schema = NODE_ELEMENT_SCHEMA if kind == "node" else EDGE_ELEMENT_SCHEMA
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file present now, then stop; the checkpoint keeps progress."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _loaded(batch: DataFrame, shards: DataFrame, kind: str) -> graphml.Checked:
    """The batch typed and validated, stored once for all logs that read it.

    Spark keeps a persisted table in as many parts as a shuffle has, however small
    they are, and each log would be written in as many files.  A stored table has
    as many parts as its size calls for.
    """
    kept = graphml.closed_elements(shards, batch)
    checked = graphml.check_nodes(kept) if kind == "node" else graphml.check_edges(kept)
    return graphml.Checked(cut(checked.rows))


# -- degrees -----------------------------------------------------------------------
DEGREE_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("ends", T.LongType())])


def stream_edge_degrees(spark: SparkSession, landing: str, shards: DataFrame, state: str) -> DataFrame:
    """Vertex degrees over the valid edge elements of every file landed so far."""
    increments = BatchLog(f"{state}/degree_increments", DEGREE_SCHEMA)
    quarantine = BatchLog(f"{state}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = _loaded(batch, shards, "edge")
        ends = checked.valid.select(F.explode(F.array("src", "dst")).alias("id"))
        increments.append(ends.groupBy("id").agg(F.count(F.lit(1)).alias("ends")), batch_id)
        quarantine.append(checked.quarantined, batch_id)

    run_until_caught_up(element_stream(spark, landing, "edge"), handle, f"{state}/checkpoint")
    return increments.read(spark).groupBy("id").agg(F.sum("ends").cast("bigint").alias("degree"))


# -- routes into the hub per hour ----------------------------------------------------
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("src", T.LongType()),
        T.StructField("routes", T.LongType()),
    ]
)
LATE_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)


def stream_hub_arrivals(
    spark: SparkSession,
    landing: str,
    shards: DataFrame,
    vertices: DataFrame,
    state: str,
    hub_code: str = "SEA",
    late_after_hours: int = LATE_AFTER_HOURS,
) -> DataFrame:
    """New routes into the hub per hour of export time; late files go to a side output.

    An element is late when its file arrived more than ``late_after_hours``
    after it was exported.  Returns (window_start, routes, origins).
    """
    hubs = vertices.where((F.col("labelV") == AIRPORT) & (F.col("code") == hub_code)).select(
        F.col("id").alias("dst")
    ).distinct()
    times = shards.select("shard", "exported_at", "arrived_at")
    counts = BatchLog(f"{state}/hourly", ARRIVAL_SCHEMA)
    late_log = BatchLog(f"{state}/late", LATE_SCHEMA)
    quarantine = BatchLog(f"{state}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = _loaded(batch, shards, "edge")
        into_hub = (
            checked.valid.where(F.col("labelE") == ROUTE)
            .join(hubs, "dst", "left_semi")
            .join(times, "shard")
        )
        late = F.col("arrived_at") > F.col("exported_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")
        on_time = into_hub.where(~late).groupBy(
            F.window("exported_at", "1 hour")["start"].alias("window_start"), "src"
        ).agg(F.count(F.lit(1)).alias("routes"))
        counts.append(on_time, batch_id)
        late_log.append(into_hub.where(late).select("shard", "seq", "src", "dst", "exported_at", "arrived_at"), batch_id)
        quarantine.append(checked.quarantined, batch_id)

    run_until_caught_up(element_stream(spark, landing, "edge"), handle, f"{state}/checkpoint")
    return counts.read(spark).groupBy("window_start").agg(
        F.sum("routes").cast("bigint").alias("routes"), F.countDistinct("src").alias("origins")
    )


# -- unknown property keys ---------------------------------------------------------------
UNKNOWN_SCHEMA = T.StructType(
    [T.StructField("element", T.StringType()), T.StructField("key", T.StringType()), T.StructField("n", T.LongType())]
)


def stream_unknown_properties(
    spark: SparkSession, node_landing: str, edge_landing: str, shards: DataFrame, state: str
) -> DataFrame:
    """Running counts of unknown property keys over node and edge files."""

    def handler(kind: str, known: list[str], log: BatchLog):
        def handle(batch: DataFrame, batch_id: int) -> None:
            entries = graphml.closed_elements(shards, batch).select(F.explode("data").alias("d"))
            unknown = entries.where(~F.coalesce(F.col("d.key").isin(known), F.lit(False)))
            log.append(
                unknown.groupBy(F.lit(kind).alias("element"), F.col("d.key").alias("key")).agg(
                    F.count(F.lit(1)).alias("n")
                ),
                batch_id,
            )

        return handle

    node_log = BatchLog(f"{state}/unknown_nodes", UNKNOWN_SCHEMA)
    edge_log = BatchLog(f"{state}/unknown_edges", UNKNOWN_SCHEMA)
    run_until_caught_up(
        element_stream(spark, node_landing, "node"),
        handler("node", list(graphml.NODE_KEY_TYPES), node_log),
        f"{state}/checkpoint_nodes",
    )
    run_until_caught_up(
        element_stream(spark, edge_landing, "edge"),
        handler("edge", list(graphml.EDGE_KEY_TYPES), edge_log),
        f"{state}/checkpoint_edges",
    )
    both = node_log.read(spark).unionByName(edge_log.read(spark))
    return both.groupBy("element", "key").agg(F.sum("n").cast("bigint").alias("n"))


# -- vertex upsert ---------------------------------------------------------------------
VERSION_SCHEMA = T.StructType(
    [
        *VERTEX_SCHEMA.fields,
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("shard", T.StringType()),
        T.StructField("seq", T.IntegerType()),
    ]
)


def stream_vertex_upsert(
    spark: SparkSession, landing: str, shards: DataFrame, vertices: DataFrame, state: str
) -> DataFrame:
    """The vertex table with every landed node file applied, newest export winning per id."""
    versions = BatchLog(f"{state}/versions", VERSION_SCHEMA)
    quarantine = BatchLog(f"{state}/quarantine", QUARANTINE_SCHEMA)
    exported = shards.select("shard", "exported_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = _loaded(batch, shards, "node")
        versions.append(checked.valid.join(exported, "shard").select(*[f.name for f in VERSION_SCHEMA.fields]), batch_id)
        quarantine.append(checked.quarantined, batch_id)

    run_until_caught_up(element_stream(spark, landing, "node"), handle, f"{state}/checkpoint")
    applied = versions.read(spark)
    order = F.struct("exported_at", "shard", "seq")
    latest = applied.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in VERTEX_COLUMNS]), order).alias("row")
    ).select(*[F.col(f"row.`{c}`").alias(c) for c in VERTEX_COLUMNS])
    return merge_by_key(vertices, latest, "id", VERTEX_COLUMNS)


# -- incremental load ---------------------------------------------------------------------
FILE_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("loaded", T.LongType()),
    ]
)
TYPED_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("labelE", T.StringType()),
        T.StructField("dist", T.IntegerType()),
    ]
)


class IncrementalLoad:
    """Typed tables appended file by file, with a ledger of every file seen."""

    def __init__(self, state: str):
        self.vertices = BatchLog(f"{state}/vertices", VERTEX_SCHEMA)
        self.edges = BatchLog(f"{state}/edges", TYPED_EDGE_SCHEMA)
        self.node_quarantine = BatchLog(f"{state}/node_quarantine", QUARANTINE_SCHEMA)
        self.edge_quarantine = BatchLog(f"{state}/edge_quarantine", QUARANTINE_SCHEMA)
        self.node_files = BatchLog(f"{state}/node_files", FILE_LEDGER_SCHEMA)
        self.edge_files = BatchLog(f"{state}/edge_files", FILE_LEDGER_SCHEMA)
        self.state = state

    def _handler(self, kind: str, shards: DataFrame):
        table, quarantine, files = (
            (self.vertices, self.node_quarantine, self.node_files)
            if kind == "node"
            else (self.edges, self.edge_quarantine, self.edge_files)
        )
        columns = VERTEX_COLUMNS if kind == "node" else EDGE_COLUMNS

        def handle(batch: DataFrame, batch_id: int) -> None:
            checked = _loaded(batch, shards, kind)
            valid = checked.valid
            table.append(valid.select(*columns), batch_id)
            quarantine.append(checked.quarantined, batch_id)
            seen = batch.select("shard").distinct().join(shards.select("shard", "closed"), "shard", "left")
            loaded = valid.groupBy("shard").agg(F.count(F.lit(1)).alias("loaded"))
            ledger = seen.join(loaded, "shard", "left").select(
                "shard",
                F.lit(kind).alias("kind"),
                F.when(F.coalesce("closed", F.lit(False)), "loaded").otherwise("rejected").alias("state"),
                F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
            )
            files.append(ledger, batch_id)

        return handle

    def run(self, spark: SparkSession, node_landing: str, edge_landing: str, shards: DataFrame) -> None:
        run_until_caught_up(
            element_stream(spark, node_landing, "node"), self._handler("node", shards), f"{self.state}/checkpoint_nodes"
        )
        run_until_caught_up(
            element_stream(spark, edge_landing, "edge"), self._handler("edge", shards), f"{self.state}/checkpoint_edges"
        )

    def report(self, spark: SparkSession, shards: DataFrame) -> DataFrame:
        """One row per file of the export: state and elements loaded from it."""
        files = self.node_files.read(spark).unionByName(self.edge_files.read(spark))
        per_shard = files.groupBy("shard").agg(
            F.sum(F.when(F.col("kind") == "node", F.col("loaded")).otherwise(0)).alias("loaded_nodes"),
            F.sum(F.when(F.col("kind") == "edge", F.col("loaded")).otherwise(0)).alias("loaded_edges"),
        )
        out = shards.select("shard", "arrived_at", "closed").join(per_shard, "shard", "left")
        zero = F.lit(0).cast("bigint")
        return out.select(
            "shard",
            "arrived_at",
            F.when(F.col("closed"), "loaded").otherwise("rejected").alias("state"),
            F.when(F.col("closed"), F.coalesce("loaded_nodes", zero)).otherwise(zero).cast("bigint").alias("loaded_nodes"),
            F.when(F.col("closed"), F.coalesce("loaded_edges", zero)).otherwise(zero).cast("bigint").alias("loaded_edges"),
        )
