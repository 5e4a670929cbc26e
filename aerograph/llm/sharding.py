"""Shards of near-equal size by a k-d tree over text metadata.

A node is split at a weighted median along the dimension in which its texts
spread widest, until each leaf is one shard.  Medians come from histograms that
Spark sums for all nodes of a level at once and narrows until the cut is exact
enough; only those sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerograph.operators.iteration import cut

SHARDS = 40
ROW_OVERHEAD = 16

# A coordinate holds this many bits of the metadata value above the text's hash,
# so texts that agree in the value still have an order, and equal texts stay together.
VALUE_BITS, HASH_BITS = 20, 40
BINS = 1024
# How far a cut may miss its weight, as a share of one shard.
TOLERANCE = 0.002
# Rows numbered by one task.
ROWS_PER_RUN = 50_000


def _measured(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key, size, checksum and metadata values of every row, the text itself left behind."""
    body = F.coalesce(F.col("text"), F.lit(""))
    n_bytes, n_chars = F.octet_length(body), F.greatest(F.length(body), F.lit(1))
    n_lines = F.length(body) - F.length(F.replace(body, F.lit("\n")))
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).select(
        "key",
        (n_bytes + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.array(F.log2(n_bytes + 1.0), n_bytes / n_chars, n_lines / n_chars).alias("values"),
        F.shiftrightunsigned(F.xxhash64(body), 64 - HASH_BITS).alias("text_hash"),
        F.shiftrightunsigned(F.xxhash64("key", body), 64 - HASH_BITS).alias("row_hash"),
    )


def _coordinates(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with each metadata value scaled to whole numbers; and how many there are."""
    width = 3
    ends = rows.agg(*[f(F.get("values", F.lit(d))) for d in range(width) for f in (F.min, F.max)]).first()
    scaled = []
    for d in range(width):
        low, high = ends[2 * d] or 0.0, ends[2 * d + 1] or 0.0
        share = (F.get("values", F.lit(d)) - low) / ((high - low) or 1.0)
        scaled.append(F.shiftleft((share * ((1 << VALUE_BITS) - 1)).cast("long"), HASH_BITS) + F.col("text_hash"))
    return rows.withColumn("at", F.array(*scaled)).drop("values", "text_hash"), width


def _cuts(rows: DataFrame, position: Column, open_: dict[int, dict], tolerance: float) -> None:
    """Moves each open node's ``low`` to the cut where the weight to its left is ``wanted``.

    ``open_`` maps a node to low, high (the range searched) and wanted.  Afterwards
    ``wanted`` is the weight still missing left of the cut, all of it at ``low``
    itself if the range came down to one position.
    """
    todo = set(open_)
    while todo:
        size = max(open_) + 1
        per_node = lambda name: F.array(*[F.lit(int(open_[n][name])) if n in todo else F.lit(None).cast("long") for n in range(size)])
        steps = {n: max(1, -(-(open_[n]["high"] - open_[n]["low"]) // BINS)) for n in todo}
        step = F.array(*[F.lit(steps.get(n)).cast("long") for n in range(size)])
        placed = rows.select("node", "size", position.alias("x"), F.get(per_node("low"), F.col("node")).alias("low"), F.get(per_node("high"), F.col("node")).alias("high"), F.get(step, F.col("node")).alias("step"))
        bins = placed.where("x >= low AND x < high").groupBy("node", F.expr("(x - low) DIV step").alias("bin")).agg(F.sum("size").alias("weight"))
        sums: dict[int, list] = {n: [] for n in todo}
        for row in bins.collect():  # at most BINS sums per node of the tree
            sums[row["node"]].append((row["bin"], row["weight"]))
        for n in list(todo):
            node, last = open_[n], None
            for index, weight in sorted(sums[n]):
                last = (index, weight)
                if weight > node["wanted"]:
                    break
                node["wanted"] -= weight
                last = (index + 1, 0)
            index, weight = last or (0, 0)
            node["low"] += index * steps[n]
            node["high"] = node["low"] + steps[n]
            if weight <= tolerance or steps[n] == 1:
                node["tied"] = weight
                todo.discard(n)


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", n_shards: int = SHARDS) -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row.

    Sizes count UTF-8 bytes plus ``ROW_OVERHEAD``; a null text has none.  Shards
    are near equal in size.  Equal texts share a shard unless they alone outweigh
    the tolerance of a cut; such a group is split by row.  ``slot`` numbers a
    shard's rows from 0 without gaps.
    """
    measured = cut(_measured(docs, key, text))
    rows, width = _coordinates(measured)
    rows = rows.withColumn("node", F.lit(0))
    shares = {0: (0, n_shards)}  # node: first shard, number of shards
    tolerance = None
    while any(n > 1 for _, n in shares.values()):
        extent = [f(F.get("at", F.lit(d))).alias(f"{name}{d}") for d in range(width) for name, f in (("low", F.min), ("high", F.max))]
        seen = {row["node"]: row for row in rows.groupBy("node").agg(F.sum("size").alias("size"), *extent).collect()}
        tolerance = tolerance or TOLERANCE * sum(row["size"] for row in seen.values()) / n_shards
        splits, along, after = {}, {}, {}
        for node, (first, n) in shares.items():
            left = n // 2
            if left:
                after[2 * node + 1], after[2 * node + 2] = (first, left), (first + left, n - left)
            else:
                after[2 * node + 2] = (first, n)
            if node in seen and left:
                row = seen[node]
                along[node] = max(range(width), key=lambda d: (row[f"high{d}"] >> HASH_BITS) - (row[f"low{d}"] >> HASH_BITS))
                low, high = row[f"low{along[node]}"], row[f"high{along[node]}"] + 1
                splits[node] = {"low": low, "high": high, "wanted": row["size"] * left / n}
        size = max(shares) + 1
        per_node = lambda values, default: F.get(F.array(*[F.lit(values.get(n, default)).cast("long") for n in range(size)]), F.col("node"))
        position = F.get("at", per_node(along, 0).cast("int"))
        _cuts(rows, position, splits, tolerance)
        heavy = {n: {"low": 0, "high": 1 << HASH_BITS, "wanted": s["wanted"]} for n, s in splits.items() if s["tied"] > tolerance}
        at = {n: s["low"] for n, s in splits.items()}
        if heavy:  # one position outweighs the tolerance: cut through it by row
            tied = rows.where(position == per_node(at, -1))
            _cuts(tied, F.col("row_hash"), heavy, tolerance)
        row_cut = per_node({n: s["low"] for n, s in heavy.items()}, 0)
        goes_left = (position < per_node(at, -1)) | ((position == per_node(at, -1)) & (F.col("row_hash") < row_cut))
        rows = cut(rows.withColumn("node", F.when(goes_left, F.col("node") * 2 + 1).otherwise(F.col("node") * 2 + 2)))
        shares = after
    shard = F.array(*[F.lit(shares.get(n, (0, 0))[0]) for n in range(max(shares) + 1)])
    return _numbered(rows.withColumn("shard", F.get(shard, F.col("node"))), n_shards)


def _numbered(rows: DataFrame, n_shards: int) -> DataFrame:
    """Adds ``slot``: rows are numbered in runs of bounded length, and runs follow one another."""
    n_runs = rows.count() // (n_shards * ROWS_PER_RUN) + 1
    rows = rows.withColumn("run", F.col("row_hash") % n_runs)
    lengths = rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")
    starts = lengths.select("shard", "run", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("row_hash", "key"))
    numbered = rows.withColumn("place", place).join(starts, ["shard", "run"])
    return numbered.select("key", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards are balanced by bytes."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
