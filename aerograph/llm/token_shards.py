"""Writes token sequences in training order, as binary shards for sequential reads.

A keyed Feistel network permutes sequence numbers, and cycle-walking keeps them
below the number of sequences, so every sequence has its place in one global
random order that can be computed from its number alone.  Shards hold a fixed
number of places each, in order, as records of one length: training resumes at
any place by seeking.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm.token_ids import END_OF_TEXT, default_tokenizer, encoder
from aerograph.session import checkpoint_dir

SEQUENCE_IDS = 2048
ID_TYPE = "<u2"
# A record is the sequence's ids and one separator byte, which Spark's text writer adds.
RECORD_BYTES = SEQUENCE_IDS * 2 + 1
RECORDS_PER_SHARD = 4096
ORDER_KEY = 2024
ROUNDS = 6
BATCH_TEXTS = 1000


def training_place(numbers: np.ndarray, n_sequences: int, key: int = ORDER_KEY) -> np.ndarray:
    """The place of each sequence number in a keyed permutation of ``range(n_sequences)``."""
    half = np.uint64(max(1, -(-max(n_sequences - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    places = numbers.astype(np.uint64)
    outside = np.ones(len(places), dtype=bool)
    while outside.any():
        left, right = places[outside] >> half, places[outside] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        places[outside] = (left << half) | right
        outside = places >= n_sequences
    return places.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[np.ndarray]:
    """A partition's texts as one stream of ids, an end mark after each, in rows of ``SEQUENCE_IDS``.

    End marks fill up the last row.
    """
    encode, rest = encoder(tokenizer).encode, np.empty(0, ID_TYPE)
    end = END_OF_TEXT.to_bytes(4, "little")
    for whole in batches:
        for at in range(0, whole.num_rows, BATCH_TEXTS):
            ids = b"".join(part for text in encode(whole.column(0).slice(at, BATCH_TEXTS)) for part in (text, end))
            rest = np.concatenate([rest, np.frombuffer(ids, "<u4").astype(ID_TYPE)])
            full = len(rest) // SEQUENCE_IDS * SEQUENCE_IDS
            if full:
                yield rest[:full].reshape(-1, SEQUENCE_IDS)
                rest = rest[full:]
    if len(rest):
        yield np.concatenate([rest, np.full(SEQUENCE_IDS - len(rest), END_OF_TEXT, ID_TYPE)]).reshape(1, -1)


def write_shards(docs: DataFrame, path: str, text: str = "text", tokenizer: str | None = None, key: int = ORDER_KEY) -> int:
    """Writes all texts to the new folder ``path``; returns the number of sequences.

    Shard k is the one file in ``path/shard=k`` and holds places k * RECORDS_PER_SHARD
    and on.  A null text counts as empty.  The sequences are first written in reading
    order to the new folder ``path-ids``, since a place depends on how many there are;
    that folder is not needed afterwards.
    """
    chosen, spark = docs.select(F.col(text).alias("text")), docs.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for rows in _sequences(batches, tokenizer or default_tokenizer()):
            numbers = np.arange(done, done + len(rows))
            done += len(rows)
            ids = pa.array([r.tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), part)), pa.array(numbers), ids], names=["part", "number", "ids"])

    stored = f"{path.rstrip('/')}-ids"
    chosen.mapInArrow(read, "part bigint, number bigint, ids binary").write.option("compression", "zstd").parquet(stored)
    sequences = spark.read.schema("part bigint, number bigint, ids binary").parquet(stored)
    counts = {row["part"]: row["count"] for row in sequences.groupBy("part").count().collect()}
    n_sequences, starts = 0, {}
    for part in sorted(counts):
        starts[part], n_sequences = n_sequences, n_sequences + counts[part]

    @F.pandas_udf("bigint")
    def place(parts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series(training_place((parts.map(starts) + numbers).to_numpy(), n_sequences, key))

    placed = sequences.select(place("part", "number").alias("place"), "ids")
    shard = F.floor(F.col("place") / RECORDS_PER_SHARD).cast("int")
    (
        placed.withColumn("shard", shard)
        .repartitionById(max(1, -(-n_sequences // RECORDS_PER_SHARD)), F.col("shard"))
        .sortWithinPartitions("shard", "place")
        .select(F.col("ids").cast("string").alias("value"), "shard")
        .write.partitionBy("shard")
        .option("compression", "none")
        .text(path)
    )
    return n_sequences


def read_shards(spark: SparkSession, path: str, first_place: int = 0) -> DataFrame:
    """(place, shard, offset, ids) of every record from ``first_place`` on; earlier shards are not read.

    ``offset`` is the record's first byte in its shard, ``ids`` its little-endian 16-bit ids.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    files = files.where(F.col("shard") >= first_place // RECORDS_PER_SHARD).select("shard", "content")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(*(column.to_pylist() for column in batch.columns)):
                at = range(0, len(content), RECORD_BYTES)
                yield pa.RecordBatch.from_pydict({
                    "place": [shard * RECORDS_PER_SHARD + a // RECORD_BYTES for a in at],
                    "shard": pa.array([shard] * len(at), pa.int32()),
                    "offset": list(at),
                    "ids": [content[a : a + RECORD_BYTES - 1] for a in at],
                })

    return files.mapInArrow(split, "place bigint, shard int, offset bigint, ids binary").where(F.col("place") >= first_place)


def document_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token shards, reads them back and gives place, position and checksum per sequence."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-shards-{uuid.uuid4().hex}"
    if not write_shards(spark.read.parquet(f"{folder}/documents.parquet"), path):
        return spark.createDataFrame([], "place bigint, shard int, offset bigint, ids_crc32 bigint")
    return read_shards(spark, path).select("place", "shard", "offset", F.crc32("ids").alias("ids_crc32"))
