"""Compresses vectors into short codes: the nearest codebook entry for each of their parts.

Nearest entries are found by Orchard's search.  Every entry keeps a list of all
entries by their distance to it.  A search walks the list of the best entry so
far; when it meets a nearer one it moves on to that entry's list, skips entries
it has already measured, and stops where the list passes twice the distance to
the best entry: by the triangle inequality nothing beyond can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm.vectors import group_means, matrices, whole_vectors
from aerograph.operators.iteration import cut
from aerograph.operators.skew import is_small

LENGTH = 64
PARTS = 16
ENTRIES = 64
ROUNDS = 2


class NeighbourLists:
    """The codebooks of all parts, (part, entry, component), with each entry's neighbours by distance."""

    def __init__(self, books: np.ndarray):
        self.books = books
        apart = np.square(books[:, :, None] - books[:, None]).sum(axis=3)
        self.neighbours = np.argsort(apart, axis=2, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, axis=2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, part) tables of the nearest entry, the lower of equals, and its squared distance."""
        n_parts, n_entries, width = self.books.shape
        points = vectors.reshape(-1, width)
        part = np.tile(np.arange(n_parts), len(vectors))
        entry, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        best = np.square(points - self.books[part, 0]).sum(axis=1)
        visited = np.zeros((len(points), n_entries), bool)
        visited[:, 0] = True
        open_ = np.arange(len(points))
        while len(open_):
            of = part[open_], entry[open_], place[open_]
            open_, met = open_[inside := self.apart[of] <= 4 * best[open_]], self.neighbours[of][inside]
            place[open_] += 1
            fresh = ~visited[open_, met]
            here, met = open_[fresh], met[fresh]
            visited[here, met] = True
            distance = np.square(points[here] - self.books[part[here], met]).sum(axis=1)
            better = (distance < best[here]) | (distance == best[here]) & (met < entry[here])
            moved = here[better]
            entry[moved], best[moved], place[moved] = met[better], distance[better], 0
            open_ = open_[place[open_] < n_entries]
        return entry.reshape(-1, n_parts), best.reshape(-1, n_parts)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) from whole (key, vector) rows.

    They start as the parts of the rows with the smallest keys, equal keys by
    vector and null keys last, and move to the mean of their members each round.
    Fewer rows than ``entries`` give smaller codebooks.
    """
    first = vectors.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return np.empty((parts, 0, 0), np.int64)
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        lists = NeighbourLists(books)

        def grouped(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            entry, _ = lists.nearest(points)
            return (entry + np.arange(parts) * entry_count).ravel(), points.reshape(-1, width)

        entry_count, width = books.shape[1:]
        books = group_means(vectors, grouped, books.reshape(-1, width)).reshape(books.shape)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (an entry number per part) and ``error`` (squared distance to the coded vector) in place of the vector."""
    others = [c for c in vectors.columns if c != "vector"]
    lists = NeighbourLists(books) if books.size else None

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points in matrices(batches):
            entry, distance = lists.nearest(points)
            codes = pa.array(list(entry.astype(np.int32)), pa.list_(pa.int32()))
            kept = [rows.column(rows.schema.get_field_index(c)) for c in others]
            yield pa.RecordBatch.from_arrays([*kept, codes, pa.array(distance.sum(axis=1))], names=[*others, "code", "error"])

    kinds = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others]
    return vectors.select(*others, "vector").mapInArrow(write, ", ".join([*kinds, "code array<int>", "error bigint"]))


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding, its error, and its label's error."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = whole_vectors(rows, LENGTH, "vec_id", "embedding", "label")
    books = learn_codebooks(vectors)
    coded = cut(encode(vectors, books))
    of_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    of_label = F.broadcast(of_label) if is_small(of_label) else of_label
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(of_label, coded["label"].eqNullSafe(of_label["_label"])).select(
        F.col("key").alias("vec_id"),
        F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
