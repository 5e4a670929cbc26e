"""Whole-number vectors for exact clustering: typed rows, and group means computed where the rows are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.iteration import cut

SCALE = 256
# Components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 27
# Vectors searched at a time; bounds memory, not results.
BATCH_VECTORS = 4096


def whole_vectors(rows: DataFrame, length: int, key: str, vector: str, *others: str) -> DataFrame:
    """(key, vector, others) with components floor(256 * x), stored in the checkpoint folder.

    Rows whose vector is null, has another length, or holds a null or non-finite
    component are left out.  Components beyond +-``LARGEST`` count as that bound.
    """
    x = F.col(vector)
    usable = (F.size(x) == length) & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    chosen = rows.where(x.isNotNull() & F.coalesce(usable, F.lit(False)))
    return cut(chosen.select(F.col(key).alias("key"), F.transform(x, whole).alias("vector"), *[F.col(o).alias(o) for o in others]))


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def matrices(batches: Iterator[pa.RecordBatch], column: str = "vector") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of at most ``BATCH_VECTORS`` rows, each with its vectors."""
    for whole in batches:
        for at in range(0, whole.num_rows, BATCH_VECTORS):
            part = whole.slice(at, BATCH_VECTORS)
            yield part, as_matrix(part.column(part.schema.get_field_index(column)))


def group_means(
    vectors: DataFrame, grouped: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], old: np.ndarray
) -> np.ndarray:
    """New centres: the componentwise floor of each group's mean; a group without members keeps its old one.

    ``grouped`` gives, for a matrix of vectors, group numbers and the points that
    count for them.  Each task sums its own rows, so only one row per task, group
    and component is shuffled, and as many as ``old`` has numbers reach the driver.
    """
    n_groups, width = old.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((n_groups, width), np.int64), np.zeros(n_groups, np.int64)
        for _, points in matrices(batches):
            groups, members = grouped(points)
            np.add.at(totals, groups, members)
            counts += np.bincount(groups, minlength=n_groups)
        used = np.flatnonzero(counts)
        columns = np.repeat(used, width), np.tile(np.arange(width), len(used)), totals[used].ravel(), np.repeat(counts[used], width)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["group", "at", "total", "n"])

    sums = vectors.select("vector").mapInArrow(add_up, "group bigint, at bigint, total bigint, n bigint")
    new = old.copy()
    for row in sums.groupBy("group", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        new[row["group"], row["at"]] = row["total"] // row["n"]
    return new
