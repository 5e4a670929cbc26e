"""Small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.operators.iteration import cut

# Ids up to this many are shipped to every task; more are matched by a shuffle.
BROADCAST_IDS = 1_000_000


def where_computed(df: DataFrame, condition: str) -> DataFrame:
    """The rows that satisfy a condition on costly computed columns.

    The partition id in the projection below the filter keeps the optimizer from
    moving the filter down, where it would compute those columns again and again.
    """
    placed = df.withColumn("_partition", F.spark_partition_id())
    return placed.where(f"_partition >= 0 AND ({condition})").drop("_partition")


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number per row, stored so that it is the same in every pass, and the number's column name."""
    name = "row_number"
    while name in map(str.lower, docs.columns):
        name += "_"
    return cut(docs.withColumn(name, F.monotonically_increasing_id())), name


def without_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in the one-column ``ids``.

    A row with a null key stays.  ``ids`` should be cheap to read twice: it is
    counted first, and broadcast only if it is small.
    """
    ids = ids.toDF("_id").where(F.col("_id").isNotNull())
    if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs[key] == ids["_id"], "left_anti")
