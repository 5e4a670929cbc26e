"""Numbering the rows of a sorted DataFrame without a one-task window.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Here the rows are range-partitioned by the sort, each row is tagged
with its partition and its position in it, the sorted and tagged rows are
checkpointed (so recomputation cannot move a partition boundary), and a
per-partition offset - one number per partition, collected to the driver - is
added to the position.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def number_sorted_rows(df: DataFrame, order: list[Column], name: str = "n") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``; rows stay range-partitioned."""
    tagged = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .checkpoint(eager=True)
    )
    sizes = {
        r["__part"]: r["size"]
        for r in tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("size")).collect()
    }
    parts = sorted(sizes)
    starts = [0, *accumulate(sizes[p] for p in parts)][:-1]
    if parts:
        offsets = F.create_map(*[x for p, s in zip(parts, starts) for x in (F.lit(p), F.lit(s))])
        offset = F.element_at(offsets, F.col("__part"))
    else:
        offset = F.lit(0)
    numbered = tagged.withColumn(name, (offset + F.col("__pos") + 1).cast("bigint"))
    return numbered.drop("__part", "__pos")
