"""Joins that stay balanced when one key holds a large share of the rows.

Air-route graphs are heavy-tailed: the hub may be the endpoint of a tenth of
all edges, and a continent is the source of a seventh of all ``contains``
edges.  A plain shuffle join sends every row of such a key to one task.  The
join here finds the heavy keys from a sample, spreads their rows over several
salt buckets, and replicates only the matching rows of the other side across
those buckets.  Cold keys join exactly as before.

The heavy-key set is bounded by construction: a key is heavy only if it holds
at least ``min_share`` of the sampled rows, so there are at most
``1 / min_share`` of them.  That bound is what makes it safe to bring the set
to the driver and embed it in the plan as a literal set.  Which keys are
chosen only affects balance, never the result, so a sample is enough.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.002  # at most 500 heavy keys
DEFAULT_SAMPLE_FRACTION = 0.05
DEFAULT_BUCKETS = 32
_SEED = 20240101

# A join side of at most this many rows is shipped to every task.
BROADCAST_ROWS = 50_000


def heavy_keys(
    df: DataFrame,
    key: str,
    min_share: float = DEFAULT_MIN_SHARE,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
) -> list:
    """Keys holding at least ``min_share`` of a sample of ``df``.

    Returns at most ``1 / min_share`` values (a Python list).  The sample is
    aggregated with map-side combining, so the shuffle carries one row per key
    per task.
    """
    sample = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    if sample_fraction < 1.0:
        sample = sample.sample(fraction=sample_fraction, seed=_SEED)
    # Both small actions below read the same sampled counts; keep them once.
    counts = sample.groupBy("k").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("n").alias("total")).collect()[0]["total"] or 0
        if total == 0:
            return []
        threshold = max(2.0, min_share * total)
        limit = int(1.0 / min_share) + 1
        rows = (
            counts.where(F.col("n") >= F.lit(threshold))
            .orderBy(F.col("n").desc())
            .limit(limit)
            .collect()
        )
    finally:
        counts.unpersist()
    return [r["k"] for r in rows]


SALT = "__salt"


def replica_salts(key: str, hot: list, buckets: int) -> Column:
    """Salts a row of the replicated side joins: all buckets for hot keys, else 0."""
    return F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))


def salt_column(df: DataFrame, key: str, hot: list, buckets: int, salt_by: list[str] | None = None) -> Column:
    """Deterministic salt: a hash of the row, or of its columns ``salt_by``, for hot keys, else 0.

    A hash, not a random number, so a recomputed task after an executor loss
    puts every row in the same bucket as the first attempt.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in salt_by or df.columns])
    return F.when(F.col(key).isin(hot), F.pmod(row_hash, F.lit(buckets)).cast("int")).otherwise(F.lit(0))


def skew_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    hot: list | None = None,
    buckets: int = DEFAULT_BUCKETS,
    min_share: float = DEFAULT_MIN_SHARE,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Equi-join ``big.big_key == small.small_key`` with hot keys salted.

    ``big`` is the side whose keys may be heavy; ``small`` is replicated
    ``buckets`` times, but only for its rows of heavy keys.  ``how`` is
    ``inner`` or ``left`` (outer on ``big``).  Both sides keep their columns;
    column names must not collide except that the two keys may share a name,
    in which case the output holds one copy.  ``salt_by`` names the columns of
    ``big`` that spread its hot rows; without it all columns do, and are read.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    if hot is None:
        hot = heavy_keys(big, big_key, min_share=min_share)
    same_name = big_key == small_key
    if not hot:
        if same_name:
            return big.join(small, on=big_key, how=how)
        return big.join(small, big[big_key] == small[small_key], how)

    salt_col = SALT
    big_salted = big.withColumn(salt_col, salt_column(big, big_key, hot, buckets, salt_by))
    small_salted = small.withColumn(salt_col, F.explode(replica_salts(small_key, hot, buckets)))
    if same_name:
        joined = big_salted.join(small_salted, on=[big_key, salt_col], how=how)
    else:
        joined = big_salted.join(
            small_salted,
            (big_salted[big_key] == small_salted[small_key])
            & (big_salted[salt_col] == small_salted[salt_col]),
            how,
        )
        joined = joined.drop(small_salted[salt_col])
    return joined.drop(salt_col)


def is_small(df: DataFrame) -> bool:
    """Whether ``df`` has few enough rows to be shipped to every task."""
    return df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def selective_join(big: DataFrame, few: DataFrame, key: str, hot: list | None = None) -> DataFrame:
    """Inner join on ``key`` with a side that usually holds a handful of rows.

    ``few`` is counted first.  If it is small, ``big`` is filtered where it is
    read, without a shuffle; otherwise this is ``skew_join``.
    """
    if is_small(few):
        return big.join(F.broadcast(few), key)
    return skew_join(big, few, key, key, hot=hot)
