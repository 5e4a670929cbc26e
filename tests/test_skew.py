"""The salted join equals a plain join, and the heavy-key list stays bounded."""

from collections import Counter

from pyspark.sql import functions as F

from aerograph.operators.skew import heavy_keys, skew_join


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _frames(spark):
    # One key holds half of the big side, as a hub does; key 7 has no partner.
    big = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("row"),
    ).unionByName(spark.createDataFrame([(None, -1), (1, -2), (1, -2)], "k long, row long"))
    small = spark.createDataFrame([(1, "hub"), (1, "hub-twin"), (3, "c"), (None, "null")], "k long, tag string")
    return big, small


def test_heavy_keys_finds_the_hot_key_and_is_bounded(spark):
    big, _ = _frames(spark)
    hot = heavy_keys(big, "k", min_share=0.1)
    assert 1 in hot
    assert len(hot) <= 10


def test_inner_join_matches_plain_join(spark):
    big, small = _frames(spark)
    hot = heavy_keys(big, "k")
    salted = skew_join(big, small, "k", "k", hot=hot, buckets=8)
    plain = big.join(small, "k")
    assert _rows(salted.select("k", "row", "tag")) == _rows(plain.select("k", "row", "tag"))


def test_left_join_matches_plain_join(spark):
    big, small = _frames(spark)
    salted = skew_join(big, small.withColumnRenamed("k", "k2"), "k", "k2", how="left", hot=[1, 3], buckets=8)
    plain = big.join(small.withColumnRenamed("k", "k2"), F.col("k") == F.col("k2"), "left")
    cols = ["k", "row", "k2", "tag"]
    assert _rows(salted.select(*cols)) == _rows(plain.select(*cols))


def test_no_hot_keys_is_a_plain_join(spark):
    big, small = _frames(spark)
    assert _rows(skew_join(big, small, "k", "k", hot=[]).select("k", "row", "tag")) == _rows(
        big.join(small, "k").select("k", "row", "tag")
    )
