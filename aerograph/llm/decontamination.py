"""Finds benchmark items inside documents, edited and rearranged copies included.

A document can only hold an item if some window of the item's size shares eight
ninths of its shingles with the item, and then the window that starts at the
first of them does so too.  Those windows get SimHash fingerprints, whose blocks
must agree with the item's in at least one place, as they do for any two
fingerprints within the radius.  What is left is compared exactly by five-word
shingles, repeats weighing as often as they occur.  Everything runs as column
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm.rows import numbered, without_ids
from aerograph.operators.iteration import cut

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Two texts of similarity 0.8 differ in about 10 of 64 bits, with a deviation of
# 3; one more block than this many bits guarantees that they share a block.
MAX_BITS = 24

# At most one shingle in nine of a window is not shared, so every fourth shingle of
# a document still hits a shared one.  Items of fewer shingles than that lower the stride.
STRIDE = 4

# Benchmarks up to this many shingles are shipped to every task; larger ones are
# matched by a shuffle.
BROADCAST_SHINGLES = 500_000
# The same for the documents that share a shingle with an item.
BROADCAST_DOCUMENTS = 500_000


def _words(text: Column) -> Column:
    """Lower-cased words, without white space and ASCII punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")


def _shingles(words: Column | str, stride: int = 1) -> Column:
    """A hash per five-word shingle, or per ``stride``-th one; a shorter text is one shingle, an empty one none."""
    words = F.col(words) if isinstance(words, str) else words
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    return F.when(
        F.size(words) > 0,
        F.transform(F.sequence(F.lit(0), last, F.lit(stride)), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])),
    ).otherwise(F.array().cast("array<bigint>"))


def _simhash(shingles: str) -> Column:
    """64-bit SimHash: a bit is set if it is set in over half the shingles.

    Bits k and k + 32 are counted together, in the two halves of one long.
    """
    both = F.lit((1 << 32) + 1)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def two_bits(k: Column) -> Column:
        add = lambda n, h: n + F.call_function("shiftrightunsigned", h, k).bitwiseAND(both)
        counts = F.aggregate(shingles, zero, add)
        low, high = counts.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(counts, 32)
        set_ = lambda n, bit: F.when(n * 2 > F.size(shingles), F.call_function("shiftleft", one, bit)).otherwise(zero)
        return set_(low, k).bitwiseOR(set_(high, k + 32))

    return F.aggregate(F.sequence(F.lit(0), F.lit(31)), zero, lambda bits, k: bits.bitwiseOR(two_bits(k)))


def _blocks(fingerprint: str, n_blocks: int = MAX_BITS + 1) -> Column:
    """(block number, its bits) for consecutive blocks of the fingerprint; more of them than bits may differ."""
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    cut_out = lambda a, b: F.shiftrightunsigned(F.col(fingerprint), a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*[
        F.struct(F.lit(i).alias("number"), cut_out(a, b).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ])


def _weighted_similarity(a: str, b: str) -> Column:
    """Sum of the smaller over sum of the larger number of times each shingle occurs."""
    times = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def _items(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Items with their size, shingles and fingerprint."""
    return (
        benchmark.select(F.col(item).alias("item_id"), _words(F.col(text)).alias("words"))
        .select("item_id", F.size("words").alias("item_words"), _shingles("words").alias("item_shingles"))
        .withColumn("item_print", _simhash("item_shingles"))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(key, item_id, start_word, n_words, similarity) per document and item found in it.

    ``start_word`` and ``n_words`` name the most similar item-sized window, the
    first of equals.  Case, white space and ASCII punctuation don't matter.  A
    document shorter than the item is compared whole.  Null or wordless texts
    and items match nothing; rows that repeat a key count as one document.
    """
    items = cut(_items(benchmark, item, item_text).where("item_words > 0").withColumn("n_item", F.size("item_shingles")))
    n_shingles, least = items.agg(F.coalesce(F.sum("n_item"), F.lit(0)), F.coalesce(F.min("n_item"), F.lit(1))).first()
    small = F.broadcast if n_shingles <= BROADCAST_SHINGLES else (lambda df: df)
    anchors = items.select("item_id", "n_item", F.explode("item_shingles").alias("shingle")).distinct()

    # Documents that share no shingle with any item are out after one look at every fourth one.
    # The outer form of explode keeps the optimizer from adding a filter that would
    # compute the exploded array a second time, element by element.
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    split_up = named.select("key", _words(F.col("text")).alias("words"))
    looked_at = split_up.select("key", F.explode_outer(_shingles("words", min(STRIDE, least))).alias("shingle"))
    suspects = cut(looked_at.join(small(anchors.select("shingle").distinct()), "shingle", "left_semi").select(F.col("key").alias("suspect")).distinct())
    few = F.broadcast if suspects.count() <= BROADCAST_DOCUMENTS else (lambda df: df)
    texts = named.join(few(suspects), F.col("key").eqNullSafe(F.col("suspect")), "left_semi").select("key", _words(F.col("text")).alias("words"))
    texts = cut(texts.select("key", F.size("words").alias("size"), _shingles("words").alias("shingles"), F.monotonically_increasing_id().alias("row")))

    # The places where a document shares shingles with an item, in order.
    shared = texts.select("row", F.posexplode("shingles").alias("at", "shingle")).join(small(anchors), "shingle")
    places = shared.groupBy("row", "item_id", "n_item").agg(F.sort_array(F.collect_list("at")).alias("at"))
    found = texts.join(places, "row").withColumn("n_window", F.least(F.size("shingles"), "n_item"))
    needed = F.ceil((F.col("n_window") + F.col("n_item")) * MIN_SIMILARITY / (1 + MIN_SIMILARITY) - 1e-9).cast("int")
    found = found.withColumn("needed", needed).where("size(at) >= needed")
    last = F.size("shingles") - F.col("n_window")
    full = lambda s, k: (s <= last) & (F.get("at", k + F.col("needed") - 1) < s + F.col("n_window"))
    at_end = F.when(F.element_at("at", -F.col("needed")) >= last, F.array(last)).otherwise(F.array().cast("array<int>"))
    starts = F.array_union(F.filter("at", full), at_end)
    windows = (
        found.select("key", "item_id", "size", "n_window", "shingles", F.explode(starts).alias("start_word"))
        .withColumn("window_shingles", F.slice("shingles", F.col("start_word") + 1, F.col("n_window")))
        .drop("shingles")
    )
    windows = cut(windows.withColumn("window_print", _simhash("window_shingles")))
    candidates = windows.join(small(items), "item_id").where(
        F.arrays_overlap(_blocks("window_print"), _blocks("item_print"))
        & (F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= MAX_BITS)
    )
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("start"), F.least("size", "item_words").alias("n_words")))
    return (
        candidates.withColumn("similarity", _weighted_similarity("window_shingles", "item_shingles"))
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("key", "item_id")
        .agg(best.alias("best"))
        .select(
            F.col("key").alias(key), "item_id", (-F.col("best.start")).alias("start_word"), "best.n_words", "best.similarity"
        )
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    rows, number = numbered(docs)
    leaked = cut(find_leaks(rows, benchmark, number, text).select(number).distinct())
    return without_ids(rows, leaked, number).select(docs.columns)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
