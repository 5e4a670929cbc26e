"""Joins texts whose sets of word n-grams nearly agree, with prefix filters under several orders.

Put the shingles of two similar sets in any one order, and the sets share a
shingle near its start.  Pairs must do so under every one of ``ORDERS`` orders;
what passes is compared exactly.  All orders put frequent shingles last, so
hardly any text is looked up by a phrase that many texts share.

Three things keep the work in proportion to the texts:

* The orders rank only the shingles whose hash lies in the lowest third.  Texts
  too short for that, or that could be similar to such a text, use all shingles too.
* Texts that start with a frequent shingle, because they hold little else, are
  not paired but join one candidate cluster per shingle.
* A cluster too large for one task is split first: similar sets differ in so few
  shingles that, cut into one part more, they agree in a whole part.
* What is still too large is compared in blocks, so a family of near copies spreads
  over many tasks.  Within a block, links that join nothing new are left out.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm.groups import name_components
from aerograph.operators.contraction import connected
from aerograph.operators.iteration import cut
from aerograph.session import checkpoint_dir

SHINGLE_WORDS = 3
# Two sets link when 100 * |common| >= MIN_PERCENT * |all|.
MIN_PERCENT = 90
ORDERS = 3

# Shingles in this many texts or more are frequent.  Of more than MAX_FREQUENT such
# shingles the most frequent count, which bounds what is broadcast; which shingles
# count as frequent changes the cost, never the result.
MIN_FREQUENT = 16
MAX_FREQUENT = 1 << 18
# Members of a cluster that are compared with each other at a time, and their shingles.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 20
# Up to this many cluster members find their texts by a broadcast; more by a shuffle.
BROADCAST_MEMBERS = 1_000_000

_THIRD = np.uint64((1 << 64) // 3)


def shingle_set(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct word shingles.

    ASCII letters are lower-cased and words are runs of characters other than
    ASCII white space.  A text shorter than one shingle is a single one; a text
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    return np.unique(np.array([digest(joined[a:b]) for a, b in spans], np.uint64))


def most_missing(n_shingles: int) -> int:
    """How many shingles of a set can be missing from a set it links with."""
    return n_shingles - -(-MIN_PERCENT * n_shingles // 100)


def ranked_shingles(shingles: np.ndarray) -> tuple[np.ndarray, bool]:
    """The shingles that the orders rank, and whether they are all.

    The lowest third is enough if it surely reaches beyond the missing ones in
    every set that could link with this one.
    """
    n = len(shingles)
    low = int(np.searchsorted(shingles, _THIRD))
    missing_from_longest = most_missing(100 * n // MIN_PERCENT)
    return (shingles, True) if low <= most_missing(n) + missing_from_longest else (shingles[:low], False)


def _shuffled(shingles: np.ndarray, order: int) -> np.ndarray:
    """Another hash of each shingle per order; its last three bits name the order."""
    mixed = (shingles ^ np.uint64(0x9E3779B97F4A7C15 * (order + 1) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(29))) & ~np.uint64(7) | np.uint64(order)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def prefixes(shingles: np.ndarray, n_shingles: int, whole: bool, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, frequent) under each order: the shingles a set must share one of, and which are frequent.

    ``whole`` sets are ranked twice: by all shingles, and by the lowest third.
    """
    length = most_missing(n_shingles) + 1
    for first_order, ranked in ((0, shingles[: np.searchsorted(shingles, _THIRD)]), (ORDERS, shingles if whole else shingles[:0])):
        often = _among(ranked, frequent)
        for order in range(first_order, first_order + ORDERS if len(ranked) else first_order):
            places = _shuffled(ranked, order)
            chosen = np.lexsort((places, often))[:length]
            yield places[chosen], often[chosen]


def part_marks(shingles: np.ndarray, longest: int) -> np.ndarray:
    """A mark per part of the set; similar sets of at most ``longest`` shingles have one in common.

    Such sets differ in fewer shingles than there are parts, so one part is the same in both.
    """
    n_parts = 2 * longest * (100 - MIN_PERCENT) // (100 + MIN_PERCENT) + 1
    part = (shingles >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)
    ends = np.searchsorted(part, np.arange(n_parts + 1, dtype=np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_shuffled(shingles, 0))))
    return sums[ends[1:]] - sums[ends[:-1]] + np.arange(n_parts, dtype=np.uint64)


def linked(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links (i, j) between similar sets that connect them exactly as all links would."""
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    counts = np.bincount(shingle)
    first = np.cumsum(counts) - counts
    ends = np.cumsum(sizes)
    group = np.arange(len(sets))
    for i in range(1, len(sets)):
        own = shingle[ends[i] - sizes[i] : ends[i]]
        own = own[counts[own] > 1]
        offsets = np.arange(counts[own].sum()) - np.repeat(np.cumsum(counts[own]) - counts[own], counts[own])
        common = np.bincount(owner[np.repeat(first[own], counts[own]) + offsets], minlength=len(sets))[:i]
        near = np.flatnonzero(100 * common >= MIN_PERCENT * (sizes[:i] + sizes[i] - common))
        _, one_each = np.unique(group[near], return_index=True)
        for j in near[one_each]:
            yield i, int(j)
            group[group == group[j]] = i


def _sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, text_hash, n_shingles, digest, whole, ranked) per row, stored in a new folder below the checkpoint folder."""
    chosen = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py())
                ranked, whole = ranked_shingles(shingles)
                rows.append((len(shingles), xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63), whole, ranked.tobytes()))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.bool_(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["key", "text_hash", "n_shingles", "digest", "whole", "ranked"])

    kind = chosen.schema["key"].dataType.simpleString()
    schema = f"key {kind}, text_hash bigint, n_shingles bigint, digest bigint, whole boolean, ranked binary"
    path = f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/shingle-sets-{uuid.uuid4().hex}"
    chosen.mapInArrow(compute, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _unseen(batch: pa.RecordBatch, digests: pa.Array, seen: set[int]) -> pa.RecordBatch:
    """The rows whose digest this task has not met before."""
    return batch.take(pa.array([i for i, d in enumerate(digests.to_pylist()) if not (d in seen or seen.add(d))], pa.int64()))


def _frequent(sets: DataFrame) -> np.ndarray:
    """The ranked shingles found in the most texts, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ranked = _unseen(batch, batch.column(0), seen).column(1).to_pylist()
            shingles, times = np.unique(np.frombuffer(b"".join(ranked), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(times)], names=["shingle", "n"])

    counted = sets.select("digest", "ranked").mapInArrow(count, "shingle bigint, n bigint")
    counts = counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_FREQUENT)
    top = counts.orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle").toArrow()
    return np.sort(top.column(0).to_numpy().astype(np.int64).view(np.uint64))


def _pairs(places: np.ndarray, digests: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(a, b, order bit) for all pairs of similar size at one place; rows are sorted by place and digest."""
    first = np.ones(len(places), bool)
    first[1:] = (places[1:] != places[:-1]) | (digests[1:] != digests[:-1])
    places, digests, sizes = places[first], digests[first], sizes[first]
    for step in range(1, len(places)):
        left = np.flatnonzero(places[step:] == places[:-step])
        if not len(left):
            return
        right = left + step
        left = left[100 * np.minimum(sizes[left], sizes[right]) >= MIN_PERCENT * np.maximum(sizes[left], sizes[right])]
        yield digests[left], digests[left + step], 1 << (places[left] & 7)


def _candidates(sets: DataFrame) -> DataFrame:
    """Links (a, b) between set digests, or between a digest and a frequent shingle, that no similar pair escapes."""
    frequent = sets.sparkSession.sparkContext.broadcast(_frequent(sets))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for whole_batch in batches:
            batch, rows = _unseen(whole_batch, whole_batch.column(1), seen), []
            for size, digest, whole, ranked in zip(*(c.to_pylist() for c in batch.columns)):
                found = list(prefixes(np.frombuffer(ranked, np.uint64), size, whole, frequent.value))
                places, often = (np.concatenate(part) for part in zip(*found))
                rows.append((places.view(np.int64), np.full(len(places), digest), np.full(len(places), size), often))
            if rows:
                columns = [pa.array(np.concatenate(part)) for part in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "digest", "n", "often"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "orders"]
        kept = np.empty((3, 0), np.int64)
        for batch in batches:
            often = batch.column(3).to_numpy(zero_copy_only=False)
            rows = np.stack([c.to_numpy() for c in batch.columns[:3]])
            stars = rows[:, often & np.isin(rows[0] & 7, (0, ORDERS))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (stars[1], stars[0], np.full(stars.shape[1], -1))], names=names)
            kept = np.concatenate([kept, rows[:, ~often]], axis=1)
            done = int(np.searchsorted(kept[0], kept[0, -1])) if kept.shape[1] else 0
            for columns in _pairs(*kept[:, :done]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
            kept = kept[:, done:]  # the last place may go on in the next batch
        for columns in _pairs(*kept):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    ranked = sets.where("n_shingles > 0").select("n_shingles", "digest", "whole", "ranked")
    places = ranked.mapInArrow(look_up, "place bigint, digest bigint, n bigint, often boolean")
    # Rows at frequent shingles need no company, so they are spread evenly.
    spread = places.repartition(F.when(F.col("often"), F.col("digest")).otherwise(F.col("place"))).sortWithinPartitions("place", "digest")
    met = spread.mapInArrow(meet, "a bigint, b bigint, orders bigint").groupBy("a", "b").agg(F.bit_or("orders").alias("orders"))
    every = (1 << ORDERS) - 1
    return met.where(f"orders & {every} = {every} OR orders & {every << ORDERS} = {every << ORDERS}").select("a", "b")


def _sized(members: DataFrame) -> DataFrame:
    """``members`` that are not alone in their group, with its longest set and the blocks to compare it in."""
    sizes = members.groupBy("group").agg(
        F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"), F.max("n_shingles").alias("longest")
    )
    n_blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    return members.join(sizes.where("texts > 1").select("group", "longest", n_blocks.alias("n_blocks")), "group")


def _member_texts(docs: DataFrame, text: str, placed: DataFrame) -> DataFrame:
    """(text, digest, groups) per document whose text is a member, with the (group, longest, n_blocks) of its groups."""
    members = cut(placed.groupBy("digest", "text_hash").agg(F.collect_list(F.struct("group", "longest", "n_blocks")).alias("groups")))
    few = F.broadcast if members.count() <= BROADCAST_MEMBERS else (lambda df: df)
    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).join(few(members), "text_hash")
    return texts.select("text", "digest", "groups")


def _member_sets(docs: DataFrame, text: str, placed: DataFrame) -> DataFrame:
    """(digest, shingles, group, longest, n_blocks) per member, its shingles made from its text."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            kept = _unseen(batch, batch.column(1), seen)
            sets = pa.array([shingle_set(t.as_py()).tobytes() for t in kept.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.columns[1:], sets], names=["digest", "groups", "shingles"])

    sets = _member_texts(docs, text, placed).mapInArrow(
        fetch, "digest bigint, groups array<struct<group:bigint,longest:bigint,n_blocks:int>>, shingles binary"
    )
    return sets.select("digest", "shingles", F.inline("groups"))


def _member_marks(docs: DataFrame, text: str, crowded: DataFrame) -> DataFrame:
    """(digest, group, mark) per part of each member's set.

    One function makes both the sets and their marks: with two in a row, each
    task would hold two Python processes.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            kept, rows = _unseen(batch, batch.column(1), seen), []
            for member_text, digest, groups in zip(kept.column(0), *(c.to_pylist() for c in kept.columns[1:])):
                shingles = shingle_set(member_text.as_py())
                for group in groups:
                    marks = part_marks(shingles, group["longest"]).view(np.int64) ^ group["group"]
                    rows.append((np.full(len(marks), digest), np.full(len(marks), group["group"]), marks))
            if rows:
                columns = [pa.array(np.concatenate(part)) for part in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=["digest", "group", "mark"])

    return _member_texts(docs, text, crowded).mapInArrow(mark, "digest bigint, group bigint, mark bigint")


def _split(docs: DataFrame, text: str, crowded: DataFrame) -> DataFrame:
    """Members of crowded groups in smaller groups, which keep all similar sets together."""
    member = F.xxhash64("digest", "group").alias("member")
    marks = cut(_member_marks(docs, text, crowded).select(member, "mark"))
    first = marks.groupBy("mark").agg(F.min("member").alias("first"), F.max("member").alias("last")).where("first < last")
    roots = connected(marks.join(first, "mark").select(F.col("member").alias("a"), F.col("first").alias("b")))
    smaller = crowded.select("digest", "text_hash", "n_shingles", member).join(roots.withColumnRenamed("node", "member"), "member", "left")
    return smaller.select("digest", "text_hash", "n_shingles", F.coalesce("root", "member").alias("group"))


def _groups(docs: DataFrame, text: str, nodes: DataFrame) -> DataFrame:
    """(digest, text_hash, n_shingles, group, longest, n_blocks): the groups whose members are compared with each other."""
    # Similar sets have sizes of the same or the next band, so a cluster is compared by band.
    band = F.floor(F.log("n_shingles") / -math.log(MIN_PERCENT / 100 * 0.999))
    banded = nodes.withColumn("band", F.explode(F.array(band, band + 1))).withColumn("group", F.xxhash64("cluster", "band"))
    placed = cut(_sized(banded.select("digest", "text_hash", "n_shingles", "group")))
    crowded = placed.where("n_blocks > 1")
    if crowded.isEmpty():
        return placed
    return placed.where("n_blocks = 1").unionByName(_sized(_split(docs, text, crowded)))


def _links(docs: DataFrame, text: str, nodes: DataFrame) -> DataFrame:
    """Links (a, b) between digests of similar sets; ``nodes`` holds (digest, text_hash, n_shingles, cluster)."""
    sets = _member_sets(docs, text, _groups(docs, text, nodes))
    own = F.pmod(F.xxhash64("digest"), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    dealt = sets.select("digest", "shingles", "group", own.alias("own"), other)
    dealt = dealt.select("digest", "shingles", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        found = dict(zip(group["digest"].to_pylist(), group["shingles"].to_pylist()))
        digests = list(found)
        links = list(linked([np.frombuffer(found[d], np.uint64) for d in digests]))
        return pa.table({end: pa.array([digests[link[k]] for link in links], pa.int64()) for k, end in enumerate("ab")})

    return dealt.groupBy("group", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component) for every row; component is the smallest key reachable by links.

    Rows without words link with nothing, not even each other.  A null key is
    never the smallest unless its whole group has none.  Rows with equal keys
    each get a row.
    """
    sets = _sets(docs, key, text)
    nodes = cut(
        sets.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("first_key"), F.min("text_hash").alias("text_hash"), F.min("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows"))
    )
    clusters = connected(_candidates(sets))
    # A cluster's root stands for itself.
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    clustered = nodes.join(clusters, nodes["digest"] == clusters["node"]).select("digest", "text_hash", "n_shingles", F.col("root").alias("cluster"))

    named = name_components(sets.select("key", "n_shingles", "digest"), nodes, _links(docs, text, clustered), "digest")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("key")).alias("component")
    return named.select("key", "n_shingles", component)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set and the component it belongs to."""
    grouped = group_similar(spark.read.parquet(f"{folder}/documents.parquet"))
    return grouped.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
