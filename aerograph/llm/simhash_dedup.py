"""Near-duplicate groups by SimHash fingerprints searched in BK-trees.

Each text becomes one 64-bit fingerprint.  Distinct fingerprints are dealt to
shards by blocks of their bits so that any two within the radius meet in at
least one shard; every shard builds a BK-tree (children keyed by their Hamming
distance to the parent) and follows only edges that can lead into the radius.
Shards travel by a shuffle: together their trees hold every fingerprint of the
corpus, which has no bound that would allow broadcasting them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.llm.groups import name_components
from aerograph.llm.rows import numbered, without_ids
from aerograph.operators.iteration import cut
from aerograph.operators.skew import is_small

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Fingerprints a shard should hold when they are spread evenly.
SHARD_SIZE = 64
# A shard that holds more of them is searched in parts.
CROWDED = 512
# Tree edges followed at a time; bounds memory, not results.
FRONTIER = 1 << 20


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer.

    ASCII letters are lower-cased and words are runs of characters other than
    ASCII white space.  A text shorter than one shingle is a single shingle; a
    text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words_per_shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) for every row of ``docs``; a null text counts as empty."""
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py()) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=["key", "fingerprint"])

    return chosen.mapInArrow(compute, f"key {chosen.schema['key'].dataType.simpleString()}, fingerprint bigint")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKForest:
    """One BK-tree per shard, all held in flat arrays and grown level by level."""

    def __init__(self, prints: np.ndarray, shards: np.ndarray):
        self.prints = prints.view(np.uint64)
        self.root = np.empty(len(prints), dtype=np.int64)  # of the tree each fingerprint is in
        keys, nodes = [], []
        _, group = np.unique(shards, return_inverse=True)
        rest, first_level = np.arange(len(prints)), True
        while len(rest):
            _, first, member = np.unique(group, return_index=True, return_inverse=True)
            heads = rest[first]
            if first_level:
                self.root[:] = heads[member]
            else:
                keys.append(group[first])
                nodes.append(heads)
            below = np.ones(len(rest), dtype=bool)
            below[first] = False
            parent = heads[member][below]
            rest, first_level = rest[below], False
            group = parent * 65 + _distance(self.prints[rest], self.prints[parent])
        self.keys = np.concatenate(keys) if keys else np.empty(0, np.int64)
        self.nodes = np.concatenate(nodes) if nodes else np.empty(0, np.int64)
        order = np.argsort(self.keys)
        self.keys, self.nodes = self.keys[order], self.nodes[order]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (i, j), i != j, of one tree that differ in at most ``radius`` bits."""
        everyone = np.arange(len(self.prints))
        todo = [(everyone[at : at + FRONTIER], self.root[at : at + FRONTIER]) for at in range(0, len(everyone), FRONTIER)]
        while todo:
            query, node = todo.pop()
            apart = _distance(self.prints[query], self.prints[node])
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), side="right")
            fan = high - low
            if fan.sum() > FRONTIER and len(query) > 1:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            near = (apart <= radius) & (query != node)
            if near.any():
                yield query[near], node[near]
            if fan.any():
                offset = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
                todo.append((np.repeat(query, fan), self.nodes[np.repeat(low, fan) + offset]))


def _spanning_links(prints: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all links do, at most one per fingerprint."""
    label = np.arange(len(prints))
    for a, b in BKForest(prints, shards).links(radius):
        while True:
            x, y = label[a], label[b]
            open_ = x != y
            if not open_.any():
                break
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label != label[label]).any():
                label = label[label]
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved], prints[label[moved]]


def block_masks(n_prints: int, radius: int = MAX_BITS) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree under at least one.

    The 64 bits are cut into more blocks than ``radius``; ``radius`` changed bits
    leave the others whole, so each choice of that many blocks is a mask.  More
    fingerprints get more blocks, which keeps shards near ``SHARD_SIZE``.
    """
    n_blocks = radius + 1
    while n_blocks < radius + 4 and (n_blocks - radius) * (64 // n_blocks) < np.log2(max(n_prints, 1) / SHARD_SIZE):
        n_blocks += 1
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, n_blocks - radius)]


def near_links(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(a, b) links that connect the distinct ``fingerprint`` values exactly as all close pairs would."""
    masks = block_masks(distinct.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    dealt = distinct.select("fingerprint", F.explode(keys).alias("shard"))
    # A crowded shard is cut into parts, and every two parts meet in a shard of their own.
    crowded = dealt.groupBy("shard").agg(F.ceil(F.count("*") / CROWDED).cast("int").alias("n_parts")).where("n_parts > 1")
    crowded = cut(crowded)
    dealt = dealt.join(F.broadcast(crowded) if is_small(crowded) else crowded, "shard", "left")
    n_parts = F.coalesce("n_parts", F.lit(1))
    parts = dealt.select("fingerprint", "shard", F.pmod(F.xxhash64("fingerprint"), n_parts).alias("own"), F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("other"))
    pair = F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("shard")
    dealt = parts.select("fingerprint", pair).repartition("shard").sortWithinPartitions("shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, shards = np.empty(0, np.int64), np.empty(0, np.int64)

        def found(n: int) -> pa.RecordBatch:
            a, b = _spanning_links(prints[:n], shards[:n], radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            prints = np.concatenate([prints, batch.column(0).to_numpy()])
            shards = np.concatenate([shards, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(shards, shards[-1])) if len(shards) else 0
            if whole:  # the last shard may go on in the next batch
                yield found(whole)
                prints, shards = prints[whole:], shards[whole:]
        yield found(len(prints))

    return dealt.mapInArrow(search, "a bigint, b bigint").distinct()


def group_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component) for every row; component is the smallest key reachable.

    Texts link when their fingerprints differ in at most ``radius`` bits, and
    links chain.  Null and wordless texts share fingerprint 0 and so link.  A
    null key is never the smallest unless its whole group has none.  Rows with
    equal keys each get a row.
    """
    prints = cut(fingerprints(docs, key, text))
    distinct = cut(prints.groupBy("fingerprint").agg(F.min("key").alias("first_key"), F.count("*").alias("n_rows")))
    links = near_links(distinct.select("fingerprint"), radius)
    return name_components(prints, distinct, links, "fingerprint").select("key", "fingerprint", "component")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key.

    Keys may repeat or be null: of rows with the smallest key one stays, and a
    null key counts as the largest.
    """
    rows, number = numbered(docs)
    rank = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col(number).alias("row"))
    groups = group_texts(rows.select(rank.alias("rank"), F.col(text).alias("text")), "rank", "text")
    spare = cut(groups.where(F.col("key.row") != F.col("component.row")).select("key.row"))
    return without_ids(rows, spare, number).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    grouped = group_texts(docs)
    return grouped.select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
