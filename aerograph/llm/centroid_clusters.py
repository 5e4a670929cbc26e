"""k-means clusters with the nearest centroid found in a vantage-point tree.

Each round the centroids are arranged in a new tree, which is broadcast.  A node
holds one centroid, the vantage point, and splits the others by their distance
to it.  Every vector keeps its own list of open nodes and takes the one with the
least possible distance first, until no open node can hold a centroid as near as
the best one found.  Vectors that stand at the same node are measured together.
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

LENGTH = 64
CLUSTERS = 40
ROUNDS = 5
LEAF_SIZE = 4
# Bounds are square roots; this much more than their rounding error keeps equal distances inside.
SLACK = 1e-9


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.square(points - centre).sum(axis=1)


class VantagePointTree:
    """A tree over centroids.  ``nodes`` holds (members, inner, outer); leaves have no children.

    A child is (node, least distance to the vantage point, greatest distance).
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[tuple] = []
        self._add(np.arange(len(centroids)))

    def _add(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append((members, ()))
        if len(members) > LEAF_SIZE:
            vantage, rest = members[:1], members[1:]
            away = np.sqrt(squared_distances(self.centroids[rest], self.centroids[vantage[0]]))
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            children = tuple((self._add(rest[half]), away[half].min(), away[half].max()) for half in halves)
            self.nodes[number] = (vantage, children)
        return number

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each point, the smaller number of equals, and its squared distance."""
        cluster = np.full(len(points), len(self.centroids))
        best = np.full(len(points), np.iinfo(np.int64).max)
        bounds = np.full((len(points), len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        open_ = np.arange(len(points))
        while len(open_):
            node = bounds[open_].argmin(axis=1)
            reach = np.sqrt(best[open_].astype(float)) * (1 + SLACK) + SLACK
            inside = bounds[open_, node] <= reach
            open_, node = open_[inside], node[inside]
            for at in np.unique(node):
                here = open_[node == at]
                members, children = self.nodes[at]
                for centroid in members:
                    distance = squared_distances(points[here], self.centroids[centroid])
                    nearer = (distance < best[here]) | (distance == best[here]) & (centroid < cluster[here])
                    cluster[here[nearer]], best[here[nearer]] = centroid, distance[nearer]
                least = bounds[here, at]
                for child, low, high in children:
                    away = np.sqrt(distance)
                    bounds[here, child] = np.maximum(least, np.maximum(away - high, low - away))
                bounds[here, at] = np.inf
        return cluster, best


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = 2) -> np.ndarray:
    """The vectors whose keys have the smallest SHA-256 hashes, equal keys by vector."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256).asc_nulls_last()
    rows = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    return np.array([row["vector"] for row in rows], np.int64)


def learn_centroids(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Moves each centroid to its members' componentwise floored mean, ``rounds`` times."""
    context = vectors.sparkSession.sparkContext
    for _ in range(rounds if len(centroids) else 0):
        tree = context.broadcast(VantagePointTree(centroids))
        centroids = group_means(vectors, lambda points: (tree.value.nearest(points)[0], points), centroids)
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(key, cluster, distance) per row of whole (key, vector) rows; distances are squared."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points in matrices(batches):
            cluster, distance = tree.value.nearest(points)
            columns = [rows.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "cluster", "distance"])

    kind = vectors.schema["key"].dataType.simpleString()
    return vectors.select("key", "vector").mapInArrow(write, f"key {kind}, cluster int, distance bigint")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding, with the spread of its cluster and of all."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), LENGTH, "vec_id", "embedding")
    centroids = learn_centroids(vectors, first_centroids(vectors))
    placed = cut(assign(vectors, centroids))
    # One row per cluster: at most as many as there are centroids.
    spread = {row["cluster"]: row["spread"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(n, spread[n], sum(spread.values()), names[n]) for n in spread]
    of_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(of_cluster), "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
