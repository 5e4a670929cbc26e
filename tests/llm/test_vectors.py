"""Vector codes and clusters against plain searches over every entry, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from aerograph.llm import centroid_clusters, vector_codes
from aerograph.llm.vectors import whole_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, key string, code int, cluster int"


def plain_nearest(points, entries):
    apart = np.square(points[:, None] - entries[None]).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


def plain_means(points, groups, old):
    return np.array([points[groups == g].sum(axis=0) // (groups == g).sum() if (groups == g).any() else e for g, e in enumerate(old)])


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    # Coarse steps make equal distances common.
    vectors = (draw.integers(-3, 4, (300, 64)) / 64).astype(np.float32).tolist()
    odd = [None, vectors[0][:63], [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]]]
    ids = [*range(300), *range(500, 505)]
    found = [(i, v, None if i % 3 else i % 4, "x", i, None) for i, v in zip(ids, [*vectors, *odd])]
    return [*found, (7, vectors[7], 1, None, None, None), (900, [3e38, -3e38, *vectors[0][2:]], 5, None, None, None)]


def usable(rows):
    kept = sorted((r for r in rows if r[1] and len(r[1]) == 64 and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    limit = 1 << 27
    return kept, np.clip(np.floor(np.array([r[1] for r in kept], np.float64) * 256), -limit, limit).astype(np.int64)


def test_nearest_entries_equal_a_full_search():
    draw = np.random.default_rng(1)
    for spread in (2, 50):
        points = draw.integers(-spread, spread, (400, 64))
        books = points[:64].reshape(64, 16, 4).transpose(1, 0, 2)
        entry, distance = vector_codes.NeighbourLists(books).nearest(points)
        for part in range(16):
            expected = plain_nearest(points.reshape(-1, 16, 4)[:, part], books[part])
            assert (entry[:, part] == expected[0]).all() and (distance[:, part] == expected[1]).all()
        for n in (1, 4, 5, 40):
            cluster, distance = centroid_clusters.VantagePointTree(points[:n]).nearest(points)
            expected = plain_nearest(points, points[:n])
            assert (cluster == expected[0]).all() and (distance == expected[1]).all()


def test_codes_equal_a_plain_version(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = vector_codes.coded_embeddings(spark, str(tmp_path)).collect()
    kept, points = usable(rows)
    parts = points.reshape(-1, 16, 4)
    books = parts[:64].transpose(1, 0, 2)
    for _ in range(2):
        books = np.array([plain_means(parts[:, p], plain_nearest(parts[:, p], books[p])[0], books[p]) for p in range(16)])
    found = [plain_nearest(parts[:, p], books[p]) for p in range(16)]
    codes = ["".join(f"{found[p][0][i]:02x}" for p in range(16)) for i in range(len(kept))]
    errors = [int(sum(found[p][1][i] for p in range(16))) for i in range(len(kept))]
    of_label = {label: sum(e for r, e in zip(kept, errors) if r[2] == label) for label in {r[2] for r in kept}}
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    expected = [(r[0], c, e, of_label[r[2]], digest) for r, c, e in zip(kept, codes, errors)]
    assert sorted(map(tuple, result)) == sorted(expected)


def test_clusters_equal_a_plain_version(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = centroid_clusters.clustered_embeddings(spark, str(tmp_path)).collect()
    kept, points = usable(rows)
    order = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"2:{kept[i][0]}".encode()).hexdigest())
    centroids = points[order[:40]]
    for _ in range(5):
        centroids = plain_means(points, plain_nearest(points, centroids)[0], centroids)
    cluster, distance = plain_nearest(points, centroids)
    total = int(distance.sum())
    expected = [
        (r[0], int(c), int(d), int(distance[cluster == c].sum()), total, hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
        for r, c, d in zip(kept, cluster, distance)
    ]
    assert sorted(map(tuple, result)) == sorted(expected)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_few_vectors(spark, rows, tmp_path, n_rows):
    spark.createDataFrame(rows[:n_rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.coded_embeddings(spark, str(tmp_path)).count() == n_rows
    assert centroid_clusters.clustered_embeddings(spark, str(tmp_path)).count() == n_rows
    assert whole_vectors(spark.createDataFrame(rows, SCHEMA), 64, "vec_id", "embedding").count() == 302
