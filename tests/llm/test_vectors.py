"""Clustering and search of vectors against plain versions that measure every distance."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lustra.llm import centroid_clusters, pivot_search, vectors
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, cluster string, row int, x int"


def plain_clusters(ids, x, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:k]
    centroids = [list(x[i]) for i in order]
    for again in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in x.tolist()]
        nearest = [row.index(min(row)) for row in distances]
        if again < rounds:
            for j in range(len(centroids)):
                if members := [v for v, c in zip(x.tolist(), nearest) if c == j]:
                    centroids[j] = [sum(values) // len(members) for values in zip(*members)]
    return sorted((i, c, row[c], centroids[c]) for i, c, row in zip(ids, nearest, distances))


def plain_matches(ids, x, asking, k):
    found = []
    for q in np.flatnonzero(asking):
        scores = sorted((-int(x[q] @ x[i]), ids[i], i) for i in range(len(ids)) if i != q)
        found += [(ids[q], rank, other, -score) for rank, (score, other, _) in enumerate(scores[:k], 1)]
    return sorted(found)


def landed(spark):
    rows = vectors.embeddings(spark, data_dir("sf0.01")).select("vec_id", "embedding").collect()
    return [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)


def test_landed_clusters(spark):
    ids, x = landed(spark)
    want = plain_clusters(ids, np.floor(64 * x).astype(int), 16, 3)
    got = centroid_clusters.clustered_embeddings(spark, data_dir("sf0.01")).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == [w[:3] for w in want]
    digests = {r.cluster: r.centroid_sha256 for r in got}
    assert digests == {c: hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for _, c, _, centre in want}
    assert {r.inertia for r in got} == {sum(w[2] for w in want)}
    assert all(r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster) for r in got)


def test_bounds_hold_over_many_rounds(spark):
    """Groups that drift for long, with ties and repeated vectors."""
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.integers(-9, 9, (300, 2)) + shift for shift in ((0, 0), (25, 0), (0, 40))])
    ids = list(range(len(x)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x.astype(float))], "vec_id long, embedding array<double>")
    got = centroid_clusters.clusters(table, k=7, rounds=9, length=2, scale=1).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in got) == plain_clusters(ids, x, 7, 9)


def test_far_bounds_save_distances():
    """A vector whose bounds still tell its centroid keeps its old measurements."""
    import pyarrow as pa

    history = np.array([[[0, 0], [1000, 0]], [[1, 0], [1001, 0]]])
    columns = {"vec_id": [1, 2], "x": [[0, 0], [501, 0]], "cluster": [0, 0], "distance": [0, 501**2], "seen": [0, 0], "rival": [1000.0, 499.0], "rival_seen": [0, 0]}
    (got,) = centroid_clusters._nearest(history, False)([pa.record_batch(columns)])
    assert got["seen"].to_pylist() == [0, 1] and got["rival"].to_pylist() == [1000.0, 500.0]
    assert got["distance"].to_pylist() == [0, 500**2] and got["cluster"].to_pylist() == [0, 0]


def test_landed_matches(spark):
    ids, x = landed(spark)
    want = plain_matches(ids, np.floor(256 * x).astype(int), np.array(ids) % 50 == 0, 5)
    assert sorted(map(tuple, pivot_search.best_matches(spark, data_dir("sf0.01")).collect())) == want


@pytest.mark.parametrize("size", [1, 3000])
def test_search_stops_early_and_stays_exact(spark, size, monkeypatch):
    """Tight groups of different length, small blocks and shares, and large components."""
    monkeypatch.setattr(pivot_search, "BLOCK", 7)
    monkeypatch.setattr(pivot_search, "SHARE", 200)
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.integers(-5, 5, (150, 3)) + centre for centre in ((0, 90, 0), (40, 0, 0), (0, 0, -200))]) * size
    x[10:30] = x[9]
    ids = list(range(len(x)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x.astype(float))], "vec_id long, embedding array<double>")
    got = pivot_search.largest_products(table, F.col("vec_id") % 3 == 0, k=4, scale=1)
    assert sorted(map(tuple, got.collect())) == plain_matches(ids, x, np.array(ids) % 3 == 0, 4)


def test_odd_vectors(spark):
    one, two = [1.0, 0.0], [0.0, 2.0]
    rows = [(1, one), (1, one), (2, two), (None, one), (3, None), (4, [1.0, None]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]), (7, []), (8, [1.0])]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(i, v, "c", 0, 0) for i, v in rows], SCHEMA)
    clusters = centroid_clusters.clusters(table, k=9, length=2, scale=1)
    assert sorted((str(r.vec_id), r.distance) for r in clusters.collect()) == [("1", 0), ("1", 0), ("2", 0), ("None", 0)]
    found = pivot_search.largest_products(table, F.col("vec_id") == 1, k=3, scale=1)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, 1, None, 1), (1, 2, 1, 1), (1, 3, 8, 1)] * 2, key=str)
    for nothing in (table.limit(0), table.where("vec_id = 3")):
        assert centroid_clusters.clusters(nothing, length=2).collect() == []
        assert pivot_search.largest_products(nothing, F.lit(True)).collect() == []
    assert pivot_search.largest_products(table.where("vec_id = 2"), F.lit(True)).collect() == []
