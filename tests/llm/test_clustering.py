"""Clusters against plain k-means that scans every vector in every round."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from txnwatch.llm.clustering import cluster_vectors, embedding_clusters


def plain_clusters(rows: list[tuple[int, list[int]]], k: int, rounds: int) -> tuple[list[tuple[int, int, int]], list[list[int]]]:
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in rows[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((square(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i], strict=True)] if i in groups else c for i, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize("spread, k, rounds", [(3, 5, 3), (40, 5, 6), (3, 1, 2), (0, 9, 2), (10**7, 4, 3)])
def test_clusters_equal_full_rescans(spark, spread, k, rounds):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-50, 50, 6) * (i % 4) + rng.integers(-spread, spread + 1, 6)).tolist()) for i in range(400)]
    rows += rows[:5] + [(1000, rows[7][1])]
    table = spark.createDataFrame([(*r, "extra") for r in [*rows, (7, None), (None, rows[0][1])]], "vec_id int, vector array<int>, cluster string")
    found, centroids = cluster_vectors(table.repartition(3), k, rounds)
    want, final = plain_clusters(rows, k, rounds)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids.tolist() == final


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0, 0]), (2, [5, 5])], "vec_id int, vector array<int>")
    assert sorted(r.distance for r in cluster_vectors(table, 16)[0].collect()) == [0, 0]
    assert cluster_vectors(table.limit(0), 16)[0].isEmpty()


def test_embedding_clusters(spark, scratch):
    """Made-up embeddings, some of them unusable."""
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=64) / 8 + i % 3).tolist()) for i in range(200)]
    odd = [(900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [None] * 64), (904, [float("inf")] * 64)]
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    whole = [(i, np.floor(np.array(v, np.float32).astype(float) * 64).astype(int).tolist()) for i, v in rows]
    want, centroids = plain_clusters(whole, 16, 3)
    got = sorted(embedding_clusters(spark, scratch).collect())
    assert [(r.vec_id, r.cluster, r.distance) for r in got] == want
    for r in got:
        assert r.inertia == sum(d for _, _, d in want) and r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
