"""Vector clustering against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from flightcatalog.llm import clusters


def plain_means(ids, points, k, rounds, seed):
    """Every distance in every round."""
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), tuple(points[i])))
    centers = points[order[:k]].copy()
    for left in range(rounds, -1, -1):
        distance = ((points[:, None] - centers[None]) ** 2).sum(2)
        cluster = distance.argmin(1)
        for c in set(cluster) if left else ():
            own = points[cluster == c]
            centers[c] = [int(total) // len(own) for total in own.sum(0)]
    return cluster, distance.min(1), centers


@pytest.mark.parametrize(("k", "spread"), [(8, 2), (8, 300), (40, 30), (1, 5)])
def test_clusters_match_all_distances(spark, k, spread):
    rng = np.random.default_rng(k + spread)
    # Small numbers make many ties and empty clusters; the first rows repeat.
    points = rng.integers(-spread, spread + 1, (700, 3))
    points[:100] = points[0]
    ids = [int(i) for i in range(700)]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in zip(ids, points, strict=True)], "vec_id long, point array<int>")
    found = clusters.cluster_vectors(table, k=k, rounds=6).orderBy("vec_id").collect()
    cluster, distance, centers = plain_means(ids, points, k, 6, 3)
    assert [r["cluster"] for r in found] == cluster.tolist()
    assert [r["distance"] for r in found] == distance.tolist()
    assert all(r["centroid"] == centers[r["cluster"]].tolist() for r in found)
    assert all(r["inertia"] == distance.sum() for r in found)
    assert all(r["cluster_inertia"] == distance[cluster == r["cluster"]].sum() for r in found)


def test_odd_vectors(spark):
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [-0.5, 0.001]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [1.0, float("nan")])]
    vectors = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<double>, cluster string")
    points = clusters.whole_vectors(vectors, components=2, scale=10)
    assert sorted(map(tuple, points.collect()), key=repr) == [(1, [5, 10]), (1, [5, 10]), (None, [-5, 0])]
    found = clusters.cluster_vectors(points).collect()
    assert len(found) == 3 and all(r["inertia"] == 0 for r in found)
    none = clusters.cluster_vectors(points.limit(0))
    assert none.isEmpty() and none.columns == clusters.cluster_vectors(points).columns
