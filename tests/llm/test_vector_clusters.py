"""Vector clusters against plain k-means with exact distances."""

from __future__ import annotations

import numpy as np
import pytest

from lakecraft.llm.vector_clusters import Block, cluster_vectors, whole_vectors


def plain_kmeans(vectors: np.ndarray, centroids: np.ndarray, rounds: int):
    for turn in range(rounds + 1):
        far = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster = far.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([vectors[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else old
                                  for c, old in enumerate(centroids)])
    return cluster, far.min(axis=1), centroids


@pytest.mark.parametrize("seed, spread, k, rounds", [(1, 3, 5, 6), (2, 40, 8, 12), (3, 1, 1, 2), (4, 2, 6, 0)])
def test_clusters_match_plain_kmeans(spark, seed, spread, k, rounds):
    vectors = np.random.default_rng(seed).integers(-spread, spread + 1, (400, 3))  # narrow ranges give many ties and repeats
    rows = [(i if i % 50 else None, v) for i, v in enumerate(vectors.tolist())]
    found = cluster_vectors(spark.createDataFrame(rows, "cluster long, vector array<long>").withColumnRenamed("cluster", "id"),
                            vectors[:k].tolist(), rounds, key="id")
    cluster, distance, centroids = plain_kmeans(vectors, vectors[:k], rounds)
    assert found.centroids == centroids.tolist()
    expected = sorted((key or -1, c, d) for (key, _), c, d in zip(rows, cluster.tolist(), distance.tolist()))
    assert sorted((r.id or -1, r.cluster, r.distance) for r in found.vectors.collect()) == expected


def test_settled_vectors_are_not_measured_again():
    vectors = np.array([[0], [1], [100], [101], [49]])
    block = Block.new(None, vectors, 2)
    block.advance(np.array([[0], [100]]), [0.0, 0.0])
    before = {entry for heap in block.heaps for entry in heap}
    block.advance(np.array([[1], [99]]), [2.5, 2.5])
    again = {entry for heap in block.heaps for entry in heap} - before
    assert {number for _, number in again} == {4}


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.5, -0.26]), (2, [1.0, None]), (3, None), (4, [1.0]), (5, [float("nan"), 0.0]), (6, [float("inf"), 0.0]), (7, [])]
    df = spark.createDataFrame(rows, "id long, v array<float>")
    assert [(r.id, r.v) for r in whole_vectors(df, "v", 2, 4).collect()] == [(1, [2, -2])]
    empty = whole_vectors(df.limit(0), "v", 2, 4)
    assert cluster_vectors(empty, [], 3, "id", "v").vectors.collect() == []
    assert cluster_vectors(empty, [[1, 2]], 3, "id", "v").centroids == [[1, 2]]
