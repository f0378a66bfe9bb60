"""Clusters against plain k-means in Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import vector_clusters
from tillroll.llm.vector_clusters import cluster_vectors, loosening

SCHEMA = "vec_id long, embedding array<double>, distance string, cluster string"


def _plain(vectors: dict[int, list[int]], clusters: int, rounds: int) -> dict[int, tuple[int, int, str]]:
    ranked = sorted(vectors, key=lambda key: hashlib.sha256(f"2:{key}".encode()).hexdigest())
    centers = [list(vectors[key]) for key in ranked[:clusters]]

    def nearest(row):
        return min((sum((a - b) ** 2 for a, b in zip(row, center, strict=True)), place) for place, center in enumerate(centers))

    for _ in range(rounds):
        members = {}
        for row in vectors.values():
            members.setdefault(nearest(row)[1], []).append(row)
        for place, rows in members.items():
            centers[place] = [sum(column) // len(rows) for column in zip(*rows, strict=True)]
    found = {key: nearest(row) for key, row in vectors.items()}
    return {key: (place, distance, hashlib.sha256(",".join(map(str, centers[place])).encode()).hexdigest()) for key, (distance, place) in found.items()}


@pytest.mark.parametrize(("groups", "spread"), [(6, 0.01), (6, 0.4), (1, 0.0)])
def test_clusters_equal_plain_k_means(spark, groups, spread):
    random = np.random.default_rng(5)
    middles = random.normal(size=(groups, 4))
    rows = {key: (middles[key % groups] + spread * random.normal(size=4)).tolist() for key in range(300)}
    df = spark.createDataFrame([(key, row, "clash", "clash") for key, row in rows.items()], SCHEMA).repartition(3)
    found = cluster_vectors(df, clusters=9, dimensions=4).collect()
    whole = {key: [math.floor(256 * x) for x in row] for key, row in rows.items()}
    expected = _plain(whole, 9, 5)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == expected
    assert {r.inertia for r in found} == {sum(distance for _, distance, _ in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(distance for cluster, distance, _ in expected.values() if cluster == r.cluster)


def test_odd_vectors_are_left_out_and_repeated_ones_count(spark):
    odd = [None, [], [1.0], [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0], [16384.0, 0.0]]
    rows = [(key, row, None, None) for key, row in enumerate(odd)] + [(9, [0.5, -0.001], None, None)] * 2 + [(None, [0.5, 0.5], None, None)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=2).collect()
    # The two copies start both centroids. The first takes all vectors and moves away, then the second takes the copies.
    assert sorted((r.vec_id or 0, r.cluster) for r in found) == [(0, 0), (9, 1), (9, 1)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_loosened_bounds_hold_and_are_tighter_than_the_drift():
    random = np.random.default_rng(3)
    tighter = 0
    for _ in range(200):
        old = random.integers(-50, 50, size=(5, 3))
        new = old + random.integers(-9, 9, size=(5, 3))
        radii = random.uniform(0, 30, size=5)
        loosen, drift = loosening(old, new, radii), np.linalg.norm(new - old, axis=1)
        for cluster in range(5):
            directions = random.normal(size=(100, 3))
            inside = old[cluster] + radii[cluster] * random.uniform(size=(100, 1)) * directions / np.linalg.norm(directions, axis=1, keepdims=True)
            for other in set(range(5)) - {cluster}:
                gain = np.linalg.norm(inside - old[other], axis=1) - np.linalg.norm(inside - new[other], axis=1)
                assert gain.max() <= loosen[cluster] + 1e-9
            tighter += loosen[cluster] < np.delete(drift, cluster).max() - 1e-9
    assert tighter > 500


def test_bounds_spare_comparisons():
    centers = np.array([[0, 0], [1000, 0], [0, 1000]])
    rows = np.array([[1, 2], [999, 3], [5, 998], [500, 0]])
    batch = pa.RecordBatch.from_arrays([pa.array(range(4)), pa.array(rows.tolist()), pa.array([0] * 4, pa.int32())], ["vec_id", "vector", "cluster"])
    first = next(vector_clusters._assigner(centers, None)(iter([batch])))
    assert first["cluster"].to_pylist() == [0, 1, 2, 0]
    # All centroids but the own one get out of the way; a vector whose bound decides keeps its old bound, less the drift.
    second = next(vector_clusters._assigner(centers * 5, np.full(3, 1.0))(iter([first])))
    assert second["others"][0].as_py() == first["others"][0].as_py() - 1
    assert second["others"][3].as_py() > first["others"][3].as_py()
