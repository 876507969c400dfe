"""Clusters against a full comparison in plain Python, and what the compressed vectors decide."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from tidemark.llm import clustering


def by_full_comparison(vectors: dict[int, list[int]], n_clusters: int, rounds: int) -> dict[int, tuple]:
    start = sorted(vectors, key=lambda key: hashlib.sha256(f"1:{key}".encode()).hexdigest())[:n_clusters]
    centroids = [vectors[key] for key in start]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for vector in vectors.values():
            members.setdefault(nearest(vector)[1], []).append(vector)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    found = {key: nearest(vector) for key, vector in vectors.items()}
    of_cluster = lambda k: sum(d for d, other in found.values() if other == k)
    return {key: (k, d, of_cluster(k), sum(d for d, _ in found.values()), centroids[k]) for key, (d, k) in found.items()}


def test_same_clusters_as_a_full_comparison(spark):
    random = np.random.default_rng(4)
    middles = random.integers(-300, 300, (5, 6))
    points = {int(k): (middles[k % 5] + random.integers(-90, 90, 6)).tolist() for k in range(400)}
    # Repeated vectors, ties between centroids and one far away from all cells.
    points |= {1000 + k: points[7] for k in range(60)} | {2000: [10 ** 6] * 6, 2001: [0] * 6}
    vectors = spark.createDataFrame(list(points.items()), "vec_id long, vector array<int>").repartition(5)
    for bits in (2, 4, 6):
        found = clustering.clusters(vectors, n_clusters=7, rounds=3, bits=bits).collect()
        assert {row.vec_id: (row.cluster, row.distance, row.cluster_inertia, row.inertia, row.centroid) for row in found} == by_full_comparison(points, 7, 3)


def test_cells_decide_most_vectors():
    points = np.floor(np.random.default_rng(5).standard_normal((5000, 64)) * 8).astype(np.int64)
    borders = np.tile(np.arange(-32, 33), (64, 1))
    borders[:, 0], borders[:, -1] = -99, 99
    cells = clustering.unpack(clustering.pack(points, borders), borders)
    each = np.arange(64)
    assert (borders[each, cells] <= points).all() and (points < borders[each, cells + 1]).all()
    cluster, compared = clustering.Bounds(borders, points[:16]).nearest(cells, points)
    assert (cluster == ((points[:, None] - points[None, :16]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert len(compared) < 500


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.26]), (2, None), (3, [1.0]), (4, [None, 1.0]), (5, [math.nan, 0.0]), (6, [math.inf, 0.0]), (7, [0.0, 0.0]), (8, [1e300, -1e300]), (7, [0.0, 0.0])]
    read = spark.createDataFrame([(*row, "mine") for row in rows], "vec_id long, embedding array<double>, cluster string")
    whole = read.select("vec_id", clustering.whole_numbers(read.embedding, width=2, steps=4).alias("vector"), "cluster").where("vector IS NOT NULL")
    assert sorted((row.vec_id, row.vector) for row in whole.collect()) == [
        (1, [2, -2]), (7, [0, 0]), (7, [0, 0]), (8, [clustering.LARGEST, -clustering.LARGEST])]
    assert sorted(row.distance for row in clustering.clusters(whole).collect()) == [0, 0, 0, 0]
    assert clustering.clusters(whole.limit(0)).count() == 0
