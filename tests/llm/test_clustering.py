"""Centroid clustering against a plain version that measures every distance."""

import hashlib
import math
import random

import numpy as np

from claimflow.llm.clustering import cluster_vectors, nearest


def test_nearest_centroid_equals_brute_force_with_ties():
    rng = np.random.default_rng(3)
    for k in (1, 2, 7, 40):
        centroids = rng.integers(-3, 4, (k, 5)) * rng.integers(1, 50)
        centroids[k // 2] = centroids[0]
        vectors = np.concatenate([rng.integers(-60, 60, (500, 5)), centroids])
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = nearest(vectors, centroids)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_rounds_equal_a_plain_version(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 3, 0.5) for _ in range(4)]) for i in range(300)] + [(7, [0.1] * 4), (7, [0.1] * 4), (None, [0.2] * 4)]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4), (905, [-math.inf] * 4)]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    vectors = np.array([[math.floor(64 * x) for x in v] for _, v in rows])
    draw = lambda i: (rows[i][0] is None, hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), rows[i][1])
    centroids = vectors[sorted(range(len(rows)), key=draw)[:5]]
    for step in range(4):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if step < 3:
            means = [vectors[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c] for c in range(5)]
            centroids = np.array(means)
    assigned, found = cluster_vectors(frame, clusters=5, rounds=3, dimensions=4)
    assert (found == centroids).all()
    key = lambda r: (r[0] or -1, *r[1:])
    expected = sorted(((rows[i][0], int(c), int(distances[i, c])) for i, c in enumerate(cluster)), key=key)
    assert sorted((tuple(r) for r in assigned.collect()), key=key) == expected


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<float>")
    assigned, centroids = cluster_vectors(frame, dimensions=2)
    assert len(centroids) == 2 and {r.distance for r in assigned.collect()} == {0}
    assert cluster_vectors(frame.limit(0), dimensions=2)[0].count() == 0
