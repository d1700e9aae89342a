"""Centroid clustering by equal-average equal-variance nearest neighbour search, in exact integers.

Centroids are sorted by the mean of their components. Every vector looks at them outward from
its own mean. The difference of two means bounds the distance from below, so the search ends
where that bound exceeds the best distance; a second bound with the deviations from the mean
rejects single centroids. What is left is measured exactly. Spark sends the centroids, a small
bounded table, to all workers, which return sums per cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.graph import checkpointed

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64


def usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors with that many components, all of them finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", "embedding")


def _integers(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.floor(column.flatten().to_numpy().astype(np.float64) * SCALE).astype(np.int64).reshape(-1, dimensions)


def _spread(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Length of each vector less its mean, times the square root of the dimensions."""
    return np.sqrt(np.maximum(vectors.shape[1] * (vectors * vectors).sum(axis=1) - sums * sums, 0).astype(np.float64))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector; ties go to the smaller number."""
    n, (k, d) = len(vectors), centroids.shape
    means = centroids.sum(axis=1)
    order = np.argsort(means, kind="stable")
    means, centroids = means[order], centroids[order]
    deviations = _spread(centroids, means)
    sums = vectors.sum(axis=1)
    own = _spread(vectors, sums)
    above = np.searchsorted(means, sums)
    below = above - 1
    best, cluster = np.full(n, np.iinfo(np.int64).max // d), np.full(n, k)
    # Neighbours beyond either end are infinitely far.
    edges = np.concatenate([[np.inf], means.astype(np.float64), [np.inf]])
    left = np.arange(n)
    for _ in range(k):
        up, down = np.abs(edges[above[left] + 1] - sums[left]), np.abs(sums[left] - edges[below[left] + 1])
        upward = up <= down
        gap = np.minimum(up, down)
        # All others are at least as far by their means.
        going = gap * gap <= d * best[left].astype(np.float64)
        left, upward, gap = left[going], upward[going], gap[going]
        if not len(left):
            break
        at = np.where(upward, above[left], below[left])
        above[left[upward]] += 1
        below[left[~upward]] -= 1
        bound = gap * gap + (own[left] - deviations[at]) ** 2
        # The slack outweighs the rounding of the bound.
        close = bound * (1 - 1e-9) - 1 <= d * best[left].astype(np.float64)
        rows, at = left[close], at[close]
        difference = vectors[rows] - centroids[at]
        distance, number = (difference * difference).sum(axis=1), order[at]
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
        best[rows[better]], cluster[rows[better]] = distance[better], number[better]
    return cluster, best


def _adder(centroids: np.ndarray):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per cluster that has vectors in this task: their number and sums."""
        size, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            vectors = _integers(batch.column("embedding"), centroids.shape[1])
            cluster, _ = nearest(vectors, centroids)
            size += np.bincount(cluster, minlength=len(size))
            np.add.at(sums, cluster, vectors)
        used = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    return add_up


def _assigner(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_integers(batch.column("embedding"), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return assign


def first_centroids(vectors: DataFrame, clusters: int, dimensions: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``1:<vec_id>``, in that order."""
    drawn = (
        vectors.where("vec_id IS NOT NULL")
        .withColumn("draw", F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))
        .orderBy("draw", "embedding").limit(clusters).select("embedding").toArrow()
    )
    return _integers(drawn["embedding"].combine_chunks(), dimensions) if len(drawn) else np.zeros((0, dimensions), np.int64)


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; those without vectors stay."""
    parts = vectors.select("embedding").mapInArrow(_adder(centroids), "cluster long, n long, sums array<long>")
    sums = parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum"))
    moved = centroids.copy()
    for cluster, pos, n, total in sums.collect():
        moved[cluster, pos] = total // n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``(vec_id, embedding, ...)`` after ``floor(64 * x)`` of every component.

    Returns ``(vec_id, cluster, distance)`` (squared, to the final centroid) and the centroids, of
    which there are fewer than ``clusters`` if there are fewer vectors. Vectors that are null, have
    another number of components or hold null or non-finite ones are left out. Repeated rows count
    each on their own; a null vec_id is clustered but never a first centroid. Components must be
    small enough for squared distances to fit 53 bits.
    """
    kept = usable(vectors, dimensions)
    centroids = first_centroids(kept, clusters, dimensions)
    if not len(centroids):
        kept = kept.where("vec_id IS NOT NULL")
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = next_centroids(kept, centroids)
    kind = kept.schema["vec_id"].dataType.simpleString()
    return checkpointed(kept.mapInArrow(_assigner(centroids), f"vec_id {kind}, cluster int, distance long")), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the inertia of its cluster and of all."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    hashes = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = [(i, inertia.get(i, 0), sum(inertia.values()), h) for i, h in enumerate(hashes)]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
