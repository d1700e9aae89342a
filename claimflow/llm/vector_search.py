"""Exact top-k inner-product search with MaxScore over blocks of vectors.

A query's terms are its dimensions, and a block's posting list of a dimension holds that
component of all its vectors. Bounds on each term's share of a score split the terms: the
essential ones are summed for the whole block, the others only for vectors that can still
reach the query's k-th best score. The best of every block are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 5
SCALE = 256
# Vectors or queries that meet in one task: a 64th of the table between these bounds. Every vector
# is copied once per block of queries, and every query once per block of vectors.
SMALLEST_BLOCK, LARGEST_BLOCK = 1 << 13, 1 << 16
# Vectors scored at a time, so that their postings stay in the processor's cache.
SLICE_VECTORS = 1 << 13
# Non-essential terms probed between two looks at which vectors still compete.
PROBES = 8


def quantised(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector array<long>)`` of ``floor(SCALE * x)``; rows with nulls or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < math.inf), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as columns: one row per dimension; shorter vectors end in zeros."""
    vectors = column.combine_chunks()
    out = np.zeros((len(vectors), width), np.int64)
    lengths = vectors.value_lengths().to_numpy()
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(out.T)


def max_score(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, own: np.ndarray, top: int) -> np.ndarray:
    """Places of all vectors that can be among the ``top`` best of a block, ties included.

    ``postings`` has a row of components per dimension, between ``low`` and ``high``; ``own``
    marks vectors that may not be returned.
    """
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(-(bounds - np.minimum(query * low, query * high)))
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0.0)
    free = np.flatnonzero(~own)
    if len(free) <= top:
        return free
    # A first threshold comes from vectors that are strong in the query's widest term.
    lead = postings[order[0], free] * np.sign(query[order[0]])
    seeds = free[np.argpartition(-lead, min(len(free) - 1, 8 * top))[: 8 * top]]
    threshold = np.partition(query @ postings[:, seeds], -top)[-top] if len(seeds) >= top else -np.inf
    # Terms are essential until what is left of the bounds is small against their whole range.
    essential = max(1, int(np.searchsorted(-rest, -0.5 * rest[0]))) if rest[0] > 0 else len(query)
    partial = query[order[:essential]] @ postings[order[:essential]]
    alive = free[partial[free] + rest[essential] >= threshold]
    scores = partial[alive]
    for at in range(essential, len(query), PROBES):
        terms = order[at : at + PROBES]
        scores = scores + query[terms] @ postings[np.ix_(terms, alive)]
        if len(scores) > top and at + PROBES >= len(query):
            threshold = max(threshold, np.partition(scores, -top)[-top])
        competes = scores + rest[min(at + PROBES, len(query))] >= threshold
        alive, scores = alive[competes], scores[competes]
    return alive


def _search(top: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        query_ids, found = queries["vec_id"].to_numpy(), []
        if len(queries) and len(vectors):
            width = max(1, *(int(t["vector"].combine_chunks().value_lengths().to_numpy().max()) for t in (queries, vectors)))
            asked = np.ascontiguousarray(_matrix(queries["vector"], width).T)
            for at in range(0, len(vectors), SLICE_VECTORS):
                part = vectors.slice(at, SLICE_VECTORS)
                exact, ids = _matrix(part["vector"], width), part["vec_id"].to_numpy()
                postings = exact.astype(np.float64)
                low, high = postings.min(axis=1), postings.max(axis=1)
                for query_id, query in zip(query_ids, asked):
                    places = max_score(query.astype(np.float64), postings, low, high, ids == query_id, top)
                    scores = query @ exact[:, places]
                    best = np.lexsort((ids[places], -scores))[:top]
                    found.append((np.full(len(best), query_id), ids[places[best]], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        query_id, vec_id, score = columns
        order = np.lexsort((vec_id, -score, query_id))
        # The best of all slices: rows that have fewer than ``top`` better ones of their query.
        first = np.searchsorted(query_id[order], query_id[order])
        order = order[np.arange(len(order)) - first < top]
        return pa.table([pa.array(c[order].astype(np.int64)) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def _blocks(rows: int) -> int:
    return max(1, math.ceil(rows / min(LARGEST_BLOCK, max(SMALLEST_BLOCK, rows // 64))))


def top_matches(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` largest integer inner products of every query with all vectors but its own.

    Both sides have ``(vec_id, embedding, ...)``; other columns are ignored. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the smaller
    vec_id. A vec_id that is repeated among the queries asks once, with its smallest vector;
    repeated rows of ``vectors`` each count. Sums must fit 53 bits.
    """
    asked = quantised(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    # More than ``top`` copies of a row can't be among the best, so a row repeated often fills no block.
    copies = F.explode(F.array_repeat("vector", F.least("copies", F.lit(top)).cast("int")))
    found = quantised(vectors).groupBy("vec_id", "vector").agg(F.count("*").alias("copies")).select("vec_id", copies.alias("vector"))
    blocks, groups = _blocks(vectors.count()), _blocks(queries.count())
    spread = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    by_block = found.withColumn("block", spread(blocks)).withColumn("group", every(groups)).groupBy("block", "group")
    by_group = asked.withColumn("group", spread(groups)).withColumn("block", every(blocks)).groupBy("block", "group")
    best = by_group.cogroup(by_block).applyInArrow(lambda q, v: _search(top)(q, v), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every fiftieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
