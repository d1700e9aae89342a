"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import ensure_checkpoint_dir

ROWS_PER_TASK = 500_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, which also cuts its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(rows: int) -> int:
    """Tasks worth starting for so many small rows; more only leave near-empty shuffle files."""
    return 1 + rows // ROWS_PER_TASK


def _ordered(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``(u, v)`` node pairs.

    Alternates the large-star and small-star contractions (Kiveris et al., 2014) until
    the edges no longer change: every step is a per-node ``min`` aggregate and a join
    back, so a node with a huge degree is combined map-side and never gathered in one
    task. Returns ``(node, component)`` for every node that has an edge to another one;
    ``component`` is the smallest node of the component.
    """
    e = checkpointed(_ordered(edges, "u", "v"))
    # Distinct edges are equal as sets when their number and the xor of their hashes are.
    state = e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    while state[0]:
        tasks = tasks_for(state[0])
        # Large star: connect every larger neighbour of u to the smallest node around u.
        sym = _both_ways(e.coalesce(tasks))
        around = sym.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = sym.where(F.col("v") > F.col("u")).join(around, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
        # Small star: connect every node and its smaller neighbours to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
        e = checkpointed(_ordered(small.coalesce(tasks), "v", "m"))
        before, state = state, e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
    return _both_ways(e).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m")).select(
        "node", F.least("node", "m").alias("component")
    )
