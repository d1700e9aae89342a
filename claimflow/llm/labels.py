"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, folds: int) -> Column:
    """CRC-32 of the doc_id's text modulo ``folds``; null for a null doc_id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of up to ``rows`` labelled documents that aren't held out.

    Labels are drawn in the order of a hash of their doc_id, so reruns agree. Of documents that
    share a doc_id, the least text is taken, so ``rows`` bounds what is broadcast here and what
    a fit gathers later. Null labels are left out.
    """
    drawn = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).sortWithinPartitions("doc_id", "label").select("doc_id", "text", "label")
