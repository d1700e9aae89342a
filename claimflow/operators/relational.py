"""Generic relational building blocks used across the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_max_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the one greatest by ``order``, then by every column.

    Written as an aggregate of ``max(struct(order..., row...))`` rather than a
    ``row_number`` window: the aggregate combines map-side, so a key with very many
    rows never has to be sorted in one task, and the remaining ties are broken by the
    row's own values, which makes the result independent of input order and partitioning.
    NULL sorts lowest in every ordering expression.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    ordering = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordering, *[F.col(c) for c in columns]).alias("__best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in columns])
