"""Join helpers for keys that many rows lack."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets over which rows with a NULL join key are spread (they never match anyway).
NULL_KEY_BUCKETS = 1024


def _null_salt(df: DataFrame, keys: Sequence[str], buckets: int) -> Column:
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return F.when(any_null, F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int")


def spread_join(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str = "left",
    buckets: int = NULL_KEY_BUCKETS,
) -> DataFrame:
    """Equi-join on ``pairs`` (left column, right column) that spreads NULL keys.

    NULL keys never match, yet a shuffle join hashes all of them to one reducer, so a
    table where many rows lack the key would load one task with all of them. For the
    shuffle alone, the left side's NULL keys are filled with one of ``buckets`` values that a
    hash of the row gives; they still match nothing. The right side joins by its keys as they are, so
    one that was grouped by them isn't shuffled again. For a full join both sides have NULL keys to
    spread, by a salt that is 0 for other keys. Keys are texts or numbers. Column names of the two
    sides must not clash.
    """
    lkeys = [lk for lk, _ in pairs]
    rkeys = [rk for _, rk in pairs]
    cond = F.lit(True)
    if how in ("full", "full_outer", "outer"):
        l2 = left.withColumn("__lsalt", _null_salt(left, lkeys, buckets))
        r2 = right.withColumn("__rsalt", _null_salt(right, rkeys, buckets))
        for lk, rk in pairs:
            cond = cond & (l2[lk] == r2[rk])
        return l2.join(r2, (l2["__lsalt"] == r2["__rsalt"]) & cond, how).drop("__lsalt", "__rsalt")
    filler = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets))
    filled = {f"__filled{n}": F.coalesce(F.col(lk), filler.cast(left.schema[lk].dataType)) for n, lk in enumerate(lkeys)}
    l2 = left.withColumns(filled)
    for name, (lk, rk) in zip(filled, pairs):
        cond = cond & (F.col(name) == F.col(rk)) & F.col(lk).isNotNull()
    return l2.join(right, cond, how).drop(*filled)
