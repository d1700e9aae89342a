"""Streaming jobs: rows arrive in parts, in any order, and the stream is restarted in between."""

import datetime as dt
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from claimflow.operators import reconcile
from claimflow.plans import streams
from claimflow.sources.tables import SCHEMAS, read_table

FEEDS = ("consultation", "discharge_feed", "invoice_feed")


def drop_file(spark, df, folder, name):
    """Write ``df`` as one Parquet file ``<folder>/<name>.parquet`` (one arrival)."""
    stage = os.path.join(folder, "..", f"_stage_{os.path.basename(folder)}_{name}")
    df.coalesce(1).write.parquet(stage)
    os.makedirs(folder, exist_ok=True)
    (part,) = glob.glob(os.path.join(stage, "part-*.parquet"))
    os.rename(part, os.path.join(folder, f"{name}.parquet"))


def batch_ledger(spark, root):
    t = {n: spark.read.schema(SCHEMAS[n]).parquet(os.path.join(root, "in", f"{n}.parquet")) for n in FEEDS}
    return reconcile.claims_ledger(t["consultation"], t["discharge_feed"], t["invoice_feed"])


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def seed_empty(spark, root):
    for n in FEEDS:
        drop_file(spark, spark.createDataFrame([], SCHEMAS[n]), os.path.join(root, "in", f"{n}.parquet"), "empty")


# -- the other streaming jobs: parts arrive out of order, with a restart after each ----------
STEPS = (2, 0, 1)


def hashed_parts(df, parts=3):
    return [df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == k) for k in range(parts)]


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    """A table of several part files streams the same rows as one stored as a single file."""
    for name in FEEDS:
        read_table(spark, sf001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for run in (streams.invoice_status_stream, streams.claims_ledger_stream, streams.consultation_stream_upsert):
        expected = rows(run(spark, sf001))
        assert sum(expected.values()) > 0
        assert rows(run(spark, str(tmp_path))) == expected
