"""Run-scoped table store: publish whole tables, never expose a half-written one.

Layout below ``root``::

    runs/<number>-<inputs>/<table>/attempt-<number>-<uuid>/   Parquet files and _SUCCESS
    runs/<number>-<inputs>/_REFRESH                           a refresh began the run and rebuilds every table in it
    runs/<number>-<inputs>/_DONE                              the run is complete and checked
    runs/<number>-<inputs>/_REJECTED                          the run failed its checks

``<inputs>`` is a fingerprint of the input files, so tables made from different inputs
never share a run. A table is *committed* once an attempt folder holds ``_SUCCESS``,
which the output committer writes only after every task's files are in place; the
newest committed attempt is the current table. A table with a check is written to a folder
beside the attempts and moved there once it has passed. Nothing is ever deleted or
overwritten: a failed attempt simply stays uncommitted.

A table published with a ``key`` is written in buckets of that key, named in its attempt folder as
``-<buckets>-by-<key>``. Joins and aggregates by the key then read it without a shuffle. Spark
knows buckets only from its catalog, so such a table is read as ``default.claimflow_<uuid>``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

RUN_DIGITS = 8
# A task with no more buckets than this writes them side by side; one with more sorts its rows first.
OPEN_BUCKETS = 16


def write_buckets(writer: DataFrameWriter, spark: SparkSession, path: str, key: str, buckets: int) -> None:
    """Write the Parquet folder ``path`` in buckets of ``key``, without leaving a table in the catalog."""
    table, setting = f"default.claimflow_{uuid.uuid4().hex}_written", "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_BUCKETS))
    try:
        writer.bucketBy(buckets, key).format("parquet").option("path", path).saveAsTable(table)
    finally:
        spark.conf.set(setting, before)
    # The table is external, so this leaves its files alone.
    spark.sql(f"DROP TABLE {table}")


def name_buckets(spark: SparkSession, table: str, path: str, key: str, buckets: int) -> None:
    """Make ``table`` name the folder ``path`` that :func:`write_buckets` wrote, unless it exists."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.read.parquet(path).schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.run_dir: str | None = None

    # -- file-system helpers ------------------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p) if s.isDirectory())

    # -- runs ---------------------------------------------------------------------------
    def begin_run(self, inputs: str, refresh: bool = False) -> str:
        """Continue the newest run if it has the same inputs, else start the next one.

        A ``refresh`` continues only an open run that a refresh began, as it rebuilds every table.
        Jobs that read or replace single tables continue any run but a rejected one.
        """
        runs = [r for r in self._children(f"{self.root}/runs") if r.split("-")[0].isdigit()]
        run = runs[-1] if runs else None
        if run is None or run.split("-", 1)[1] != inputs or not self._continues(run, refresh):
            number = int(run.split("-")[0]) + 1 if run else 1
            run = f"{str(number).zfill(RUN_DIGITS)}-{inputs}"
        self.run_dir = f"{self.root}/runs/{run}"
        self._fs.mkdirs(self._Path(self.run_dir))
        if refresh:
            self._mark("_REFRESH")
        return self.run_dir

    def _continues(self, run: str, refresh: bool) -> bool:
        has = lambda mark: self._exists(f"{self.root}/runs/{run}/{mark}")
        return not has("_REJECTED") and (not refresh or (has("_REFRESH") and not has("_DONE")))

    def _mark(self, name: str) -> None:
        self._fs.create(self._Path(f"{self.run_dir}/{name}"), True).close()

    def finish_run(self, accepted: bool = True) -> None:
        """Close the run: complete, or rejected by its checks."""
        self._mark("_DONE" if accepted else "_REJECTED")

    # -- tables -------------------------------------------------------------------------
    def _attempts(self, table: str) -> list[str]:
        return [a for a in self._children(f"{self.run_dir}/{table}") if a.startswith("attempt-")]

    def committed_path(self, table: str) -> str | None:
        base = f"{self.run_dir}/{table}"
        for attempt in reversed(self._attempts(table)):
            if self._exists(f"{base}/{attempt}/_SUCCESS"):
                return f"{base}/{attempt}"
        return None

    def publish(self, df: DataFrame, table: str, check: Callable[[DataFrame], None] | None = None, key: str | None = None) -> str:
        """Write ``df`` whole; it becomes the run's current ``table`` once the write commits.

        ``check`` gets the written rows first; if it raises, the current table stays as it was. Give a
        ``key`` if ``df`` ends with a shuffle by it; otherwise each task writes a file for each bucket.
        """
        if self.run_dir is None:
            raise RuntimeError("begin_run() first")
        base, unique = f"{self.run_dir}/{table}", uuid.uuid4().hex
        path = f"{base}/attempt-{str(len(self._attempts(table)) + 1).zfill(RUN_DIGITS)}-{unique}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path += f"-{buckets}-by-{key}" if key else ""
        written = f"{base}/_unchecked-{unique}" if check else path
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if key:
            write_buckets(writer, self.spark, written, key, buckets)
        else:
            writer.parquet(written)
        if check:
            check(self.spark.read.parquet(written))
            if not self._fs.rename(self._Path(written), self._Path(path)):
                raise OSError(f"could not move {written} to {path}")
        return path

    def read(self, table: str) -> DataFrame:
        path = self.committed_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table} is not committed in {self.run_dir}")
        keyed = re.search(r"-([0-9a-f]{32})-(\d+)-by-(\w+)$", path)
        if not keyed:
            return self.spark.read.parquet(path)
        unique, buckets, key = keyed.groups()
        name_buckets(self.spark, f"default.claimflow_{unique}", path, key, int(buckets))
        return self.spark.table(f"default.claimflow_{unique}")
