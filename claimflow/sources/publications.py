"""Fixed names for published tables, switched in the catalog once a new version is complete.

``<database>.<name>`` is a view of the current version and ``<database>.<name>_previous`` one of
the version before. Each version is a Parquet folder known to the catalog as
``<name>_v<number>``. A version gets its names only after all its files are written, so readers
never see an unfinished one. Versions older than the previous one are retired: they leave the
catalog, while their files stay for whoever keeps the storage. A session without a shared
metastore keeps these names for itself.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.sources.store import name_buckets, write_buckets


class Publications:
    def __init__(self, spark: SparkSession, root: str, database: str):
        """``root`` is the shared folder below which new versions are written."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/{database}.db'")

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def versions(self, name: str) -> list[int]:
        """Numbers of the versions that the catalog knows, ascending."""
        tables = self.spark.sql(f"SHOW TABLES IN `{self.database}` LIKE '{name}_v*'").collect()
        found = (re.fullmatch(rf"{re.escape(name.lower())}_v(\d+)", row.tableName) for row in tables)
        return sorted(int(match[1]) for match in found if match)

    def publish(self, df: DataFrame, name: str, key: str | None = None) -> int:
        """Write ``df`` whole as the next version of ``name``, then switch readers to it.

        Versions written in buckets of a ``key`` are compared without a shuffle. Give one if ``df`` is
        laid out by it; otherwise each task writes a file for each bucket.
        """
        path = f"{self.root}/{self.database}/{name}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if not key:
            writer.parquet(path)
            return self.switch(path, name)
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        write_buckets(writer, self.spark, path, key, buckets)
        return self.switch(path, name, (key, buckets))

    def switch(self, path: str, name: str, buckets: tuple[str, int] | None = None) -> int:
        """Make the finished Parquet folder ``path`` the current version of ``name``; returns its number.

        ``buckets`` gives the key and the number of the buckets that the folder is written in, if any.
        """
        known = self.versions(name)
        number = known[-1] + 1 if known else 1
        table = self._name(f"{name}_v{number}")
        if buckets:
            name_buckets(self.spark, table, path, *buckets)
        else:
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        if known:
            self._view(f"{name}_previous", f"{name}_v{known[-1]}")
        self._view(name, f"{name}_v{number}")
        for old in known[:-1]:
            # The table is external, so this leaves its files alone.
            self.spark.sql(f"DROP TABLE {self._name(f'{name}_v{old}')}")
        return number

    def _view(self, view: str, table: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(view)} AS SELECT * FROM {self._name(table)}")

    def current(self, name: str) -> DataFrame:
        return self.spark.table(self._name(name))

    def previous(self, name: str) -> DataFrame:
        """The version before the current one; an empty table after the first publication."""
        known = self.versions(name)
        return self.spark.table(self._name(f"{name}_previous")) if len(known) > 1 else self.current(name).limit(0)

    def changes(self, name: str) -> DataFrame:
        """Rows that the latest publication ``added`` or ``removed``, the ``change`` first."""
        return row_changes(self.previous(name), self.current(name))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two tables of the same columns as sets of whole rows, NULLs equal, in one shuffle; in none if both have the same buckets."""
    both = before.withColumn("__after", F.lit(False)).unionByName(after.withColumn("__after", F.lit(True)))
    sides = both.groupBy(*before.columns).agg(F.min("__after").alias("__only_after"), F.max("__after").alias("__after"))
    changed = sides.where(F.col("__only_after") == F.col("__after"))
    return changed.select(F.when(F.col("__after"), "added").otherwise("removed").alias("change"), *before.columns)
