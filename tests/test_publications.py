"""Published versions behind a fixed name, and what changed between them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimflow.plans import refresh
from claimflow.plans.pipeline import FACTS, LEDGER, MASTER, one_row_per_consultation
from claimflow.sources.publications import Publications
from claimflow.sources.store import TableStore


def test_readers_see_whole_versions_and_the_previous_one_stays(spark, tmp_path):
    names = Publications(spark, str(tmp_path), "publication_test")
    table = lambda *ids: spark.createDataFrame([(i, None) for i in ids], "id long, note string")
    ids = lambda df: sorted(r.id for r in df.collect())
    names.publish(table(1, 2), "visits")
    assert ids(names.current("visits")) == [1, 2] and names.previous("visits").count() == 0
    names.publish(table(2, 3), "visits")
    failing = table(9).withColumn("id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        names.publish(failing, "visits")
    reader = spark.table("publication_test.visits")
    assert ids(reader) == [2, 3] and ids(names.previous("visits")) == [1, 2]
    assert sorted(map(tuple, names.changes("visits").collect())) == [("added", 3, None), ("removed", 1, None)]
    names.publish(table(2, 3), "visits")
    assert names.changes("visits").count() == 0 and names.versions("visits") == [2, 3]
    assert ids(reader) == [2, 3]


def test_versions_with_the_same_buckets_are_compared_in_place(spark, tmp_path):
    names = Publications(spark, str(tmp_path), "bucket_test")
    table = lambda *rows: spark.createDataFrame(rows, "id long, note string").repartition("id")
    names.publish(table((1, "a"), (1, "b"), (2, None), (None, "c"), (None, None)), "claims", key="id")
    names.publish(table((1, "b"), (1, "b"), (2, None), (None, "d"), (None, None)), "claims", key="id")
    changes = names.changes("claims")
    assert "Exchange" not in changes._jdf.queryExecution().executedPlan().toString()
    got = Counter(map(tuple, changes.collect()))
    assert got == Counter([("removed", 1, "a"), ("removed", None, "c"), ("added", None, "d")])


def test_a_refresh_rebuilds_tables_of_single_jobs_and_names_them(spark, sf001, tmp_path):
    from claimflow.plans.pipeline import Warehouse

    single = Warehouse(spark, sf001, root=str(tmp_path))
    single.replace(LEDGER)
    store = refresh.run_refresh(spark, sf001, str(tmp_path), database="refresh_test")
    assert store.run_dir != single.store.run_dir
    assert spark.table(f"refresh_test.{MASTER}").count() == store.read(MASTER).count() > 0
    assert Warehouse(spark, sf001, root=str(tmp_path)).store.run_dir == store.run_dir


def test_a_table_that_fails_its_check_does_not_replace_the_current_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.begin_run("inputs")
    good = spark.createDataFrame([(1,), (2,)], "consultation_id long")
    store.publish(good, FACTS, one_row_per_consultation)
    with pytest.raises(RuntimeError, match="1 consultation ids"):
        store.publish(good.unionByName(good.limit(1)), FACTS, one_row_per_consultation)
    assert store.read(FACTS).count() == 2
