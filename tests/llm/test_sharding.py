"""The matrix that says how many rows each part sends to each shard."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimflow.llm.sharding import communication_matrix


def test_trees_of_parts_keep_all_sums(spark):
    # 5,000 parts make a tree of three levels; some parts have no rows.
    sizes = {i: i * 7 % 11 for i in range(5000) if i % 13 and i * 7 % 11}
    parts = spark.createDataFrame(list(sizes.items()), "part long, n long")
    sent = {r.part: r.sent for r in communication_matrix(parts, 5000, 3, seed=1).collect()}
    assert {p: sum(x) for p, x in sent.items()} == sizes
    assert min(min(x) for x in sent.values()) >= 0
    total = sum(sizes.values())
    assert sorted(map(sum, zip(*sent.values()))) == sorted((total + s) // 3 for s in range(3))


def test_parts_are_dealt_as_by_a_uniform_permutation(spark):
    parts = spark.range(6000).select(F.col("id").alias("part"), F.lit(2).cast("long").alias("n"))
    sent = [r.sent for r in communication_matrix(parts, 6000, 2, seed=4).orderBy("part").collect()]
    assert sum(x[0] for x in sent) == 6000
    share = {k: n / 6000 for k, n in Counter(x[0] for x in sent).items()}
    assert share == pytest.approx({0: 0.25, 1: 0.5, 2: 0.25}, abs=0.03)
    # Neighbours in the tree are no more alike than others.
    alike = sum((a[0] - 1) * (b[0] - 1) for a, b in zip(sent[::2], sent[1::2])) / 3000
    assert alike == pytest.approx(0, abs=0.04)


def test_one_part_and_none(spark):
    one = spark.createDataFrame([(0, 5)], "part long, n long")
    assert sorted(communication_matrix(one, 1, 2, seed=1).first().sent) == [2, 3]
    assert communication_matrix(one.limit(0), 8, 2, seed=1).count() == 0
