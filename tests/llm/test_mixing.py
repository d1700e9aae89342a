"""Which documents a mix takes, against a plain version that sorts each source whole."""

import random

import pytest
from pyspark.sql import functions as F

from claimflow.llm import mixing


@pytest.mark.parametrize("weights", ["0.1D", "0.1 + 0.9 * (doc_id % 7) / 7", "1e-6 * (1 + doc_id % 3)"])
def test_documents_with_the_smallest_keys_fill_the_target(spark, weights):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randrange(30)) or None, rng.choice(["a", "b", "b", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("w", F.expr(weights))
    drawn = docs.select("doc_id", "w", ((F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(9)), 11) + 0.5) / float(1 << 53)).alias("u"))
    keys = {r.doc_id: r for r in drawn.withColumn("key", -F.log("u") / F.col("w")).collect()}
    by_source = {}
    for r in mixing.mix_sources(docs, F.col("w")).collect():
        by_source.setdefault(r.source, []).append(r)
    assert len(by_source) == 4
    for found in by_source.values():
        epochs, rest = divmod(found[0].target, found[0].source_size)
        taken = 0
        for r in sorted(found, key=lambda r: (keys[r.doc_id].key, r.doc_id)):
            assert r.copies == min(2, epochs + (taken + r.size / 2 <= rest))
            taken += r.size


def test_no_band_holds_a_large_share_of_a_source(spark):
    for weight in (1e-6, 0.1, 1.0, 50.0):
        key = -F.log((F.rand(3) + 1e-12)) / weight
        bands = spark.range(200_000).select(F.floor(F.log2(F.greatest(key, F.lit(1e-18))) * mixing.BANDS_PER_DOUBLING).alias("band"))
        assert bands.groupBy("band").count().agg(F.max("count")).first()[0] < 200_000 / 1000
