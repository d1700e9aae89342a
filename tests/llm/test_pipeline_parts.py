"""Mixing and sharding with columns that bear their own names, and the whole corpus pipeline."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

import corpus_pipeline
from claimflow.llm.mixing import mix_sources, mixed_documents
from claimflow.llm.sharding import shard_rows

NAMES = "size target before copies source_size epochs rest shard slot band_size last_band".split()


def test_columns_with_names_of_results_stay_or_are_replaced(spark):
    rows = [(i, f"word {'more ' * (i % 9)}", f"s{i % 3}", *(["mine"] * len(NAMES))) for i in range(60)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"{n} string" for n in NAMES)]))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r[3:]) for r in mixed.collect()} == {("mine",) * len(NAMES)}
    decided = mix_sources(docs)
    assert Counter(decided.columns) == Counter(docs.columns) and decided.agg(F.sum("size")).first()[0] == sum(len(r[1].split()) for r in rows)
    shards = shard_rows(docs)
    assert Counter(shards.columns) == Counter(docs.columns) and {r.shard for r in shards.collect()} == set(range(8))


def test_blank_documents_of_a_full_source_are_taken_twice_at_most(spark):
    rows = [(i, None if i % 2 else f"few words {i}", "small") for i in range(40)] + [(i, "word " * 50, "z") for i in range(100, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mix_sources(docs).where("source = 'small'").agg(F.max("copies")).first()[0] == 2


def test_documents_of_higher_weight_are_taken_first(spark):
    rows = [(i, "three words here", source, 1.0 if i % 2 else 0.02) for source, start in (("a", 0), ("b", 1000), ("c", 2000)) for i in range(start, start + 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    last = mix_sources(docs, F.col("score")).where("source = 'c'").groupBy("score").agg(F.avg("copies").alias("copies")).collect()
    taken = {r.score: r.copies for r in last}
    # The target is five sixths of the source.
    assert taken[1.0] == 1 and 0.6 < taken[0.02] < 0.72


def test_pipeline_keeps_good_distinct_clean_documents(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    result = corpus_pipeline.run(spark, sf001)
    rows = result.collect()
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert all(tuple(r)[:5] == tuple(docs[r.doc_id]) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert max(Counter(r.doc_id for r in rows).values()) <= 2

    kept = {r.doc_id: r.text for r in rows if r.text}
    shingles = {}
    for i, text in kept.items():
        words = text.lower().split()
        shingles[i] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))}
    for a, b in combinations(shingles, 2):
        assert 100 * len(shingles[a] & shingles[b]) < 75 * len(shingles[a] | shingles[b])
    items = [" ".join(r.text.lower().split()) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").dropna().collect()]
    assert not any(item in " ".join(text.lower().split()) for text in kept.values() for item in items)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert sum(labels.get(i) == 0 for i in kept) < 0.1 * max(1, sum(labels.get(i) == 1 for i in kept))
