"""Bounds of the training sample."""

from pyspark.sql import functions as F

from claimflow.llm.labels import labelled_sample


def test_repeated_documents_count_once_in_the_sample(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(100, 200)] + [(2, None), (3, "other")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, quality int")
    sample = labelled_sample(docs, labels, "quality", F.lit(False), 3)
    assert sorted(map(tuple, sample.collect())) == [(1, "text 100", 1), (2, None, 0), (3, "other", 0)]
