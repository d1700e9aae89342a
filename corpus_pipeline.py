"""Prepare the document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, as it wrote them, and the
folder of the other corpus tables. All but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontamination import without_benchmark
from claimflow.llm.mixing import mixed_documents
from claimflow.llm.near_duplicates import without_near_duplicates
from claimflow.llm.quality import fit_quality, good_documents, scored_documents
from claimflow.llm.sharding import shard_rows
from claimflow.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return good_documents(docs, fit_quality(docs, labels, held_out=F.lit(False)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target size asks for, those of higher quality first."""
    forest = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), held_out=F.lit(False))
    scored = scored_documents(docs, forest, "__quality")
    return mixed_documents(scored, 0.1 + 0.9 * F.col("__quality")).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into equal shards; adds ``shard`` and ``slot``."""
    return shard_rows(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
