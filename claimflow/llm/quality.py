"""Quality classifier: boosted trees over statistics of whole documents.

Statistics come from a document's bytes and words alone. The trees are fitted to a bounded
sample of labelled documents, sent to the workers as flat arrays and walked there for a
batch of documents at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.boosting import Forest, fit
from claimflow.llm.labels import id_remainder, labelled_sample
from claimflow.llm.tokens import hashed_words, text_bytes

# Labelled documents that the trees are fitted to, at most.
TRAINING_ROWS = 20_000

# Characters whose shares of the text are statistics of their own, next to the classes below.
_SINGLE = b"|!?.,;:#$%&*@<>{}()[]/\\=_-+'\""


def _class_matrix() -> np.ndarray:
    b = np.arange(256)
    text = [chr(i) for i in range(128)] + [""] * 128
    classes = [
        [c.islower() for c in text], [c.isupper() for c in text], [c.isdigit() for c in text],
        b >= 128, b == 32, b == 10, b < 9, [c != "" and c.isprintable() and not c.isalnum() and c != " " for c in text],
        *[b == c for c in _SINGLE],
    ]
    return np.array(classes, dtype=np.float64).T


_CLASSES = _class_matrix()


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; null, empty and blank texts have zeros for shares."""
    data, offsets = text_bytes(texts)
    counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])]).astype(np.float64)
    size = np.diff(offsets).astype(np.float64)
    shares = counts / np.maximum(size, 1)[:, None]
    entropy = -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=1)
    words = np.array(
        [
            (end - start, len(np.unique(w.hashes[start:end])))
            for w in hashed_words(texts)
            for start, end in zip(w.starts.tolist(), w.ends.tolist())
        ],
        dtype=np.float64,
    )
    n = np.maximum(words[:, 0], 1)
    return np.column_stack([shares @ _CLASSES, entropy, np.log1p(size), np.log1p(words[:, 0]), size / n, words[:, 1] / n])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float64()))], names=["label", "x"]
            )


def fit_quality(docs: DataFrame, labels: DataFrame, held_out: Column, rows: int = TRAINING_ROWS) -> Forest:
    """Fit the trees to up to ``rows`` documents that ``labels.quality`` marks and ``held_out`` doesn't."""
    sample = labelled_sample(docs, labels, "quality", held_out, rows)
    found = sample.select("label", "text").mapInArrow(_measured, "label int, x array<double>").toArrow()
    width = _CLASSES.shape[1] + 5
    x = np.asarray(found["x"].combine_chunks().flatten()).reshape(-1, width) if len(found) else np.zeros((0, width))
    y = found["label"].to_numpy().astype(np.float64)
    order = np.lexsort((*x.T, y))
    return fit(x[order], y[order])


def _scorer(forest: Forest) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = forest.predict(statistics(batch.column("text")))
                yield batch.drop_columns(["text"]).append_column("score", pa.array(scores))

    return score


def quality_scores(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, texts without words included."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scorer(forest), f"doc_id {kind}, score double")


def scored_documents(docs: DataFrame, forest: Forest, name: str) -> DataFrame:
    """The documents with their quality score, 0 to 1, in a new column ``name``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column(name, pa.array(forest.predict(statistics(batch.column("text")))))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def good_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """The documents whose score is at least 0.5, all columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.filter(pa.array(forest.predict(statistics(batch.column("text"))) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from the fit."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = id_remainder("doc_id", 3) == 1
    scores = quality_scores(docs, fit_quality(docs, labels, held_out))
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
