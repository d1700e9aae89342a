"""Toxicity by multiple-instance learning: labels of documents train scores of sentences.

A sentence's score is a logistic function of its words, and a document is toxic when at
least one sentence is (noisy-or), so fitting to document labels teaches which sentences
offend. Words are compared without case and punctuation, whole and by their beginnings,
which inflected and compound words share.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.labels import id_remainder, labelled_sample
from claimflow.llm.tokens import LETTERS, hashed_words, text_bytes

# Labelled documents that the words are chosen from and the model is fitted to, at most.
TRAINING_ROWS = 20_000
# Words with a weight of their own: those whose presence tells most about the label.
VOCABULARY = 2048
MIN_DOCUMENTS = 4
# Bytes of each word that are features: 0 stands for the whole word.
PREFIXES = (0, 4, 6)
STEPS = 400
STEP_SIZE = 0.1
L2 = 1e-4

_BREAK = bytes(1 if chr(b) in ".!?\n" else 0 for b in range(256))


class SentenceModel(NamedTuple):
    words: np.ndarray  # sorted uint64 hashes
    weights: np.ndarray  # one more than words; the last is that of all other words, 0
    bias: float


class Sentences(NamedTuple):
    """Sentences of a batch of texts: each row's own from ``starts[row]`` to ``starts[row + 1]``."""

    starts: np.ndarray
    ends_at: np.ndarray  # per sentence, the byte after it in its text
    word: np.ndarray  # hashes of all words
    of: np.ndarray  # per word, its sentence


def sentences(texts: pa.Array) -> Sentences:
    """Split texts after '.', '!', '?' and line ends; every text has at least one sentence."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(np.frombuffer(data.tobytes().translate(_BREAK), dtype=np.uint8)) + 1
    edges = np.unique(np.concatenate([breaks, offsets[1:]]))
    bounds = np.searchsorted(edges, offsets[1:], side="right")
    # An empty text has no bytes of its own, so its sentence is put in by hand.
    own = np.diff(np.concatenate([[0], bounds]))
    own = np.where(np.diff(offsets) == 0, 0, own)
    starts = np.concatenate([[0], np.cumsum(np.maximum(own, 1))])
    ends_at = np.zeros(starts[-1], np.int64)
    words, of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    first_edge = np.searchsorted(edges, offsets[:-1], side="right")
    for w in (w for prefix in PREFIXES for w in hashed_words(texts, LETTERS, prefix)):
        rows = np.repeat(np.arange(w.first, w.first + len(w.starts)), w.ends - w.starts)
        words.append(w.hashes)
        of.append(starts[rows] + np.searchsorted(edges, offsets[rows] + w.at, side="right") - first_edge[rows])
    full = np.flatnonzero(own)
    at = np.repeat(starts[full], own[full]) + _counted(own[full])
    row = np.repeat(full, own[full])
    ends_at[at] = edges[np.searchsorted(edges, offsets[row], side="right") + _counted(own[full])] - offsets[row]
    return Sentences(starts, ends_at, np.concatenate(words), np.concatenate(of))


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of the sizes, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a batch, in how many documents and toxic documents it occurs."""
    for batch in batches:
        toxic = batch.column("label").to_numpy(zero_copy_only=False)
        for several in zip(*(hashed_words(batch.column("text"), LETTERS, prefix) for prefix in PREFIXES)):
            w = several[0]
            own = [np.unique(np.concatenate([x.hashes[a:b] for x in several])) for a, b in zip(w.starts, w.ends)]
            label = np.repeat(toxic[w.first : w.first + len(own)], [len(x) for x in own])
            words, of = np.unique(np.concatenate(own), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.bincount(of, minlength=len(words))), pa.array(np.bincount(of, label, len(words)).astype(np.int64))],
                names=["word", "documents", "toxic"],
            )


def _bags(vocabulary: np.ndarray):
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document, the number of sentences, and the known words as sentence and place in the vocabulary."""
        for batch in batches:
            if not len(batch):
                continue
            s = sentences(batch.column("text"))
            place = np.searchsorted(vocabulary, s.word)
            known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == s.word if len(vocabulary) else np.zeros(len(place), bool)
            pairs = np.unique(np.stack([s.of[known], place[known]], axis=1), axis=0)
            cut = np.searchsorted(pairs[:, 0], s.starts)
            rows = [(pairs[a:b, 0] - first, pairs[a:b, 1]) for a, b, first in zip(cut[:-1], cut[1:], s.starts[:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(np.diff(s.starts)), *(pa.array([r[i] for r in rows], pa.list_(pa.int64())) for i in (0, 1))],
                names=["label", "n", "sentence", "word"],
            )

    return bags


def _fit(label: np.ndarray, n: np.ndarray, sentence: list, word: list, size: int) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the likelihood of the labels under noisy-or, by Adam."""
    rate = (label.sum() + 1) / (len(label) + 2)
    value = np.zeros(size + 1)
    value[-1] = np.log(rate / max(1.0, n.mean() if len(n) else 1.0))
    if not len(label) or label.min() == label.max():
        return value[:-1], value[-1]
    # Sentences without known words all have the same score, so they are only counted.
    keys, at = np.unique(np.concatenate([(np.int64(i) << 40) + s for i, s in enumerate(sentence)]).astype(np.int64), return_inverse=True)
    doc, words = keys >> 40, np.concatenate(word).astype(np.int64)
    plain = n - np.bincount(doc, minlength=len(n))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        z = value[-1] + np.bincount(at, value[words], len(keys))
        # log(1 - p) of a sentence is -log(1 + exp(z)).
        safe = -np.bincount(doc, np.logaddexp(0, z), len(n)) - plain * np.logaddexp(0, value[-1])
        toxic = -np.expm1(np.minimum(safe, -1e-9))
        pull = np.where(label == 1, (1 - toxic) / toxic, -1.0) / len(n)
        slope = pull[doc] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(words, slope[at], size), slope.sum() + (pull * plain).sum() / (1 + np.exp(-value[-1])))
        gradient[:-1] -= L2 * value[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        value += STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return value[:-1], float(value[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, rows: int = TRAINING_ROWS) -> SentenceModel:
    """Fit to up to ``rows`` documents that ``labels.toxic`` marks and ``held_out`` doesn't."""
    sample = labelled_sample(docs, labels, "toxic", held_out, rows).select("label", "text")
    counts = sample.mapInArrow(_word_documents, "word long, documents long, toxic long").groupBy("word")
    counts = counts.agg(F.sum("documents").alias("k"), F.sum("toxic").alias("t")).where(F.col("k") >= MIN_DOCUMENTS)
    total = sample.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    expected = F.col("k") * F.lit(total[1])
    surprise = F.abs(F.col("t") - expected) / F.sqrt(expected * (1 - total[1]) + 0.5)
    chosen = counts.orderBy(surprise.desc(), "word").limit(VOCABULARY).select("word").toArrow()["word"].to_numpy()
    vocabulary = np.sort(chosen.astype(np.int64).view(np.uint64))
    bags = sample.mapInArrow(_bags(vocabulary), "label int, n long, sentence array<long>, word array<long>").toArrow()
    columns = [bags[c].to_numpy() for c in ("label", "n", "sentence", "word")]
    weights, bias = _fit(*columns, len(vocabulary))
    return SentenceModel(vocabulary, np.append(weights, 0.0), bias)


def sentence_logits(model: SentenceModel, s: Sentences) -> np.ndarray:
    """Log-odds of each sentence; a word counts once per sentence."""
    place = np.searchsorted(model.words, s.word)
    known = np.append(model.words, 0)[place] == s.word if len(model.words) else np.zeros(len(place), bool)
    pairs = np.unique((s.of[known] << 16) + place[known])
    return model.bias + np.bincount(pairs >> 16, model.weights[pairs & 0xFFFF], len(s.ends_at))


def toxicity_scores(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score every document and locate the sentences that offend.

    Returns ``doc_id``, ``score`` (probability that at least one sentence is toxic; texts
    without words have that of one plain sentence) and ``offending``: byte span in the
    UTF-8 text and score of each sentence that is toxic with probability 0.5 or more.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            s = sentences(batch.column("text"))
            z = sentence_logits(model, s)
            scores = -np.expm1(-np.add.reduceat(np.logaddexp(0, z), s.starts[:-1]))
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for i in np.flatnonzero(z >= 0):
                row = int(np.searchsorted(s.starts, i, side="right")) - 1
                start = int(s.ends_at[i - 1]) if i > s.starts[row] else 0
                found[row].append({"start": start, "end": int(s.ends_at[i]), "score": float(1 / (1 + np.exp(-z[i])))})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(found, kind)], names=["doc_id", "score", "offending"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, offending array<struct<start:long,end:long,score:double>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences; a fifth of the ids is held out from the fit."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = id_remainder("doc_id", 5) == 0
    scores = toxicity_scores(docs, fit_toxicity(docs, labels, held_out))
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )
