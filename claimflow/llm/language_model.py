"""Interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped by workers.

Tasks count word pairs and send them, packed, to the part that a hash of the pair names, so
a frequent word's pairs spread over all parts. Each part becomes sorted hash arrays in a
folder that all machines share. A second exchange gathers, per word, how often it occurs,
after how many different words, and how many different words follow it. Scoring maps the
arrays into memory and looks up whole batches of documents at once.
"""

from __future__ import annotations

import mmap
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.labels import id_remainder
from claimflow.llm.tokens import Words, hashed_words, mix
from claimflow.session import shared_dir

# Text that one part of the model is counted from; bounds the memory of a task.
PART_BYTES = 16 << 20
# Word pairs gathered in a task before they are counted and sent on.
PAIRS_AT_ONCE = 2_000_000
# Files that a worker keeps mapped; systems limit both open files and mappings.
OPEN_FILES = 400
# Files in one folder.
FOLDER_FILES = 4096

# Words are known by 48 bits of their hash. These two stand for the edges of a text.
START, END = 0, 1
_WORD_FIELDS = [(name, "<u8") for name in ("count", "before", "once", "twice", "more")]


class Model(NamedTuple):
    folder: str
    parts: int
    tokens: int
    words: int
    pairs: int
    discounts: tuple[float, float, float]  # for pairs seen once, twice, more often
    word_discounts: tuple[float, float, float]  # for words seen after one, two, more words
    left_over: float  # share of all pairs that the word discounts take


def _pack(ids: np.ndarray) -> bytes:
    return np.ascontiguousarray(ids.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel().astype(np.uint64)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _part(key: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Part of keys of that many bits, by their highest 32; larger keys have no smaller part."""
    return ((key >> np.uint64(bits - 32)) * np.uint64(parts)) >> np.uint64(32)


def _groups(part: np.ndarray) -> np.ndarray:
    """Where each run of equal parts begins, and the end of the last."""
    return np.append(np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1))), len(part))


def _binary(data: bytes, width: int, cuts: np.ndarray) -> pa.Array:
    """One binary value per group of items of ``width`` bytes."""
    offsets = pa.py_buffer((cuts * width).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(data)])


def _sequences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's predecessor and word, all rows in turn, and the number of tokens per row."""
    sizes = words.ends - words.starts + 1
    ends = np.cumsum(sizes)
    word = np.empty(ends[-1], np.uint64)
    is_end = np.zeros(len(word), bool)
    is_end[ends - 1] = True
    word[is_end], word[~is_end] = END, words.hashes >> np.uint64(16)
    before = np.roll(word, 1)
    before[ends - sizes] = START
    return before, word, sizes


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys with the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return (keys[first], order[first], *(np.add.reduceat(v[order], first) if len(keys) else v for v in values))


def _counter(parts: int):
    def counted(pending: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        before, word = (np.concatenate(x) for x in zip(*pending))
        keys, at, count = _summed(_pair_keys(before, word), np.ones(len(word), np.uint32))
        part = _part(keys, 64, parts)
        # Pairs of one first word lie together, which compresses well.
        order = np.argsort((part << np.uint64(32)) | (before[at] >> np.uint64(16)))
        cuts, at = _groups(part), at[order]
        packed = [_binary(_pack(x[at]), 6, cuts) for x in (before, word)]
        counts = _binary(count[order].astype("<u4").tobytes(), 4, cuts)
        yield pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]].astype(np.int64)), *packed, counts], names=["part", "before", "word", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                before, word, _ = _sequences(words)
                pending.append((before, word))
                size += len(word)
                if size >= PAIRS_AT_ONCE:
                    yield from counted(pending)
                    pending, size = [], 0
        if pending:
            yield from counted(pending)

    return count


def _path(folder: str, name: str, part: int) -> str:
    return f"{folder}/{name}-{part // FOLDER_FILES}/{part}"


def _save(folder: str, name: str, part: int, *arrays: np.ndarray) -> None:
    """Write a part's arrays to one file, so that readers and repeated attempts only ever see it whole."""
    path = _path(folder, name, part)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    attempt = f"{path}-{uuid.uuid4().hex}"
    with open(attempt, "wb") as f:
        for array in arrays:
            np.save(f, array)
    os.replace(attempt, path)


@lru_cache(maxsize=OPEN_FILES)
def _mapped(folder: str, name: str, part: int) -> list[np.ndarray] | None:
    """The arrays of a part, mapped into memory until files used later take their place."""
    path = _path(folder, name, part)
    if not os.path.exists(path):
        return None
    with open(path, "rb") as f:
        data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
    arrays = []
    while data.tell() < len(data):
        np.lib.format.read_magic(data)
        shape, _, kind = np.lib.format.read_array_header_1_0(data)
        arrays.append(np.frombuffer(data, kind, shape[0], data.tell()))
        data.seek(arrays[-1].nbytes, os.SEEK_CUR)
    return arrays


def _joined(table: pa.Table, name: str) -> bytes:
    return b"".join(table[name].to_pylist())


def _pair_writer(folder: str, parts: int):
    def write(table: pa.Table) -> pa.Table:
        """Write one part's pairs; return what they tell of their words, by the words' parts."""
        part = table["part"][0].as_py()
        before, word = _unpack(_joined(table, "before")), _unpack(_joined(table, "word"))
        keys, at, count = _summed(_pair_keys(before, word), np.frombuffer(_joined(table, "count"), "<u4").astype(np.uint64))
        before, word = before[at], word[at]
        bucket = (keys >> np.uint64(32)) & np.uint64(0xFFFF)
        # Parts hold a range of keys, so buckets can wrap round; sorting by the low 48 bits undoes it.
        order = np.argsort(keys & np.uint64(0xFFFFFFFFFFFF))
        starts = np.searchsorted(bucket[order], np.arange(65537)).astype("<u8")
        # Counts take as many bytes as the part's largest one needs.
        smallest = np.min_scalar_type(count.max())
        _save(folder, "pairs", part, starts, (keys[order] & np.uint64(0xFFFFFFFF)).astype("<u4"), count[order].astype(smallest))

        ones = np.ones(len(count), np.uint64)
        zeros = np.zeros(len(count), np.uint64)
        followers = [(count == 1).astype(np.uint64), (count == 2).astype(np.uint64), (count > 2).astype(np.uint64)]
        columns = [np.concatenate(x) for x in ((count, zeros), (ones, zeros), *((zeros, f) for f in followers))]
        ids, _, *sums = _summed(np.concatenate([word, before]), *columns)
        to = _part(ids, 48, parts)
        cuts = _groups(to)
        # The part's numbers of pairs seen three and four times travel with its first row.
        of_part = [np.append(int((count == k).sum()), np.zeros(len(cuts) - 2, np.int64)) for k in (3, 4)]
        values = [_binary(x.astype(kind).tobytes(), 8, cuts) for (_, kind), x in zip(_WORD_FIELDS, sums)]
        columns = [pa.array(to[cuts[:-1]].astype(np.int64)), *map(pa.array, of_part), _binary(_pack(ids), 6, cuts), *values]
        return pa.table(columns, names=["part", "three", "four", "word", *(name for name, _ in _WORD_FIELDS)])

    return write


_TOTALS = ["three", "four", "tokens", "words", "pairs", "once", "twice", "after_1", "after_2", "after_3", "after_4"]


def _word_writer(folder: str):
    def write(table: pa.Table) -> pa.Table:
        """Write one part's words; return its share of the totals."""
        part = table["part"][0].as_py()
        columns = [np.frombuffer(_joined(table, n), kind).astype(np.uint64) for n, kind in _WORD_FIELDS]
        ids, _, *sums = _summed(_unpack(_joined(table, "word")), *columns)
        values = np.zeros(len(ids), dtype=_WORD_FIELDS)
        for (name, _), s in zip(_WORD_FIELDS, sums):
            values[name] = s
        _save(folder, "words", part, ids, values)
        before = values["before"]
        totals = [sum(table["three"].to_pylist()), sum(table["four"].to_pylist()), values["count"].sum(), (before > 0).sum(), before.sum(dtype=np.uint64)]
        totals += [values["once"].sum(dtype=np.uint64), values["twice"].sum(dtype=np.uint64), *((before == k).sum() for k in (1, 2, 3, 4))]
        return pa.Table.from_pylist([{k: int(v) for k, v in zip(_TOTALS, totals)}], pa.schema([(k, pa.int64()) for k in _TOTALS]))

    return write


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Chen and Goodman's three discounts; where a count is missing, the plain 0.5, 1 and 1.5."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    pairs = ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    return tuple(min(max(k - (k + 1) * y * b / a, 0.05), k - 0.05) if a and b else k / 2 for k, a, b in pairs)


def local_folder(spark: SparkSession) -> str:
    """A new folder in the session's shared folder, which workers must reach as a mounted path."""
    url = urlparse(shared_dir(spark))
    if url.scheme not in ("", "file"):
        raise ValueError(f"models are memory-mapped, so spark.checkpoint.dir must be a mounted folder, not {url.scheme}:")
    return f"{url.path}/language-model-{uuid.uuid4().hex}"


def fit_language_model(docs: DataFrame) -> Model:
    """Count the model over the whole texts of ``docs``; its arrays stay in the shared folder."""
    folder = local_folder(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 8 + size // PART_BYTES
    pairs = docs.select("text").mapInArrow(_counter(parts), "part long, before binary, word binary, count binary")
    values = ", ".join(f"{n} binary" for n, _ in _WORD_FIELDS)
    words = pairs.groupBy("part").applyInArrow(_pair_writer(folder, parts), f"part long, three long, four long, word binary, {values}")
    totals = words.groupBy("part").applyInArrow(_word_writer(folder), ", ".join(f"{t} long" for t in _TOTALS))
    t = {k: v or 0 for k, v in totals.agg(*(F.sum(k).alias(k) for k in _TOTALS)).first().asDict().items()}
    by_words = _discounts(t["after_1"], t["after_2"], t["after_3"], t["after_4"])
    more = t["words"] - t["after_1"] - t["after_2"]
    taken = by_words[0] * t["after_1"] + by_words[1] * t["after_2"] + by_words[2] * more
    return Model(
        folder, parts, t["tokens"], t["words"], t["pairs"], _discounts(t["once"], t["twice"], t["three"], t["four"]),
        by_words, taken / t["pairs"] if t["pairs"] else 1.0,
    )


def _by_part(keys: np.ndarray, bits: int, parts: int) -> Iterator[tuple[int, slice]]:
    """The parts of sorted keys, each with its slice of them."""
    part = _part(keys, bits, parts)
    cuts = _groups(part)
    return ((int(part[a]), slice(a, b)) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def _word_values(model: Model, ids: np.ndarray) -> np.ndarray:
    """What the model holds on sorted word ids; zeros for unknown ones."""
    out = np.zeros(len(ids), dtype=_WORD_FIELDS)
    for part, at in _by_part(ids, 48, model.parts):
        found = _mapped(model.folder, "words", part)
        if found:
            known, values = found
            place = np.minimum(np.searchsorted(known, ids[at]), len(known) - 1)
            found = np.flatnonzero(known[place] == ids[at])
            out[at.start + found] = values[place[found]]
    return out


def _pair_counts(model: Model, keys: np.ndarray) -> np.ndarray:
    """How often pairs were seen, by their sorted keys."""
    out = np.zeros(len(keys), np.float64)
    for part, at in _by_part(keys, 64, model.parts):
        arrays = _mapped(model.folder, "pairs", part)
        if not arrays:
            continue
        buckets, pairs, counts = arrays
        bucket, rest = ((keys[at] >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.int64), keys[at] & np.uint64(0xFFFFFFFF)
        low, end = buckets[bucket].astype(np.int64), buckets[bucket + 1].astype(np.int64)
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            less = open_ & (pairs[np.minimum(middle, len(pairs) - 1)] < rest)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        found = np.flatnonzero((low < end) & (pairs[np.minimum(low, len(pairs) - 1)] == rest))
        out[at.start + found] = counts[low[found]]
    return out


def _discounted(count: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(count - np.array([0.0, *discounts])[np.minimum(count, 3).astype(np.int64)], 0)


def _token_scores(model: Model, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: whether it is known, its smoothed unigram and its model log10 probability."""
    ids, place = np.unique(np.concatenate([word, before]), return_inverse=True)
    values = _word_values(model, ids)
    of_word, of_before = place[: len(word)], place[len(word) :]
    count = values["count"].astype(np.float64)
    base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
    alone = _discounted(values["before"].astype(np.float64), model.word_discounts) / max(1, model.pairs) + model.left_over / (model.words + 1)
    once, twice, more = (values[n].astype(np.float64) for n in ("once", "twice", "more"))
    taken = model.discounts[0] * once + model.discounts[1] * twice + model.discounts[2] * more
    # Each token but the last of its text has a successor; texts begin as often as they end.
    follows = np.where(ids == START, count[np.searchsorted(ids, END)], count)
    seen = (once + twice + more > 0)[of_before]
    keys, at = np.unique(_pair_keys(before, word), return_inverse=True)
    pair = _discounted(_pair_counts(model, keys), model.discounts)[at]
    total = np.where(seen, follows[of_before], 1)
    probability = np.where(seen, pair / total + taken[of_before] / total * alone[of_word], alone[of_word])
    return (count > 0)[of_word], base[of_word], np.log10(probability)


def language_model_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole texts; a null text is scored as an empty one, which has only its end.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the model
    has seen), ``base_score`` (log10 probability by smoothed single words) and ``score``
    (log10 probability by the model). Perplexity is ``10 ** (-score / n_tokens)``.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                before, word, sizes = _sequences(words)
                known, base, scores = _token_scores(model, before, word)
                firsts = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(x, firsts) for x in (known.astype(np.int64), base, scores)]
                ids = batch.column("doc_id").slice(words.first, len(sizes))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in (sizes, *sums))], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of those that aren't held out, about four fifths."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # Documents without an id are trained on.
    held_out: Column = F.coalesce(id_remainder("doc_id", 5) == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return language_model_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
