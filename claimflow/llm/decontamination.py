"""Benchmark decontamination: find benchmark items in documents, small edits included.

CGK random walks (Chakraborty, Goldenberg and Koucky, 2016) turn the edit distance of two
word sequences into a Hamming distance: both are read by the same random walk, and a walk
that an edit has thrown off soon falls into step again. Repeated bit sampling then finds
windows of a document that agree with an item on some sample, and the edit distance of the
candidates decides. Windows with too few of the items' word pairs to hold any item within
its allowed distance are passed over before that, which loses none.

Items are compared by words without case and punctuation. In scripts that set no spaces between
words, such as Chinese, Japanese and Thai, each character counts as a word. Short items are
found by their exact sequence of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tokens import LETTERS, Words, grams, hashed_words, mix, text_bytes

# An item is found where the text differs from it by up to this share of its words.
EDIT_SHARE = 0.25
# Shorter items occur with small edits by chance, so by default only exact copies of them count.
EXACT_BELOW = 8
# Items looked for in one pass over the documents; bounds what is sent to the workers.
ITEMS_PER_PASS = 20_000

WALKS = 8
# Pairs of steps compared per walk.
SAMPLES = 24
_FILTER_BITS = 22
# Words of documents that may hold an item, gathered before they are embedded together.
WORDS_AT_ONCE = 4_000_000

_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
# Ideographic and full-width punctuation.
_WIDE_MARKS = r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{3030}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
# Bytes with which the characters of both begin in UTF-8.
_WIDE_BYTES = bytes([0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])


def _without_marks(texts: pa.Array) -> pa.Array:
    """The texts with spaces for Latin-1 and general punctuation and for Unicode spaces, such as no-break ones."""
    data, offsets = text_bytes(texts)
    data = np.append(data, np.zeros(2, np.uint8))
    two, three = np.flatnonzero(data == 0xC2), np.flatnonzero(data == 0xE2)
    # All of U+0080 to U+00BF but the letters among them, and U+2000 to U+207F.
    two = two[~np.isin(data[two + 1], (0xAA, 0xB5, 0xBA))]
    three = three[(data[three + 1] == 0x80) | (data[three + 1] == 0x81)]
    data[np.concatenate([two, two + 1, three, three + 1, three + 2])] = 0x20
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def compared_words(texts: pa.Array) -> Iterator[Words]:
    """Hashed words of all rows as items and documents are compared by them."""
    texts = _without_marks(texts)
    data = text_bytes(texts)[0].tobytes()
    if any(byte in data for byte in _WIDE_BYTES):
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()), _WIDE_MARKS, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \0 ")
    return hashed_words(texts, LETTERS)


def _advance(words: np.ndarray, walk: int, step: int) -> np.ndarray:
    """Whether that step of a walk moves on past each of the words."""
    salt = np.uint64(((walk << 20) + step) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    return ((words ^ salt) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(63)).astype(np.int64)


def embed(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int, walk: int) -> np.ndarray:
    """CGK embedding of the sequences between ``starts`` and ``ends``: one row of words per step."""
    at, out = starts.copy(), np.zeros((steps, len(starts)), np.uint64)
    for step in range(steps):
        inside = at < ends
        word = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0))
        out[step] = word
        at += _advance(word, walk, step) & inside
    return out


def _sample_keys(embedded: np.ndarray, walk: int) -> Iterator[np.ndarray]:
    """Per sample, a hash of two steps of each sequence."""
    steps = np.random.default_rng(walk).integers(0, len(embedded), (SAMPLES, 2))
    for sample, (a, b) in enumerate(steps):
        yield mix(mix(embedded[a] + np.uint64(walk * SAMPLES + sample)) + embedded[b])


def edit_distances(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Least word edits between each row of ``items`` and any part of the same row of ``texts``."""
    columns = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(items), len(columns)), np.int64)
    for i in range(items.shape[1]):
        changed = np.empty_like(row)
        changed[:, 0] = i + 1
        changed[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (texts != items[:, i : i + 1]))
        row = np.minimum.accumulate(changed - columns, axis=1) + columns
    return row.min(axis=1)


class _Group:
    """Items of similar length, with the samples that find them."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.shortest = min(len(words) for _, words in items)
        longest = max(len(words) for _, words in items)
        self.width = longest + math.floor(longest * EDIT_SHARE)
        self.pairs_needed = max(1, min(len(w) - 1 - 2 * math.floor(len(w) * EDIT_SHARE) for _, w in items))
        self.pairs = np.unique(np.concatenate([grams(words, 2) for _, words in items]))
        self.maybe = np.zeros(1 << _FILTER_BITS, np.bool_)
        self.maybe[self.pairs >> np.uint64(64 - _FILTER_BITS)] = True
        joined = np.concatenate([words for _, words in items])
        ends = np.cumsum([len(words) for _, words in items])
        starts = np.concatenate([[0], ends[:-1]])
        self.samples = []
        for walk in range(WALKS):
            for keys in _sample_keys(embed(joined, starts, ends, 2 * self.shortest, walk), walk):
                order = np.argsort(keys, kind="stable")
                self.samples.append((keys[order], order))

    def windows(self, pairs: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where windows begin that hold enough of the items' word pairs."""
        hits = np.flatnonzero(self.maybe[pairs >> np.uint64(64 - _FILTER_BITS)])
        hits = hits[self.pairs[np.minimum(np.searchsorted(self.pairs, pairs[hits]), len(self.pairs) - 1)] == pairs[hits]]
        if len(hits) < self.pairs_needed:
            return np.zeros(0, np.int64)
        last = hits[self.pairs_needed - 1 :]
        first = hits[: len(last)]
        near = np.flatnonzero(last - first < self.width)
        # Any window from width before the last pair to the first pair holds them all.
        low, high = np.maximum(last[near] - self.width + 1, 0), first[near] + 1
        change = np.zeros(len(pairs) + 2, np.int32)
        np.add.at(change, low, 1)
        np.add.at(change, high, -1)
        return np.flatnonzero(np.cumsum(change[:-1]) > 0)

    def candidates(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Distinct (item, start) that agree on at least one sample."""
        found, number = [np.zeros(0, np.int64)], 0
        for walk in range(WALKS):
            for keys in _sample_keys(embed(words, starts, ends, 2 * self.shortest, walk), walk):
                known, order = self.samples[number]
                number += 1
                low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, side="right")
                n = high - low
                hit = np.flatnonzero(n)
                n = n[hit]
                place = np.repeat(low[hit], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                found.append((order[place] << 40) + np.repeat(starts[hit], n))
        return np.unique(np.concatenate(found))

    def matches(self, words: np.ndarray, doc_starts: np.ndarray, doc_ends: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(document, item_id, first word, edits) of the items found in windows that begin at ``starts``."""
        row = np.searchsorted(doc_ends, starts, side="right")
        found = self.candidates(words, starts, doc_ends[row])
        item, start = found >> 40, found & ((1 << 40) - 1)
        for i in np.unique(item):
            item_id, own = self.items[i]
            allowed = math.floor(len(own) * EDIT_SHARE)
            at = start[item == i]
            row = np.searchsorted(doc_ends, at, side="right")
            # Candidates close to each other share one region of text.
            first = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(row) > 0)]))
            run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
            step = (at - at[first][run]) // max(1, allowed)
            keep = np.unique(run * (1 << 32) + step, return_index=True)[1]
            at, row = at[keep], row[keep]
            columns = at[:, None] + np.arange(-allowed, len(own) + 2 * allowed + 1)
            inside = (columns >= doc_starts[row][:, None]) & (columns < doc_ends[row][:, None])
            texts = np.where(inside, words[np.clip(columns, 0, len(words) - 1)], np.uint64(0))
            edits = edit_distances(np.broadcast_to(own, (len(at), len(own))), texts)
            for r in np.unique(row[edits <= allowed]):
                best = np.flatnonzero(row == r)[np.argmin(edits[row == r])]
                yield int(r), item_id, int(at[best] - doc_starts[r]), int(edits[best])


class _Phrases:
    """Short items of one length, found by the hash of all their words."""

    def __init__(self, size: int, items: list[tuple[int, np.ndarray]]):
        self.size = size
        self.items: dict[int, set[int]] = {}
        for item_id, words in items:
            self.items.setdefault(int(grams(words, size)[0]), set()).add(item_id)
        self.keys = np.array(sorted(self.items), np.uint64)
        self.maybe = np.zeros(1 << _FILTER_BITS, np.bool_)
        self.maybe[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, words: np.ndarray, doc_starts: np.ndarray, doc_ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item_id, first word, 0) of the items found in the rows of a batch, each where it first occurs."""
        keys = grams(words, self.size)
        at = np.flatnonzero(self.maybe[keys >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        row = np.searchsorted(doc_ends, at, side="right")
        found = (self.keys[place] == keys[at]) & (at + self.size <= doc_ends[row])
        at, place, row = at[found], place[found], row[found]
        for i in np.unique(row * len(self.keys) + place, return_index=True)[1]:
            for item_id in sorted(self.items[int(self.keys[place[i]])]):
                yield int(row[i]), item_id, int(at[i] - doc_starts[row[i]]), 0


def _groups(items: pa.Table, exact_below: int) -> list[_Group | _Phrases]:
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    short: dict[int, list[tuple[int, np.ndarray]]] = {}
    ids = items["item_id"].to_pylist()
    for w in compared_words(items["text"].combine_chunks()):
        for i, (start, end) in enumerate(zip(w.starts, w.ends), w.first):
            if end - start >= max(exact_below, 2):
                by_length.setdefault(int(math.log(end - start, 1.2)), []).append((ids[i], w.hashes[start:end]))
            elif end > start:
                short.setdefault(int(end - start), []).append((ids[i], w.hashes[start:end]))
    return [*(_Group(group) for group in by_length.values()), *(_Phrases(size, group) for size, group in short.items())]


def _passes(benchmark: DataFrame, exact_below: int) -> Iterator[list[_Group | _Phrases]]:
    """The items in groups, a bounded number for each pass over the documents."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    for i in range(passes):
        yield _groups(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).distinct().toArrow(), exact_below)


class _Gathered:
    """Documents that may hold an item of one group, kept until there are enough to search together."""

    def __init__(self, group: _Group):
        self.group = group
        self.clear()

    def clear(self) -> None:
        self.words, self.rows, self.sizes, self.starts, self.size = [], [], [], [], 0

    def add(self, w: Words, pairs: np.ndarray) -> None:
        starts = self.group.windows(pairs, w.ends)
        starts = starts[starts < w.ends[-1]]
        if not len(starts):
            return
        rows, place = np.unique(np.searchsorted(w.ends, starts, side="right"), return_inverse=True)
        sizes = w.ends[rows] - w.starts[rows]
        begins = np.cumsum(sizes) - sizes
        self.starts.append(starts - w.starts[rows][place] + begins[place] + self.size)
        self.words += [w.hashes[w.starts[r] : w.ends[r]] for r in rows]
        self.rows.append(rows + w.first)
        self.sizes.append(sizes)
        self.size += int(sizes.sum())

    def matches(self) -> Iterator[tuple[int, int, int, int]]:
        """(row, item_id, first word, edits) of the items found in the gathered documents, which are let go."""
        if self.size:
            rows, sizes = np.concatenate(self.rows), np.concatenate(self.sizes)
            ends = np.cumsum(sizes)
            for place, *match in self.group.matches(np.concatenate(self.words), ends - sizes, ends, np.concatenate(self.starts)):
                yield int(rows[place]), *match
        self.clear()


def _found(texts: pa.Array, groups: list[_Group | _Phrases]) -> Iterator[tuple[int, int, int, int]]:
    """(row, item_id, first word, edits) of every item in a batch of texts."""
    gathered = [_Gathered(group) for group in groups if isinstance(group, _Group)]
    phrases = [group for group in groups if isinstance(group, _Phrases)]
    for w in compared_words(texts):
        if len(w.hashes):
            pairs = np.append(grams(w.hashes, 2), np.uint64(0))
            pairs[w.ends[w.ends > 0] - 1] = 0
            for group in phrases:
                for row, *match in group.matches(w.hashes, w.starts, w.ends):
                    yield row + w.first, *match
            for documents in gathered:
                documents.add(w, pairs)
                if documents.size >= WORDS_AT_ONCE:
                    yield from documents.matches()
    for documents in gathered:
        yield from documents.matches()


def _finder(groups: list[_Group | _Phrases]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_found(batch.column("text"), groups))
            if rows:
                row, *columns = zip(*rows)
                ids = batch.column("doc_id").take(pa.array(row))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in columns)], names=["doc_id", "item_id", "first_word", "edits"])

    return find


def _cleaner(groups: list[_Group | _Phrases]):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(len(batch), np.bool_)
            keep[[row for row, *_ in _found(batch.column("text"), groups)]] = False
            yield batch.filter(pa.array(keep))

    return clean


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Benchmark items ``(item_id, text)`` that occur in documents ``(doc_id, text, ...)``.

    Returns one row per document row and item: ``doc_id``, ``item_id``, ``first_word`` (about
    where the passage begins, in words) and ``edits`` (word edits between passage and item).
    Null and empty texts hold nothing; items that are null or have no words are not looked for.
    Items are found with up to a quarter of their words edited; those of fewer than ``exact_below``
    words where all their words occur in order, unedited. Large benchmarks take several passes over
    the documents.
    """
    kind, found = docs.schema["doc_id"].dataType.simpleString(), []
    for groups in _passes(benchmark, exact_below):
        found.append(docs.select("doc_id", "text").mapInArrow(_finder(groups), f"doc_id {kind}, item_id long, first_word long, edits long"))
    return reduce(DataFrame.unionByName, found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, exact_below: int = EXACT_BELOW) -> DataFrame:
    """The documents that hold no benchmark item as :func:`benchmark_passages` finds them, all columns unchanged."""
    for groups in _passes(benchmark, exact_below):
        docs = docs.mapInArrow(_cleaner(groups), docs.schema)
    return docs


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_passages(docs, benchmark)
