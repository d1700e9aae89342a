"""Periodic runs: stretches of text that repeat the same words over and over.

Within a document, suffixes that share a long prefix form classes. Uniting them by decreasing
common prefix (LCP), as Kruskal's algorithm does with edges, and keeping every class's positions
in order shows each run once: when two positions become neighbours in their class, at a
distance within the LCP, the words between them repeat. The LCP then gives the run's length.

Only words that begin a phrase which occurs again in the document can be part of this, so the
others are left out first. Suffixes are sorted for many documents at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tokens import mix

# A run has at least this many words, and its period fits into it this many times.
MIN_WORDS = 24
MIN_REPEATS = 3
# Text searched at once, longer documents aside.
GROUP_BYTES = 4 << 20


def _least_repeat() -> int:
    """Words that any run shares with itself when shifted by its period, at least."""
    return min(max(MIN_WORDS, MIN_REPEATS * q) - q for q in range(1, MIN_WORDS + 1))


def _repeated(words: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """Places of all words in phrases of ``size`` words that occur more than once in their document."""
    phrase, have = mix(words.astype(np.uint64) + (document.astype(np.uint64) << np.uint64(32))), 1
    while have < size:
        step = min(have, size - have)
        phrase = mix(phrase[:-step] * np.uint64(0x9E3779B97F4A7C15) + phrase[step:]) if len(phrase) > step else phrase[:0]
        have += step
    order = np.argsort(phrase)
    same = phrase[order[1:]] == phrase[order[:-1]]
    begins = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change = np.zeros(len(words) + 1, np.int64)
    change[begins] += 1
    np.subtract.at(change, begins + size, 1)
    return np.flatnonzero(np.cumsum(change[:-1]))


def _ranks(text: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the order of all suffixes by that many first words; the last has no ties."""
    ranks, step = [np.unique(text, return_inverse=True)[1].astype(np.int64)], 1
    while ranks[-1].max() + 1 < len(text):
        following = np.zeros(len(text), np.int64)
        following[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (len(text) + 1) + following, return_inverse=True)[1])
        step *= 2
    return ranks


def _neighbours(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes next to each other in sorted order with their LCP, if that is ``least`` or more, longest first."""
    ranks = _ranks(text)
    order = np.empty(len(text), np.int64)
    order[ranks[-1]] = np.arange(len(text))
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        common += (ranks[level][a + common] == ranks[level][b + common]).astype(np.int64) << level
    long = np.flatnonzero(common >= least)
    long = long[np.argsort(-common[long], kind="stable")]
    return a[long], b[long], common[long]


def _seeds(a: list[int], b: list[int], common: list[int]) -> list[tuple[int, int, int]]:
    """(position, distance, LCP) where positions become neighbours in a class within their LCP."""
    parent: dict[int, int] = {}
    classes: dict[int, list[int]] = {}
    found = []

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for x, y, shared in zip(a, b, common):
        x, y = root(x), root(y)
        large, small = classes.pop(x, None) or [x], classes.pop(y, None) or [y]
        if len(large) < len(small):
            x, y, large, small = y, x, small, large
        for position in small:
            at = bisect_left(large, position)
            if at and position - large[at - 1] <= shared:
                found.append((large[at - 1], position - large[at - 1], shared))
            if at < len(large) and large[at] - position <= shared:
                found.append((position, large[at] - position, shared))
        if len(small) == 1:
            large.insert(bisect_left(large, small[0]), small[0])
        else:
            # Sorting two sorted lists only merges them.
            large += small
            large.sort()
        parent[y] = x
        classes[x] = large
    return found


def find_runs(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """All runs as rows of (first word, length, period), by first word and period.

    ``words`` are numbers below 2 ** 32 that stand for the words of all documents in turn;
    ``document`` has each word's document. No run crosses documents.
    """
    least = _least_repeat()
    kept = _repeated(words, document, least)
    if not len(kept):
        return np.zeros((0, 3), np.int64)
    # Gaps and document ends become words of their own, which nothing shares.
    gaps = np.flatnonzero((np.diff(kept) > 1) | (np.diff(document[kept]) > 0)) + 1
    gaps = np.append(gaps, len(kept))
    text = np.insert((document[kept].astype(np.int64) << 32) + words[kept], gaps, -1 - np.arange(len(gaps)))
    place = np.insert(kept, gaps, -1)
    seeds = _seeds(*(x.tolist() for x in _neighbours(text, least)))
    if not seeds:
        return np.zeros((0, 3), np.int64)
    at, period, common = np.array(seeds, np.int64).T
    length = common + period
    # A run begins where the word before doesn't repeat.
    first = (at == 0) | (text[at - 1] != text[at - 1 + period])
    fits = first & (length >= np.maximum(MIN_WORDS, MIN_REPEATS * period))
    runs = np.column_stack([place[at[fits]], length[fits], period[fits]])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Classes that are united step by step can also show multiples of a run's period.
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, in groups of texts of bounded size."""
    group, size = [], 0
    for text in texts:
        # Splitting bytes cuts at ASCII white space alone.
        data = (text.as_py() or "").encode()
        group.append(data.split())
        size += len(data)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    yield group


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, collapsed = [], []
        runs_of = []
        for group in _groups(batch.column("text")):
            sizes = np.array([len(words) for words in group], np.int64)
            every = [word for words in group for word in words]
            numbers = pa.array(every, pa.large_binary()).dictionary_encode().indices.to_numpy()
            runs = find_runs(numbers, np.repeat(np.arange(len(group)), sizes))
            begins = np.cumsum(sizes) - sizes
            owner = np.searchsorted(begins + sizes, runs[:, 0], side="right")
            change = np.zeros(len(every) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.subtract.at(change, runs[:, 0] + runs[:, 1], 1)
            dropped = np.cumsum(change[:-1]) > 0
            repeats = set(owner.tolist())
            for i, words in enumerate(group):
                if i in repeats:
                    words = [word for word, drop in zip(words, dropped[begins[i] : begins[i] + sizes[i]].tolist()) if not drop]
                collapsed.append(b" ".join(words))
            starts.append(np.bincount(owner, minlength=len(group)))
            runs_of.append(np.column_stack([runs[:, 0] - begins[owner], runs[:, 1:]]) if len(runs) else runs)
        offsets = pa.array(np.append(0, np.cumsum(np.concatenate(starts))), pa.int32())
        fields = [pa.array(column) for column in np.concatenate(runs_of).T]
        runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, names=["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs in every row of ``(doc_id, text, ...)`` and the text with each cut down to its first period.

    Words are separated by ASCII white space and compared exactly. A run is a stretch of at least
    ``MIN_WORDS`` words in which words one period apart are equal, at least ``MIN_REPEATS`` periods
    long, with the smallest such period, and as long as possible. Returns ``doc_id``, ``runs``
    (array of ``start``, the number of its first word from 0, ``length`` and ``period`` in words,
    in this order) and ``collapsed``, the words left, joined by single spaces. Null and empty texts
    have no runs and an empty ``collapsed``. A document is searched as a whole in one task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start:long,length:long,period:long>>"
    return docs.select("doc_id", "text").mapInArrow(_collapse, f"doc_id {kind}, runs {runs}, collapsed string")


def most_repeated(runs: str) -> Column:
    """The run that repeats its period most often, compared exactly; the first of equals, null without runs."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.aggregate(runs, nothing, lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the most repeated one and digests of all runs and of the collapsed text, per document."""
    found = periodic_runs(docs).withColumn("most", most_repeated("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
