"""Periodic runs against a search over every period."""

import random
from fractions import Fraction

import numpy as np

from claimflow.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, find_runs, periodic_runs, run_digests


def runs_of(words):
    """(start, length, period) of all runs, by start and period."""
    found = {}
    for period in range(1, len(words) // MIN_REPEATS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(MIN_WORDS, MIN_REPEATS * period):
                # A multiple of a run's period spans the same words.
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = [rng.randrange(rng.choice([2, 3, 30])) for _ in range(rng.randrange(50))]
    for _ in range(rng.randrange(4)):
        phrase = [rng.randrange(rng.choice([1, 2, 5, 50])) for _ in range(rng.randrange(1, 25))]
        words += (phrase * 12)[: rng.randrange(1, 12 * len(phrase))] + [rng.randrange(50) for _ in range(rng.randrange(3))]
    return words


def test_runs_of_several_documents_equal_brute_force():
    rng = random.Random(1)
    found = 0
    for _ in range(400):
        documents = [random_words(rng) for _ in range(3)]
        begins = np.cumsum([0, *(len(d) for d in documents)])
        expected = [(s + b, n, p) for d, b in zip(documents, begins) for s, n, p in runs_of(d)]
        document = np.repeat(np.arange(3), [len(d) for d in documents])
        assert list(map(tuple, find_runs(np.array(sum(documents, []), np.int64), document).tolist())) == expected
        found += len(expected)
    assert found > 500


def test_texts_are_cut_down_to_one_period(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{w}" for w in random_words(rng)) for _ in range(60)]
    # Texts made up for this test.
    texts += [None, "", " \n", "No  run\there", "x " * 30000, "la " * 23, "la " * 24, "a b " * 24, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert len(rows) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 30000, 1)] if len(words) == 30000 else runs_of(words)
        dropped = {w for s, n, p in runs for w in range(s + p, s + n)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        assert tuple(digests[i])[1:5] == (len(runs), *most)
    assert periodic_runs(docs.limit(0)).count() == 0
