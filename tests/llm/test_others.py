"""URL filter, vector search and chat formatting on small made-up rows."""

import math
import random

import numpy as np

from claimflow.llm import vector_search
from claimflow.llm.chat_format import PART_TURNS, rotate_perspectives
from claimflow.llm.url_filter import judge_urls
from claimflow.llm.vector_search import top_matches


def test_longest_rule_wins_and_malformed_urls_are_judged(spark):
    urls = [
        ("http://A.Example.ORG/es/1?x=/fr/", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("https://x.com/de/", "x.com", "/de/", "com/de/", "block"),
        ("https://x.com", "x.com", "", None, None),
        ("no address", "", "", None, None),
        (None, "", "", None, None),
        ("", "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, u[0], "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = sorted(judge_urls(pages).collect())
    for row, (_, host, path, rule, verdict) in zip(got, urls, strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0


def test_hosts_with_many_blocked_pages_are_blocked(spark):
    pages = [f"https://bad.com/de/{i}" for i in range(60)] + [f"https://good.com/fr/{i}" for i in range(60)]
    pages += ["https://bad.com/en/", "https://good.com/en/", "https://new.net/"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(frame).collect()}
    assert [verdicts[i] for i in (120, 121, 122)] == ["block", "allow", "allow"]


def test_best_matches_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(12)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(30)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [math.nan] * 12), (1003, [math.inf] * 12), (None, [1.0] * 12), (1004, [0.5, -0.5])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    known = [*rows, (1004, [0.5, -0.5] + [0.0] * 10)]
    ids, vectors = np.array([r[0] for r in known]), np.floor(np.array([r[1] for r in known]) * 256).astype(int)
    expected = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores, others = vectors @ vectors[i], np.flatnonzero(ids != ids[i])
        best = others[np.lexsort((ids[others], -scores[others]))][:5]
        expected += [(ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, top_matches(frame, frame.where("vec_id % 20 = 0")).collect())) == sorted(expected)
    assert top_matches(frame.limit(0), frame.limit(0)).count() == 0


def test_matches_of_many_blocks_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SMALLEST_BLOCK", 50)
    monkeypatch.setattr(vector_search, "LARGEST_BLOCK", 50)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (300, 8))
    ids = np.arange(300)
    # One row is repeated more often than a query has matches, another one twice.
    ids, vectors = np.concatenate([ids, [7] * 90, [8]]), np.concatenate([vectors, [vectors[7]] * 90, [vectors[8]]])
    frame = spark.createDataFrame([(int(i), (v / 256).tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    expected = []
    for i in range(0, 300, 3):
        scores, others = vectors @ vectors[i], np.flatnonzero(ids != i)
        best = others[np.lexsort((ids[others], -scores[others]))][:5]
        expected += [(i, rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, top_matches(frame, frame.where("vec_id % 3 = 0")).collect())) == expected


def test_each_participant_is_the_assistant_once(spark):
    # A conversation invented for this test.
    said = [("system", "Be kind"), ("ann", "Hi <|end|>"), ("bob", "Hello"), (None, "Who?"), ("ann", None)]
    turns = [(1, i * 100, s, t, "x") for i, (s, t) in enumerate(said)]
    turns += [turns[1], (1, None, "bob", "late", "x"), (2, 0, "system", "alone", "x"), (None, 0, "ann", "", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part string")
    parts = sorted(rotate_perspectives(frame).where("conv_id = 1").collect(), key=lambda r: (r.perspective, r.part))
    dialogue, learnt = {}, {}
    for r in parts:
        dialogue[r.perspective] = dialogue.get(r.perspective, "") + r.text
        learnt.setdefault(r.perspective, []).extend(r.text[m.start : m.end] for m in r.masks)
    end = "<|end|>\n"
    assert learnt == {"ann": ["Hi <||end|>" + end, end], "bob": ["Hello" + end, "late" + end], "unknown": ["Who?" + end]}
    assert dialogue["bob"] == (
        f"<|system|>\nBe kind{end}<|user ann|>\nHi <||end|>{end}<|assistant|>\nHello{end}<|user unknown|>\nWho?{end}<|user ann|>\n{end}<|assistant|>\nlate{end}"
    )
    assert rotate_perspectives(frame).where("conv_id = 2").count() == 0
    assert rotate_perspectives(frame.limit(0)).count() == 0


def test_repeated_and_missing_turn_numbers_stay_in_bounded_rows(spark):
    # Turns invented for this test: most of them share the number 7 or have none.
    turns = [(1, 7, "ann", f"same {i}") for i in range(2000)] + [(1, None, "ann", f"none {i}") for i in range(2000)]
    turns += [(1, i, "bob", f"turn {i}") for i in range(20)] + [(2, i // 2, "ann", f"{i:04}") for i in range(600)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = sorted(rotate_perspectives(frame).collect(), key=lambda r: (r.conv_id, r.perspective, r.part, r.piece))
    assert max(r.text.count("<|end|>") for r in rows) <= 2 * PART_TURNS
    said = {}
    for r in rows:
        said.setdefault((r.conv_id, r.perspective), []).extend(r.text.split("\n")[1::2])
    said = {k: [t.removesuffix("<|end|>") for t in v] for k, v in said.items()}
    assert said[2, "ann"] == [f"{i:04}" for i in range(600)]
    for person in ("ann", "bob"):
        got = said[1, person]
        assert sorted(got) == sorted(t[3] for t in turns if t[0] == 1)
        assert got[:7] == [f"turn {i}" for i in range(7)] and got[2008:2020] == [f"turn {i}" for i in range(8, 20)]
        assert all(t.startswith("none") for t in got[2020:])


def test_turns_without_a_conversation_are_dialogues_of_their_own(spark):
    # Turns invented for this test.
    turns = [(None, 0, "ann", "Hi"), (None, 0, "ann", "Hi"), (None, None, None, "Who?"), (None, 1, "system", "Be kind"), (3, 0, "bob", "Hello")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = sorted((r.perspective, r.text, len(r.masks)) for r in rotate_perspectives(frame).where("conv_id IS NULL").collect())
    said = [("ann", "Hi"), ("ann", "Hi"), ("unknown", "Who?")]
    assert got == [(who, f"<|assistant|>\n{text}<|end|>\n", 1) for who, text in said]
