"""Document operators on small made-up texts, against brute force and exact answers."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimflow.llm import decontamination, language_model, mixing, near_duplicates, quality, sharding, toxicity
from claimflow.llm.tokens import hashed_words

SCHEMA = "doc_id long, text string, source string, node string"


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]


def made_up_texts(seed=1, n=60):
    """Random words, copies with a few words changed, exact copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("a", "eo", "ié", "u,", "O.")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(n)]
    for base in texts[:15]:
        for changes in (1, 2, 5):
            changed = base.split()
            for _ in range(changes):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
    return [*texts, texts[0], texts[0].upper(), "", None, " \n\t", "one", "ONE ", "x" * 3_000_000 + " y z", " ".join(vocabulary * 900)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1009, t, f"s{i % 4}" if i % 9 else None, "extra") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "a text without an id", "s1", None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_are_those_of_the_pattern():
    texts = made_up_texts()
    seen = {}
    for batch in hashed_words(pa.array(texts)):
        for i, (start, end) in enumerate(zip(batch.starts, batch.ends), batch.first):
            own = words(texts[i])
            assert end - start == len(own)
            for word, key in zip(own, batch.hashes[start:end].tolist()):
                assert seen.setdefault(word, key) == key
    assert len(set(seen.values())) == len(seen)


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        w = words(r.text)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group[root(i)] = root(j)
    expected = []
    for i, r in enumerate(rows):
        ids = [rows[j].doc_id for j in range(len(rows)) if root(j) == root(i) and rows[j].doc_id is not None]
        least = min(ids, default=None)
        expected.append((r.doc_id, len(sets[i]), least, r.doc_id is not None and r.doc_id == least))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = [tuple(r) for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(got, key=key) == sorted(expected, key=key)

    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    blank = sum(not s for s in sets)
    assert kept.count() == blank + len({root(i) for i, s in enumerate(sets) if s})


def test_language_model_sums_to_one_and_knows_its_tokens(spark, docs):
    model = language_model.fit_language_model(docs)
    tokens = [w for r in docs.collect() for w in [*words(r.text), None]]
    assert model.tokens == len(tokens) and model.words == len(set(tokens))
    scores = language_model.language_model_scores(docs, model).collect()
    assert len(scores) == docs.count()
    assert all(r.n_known == r.n_tokens and r.score <= 0 for r in scores)
    # After any word, the probabilities of all known words, the end and one unknown word make 1.
    known = sorted({w for w in tokens if w})
    ids = np.concatenate([b.hashes for b in hashed_words(pa.array([*known, "neverseen"]))]) >> np.uint64(16)
    following = np.append(ids, np.uint64(language_model.END))
    for before in (ids[0], ids[-1], np.uint64(language_model.START)):
        _, _, log10 = language_model._token_scores(model, np.full(len(following), before), following)
        assert (10**log10).sum() == pytest.approx(1)


def test_planted_passages_are_found_and_others_are_not(spark, docs):
    rng = random.Random(5)
    # Benchmark items and the passages made of them are invented for this test.
    items = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (9, 14, 25, 40, 58)]
    planted, expected = [], set()
    for i, item in enumerate(items):
        for edits in range(int(len(item) * 0.15) + 1):
            own = list(item)
            for at in rng.sample(range(len(own)), edits):
                own[at] = "changed"
            doc_id = 5000 + 100 * i + edits
            planted.append((doc_id, "Before it, " + " ".join(own).upper() + ". after it", "s", None))
            expected.add((doc_id, i))
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (9, None), (10, "too short"), (None, "x")], "item_id long, text string")
    everything = docs.unionByName(spark.createDataFrame(planted, SCHEMA))
    found = decontamination.benchmark_passages(everything, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.edits <= r.doc_id % 100 for r in found)
    assert decontamination.without_benchmark(everything, benchmark).count() == docs.count()


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 and r["size"] == len(words(r.text)) for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 2 * sum(r["size"] for r in own) + 1e-6
        assert abs(sum(r.copies * r["size"] for r in own) - target) <= max(r["size"] for r in own) / 2 + 1e-6
    again = mixing.mix_sources(docs.repartition(3))
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_excess_is_shared_until_no_source_is_above_its_cap(spark):
    sizes = {"a": 10, "b": 1000, "c": 300, "d": 5, "e": 0}
    left, target = dict(zip(sizes, (5, 2, 1, 5, 2))), {}
    budget = 1.5 * sum(sizes.values())
    while True:
        share = {s: budget * w / sum(left.values()) for s, w in left.items()}
        full = [s for s in left if share[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * sizes[s]
            budget -= target[s]
            del left[s]
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(target | share)


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shard_rows(docs, shards=8).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count() and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_hypergeometric_draws_follow_the_distribution(spark):
    uniform = (F.col("id") + 0.5) / 2000
    draws = spark.range(2000).select(sharding.hypergeometric(F.lit(100), F.lit(30), F.lit(20), uniform).alias("k")).toPandas().k
    # Mean and variance of drawing 20 of 100 items, 30 of them marked.
    assert draws.mean() == pytest.approx(6, abs=0.02)
    assert draws.var() == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.02)


def test_classifiers_hold_out_accuracy(spark):
    rng = random.Random(3)
    # Invented prose, junk and insults.
    plain = lambda: " ".join(rng.choice(["sun", "rain", "wind", "cloud", "storm", "river"]) + rng.choice(["", "", ",", "."]) for _ in range(rng.randint(5, 60)))
    rows, marks = [], []
    for i in range(600):
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        text = plain() if good else plain().replace(" ", " ### ").upper()
        rows.append((i, text + (". you zorgling fool! " + plain() if toxic else ""), None, None))
        marks.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (9001, None, None, None), (9002, "", None, None), (None, "no id", None, None)], SCHEMA)
    labels = spark.createDataFrame([*marks, (9001, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    held_out, truth = F.col("doc_id") % 3 == 1, {m[0]: m[1:] for m in marks}
    good = quality.quality_scores(docs, quality.fit_quality(docs, labels, held_out)).collect()
    toxic = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels, held_out)).collect()
    for place, scores in enumerate((good, toxic)):
        assert len(scores) == 603 and all(0 <= r.score <= 1 for r in scores)
        own = [r for r in scores if r.doc_id in truth and r.doc_id % 3 == 1]
        assert sum((r.score >= 0.5) == truth[r.doc_id][place] for r in own) >= 0.97 * len(own)
    texts = {r[0]: r[1] for r in rows}
    spans = [texts[r.doc_id].encode()[s.start : s.end].decode() for r in toxic for s in r.offending if r.doc_id in texts]
    assert spans and sum("zorgling" in s for s in spans) >= 0.95 * len(spans)


def test_empty_tables_give_empty_results(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    never = F.lit(False)
    for result in (
        near_duplicates.near_duplicates(nothing),
        near_duplicates.without_near_duplicates(nothing),
        quality.quality_scores(nothing, quality.fit_quality(nothing, labels, never)),
        toxicity.toxicity_scores(nothing, toxicity.fit_toxicity(nothing, labels, never)),
        language_model.language_model_scores(nothing, language_model.fit_language_model(nothing)),
        decontamination.benchmark_passages(nothing, benchmark),
        mixing.mix_sources(nothing),
        sharding.shard_rows(nothing),
    ):
        assert result.count() == 0
