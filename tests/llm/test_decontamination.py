"""Short benchmark items and scripts without spaces, on small made-up rows."""

import random

from claimflow.llm.decontamination import benchmark_passages, without_benchmark


def test_short_items_and_scripts_without_spaces_are_found(spark):
    # Items and documents invented for this test.
    items = [(1, "Name the largest moon"), (2, "月亮是地球唯一的天然卫星，它绕着地球转"), (3, "四季"), (4, "!?"), (5, None), (6, "name the LARGEST moon!")]
    docs = [
        (10, "Please name the largest moon. Name the largest moon."),
        (11, "Name the largest"),
        (12, "moon of Saturn"),
        (13, "大家都知道月亮是地球唯一的天然卫星。它绕着太阳转。"),
        (14, "春夏秋冬四季分明"),
        (15, "Name the very largest moon !?"),
        (16, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    found = sorted((r.doc_id, r.item_id, r.edits) for r in benchmark_passages(frame, benchmark).collect())
    assert found == [(10, 1, 0), (10, 6, 0), (13, 2, 2), (14, 3, 0)]
    assert sorted(r.doc_id for r in without_benchmark(frame, benchmark).collect()) == [11, 12, 15, 16]


def edited(words, edits, rng):
    """The words after that many replacements, insertions and deletions at different places."""
    out = list(words)
    for at in sorted(rng.sample(range(len(words)), edits), reverse=True):
        out[at : at + 1] = rng.choice([[], ["new"], [out[at], "more"]])
    return out


def test_items_are_found_up_to_the_full_edit_share(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=size))) for i, size in enumerate([8, 9, 12, 20, 40, 80] * 25)]
    docs, hidden = [], set()
    for item, text in items:
        words = text.split()
        for edits in {0, len(words) // 8, len(words) // 4}:
            around = [rng.choices(vocabulary, k=rng.randrange(60)) for _ in range(2)]
            hidden.add((len(docs), item))
            docs.append((len(docs), " ".join(around[0] + edited(words, edits, rng) + around[1])))
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(2)
    found = benchmark_passages(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} <= hidden
    assert len(found) >= 0.99 * len(hidden)
    assert all(4 * r.edits <= len(items[r.item_id][1].split()) for r in found)


def test_typographic_spaces_and_marks_separate_words(spark):
    # Texts made up for this test.
    item = "Which \u201cmoon\u201d of Saturn has lakes - and why does it have them?"
    copies = [item.replace(" ", space) for space in ("\u00a0", "\u2009", "\u202f")] + [item.replace("\u201c", '"').replace("\u201d", '"').replace(" - ", "\u2014")]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted((r.doc_id, r.edits) for r in benchmark_passages(docs, benchmark).collect()) == [(i, 0) for i in range(4)]
    short = spark.createDataFrame([(1, "name the largest moon")], "item_id long, text string")
    near = spark.createDataFrame([(1, "please name the biggest moon")], "doc_id long, text string")
    assert benchmark_passages(near, short).count() == 0 and benchmark_passages(near, short, exact_below=4).count() == 1
