"""The language model against a plain version, and its training set."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from claimflow.llm import language_model
from claimflow.llm.language_model import document_perplexity, fit_language_model, language_model_scores


def discounts(counts):
    """Three discounts from how many counts are 1, 2, 3 and 4."""
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [
        min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) if n[k - 1] and n[k] else k / 2 for k in (1, 2, 3)
    ]


def plain_scores(texts):
    """Each text's log10 probability by an interpolated Kneser-Ney model of pairs, from dictionaries."""
    sequences = [["<s>", *(text or "").split(), "</s>"] for text in texts]
    pairs = Counter(p for s in sequences for p in zip(s, s[1:]))
    words = Counter(w for _, w in pairs)
    context = Counter()
    for (before, _), n in pairs.items():
        context[before] += n
    of_pairs, of_words = discounts(pairs.values()), discounts(words.values())
    taken = Counter()
    for (before, _), n in pairs.items():
        taken[before] += of_pairs[min(n, 3) - 1]
    left_over = sum(of_words[min(n, 3) - 1] for n in words.values()) / len(pairs)

    def chance(before, word):
        alone = (words[word] - of_words[min(words[word], 3) - 1]) / len(pairs) + left_over / (len(words) + 1)
        pair = pairs[before, word] - of_pairs[min(pairs[before, word], 3) - 1]
        return pair / context[before] + taken[before] / context[before] * alone

    return [sum(log10(chance(*p)) for p in zip(s, s[1:])) for s in sequences]


@pytest.mark.parametrize("part_bytes", [language_model.PART_BYTES, 20])
def test_scores_equal_a_plain_model(spark, monkeypatch, part_bytes):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(40))) for _ in range(80)]
    texts += [texts[0], None, "", "w1 " * 500]
    # Small parts make more files than a worker keeps open.
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model_scores(docs, fit_language_model(docs)).collect()}
    assert [scores[i] for i in range(len(texts))] == pytest.approx(plain_scores(texts))


def test_counts_beyond_32_bits_are_kept(tmp_path):
    pair = {"part": [0, 0], "before": [b"\x05" * 6] * 2, "word": [b"\x06" * 6] * 2, "count": [np.array([4_000_000_000], "<u4").tobytes()] * 2}
    words = language_model._pair_writer(str(tmp_path), 1)(language_model.pa.table(pair))
    language_model._word_writer(str(tmp_path))(words)
    assert language_model._mapped(str(tmp_path), "pairs", 0)[2].tolist() == [8_000_000_000]
    assert language_model._mapped(str(tmp_path), "words", 0)[1]["count"].tolist() == [0, 8_000_000_000]


def test_documents_without_an_id_are_trained_on(spark, tmp_path):
    rows = [(None, "one two three"), (None, "four"), *((i, f"word {i}") for i in range(20))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    scores = document_perplexity(spark, str(tmp_path)).collect()
    assert {r.train_tokens for r in scores} == {sum(r.n_tokens for r in scores if not r.held_out)}
    assert all(r.n_known == r.n_tokens for r in scores if r.doc_id is None)
