"""Token counts against the library's own encoding of whole texts."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimflow.llm.token_counts import in_slices, read_tokenizer, token_counts


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_counts_equal_the_library_on_odd_texts(spark, tokenizer_path):
    # Texts made up for this test: every kind of white space, marks, special strings and scripts.
    bits = [" ", "  ", "\n", "\n\n ", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u180e", "\u200b", "\u1680", "\x7f", "\x00"]
    bits += ["word", "Word", "it's", "we'll", "''", "12", "3.5", "é", "naïve", "”", "—", "月亮", "ไทย", "🙂", "<|endoftext|>", "<|end", "...", "#"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(3000)]
    texts += [None, "", " ", "  x", "a" * 5000, "one two " * 20000, *["same text here"] * 50]
    rows = [(i if i % 7 else None, text, "known") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    library = Tokenizer.from_file(tokenizer_path)
    size = lambda text: len(library.encode(text or "", add_special_tokens=False))
    expected = sorted((i or -1, len((text or "").encode()), size(text)) for i, text, _ in rows)
    for frequent in (1 << 20, 20, 0):
        got = token_counts(docs, read_tokenizer(tokenizer_path), frequent).collect()
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got) == expected
    assert token_counts(docs.limit(0), read_tokenizer(tokenizer_path)).count() == 0


def test_tokenizers_that_join_words_are_refused(tokenizer_path):
    with pytest.raises(ValueError, match="white space"):
        read_tokenizer(os.path.join(os.path.dirname(tokenizer_path), "word_bpe_49k.json"))


def test_large_batches_are_summed_in_slices():
    texts = ["abc", None, "é" * 9, "", "abcdef", "abcd", "x" * 30, "y"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    parts = [part.column("text").to_pylist() for part in in_slices(iter([batch, batch.slice(0, 0)]), 10)]
    assert sum(parts, []) == texts
    assert all(len(part) == 1 or sum(len((t or "").encode()) for t in part) <= 10 for part in parts)
