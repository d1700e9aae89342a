"""Token counts of whole texts, tokenising every distinct word of the corpus once.

A byte-level tokenizer never joins a word to the white space after it, so texts can be cut
there into pre-tokens: white space and the word that follows. The corpus' distinct pre-tokens
are counted, and the library tokenises each of them once. A document's tokens are then its
pre-token frequencies times those counts; its ids never exist. The most frequent pre-tokens,
a bounded number, are sent to all workers, so they need no shuffle; the others are joined.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm.tokens import text_bytes
from claimflow.operators.graph import checkpointed

TOKEN_LIMIT = 512
# Pre-tokens sent to all workers, at most; about 10 bytes each.
FREQUENT = 1 << 20
# Bytes of text that a worker sums up at once. Its arrays take several times as much.
SUMMED_BYTES = 1 << 23

_SPACE = np.zeros(256, np.bool_)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII characters after which a text may be cut: all but white space and control characters.
_SOLID = np.arange(256) > 0x20
_SOLID[0x7F] = False


def read_tokenizer(path: str) -> str:
    """The JSON of a tokenizer file; raises for tokenizers whose words can't be counted apart."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    cut = spec["pre_tokenizer"] or {}
    byte_level = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
    plain = all(not t["lstrip"] and not t["rstrip"] and len(t["content"].split()) == 1 for t in spec["added_tokens"])
    if not byte_level or spec["normalizer"] or not plain:
        raise ValueError(f"{path} isn't a byte-level tokenizer that cuts texts at white space")
    return text


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pre-tokens of all texts in turn, and n + 1 bounds: text i has those from ``bounds[i]`` on.

    Joined, they are the texts again. A text isn't cut after Unicode white space such as U+00A0,
    which the tokenizer may join to the space that follows.
    """
    data, offsets = text_bytes(texts)
    space = _SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    last, second, third = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    # The first bytes of every white space character beyond ASCII, and of some others.
    wide = (second == 0xC2) | ((third == 0xE2) & (second <= 0x81)) | ((third == 0xE3) & (second == 0x80))
    wide |= (third == 0xE1) & ((second == 0x9A) | (second == 0xA0))
    at = at[np.where(last < 0x80, _SOLID[last], ~wide)]
    begins = np.union1d(at, offsets[:-1][offsets[:-1] < offsets[1:]]).astype(np.int64)
    ends = pa.py_buffer(np.append(begins, len(data)).astype(np.int64))
    pieces = pa.LargeStringArray.from_buffers(len(begins), ends, pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(begins, offsets)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pc.value_counts(pre_tokens(batch.column("text"))[0])
        yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], names=["piece", "n"])


def _tokenised(spec: str):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _tokenizer(spec).encode_batch_fast(batch.column("piece").to_pylist(), add_special_tokens=False)
            yield batch.append_column("tokens", pa.array([len(x) for x in found], pa.int64()))

    return tokenise


def _least_frequency(words: DataFrame, most: int) -> int:
    """Frequency from which on there are at most ``most`` pre-tokens, up to an eighth of a doubling."""
    steps = words.groupBy(F.ceil(8 * F.log2("n")).alias("step")).agg(F.count("*").alias("words")).orderBy(F.col("step").desc())
    total, least = 0, None
    for step, n in steps.collect():
        total += n
        if total > most:
            break
        least = step
    return 1 << 62 if least is None else int(2 ** ((least - 1) / 8)) + 1 if least else 1


def in_slices(batches: Iterator[pa.RecordBatch], most: int = SUMMED_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows in order, in batches of about ``most`` bytes, or of one row where that is longer."""
    for batch in batches:
        start = 0
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        while start < len(batch):
            done = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, done + most, side="right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def _summed(frequent: pa.Table):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bytes and tokens of each text, its rare pre-tokens left out but listed with their frequencies."""
        words, tokens = frequent["piece"].combine_chunks().cast(pa.large_string()), np.append(frequent["tokens"].to_numpy(), 0)
        for batch in in_slices(batches):
            pieces, bounds = pre_tokens(batch.column("text"))
            pieces = pieces.dictionary_encode()
            place, distinct = pieces.indices.to_numpy(), len(pieces.dictionary)
            known = pc.fill_null(pc.index_in(pieces.dictionary, words), len(words)).to_numpy()
            sums = np.append(0, np.cumsum(tokens[known][place]))
            rare = np.flatnonzero((known == len(words))[place])
            row = np.searchsorted(bounds, rare, side="right") - 1
            keys, times = np.unique(row * max(distinct, 1) + place[rare], return_counts=True)
            row, piece = np.divmod(keys, max(distinct, 1))
            lists = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32())
            rare_pieces = pieces.dictionary.take(pa.array(piece, pa.int64())).cast(pa.string())
            columns = [
                batch.column("doc_id"), pa.array(np.diff(text_bytes(batch.column("text"))[1])), pa.array(sums[bounds[1:]] - sums[bounds[:-1]]),
                pa.ListArray.from_arrays(lists, rare_pieces), pa.ListArray.from_arrays(lists, pa.array(times, pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "known", "piece", "times"])

    return add_up


def token_counts(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``(doc_id, text, ...)``.

    ``tokenizer`` is the JSON that :func:`read_tokenizer` returns. Counts equal those of the
    library for the whole text, without tokens that it adds around texts; strings of special
    tokens inside texts count as one token. Null and empty texts have none. Repeated rows each
    have their row in the result, and null doc_ids stay null.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("text").mapInArrow(_counted, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    words = checkpointed(pieces.mapInArrow(_tokenised(tokenizer), "piece string, n long, tokens long"))
    least = _least_frequency(words, frequent)
    common = words.where(F.col("n") >= least).select("piece", "tokens").toArrow()
    fields = f"doc_id {kind}, n_bytes long, known long, piece array<string>, times array<long>"
    # The checkpoint fixes the order of the rows, so that their numbers hold in both uses below.
    rows = checkpointed(docs.select("doc_id", "text").mapInArrow(_summed(common), fields)).withColumn("row", F.monotonically_increasing_id())
    rare = rows.select("row", F.explode(F.arrays_zip("piece", "times")).alias("pair")).select("row", "pair.*")
    others = (
        rare.join(words.where(F.col("n") < least).select("piece", "tokens"), "piece")
        .groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("others"))
    )
    return rows.select("row", "doc_id", "n_bytes", "known").join(others, "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("others", F.lit(0))).alias("n_tokens")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
