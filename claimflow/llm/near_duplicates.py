"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification.

A document's set holds its distinct five-word shingles. Two permutations sign it: one
scrambles the shingles, the other, circularly shifted by 0, 1, 2, ..., gives every
coordinate of the signature as a minimum (Li and Li, 2022). Documents that agree on one
band of coordinates are candidates, and a candidate pair is a link only when the full
sets, built again from both whole texts, are similar enough.

Groups of copies can be huge, so no group's pairs are written out. Equal sets become one
node first. Each bucket then probes its members against one leader, the links found join
nodes to components, and only nodes of different components are compared from then on.
The last step takes every pair that is still open, except those whose bitmaps prove that
they have too few common shingles, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claimflow.llm.tokens import WORD, grams, hashed_words, mix
from claimflow.operators.graph import checkpointed, connected_components, tasks_for

SHINGLE_WORDS = 5
# Documents are linked when 100 * |A and B| >= SIMILARITY_PERCENT * |A or B|.
SIMILARITY_PERCENT = 75
# At the threshold a pair shares no band with probability (1 - 0.75 ** 5) ** 32 = 0.02 %.
BANDS = 32
BAND_COORDINATES = 5
# All open pairs are compared once they are no more than this many for each bucket entry.
OPEN_PAIRS_PER_ENTRY = 4

_SLICE = 2048
_BITS = [f"bits_{i}" for i in range(32)]
_BITMAP_SCHEMA = StructType([StructField(c, LongType(), False) for c in ("node", "collisions", *_BITS)])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles; texts of under five words have one."""
    for words in hashed_words(texts):
        shingles = grams(words.hashes, SHINGLE_WORDS)
        for start, end in zip(words.starts.tolist(), words.ends.tolist()):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
            else:
                yield grams(words.hashes[start:end], end - start) if end > start else np.zeros(0, np.uint64)


def _permute(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def band_hashes(shingles: np.ndarray, bands: int = BANDS, coordinates: int = BAND_COORDINATES) -> np.ndarray:
    """One hash per band of the circulant MinHash signature of a set that isn't empty."""
    shifts = np.arange(bands * coordinates, dtype=np.uint32)
    scrambled = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    parts = [_permute(scrambled[i : i + _SLICE, None] + shifts).min(axis=0) for i in range(0, len(scrambled), _SLICE)]
    signature = np.minimum.reduce(parts).astype(np.uint64).reshape(bands, coordinates)
    out = np.arange(bands, dtype=np.uint64)
    for i in range(coordinates):
        out = mix(out + signature[:, i])
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            keys.append(mix(s).sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(s + np.uint64(1))).tobytes() if len(s) else None)
            bands.append(band_hashes(s).view(np.int64) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "row_key", "n_shingles", "set_key", "bands"],
        )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(shingle_sets(batch.column("text_u")), shingle_sets(batch.column("text_v")))
        linked = []
        for a, b in pairs:
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both))
        yield batch.select(["u", "v"]).filter(pa.array(linked, pa.bool_()))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per node, a bitmap of its shingle hashes and the number of shingles whose bit was taken."""
    size = 64 * len(_BITS)
    for batch in batches:
        maps, collisions = np.zeros((len(batch), size), np.uint8), []
        for row, shingles in zip(maps, shingle_sets(batch.column("text"))):
            row[shingles % np.uint64(size)] = 1
            collisions.append(len(shingles) - int(row.sum()))
        longs = np.packbits(maps, axis=1).view(np.int64)
        columns = [batch.column("node"), pa.array(collisions, pa.int64()), *(pa.array(np.ascontiguousarray(x)) for x in longs.T)]
        yield pa.RecordBatch.from_arrays(columns, names=_BITMAP_SCHEMA.names)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _similar_sizes(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= SIMILARITY_PERCENT * F.greatest(a, b)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``(u, v)`` pairs of nodes whose full shingle sets are similar enough."""
    with_u = pairs.join(texts.select(F.col("node").alias("u"), F.col("text").alias("text_u")), "u")
    with_both = with_u.join(texts.select(F.col("node").alias("v"), F.col("text").alias("text_v")), "v")
    return checkpointed(with_both.select("u", "v", "text_u", "text_v").mapInArrow(_confirm, "u long, v long"))


def _components(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``(node, component)`` of every node that is linked with another one."""
    spread = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("bucket")
    entries = checkpointed(spread.join(shared, "bucket").withColumn("component", F.col("node")))
    entries = entries.coalesce(tasks_for(entries.count()))
    wanted = nodes.select("node", "row_key").join(entries.select("node").distinct(), "node", "left_semi")
    rows = docs.select(_row_key().alias("row_key"), "text").join(wanted, "row_key")
    texts = checkpointed(rows.groupBy("node").agg(F.any_value("text").alias("text")))

    links, still_open, probe = None, float("inf"), 0
    while True:
        # Every probe draws other leaders; buckets with common members mostly draw the same one.
        leaders = entries.groupBy("bucket").agg(
            F.min_by(F.struct("node", "n", "component"), F.xxhash64("node", F.lit(probe))).alias("leader")
        )
        pairs = entries.join(leaders, "bucket").where(
            (F.col("component") != F.col("leader.component")) & _similar_sizes("n", "leader.n")
        )
        found = _links(pairs.select(F.col("leader.node").alias("u"), F.col("node").alias("v")).distinct(), texts)
        links = found if links is None else links.unionByName(found)
        components = checkpointed(connected_components(links))

        moved = entries.drop("component").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        apart = moved.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("k")).groupBy("bucket").agg(
            ((F.pow(F.sum("k"), F.lit(2)) - F.sum(F.col("k") * F.col("k"))) / 2).alias("open")
        )
        entries = checkpointed(moved.join(apart.where("open > 0").select("bucket"), "bucket"))
        before = still_open
        size, still_open = entries.count(), apart.agg(F.coalesce(F.sum("open"), F.lit(0.0))).first()[0]
        entries, probe = entries.coalesce(tasks_for(size)), probe + 1
        if still_open <= OPEN_PAIRS_PER_ENTRY * size or still_open > before / 2:
            break

    # Bitmaps of the open sets bound the overlap of a pair from above before any text is joined.
    open_texts = texts.join(entries.select("node").distinct(), "node", "left_semi")
    mine = checkpointed(entries.join(open_texts.mapInArrow(_bitmaps, _BITMAP_SCHEMA), "node"))
    theirs = mine.select("bucket", *(F.col(c).alias(f"other_{c}") for c in mine.columns if c != "bucket"))
    common_bits = reduce(add, (F.bit_count(F.col(c).bitwiseAND(F.col(f"other_{c}"))) for c in _BITS))
    most = common_bits + F.least("collisions", "other_collisions")
    rest = mine.join(theirs, "bucket").where(
        (F.col("component") < F.col("other_component"))
        & (100 * most >= SIMILARITY_PERCENT * (F.col("n") + F.col("other_n") - most))
    )
    pairs = rest.select(F.least("node", "other_node").alias("u"), F.greatest("node", "other_node").alias("v")).distinct()
    return connected_components(links.unionByName(_links(pairs, texts)))


def _grouped(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, row_key, n_shingles, its group and the group's smallest doc_id."""
    rows = docs.select("doc_id", "text", _row_key().alias("row_key"))
    signed = checkpointed(
        rows.mapInArrow(_sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, n_shingles long, set_key binary, bands array<long>")
    )
    nodes = checkpointed(
        signed.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    placed = nodes.join(_components(nodes, docs), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = placed.join(smallest, "component").select("set_key", "component", "component_id")
    return signed.drop("bands").join(by_set, "set_key", "left").select(
        "doc_id", "row_key", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents ``(doc_id, text, ...)`` that are linked, directly or through others.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id of its group) and ``kept`` (it is that document).
    Null, empty and blank texts have an empty set and are linked with nothing. Rows with
    equal texts are always in one group, repeated rows included. A row whose doc_id is
    null belongs to its group but is never the kept one. Other columns are ignored.
    """
    return _grouped(docs).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged.

    The document with the smallest doc_id stays, once if its row is repeated. Documents
    without words are all kept. A group in which every doc_id is null keeps one document.
    """
    groups = _grouped(docs).where("n_shingles > 0")
    smallest = F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    first = groups.groupBy("component").agg(smallest.alias("__row_key"))
    keyed = docs.withColumn("__row_key", _row_key())
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    one_each = keyed.where(has_words).join(first.select("__row_key"), "__row_key", "left_semi").dropDuplicates(["__row_key"])
    return one_each.unionByName(keyed.where(~has_words)).drop("__row_key")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
