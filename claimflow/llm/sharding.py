"""Uniform shuffle into shards of equal row counts by a hypergeometric communication matrix.

Rows lie in parts. How many rows go from each part to each shard is drawn first, as a
uniform permutation of all rows would have it, with every shard's size fixed. Then each part
is permuted and dealt out by those counts, and each shard permuted again. Parts and the
slices of shards have about ``PART_ROWS`` rows, so no task sorts a whole shard, unless one
row is repeated so often: copies equal in doc_id and text share a part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
PART_ROWS = 50_000
# Each node of the tree of parts has up to 2 ** FAN_OUT_BITS children.
FAN_OUT_BITS = 6


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _log_factorial(n: Column) -> Column:
    x = F.greatest(n, F.lit(1)).cast("double")
    stirling = x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n < 2, 0.0).otherwise(stirling)


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` out of ``total`` items are marked, by inversion of the distribution.

    Counts over eight standard deviations from the mean, which have no weight in double
    precision, are passed over.
    """

    def invert(a: Column) -> Column:
        n, k, d = a["n"], a["k"], a["d"]
        mean = d * k / F.greatest(n, F.lit(1))
        deviation = F.sqrt(mean * (n - k) / F.greatest(n, F.lit(1)) * (n - d) / F.greatest(n - 1, F.lit(1)))
        low = F.greatest(F.lit(0), d - (n - k), F.floor(mean - 8 * deviation - 2))
        high = F.least(d, k, F.ceil(mean + 8 * deviation + 2))
        whole = _log_choose(n, d)
        chance = lambda i: F.exp(_log_choose(k, i) + _log_choose(n - k, d - i) - whole)
        start = F.struct(F.lit(0.0).alias("sum"), low.alias("count"))
        step = lambda s, i: _let(
            s["sum"] + chance(i), lambda p: F.struct(p.alias("sum"), (s["count"] + F.when(p < a["u"], 1).otherwise(0)).alias("count"))
        )
        return F.least(F.aggregate(F.sequence(low, high), start, step)["count"], high)

    fields = {"n": total, "k": marked, "d": drawn}
    return _let(F.struct(*(c.cast("long").alias(name) for name, c in fields.items()), uniform.alias("u")), invert)


def communication_matrix(parts: DataFrame, part_count: int, shards: int, seed: int) -> DataFrame:
    """Rows that each ``(part, n)`` sends to each shard, as ``(part, sent array<long>)``.

    Parts are numbered below ``part_count``. Shard sizes differ by one at most. The parts form a
    tree: each node deals the rows that it sends to the shards out to its up to 64 children, which
    has the same distribution as one draw over all parts, and the nodes of a level draw in parallel.
    """
    levels = [parts.select(F.col("part").cast("long").alias("part"), "n")]
    while part_count > 1:
        part_count = (part_count + (1 << FAN_OUT_BITS) - 1) >> FAN_OUT_BITS
        levels.append(levels[-1].groupBy(F.shiftright("part", FAN_OUT_BITS).alias("part")).agg(F.sum("n").alias("n")))
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor((F.col("n") + s) / shards).cast("long"))
    dealt = levels.pop().select("part", room.alias("sent"))
    while levels:
        dealt = _dealt_to_children(dealt, levels.pop(), shards, F.lit(seed), F.lit(len(levels)))
    return dealt


def _dealt_to_children(nodes: DataFrame, children: DataFrame, shards: int, seed: Column, level: Column) -> DataFrame:
    """Split what each node sends to the shards among its children, who send ``n`` rows each."""
    families = children.groupBy(F.shiftright("part", FAN_OUT_BITS).alias("node")).agg(F.array_sort(F.collect_list(F.struct("part", "n"))).alias("parts"))
    every = families.join(nodes.select(F.col("part").alias("node"), F.col("sent").alias("room")), "node")
    nothing = F.array().cast("array<long>")

    def deal(state: Column, part: Column) -> Column:
        def to_shard(s: Column, shard: Column) -> Column:
            left = F.element_at(state["room"], shard + 1)
            uniform = (F.shiftrightunsigned(F.xxhash64(part["part"], shard, seed, level), 11) + 0.5) / float(1 << 53)
            return _let(
                hypergeometric(s["room"], left, s["rows"], uniform),
                lambda k: F.struct((s["rows"] - k).alias("rows"), (s["room"] - left).alias("room"), F.concat(s["sent"], F.array(k)).alias("sent")),
            )

        free = F.aggregate(state["room"], F.lit(0).cast("long"), lambda a, b: a + b)
        start = F.struct(part["n"].alias("rows"), free.alias("room"), nothing.alias("sent"))
        sent = F.aggregate(F.sequence(F.lit(0), F.lit(shards - 1)), start, to_shard)["sent"]
        return _let(
            sent,
            lambda x: F.struct(
                F.zip_with(state["room"], x, lambda a, b: a - b).alias("room"),
                F.concat(state["dealt"], F.array(F.struct(part["part"].alias("part"), x.alias("sent")))).alias("dealt"),
            ),
        )

    start = F.struct("room", F.array().cast("array<struct<part:long,sent:array<long>>>").alias("dealt"))
    return every.select(F.inline(F.aggregate("parts", start, deal)["dealt"]))


def shard_rows(docs: DataFrame, shards: int = SHARDS, seed: int = 3) -> DataFrame:
    """Shuffle ``(doc_id, text, ...)`` into ``shards`` shards whose row counts differ by one at most.

    Returns all columns with ``shard`` (from 0) and ``slot`` (position in the shard, gapless
    from 0), which take the place of columns of these names. Order follows from hashes of doc_id
    and text, so reruns agree; repeated rows are interchangeable. Nulls count as values of their own.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.count()
    part_count = max(SHARDS, math.ceil(rows / PART_ROWS))
    slice_bits = max(0, math.ceil(math.log2(max(1.0, rows / shards / PART_ROWS))))
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    keyed = docs.withColumn("__first", key).withColumn("__part", F.pmod(F.xxhash64("__first"), F.lit(part_count)))
    keyed = keyed.withColumn("__second", F.xxhash64("__first", F.lit(seed)))
    matrix = communication_matrix(keyed.groupBy(F.col("__part").alias("part")).agg(F.count("*").alias("n")), part_count, shards, seed)
    ends = F.transform("sent", lambda x, i: F.aggregate(F.slice("sent", F.lit(1), i + 1), F.lit(0).cast("long"), lambda a, b: a + b))
    matrix = matrix.select(F.col("part").alias("__part"), ends.alias("__ends"))

    def dealt(frame: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("__part").orderBy("__first"))
        shard = F.size(F.filter("__ends", lambda end: end < F.col("__place")))
        # The highest bits of the second key cut a shard into slices that are in order.
        piece = F.shiftright("__second", 63 - slice_bits) if slice_bits else F.lit(0).cast("long")
        return frame.withColumn("__place", place).join(matrix, "__part").withColumn("shard", shard).withColumn("__slice", piece)

    sizes = dealt(keyed.select("__first", "__second", "__part")).groupBy("shard", "__slice").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("__slice")) - F.col("n")
    starts = sizes.select("shard", "__slice", before.alias("__start"))
    within = F.row_number().over(Window.partitionBy("shard", "__slice").orderBy("__second"))
    slotted = dealt(keyed).withColumn("__within", within).join(starts, ["shard", "__slice"])
    return slotted.select(*docs.columns, "shard", (F.col("__start") + F.col("__within") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and CRC-32 of its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    measured = docs.withColumn("size", size).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_rows(measured).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
