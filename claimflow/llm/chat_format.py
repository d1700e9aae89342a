"""Chat formatting: one training text per participant, seen from that participant's side.

For every participant of a conversation the whole dialogue is rendered with their turns as
the assistant's and everyone else's as those of named users. Masks mark the characters to
learn from: the assistant's words and the end mark after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Speakers that instruct the others; they take no perspective of their own.
INSTRUCTORS = ("system",)
UNNAMED = "unknown"
# Turn numbers that one row covers, and how many turns it takes before a new piece begins, so that
# a conversation of any length stays in bounded rows.
PART_TURNS = 256
END = "<|end|>\n"


def escaped(text: Column) -> Column:
    """Text in which no mark can begin; replacing '<||' by '<|' restores it."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _pieces(said: DataFrame) -> DataFrame:
    """Add ``piece``, which cuts parts of more than ``PART_TURNS`` turns; it is 0 in all others.

    A turn's piece follows from how many turns of its part have lower numbers. Turns of one
    number stay together unless they alone exceed a piece; a hash then deals them out evenly,
    so that no task has to sort them all.
    """
    part = Window.partitionBy("conv_id", "part")
    sizes = said.select("conv_id", "part", "turn", F.xxhash64("speaker", "text")).distinct().groupBy("conv_id", "part", "turn").agg(F.count("*").alias("n"))
    crowded = (
        sizes.withColumn("total", F.sum("n").over(part))
        .where(F.col("total") > PART_TURNS)
        .select(
            F.col("conv_id").alias("c"), F.col("part").alias("p"), F.col("turn").alias("t"), "n",
            (F.sum("n").over(part.orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("lower"),
        )
    )
    share = F.shiftrightunsigned(F.xxhash64("speaker", "text"), 11) / F.lit(float(1 << 53))
    place = F.col("lower") + F.when(F.col("n") > PART_TURNS, share * F.col("n")).otherwise(0)
    same = (F.col("conv_id") == F.col("c")) & (F.col("part") == F.col("p")) & F.col("turn").eqNullSafe(F.col("t"))
    return said.join(crowded, same, "left").select(*said.columns, F.coalesce(F.floor(place / PART_TURNS), F.lit(0)).alias("piece"))


def rotate_perspectives(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """Render conversations ``(conv_id, turn, <speaker>, text, ...)`` once per participant.

    Returns ``conv_id``, ``perspective`` (the speaker who is the assistant), ``part``, ``piece``,
    ``text`` and ``masks`` (``start`` and ``end`` in characters of ``text``). The rows of a
    perspective, in order of part and piece, make up its dialogue. Turns are ordered by number,
    then speaker and text; turns without a number come last. Where more than ``PART_TURNS`` turns
    share a number or have none, that order holds within each piece. A null speaker is called
    ``unknown``; null texts are empty. Repeated rows are said once. A conversation of instructors
    alone has no perspective.

    Nothing tells which conversation a row without a ``conv_id`` belongs to, so each such row is
    a dialogue of its own, with a null ``conv_id`` and its speaker's perspective alone.
    """
    named = turns.select(
        "conv_id", "turn", F.coalesce(F.col(speaker).cast("string"), F.lit(UNNAMED)).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")
    )
    said = named.where("conv_id IS NOT NULL").distinct()
    parts = said.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit((1 << 62) // PART_TURNS)))
    people = said.where(~F.col("speaker").isin(*INSTRUCTORS)).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    seen = _pieces(parts).join(people, "conv_id")
    alone = named.where(F.col("conv_id").isNull() & ~F.col("speaker").isin(*INSTRUCTORS)).withColumn("perspective", F.col("speaker"))

    mine = F.col("speaker") == F.col("perspective")
    head = (
        F.when(mine, F.lit("<|assistant|>\n"))
        .when(F.col("speaker").isin(*INSTRUCTORS), F.concat(F.lit("<|"), "speaker", F.lit("|>\n")))
        .otherwise(F.concat(F.lit("<|user "), escaped(F.col("speaker")), F.lit("|>\n")))
    )
    message = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "speaker", "text", head.alias("head"), F.concat(escaped(F.col("text")), F.lit(END)).alias("body"), mine.alias("mine")
    )
    whole = seen.groupBy("conv_id", "perspective", "part", "piece").agg(F.array_sort(F.collect_list(message)).alias("messages"))
    zero = F.lit(0).cast("long")
    whole = whole.unionByName(alone.select("conv_id", "perspective", zero.alias("part"), zero.alias("piece"), F.array(message).alias("messages")))

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["mine"], F.concat(state["masks"], F.array(span))).otherwise(state["masks"]).alias("masks"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))
    return whole.select(
        "conv_id", "perspective", "part", "piece",
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("messages", start, add)["masks"].alias("masks"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the side of each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
