"""Mix sources to target sizes: whole epochs, then Efraimidis-Spirakis sampling.

Every document draws the exponential key ``-ln(u) / weight``, where ``u`` is uniform and ``weight``
its quality weight. A source whose target is more than its size is taken whole once or twice;
for the rest of the target, the documents with the smallest keys are taken until their
words fill it. Keys are first counted in bands, so that only the documents of the band in
which the budget ends are sorted, whatever a source's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tokens import WORD
from claimflow.operators.graph import checkpointed

# Weights of the sources in the order of their names, repeating; null comes last.
SOURCE_WEIGHTS = (5, 2, 1)
# All targets together, as a share of all words, and the most of any source that is taken.
MIX_SHARE = 1.5
MOST_EPOCHS = 2.0
# Keys that differ by a factor of two lie this many bands apart. On this scale no band holds more than
# a 2000th of a source, whatever its weights.
BANDS_PER_DOUBLING = 1024
_MARKS = "#$%&*|<>{}[]~^=+_!"


def quality_weight(text: str) -> Column:
    """Weight between 0.1 and 1: falls with the share of marks that prose seldom has."""
    length = F.greatest(F.length(text), F.lit(1))
    return F.coalesce(0.1 + 0.9 * F.length(F.translate(text, _MARKS, "")) / length, F.lit(0.1))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target of each ``(source, source_size)``: shares by weight, capped, the excess shared anew.

    Sharing the excess until none is above its cap gives every other source the same amount
    per weight. Sorted by cap per weight, the first source that this amount doesn't fill fixes it.
    """
    everything = Window.partitionBy(F.lit(1))
    order = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in SOURCE_WEIGHTS)), (order % len(SOURCE_WEIGHTS) + 1).cast("int"))
    by_fill = everything.orderBy("fill", F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    shared = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", MOST_EPOCHS * F.col("source_size"))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", (MIX_SHARE * F.sum("source_size").over(everything) - capped) / others)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)["level"])
    )
    return shared.select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))


def _placed(docs: DataFrame, weight: Column) -> DataFrame:
    """All columns of ``docs`` with ``__size``, ``__source_size``, ``__target`` and ``__copies``."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(9)), 11) + 0.5) / float(1 << 53)
    keyed = docs.withColumn("__size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        "__key", F.greatest(-F.log(uniform) / weight, F.lit(1e-18))
    )
    keyed = keyed.withColumn("__band", F.floor(F.log2("__key") * BANDS_PER_DOUBLING))
    bands = checkpointed(keyed.groupBy("source", "__band").agg(F.sum("__size").alias("band_size")))

    targets = source_targets(bands.groupBy("source").agg(F.sum("band_size").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    before = F.sum("band_size").over(Window.partitionBy("source").orderBy("__band")) - F.col("band_size")
    ends = (
        bands.withColumn("before", before)
        .join(plan.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
        .where(F.col("before") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("__band").alias("last_band"), F.max("before").alias("before"))
    )
    plan = plan.join(ends.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = checkpointed(plan.select(*(F.col(c).alias(f"__{c}") for c in plan.columns)))

    placed = keyed.join(plan, F.col("source").eqNullSafe(F.col("__source")))
    sure = placed.where("__band <> __last_band").withColumn("__chosen", F.col("__band") < F.col("__last_band"))
    in_band = Window.partitionBy("source").orderBy("__key", "doc_id", "__size").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.col("__before") + F.sum("__size").over(in_band) - F.col("__size") / 2
    last = placed.where("__band = __last_band").withColumn("__chosen", filled <= F.col("__rest"))
    # Documents without words fit into any target, also a full one.
    copies = F.least(F.col("__epochs") + F.col("__chosen").cast("int"), F.lit(int(MOST_EPOCHS))).cast("int")
    return sure.unionByName(last).select(*docs.columns, "__size", "__source_size", "__target", copies.alias("__copies"))


def mix_sources(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """Decide how often the mix takes each document of ``(doc_id, text, source, ...)``.

    ``weight`` is above 0 and larger for documents to prefer, such as a quality score; without
    one, :func:`quality_weight` of the text counts. Returns all columns with ``size`` (words; 0 for
    null texts), ``source_size``, ``target`` (words wanted of the source) and ``copies`` (0 to 2),
    which take the place of columns of these names. Keys follow from doc_id and text, so reruns
    agree. Each source's words differ from its target by at most half of one document. Rows that
    are repeated count, and may be taken, each on its own.
    """
    placed = _placed(docs, quality_weight("text") if weight is None else weight)
    decided = ("size", "source_size", "target", "copies")
    return placed.select(*(c for c in docs.columns if c not in decided), *(F.col(f"__{c}").alias(c) for c in decided))


def mixed_documents(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    taken = _placed(docs, quality_weight("text") if weight is None else weight).where("__copies > 0")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
