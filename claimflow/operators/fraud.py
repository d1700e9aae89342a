"""Fraud rules over the reporting rows: repeat diagnoses, repeat prescriptions, same-day visits.

All rules read successful claims only (lower-cased discharge status containing
'success', which 'Unsuccessful' also matches) and date a visit by its effective invoice
date.

**The burst rule.** Per patient profile and key (a raw diagnosis token, or the
prescription indicator), rows are ordered by date; ``d1`` and ``d2`` are the dates one
and two rows back. A row is a *hit* when ``date - d2 <= 7`` days. A hit contributes its
``date`` and ``d1`` to the profile's *anchor dates*. Among a key's rows dated on an
anchor date, the third is the *pivot*; every row of that key dated on the pivot's
``date``, ``d1`` or ``d2`` is flagged.

**Spark design.** Every quantity of the rule depends only on the dates at row
positions, and rows sharing a date are interchangeable, so the rule runs on
``(profile, key, date) -> row count`` groups instead of rows. Positions inside a date
group are consecutive, so ``d1``/``d2`` of any position follow from the previous two
date groups. The groups are partitioned by profile once, and every later step is a
window that this layout already serves. A profile has at most one group per key and
calendar day, however many rows it holds: a clinic profile with a third of all rows costs
one map-side-combined aggregate, never a one-task sort of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import literal_split, success_status

BURST_DAYS = 7
SAME_DAY_MORE_THAN = 2

FLAG_COLUMNS = ["is_consult_in_a_day", "multiple_prescription_order", "multiple_icdx"]


def successful_visits(portal: DataFrame) -> DataFrame:
    """Portal rows of successful claims with ``date`` (the effective invoice date)."""
    return portal.where(success_status("status_discharge")).select(
        "consultation_id",
        F.col("invoice_date").alias("date"),
        "profile_id",
        "icdx",
        "rx_approved_price",
    )


def _within(later, earlier, days: int):
    return earlier.isNotNull() & later.isNotNull() & (F.datediff(later, earlier) <= days)


def _burst_dates(rows: DataFrame, key: str, days: int, few_keys: bool) -> DataFrame:
    """Flagged ``(profile_id, key, date)`` of the burst rule; each at most once.

    Date groups are spread by profile and key, so that a profile with very many keys doesn't fill
    one task. With ``few_keys`` a profile has few groups a day, and keeping it whole saves shuffles.
    """
    by_key = Window.partitionBy("profile_id", key)
    in_order = by_key.orderBy(F.col("date").asc_nulls_first())
    g = rows.groupBy("profile_id", key, "date").agg(F.count(F.lit(1)).alias("n"))
    g = (
        (g.repartition("profile_id") if few_keys else g)
        .withColumn("d1", F.lag("date", 1).over(in_order))
        # d2 of a group's first row: one group back if that group has 2+ rows, else two back.
        .withColumn("d2", F.when(F.lag("n", 1).over(in_order) >= 2, F.col("d1")).otherwise(F.lag("date", 2).over(in_order)))
        .withColumn("hit", _within(F.col("date"), F.col("d2"), days))
    )
    hit_second = (F.col("n") >= 2) & _within(F.col("date"), F.col("d1"), days)
    hit_rest = (F.col("n") >= 3) & F.col("date").isNotNull()
    # A hit of the next group's first row makes this group's date an anchor as its d1.
    anchor = F.col("hit") | hit_second | hit_rest | F.lead("hit", 1, False).over(in_order)
    g = g.withColumn("anchor", anchor).withColumn("anchored", F.max("anchor").over(Window.partitionBy("profile_id", "date")))

    anchored_n = F.when(F.col("anchored"), F.col("n")).otherwise(0)
    g = g.withColumn("nth", 3 - F.sum(anchored_n).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) + anchored_n)
    # The pivot is the nth row of its group; no other group of the key has one.
    pivot_d1 = F.when(F.col("nth") == 1, F.col("d1")).otherwise(F.col("date"))
    pivot_d2 = F.when(F.col("nth") == 1, F.col("d2")).when(F.col("nth") == 2, F.col("d1")).otherwise(F.col("date"))
    pivot = F.when(F.col("anchored") & F.col("nth").between(1, F.col("n")), F.array("date", pivot_d1, pivot_d2))
    g = g.withColumn("pivot", pivot).withColumn("flagged", F.max("pivot").over(by_key))
    return g.where(F.array_contains("flagged", F.col("date"))).select("profile_id", key, "date")


def burst_rows(rows: DataFrame, key: str, days: int = BURST_DAYS, few_keys: bool = False) -> DataFrame:
    """The ``rows`` that the burst rule flags.

    ``rows`` has one row per (consultation, key value) with ``consultation_id``,
    ``profile_id``, ``date`` and ``key``. Rows without a profile or a date are never
    flagged; those without a date come first in the order that the rule looks back in.
    """
    rows = rows.where(F.col("profile_id").isNotNull())
    return rows.where(F.col("date").isNotNull()).join(_burst_dates(rows, key, days, few_keys), ["profile_id", key, "date"], "left_semi")


def burst_flags(rows: DataFrame, key: str, days: int = BURST_DAYS) -> DataFrame:
    """Distinct ``(consultation_id, date, profile_id)`` that the burst rule flags."""
    return burst_rows(rows, key, days).select("consultation_id", "date", "profile_id").distinct()


def diagnosis_token_rows(portal: DataFrame) -> DataFrame:
    """One row per raw diagnosis token (split on ',', verbatim, repeats and '' kept)."""
    v = successful_visits(portal).where(F.col("icdx").isNotNull())
    return v.select("consultation_id", "date", "profile_id", F.explode(literal_split(F.col("icdx"), ",")).alias("token"))


def repeat_diagnosis_flag(portal: DataFrame, days: int = BURST_DAYS) -> DataFrame:
    """Consultations in a burst of one patient's visits with the same raw diagnosis token."""
    return burst_flags(diagnosis_token_rows(portal), "token", days)


def prescription_rows(portal: DataFrame) -> DataFrame:
    """One row per successful visit with ``prescription_flag`` (approved drug price above 0)."""
    v = successful_visits(portal)
    flag = F.when(F.col("rx_approved_price") > 0, 1).otherwise(0).cast("int")
    return v.select("consultation_id", "date", "profile_id", flag.alias("prescription_flag"))


def repeat_prescription_flag(portal: DataFrame, days: int = BURST_DAYS) -> DataFrame:
    """Consultations in a burst of one patient's visits with the same prescription indicator."""
    flagged = burst_rows(prescription_rows(portal), "prescription_flag", days, few_keys=True)
    return flagged.select("consultation_id", "date", "profile_id", "prescription_flag").distinct()


def same_day_visits(portal: DataFrame, more_than: int = SAME_DAY_MORE_THAN) -> DataFrame:
    """Every successful consultation of a patient-day with more than ``more_than`` of them.

    Counted with an aggregate (combined map-side) and joined back, rather than a window,
    so one very busy patient-day does not become one task's sort.
    """
    v = successful_visits(portal).where(F.col("profile_id").isNotNull() & F.col("date").isNotNull())
    counts = (
        v.groupBy("profile_id", "date")
        .agg(F.count("consultation_id").alias("consult_in_a_day"))
        .where(F.col("consult_in_a_day") > more_than)
    )
    return v.join(counts, ["profile_id", "date"]).select("consultation_id", "date", "profile_id", "consult_in_a_day")


def merge_fraud_flags(by_code: DataFrame, by_rx: DataFrame, by_day: DataFrame) -> DataFrame:
    """The ``fraud_flagging`` rows: flags that are 1 or NULL per flagged consultation.

    A consultation flagged by the diagnosis rule gets one row carrying all its flags.
    One flagged by the prescription and same-day rules only gets two rows, one per
    flag, as the published table has always done; consumers collapse them with ``max``.
    Rows without a profile (NULL or '') are dropped.
    """
    sets = (
        by_code.select("consultation_id", "date", "profile_id", F.lit(1).alias("f1"), F.lit(0).alias("f2"), F.lit(0).alias("f3"))
        .unionByName(by_rx.select("consultation_id", "date", "profile_id", F.lit(0).alias("f1"), F.lit(1).alias("f2"), F.lit(0).alias("f3")))
        .unionByName(by_day.select("consultation_id", "date", "profile_id", F.lit(0).alias("f1"), F.lit(0).alias("f2"), F.lit(1).alias("f3")))
    )
    per_id = sets.groupBy("consultation_id").agg(
        F.first("date", ignorenulls=True).alias("date"),
        F.first("profile_id", ignorenulls=True).alias("profile_id"),
        F.max("f1").alias("f1"),
        F.max("f2").alias("f2"),
        F.max("f3").alias("f3"),
    )
    per_id = per_id.where(F.col("profile_id").isNotNull() & (F.col("profile_id") != ""))
    one = F.lit(1)
    none = F.lit(None).cast("int")

    def row(day, rx, dx):
        return F.struct(day.alias("is_consult_in_a_day"), rx.alias("multiple_prescription_order"), dx.alias("multiple_icdx"))

    f1, f2, f3 = (F.col(c) == 1 for c in ("f1", "f2", "f3"))
    variants = (
        F.when(f1, F.array(row(F.when(f3, one), F.when(f2, one), one)))
        .when(f2 & f3, F.array(row(none, one, none), row(one, none, none)))
        .otherwise(F.array(row(F.when(f3, one), F.when(f2, one), none)))
    )
    out = per_id.select("consultation_id", "date", "profile_id", F.explode(variants).alias("__f"))
    return out.select("consultation_id", "date", "profile_id", *[F.col(f"__f.{c}").alias(c) for c in FLAG_COLUMNS])


def fraud_flags(portal: DataFrame) -> DataFrame:
    """The merged flags of all three rules over portal rows."""
    # The merge groups by consultation, so the rules' rows needn't be distinct before.
    by_code = burst_rows(diagnosis_token_rows(portal), "token")
    by_rx = burst_rows(prescription_rows(portal), "prescription_flag", few_keys=True)
    return merge_fraud_flags(by_code, by_rx, same_day_visits(portal))


def collapse_flags(flags: DataFrame) -> DataFrame:
    """One row per consultation with the maximum of each flag."""
    return flags.groupBy("consultation_id").agg(*[F.max(c).alias(c) for c in FLAG_COLUMNS])


def transaction_master(portal: DataFrame, flags: DataFrame, portal_columns: list[str]) -> DataFrame:
    """The reporting table: portal rows, consultation status as ``order_status``, collapsed flags."""
    kept = [c for c in portal_columns if c not in ("consultation_status", "order_status")]
    j = portal.join(collapse_flags(flags), "consultation_id", "left")
    return j.select(*kept, F.col("consultation_status").alias("order_status"), *FLAG_COLUMNS)
