"""Data-quality reports on the raw feeds and reference tables.

These answer "why does reconciliation or enrichment look wrong?": feed rows that cannot
be attributed, repeated deliveries, conflicting reference data, unusable JSON payloads.
All are aggregates or anti/semi joins; none collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import json_is_container, json_is_object, lower_trim, round_to_long


def feed_key_quarantine(discharges: DataFrame, invoices: DataFrame, consultation_ids: DataFrame) -> DataFrame:
    """Feed rows that cannot be tied to a consultation after remapping.

    ``discharges``/``invoices`` carry ``feed_id`` (own id rounded), ``old_id`` and
    ``resolved_id``. Reason ``no_id`` when nothing resolves, ``unknown_id`` when the
    resolved id is not a consultation id (anti join against distinct ids).
    """
    both = discharges.select(F.lit("discharge").alias("feed"), "feed_id", "old_id", "resolved_id").unionByName(
        invoices.select(F.lit("invoice").alias("feed"), "feed_id", "old_id", "resolved_id")
    )
    ids = consultation_ids.select(F.col("id").alias("resolved_id")).distinct()
    no_id = both.where(F.col("resolved_id").isNull()).withColumn("reason", F.lit("no_id"))
    unknown = both.where(F.col("resolved_id").isNotNull()).join(ids, "resolved_id", "left_anti").withColumn(
        "reason", F.lit("unknown_id")
    )
    return no_id.unionByName(unknown).select("feed", "reason", "feed_id", "old_id", "resolved_id")


def unmatched(rows: DataFrame, other: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose consultation_id is NULL or absent from ``other`` (repeats kept)."""
    ids = other.where(F.col("consultation_id").isNotNull()).select("consultation_id").distinct()
    keyed = rows.where(F.col("consultation_id").isNotNull()).join(ids, "consultation_id", "left_anti")
    return keyed.unionByName(rows.where(F.col("consultation_id").isNull())).select(*columns)


def duplicate_rows(feed: DataFrame, feed_name: str, own_id: str, old_id: str) -> DataFrame:
    """Groups of rows equal in every column (NULLs equal) delivered more than once."""
    counted = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return counted.select(
        F.lit(feed_name).alias("feed"),
        round_to_long(F.col(own_id)).alias("feed_id"),
        F.col(old_id).alias("old_id"),
        "copies",
    )


def fee_discrepancy(discharges: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct matched discharge/invoice pairs whose invoiced fees differ from approved prices."""
    d = discharges.where(F.col("consultation_id").isNotNull())
    i = invoices.where(F.col("consultation_id").isNotNull())
    # Repeated feed rows go before the join, where they would pair with each other.
    d = d.select(*[F.col(c).alias(f"d_{c}") for c in d.columns]).distinct()
    i = i.select(*[F.col(c).alias(f"i_{c}") for c in i.columns]).distinct()
    pairs = d.join(i, F.col("d_consultation_id") == F.col("i_consultation_id"))
    out = pairs.select(
        F.col("d_consultation_id").alias("consultation_id"),
        F.col("i_invoice_claim_id").alias("invoice_claim_id"),
        F.col("i_invoice_id").alias("invoice_id"),
        (F.col("i_invoice_consult_fee") - F.col("d_consult_approved_price")).cast("decimal(19,2)").alias("consult_diff"),
        (F.col("i_invoice_rx_fee") - F.col("d_rx_approved_price")).cast("decimal(19,2)").alias("rx_diff"),
    )
    return out.where(((F.col("consult_diff") != 0)) | (F.col("rx_diff") != 0))


def migration_coverage(feed: DataFrame, feed_name: str, own_id: str, old_id: str, id_map: DataFrame) -> DataFrame:
    """Per feed: rows, rows with an old id, remapped, old id unmapped, unresolved."""
    mapped = id_map.select(F.col("old_consult_id").alias("__old")).distinct().withColumn("__hit", F.lit(True))
    x = feed.select(own_id, old_id)
    with_old = x.where(F.col(old_id).isNotNull()).join(mapped, F.col(old_id) == F.col("__old"), "left")
    x = with_old.drop("__old").unionByName(x.where(F.col(old_id).isNull()).withColumn("__hit", F.lit(None).cast("boolean")))
    remapped = F.coalesce(F.col("__hit"), F.lit(False))
    return x.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(old_id).alias("with_old_id"),
        F.sum(remapped.cast("long")).alias("remapped"),
        F.sum((F.col(old_id).isNotNull() & ~remapped).cast("long")).alias("old_id_unmapped"),
        F.sum((~remapped & F.col(own_id).isNull()).cast("long")).alias("unresolved"),
    ).select(F.lit(feed_name).alias("feed"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "with_old_id", "remapped", "old_id_unmapped", "unresolved")])


def ledger_multiplicity(discharges: DataFrame, invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Consultation ids with more than one ledger row, with their feed row counts."""
    lrows = (
        ledger.where(F.col("consultation_id").isNotNull())
        .groupBy("consultation_id")
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
        .where(F.col("ledger_rows") > 1)
    )
    drows = discharges.groupBy("consultation_id").agg(F.count(F.lit(1)).alias("discharge_rows"))
    irows = invoices.groupBy("consultation_id").agg(F.count(F.lit(1)).alias("invoice_rows"))
    j = lrows.join(drows, "consultation_id", "left").join(irows, "consultation_id", "left")
    return j.select(
        "consultation_id",
        F.coalesce("discharge_rows", F.lit(0)).alias("discharge_rows"),
        F.coalesce("invoice_rows", F.lit(0)).alias("invoice_rows"),
        "ledger_rows",
    )


def profile_code_conflicts(profiles: DataFrame) -> DataFrame:
    """Account codes carried by two or more distinct profile ids."""
    per = profiles.where(F.col("code").isNotNull()).groupBy("code").agg(F.array_sort(F.collect_set("id")).alias("profile_ids"))
    return per.select("code", F.size("profile_ids").cast("bigint").alias("profile_count"), "profile_ids").where(
        F.col("profile_count") >= 2
    )


def member_plan_conflicts(plan_member: DataFrame) -> DataFrame:
    """Member cards on several plans, or on no plan, or on one plan plus a NULL plan."""
    per = plan_member.where(F.col("member_code").isNotNull()).groupBy("member_code").agg(
        F.array_sort(F.collect_set("assigned_plan_id")).alias("plan_ids"),
        F.max(F.col("assigned_plan_id").isNull()).alias("has_null_plan"),
    )
    per = per.withColumn("plan_count", F.size("plan_ids").cast("bigint"))
    return per.where((F.col("plan_count") != 1) | F.col("has_null_plan")).select(
        "member_code", "plan_count", "plan_ids", "has_null_plan"
    )


def insurer_alias_conflicts(insurer_alias: DataFrame) -> DataFrame:
    """Insurer lookup keys (kind, lower-cased trimmed alias) mapping to several names."""
    a = insurer_alias.select("alias_kind", lower_trim("alias").alias("key"), "insurance_name").where(F.col("key").isNotNull())
    per = a.groupBy("alias_kind", "key").agg(F.array_sort(F.collect_set("insurance_name")).alias("names"))
    return per.where(F.size("names") >= 2)


def status_change_history(consultation: DataFrame, current: DataFrame) -> DataFrame:
    """Consultations whose versions disagree on status, with the current status."""
    per = consultation.groupBy("id").agg(
        F.array_sort(F.collect_set("consultation_status")).alias("statuses"),
    )
    versions = consultation.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    per = per.where(F.size("statuses") >= 2).join(versions, "id")
    cur = current.select("id", F.col("consultation_status").alias("current_status"))
    return per.join(cur, "id", "left").select(
        F.col("id").alias("consultation_id"), "versions", "statuses", "current_status"
    )


def department_coverage(current: DataFrame, department: DataFrame) -> DataFrame:
    """Counts of current consultations per department id that the department table lacks."""
    known = department.select(F.col("id").alias("department_id")).distinct()
    keyed = current.where(F.col("department_id").isNotNull()).join(known, "department_id", "left_anti")
    rows = keyed.select("department_id").unionByName(current.where(F.col("department_id").isNull()).select("department_id"))
    return rows.groupBy("department_id").agg(F.count(F.lit(1)).alias("consultations"))


def json_payload_defects(current: DataFrame) -> DataFrame:
    """Defects of each current consultation's JSON payloads.

    ``malformed`` when the text is not a JSON object (nothing else is then reported);
    ``duplicate_key`` when a top-level key appears twice; ``non_scalar`` when a field
    the jobs read holds an object or array; ``missing_key`` when the key field is absent.
    The top-level key list of the object exposes repeated keys directly.
    """
    specs = [
        ("insurance_data", ("member_code", "total"), "member_code"),
        ("patient_profile_data", ("name", "partner_user_id"), "partner_user_id"),
    ]
    frames = []
    for field, fields, required in specs:
        txt = F.col(field)
        keys = F.json_object_keys(txt)
        dup = F.size(keys) > F.size(F.array_distinct(keys))
        nested = json_is_container(txt, fields[0]) | json_is_container(txt, fields[1])
        missing = ~F.coalesce(F.array_contains(keys, F.lit(required)), F.lit(False))
        defects = F.when(~json_is_object(txt), F.array(F.lit("malformed"))).otherwise(
            F.filter(
                F.array(
                    F.when(dup, F.lit("duplicate_key")),
                    F.when(nested, F.lit("non_scalar")),
                    F.when(missing, F.lit("missing_key")),
                ),
                lambda x: x.isNotNull(),
            )
        )
        frames.append(
            current.where(txt.isNotNull()).select(
                F.col("id").alias("consultation_id"), F.lit(field).alias("field"), F.explode(defects).alias("defect")
            )
        )
    return frames[0].unionByName(frames[1])
