"""Consultation enrichment: current versions, payor dimension, identity, funnel and facts.

The consultation table holds one row per ingested version of a consultation. The
facts table (``consult_and_order``) keeps one row per consultation with its pharmacy
order, the member card's payor, the department, the patient identity, the patient's
first-visit statistics and the conversion funnel flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import json_scalar, json_string, success_status
from claimflow.operators.joins import spread_join
from claimflow.operators.relational import pick_max_per_key
from claimflow.sources.tables import SCHEMAS

CONSULTATION_COLUMNS = [f.name for f in SCHEMAS["consultation"].fields]

VERSION_ORDER = ("created_at", "updated_at", "ingest_date")
PAYLOADS = ("insurance_data", "patient_profile_data")
PAYLOAD_FIELDS = ("__member_code", "__total", "__json_name", "__partner_code")

# Departments whose consultations count as general practice; everything else,
# including an unknown or missing department, is specialist.
GENERAL_PRACTICE_DEPARTMENTS = (1, 28)

COMPLETED = "COMPLETED"
ORDER_TYPE = "CONSULTATION"

FACTS_COLUMNS = [
    "consultation_id", "created_at", "updated_at", "doctor_id", "old_consult_id", "order_id", "profile_id",
    "user_id", "total", "patient_name", "doctor_dpt_name", "consultation_status", "order_status", "order_type",
    "member_code", "consultation_type", "payor_code", "payor_name", "corporate_name", "first_trx_date", "max_trx",
    "consult_per_user", "rx_flag", "order_flag", "success_flag",
]


def current_version(consultation: DataFrame) -> DataFrame:
    """One row per consultation id: latest created_at, then updated_at, then ingest_date.

    NULL is lowest in each. Rows equal in all three are interchangeable; the row's own
    values break the tie so that replays and re-orderings give the same row.
    """
    # The columns that order the versions are moved once, as the first of the row.
    columns = [*VERSION_ORDER, *(c for c in CONSULTATION_COLUMNS if c not in ("id", *VERSION_ORDER))]
    return pick_max_per_key(consultation, ["id"], [], columns).select(*CONSULTATION_COLUMNS)


def member_payor_dimension(plan_member: DataFrame, assigned_plan: DataFrame, organization: DataFrame) -> DataFrame:
    """Member cards flattened with their plan's payor and corporate names (distinct rows)."""
    plan, org = assigned_plan, organization.select("id", "name", "payor_code")
    payor = org.select(F.col("id").alias("__pid"), F.col("payor_code"), F.col("name").alias("payor_name"))
    corp = org.select(F.col("id").alias("__cid"), F.col("name").alias("corporate_name"))
    m = plan_member.join(plan, plan_member["assigned_plan_id"] == plan["id"], "left")
    m = m.join(payor, m["payor_id"] == payor["__pid"], "left")
    m = m.join(corp, m["corporate_id"] == corp["__cid"], "left")
    return m.select("member_code", "payor_code", "payor_name", "corporate_name").distinct()


def consultation_type(department_id_col) -> F.Column:
    """'GP' for general-practice departments, else 'SP' (also when there is no department)."""
    return F.when(department_id_col.isin(*GENERAL_PRACTICE_DEPARTMENTS), F.lit("GP")).otherwise(F.lit("SP"))


def frequency_segment(count_col) -> F.Column:
    """Bucket a completed-visit count: '1 Consult', '2-3 Consults', 'More than 3 Consults'."""
    return (
        F.when(count_col == 1, F.lit("1 Consult"))
        .when(count_col <= 3, F.lit("2-3 Consults"))
        .when(count_col > 3, F.lit("More than 3 Consults"))
    )


def with_payload_fields(consults: DataFrame) -> DataFrame:
    """Parse each JSON payload once: member code, total, patient name and account code."""
    return (
        consults.withColumn("__member_code", json_scalar("insurance_data", "member_code"))
        .withColumn("__total", json_scalar("insurance_data", "total"))
        .withColumn("__json_name", json_scalar("patient_profile_data", "name"))
        .withColumn("__partner_code", json_string("patient_profile_data", "partner_user_id"))
    )


def current_payload_fields(consultation: DataFrame) -> DataFrame:
    """Current versions with their parsed payload fields instead of the payloads.

    Payloads are parsed before versions are compared, so their texts are neither sorted nor shuffled.
    The rows are shuffled before they are sorted: a sort of whole input splits would spill.
    """
    others = [c for c in CONSULTATION_COLUMNS if c not in ("id", *VERSION_ORDER, *PAYLOADS)]
    versions = with_payload_fields(consultation).select("id", F.struct(*VERSION_ORDER, *others, *PAYLOAD_FIELDS).alias("version"))
    return versions.repartition("id").groupBy("id").agg(F.max("version").alias("version")).select("id", "version.*")


def profiles_by_code(profiles: DataFrame) -> DataFrame:
    """One row per account code: its greatest profile and greatest name, and whether any of them lacks a name."""
    unnamed = F.col("name").isNull()
    profile = F.col("id").cast("string")
    return profiles.where(F.col("code").isNotNull()).groupBy(F.col("code").alias("__prof_code")).agg(
        F.max(F.struct(profile.alias("id"), "name")).alias("__prof"),
        F.max(F.struct(profile.alias("id"), unnamed.alias("unnamed")))["unnamed"].alias("__prof_unnamed"),
        F.max("name").alias("__any_name"),
        F.max(unnamed).alias("__any_unnamed"),
    )


def resolve_patient_identity(consults: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``profile_id`` (own id, else the profile found by account code) and ``patient_name``.

    ``consults`` must carry the parsed payload fields of :func:`with_payload_fields`. Rows
    aren't multiplied: of several profiles with one code, the greatest (profile, name) is taken, and a
    profile without a name has the payload's.
    """
    joined = spread_join(consults, profiles_by_code(profiles), [("__partner_code", "__prof_code")])
    own = F.col("patient_profile_id").cast("string")
    of_code = F.greatest("__any_name", F.when(F.col("__any_unnamed"), F.col("__json_name")))
    of_profile = F.greatest(F.col("__prof.name"), F.when(F.col("__prof_unnamed"), F.col("__json_name")))
    name = F.when(F.col("__prof_code").isNull(), F.col("__json_name")).when(own.isNotNull(), of_code).otherwise(of_profile)
    found = joined.withColumn("profile_id", F.coalesce(own, F.col("__prof.id"))).withColumn("patient_name", name)
    return found.drop("__prof_code", "__prof", "__prof_unnamed", "__any_name", "__any_unnamed")


def patient_identity(consultation: DataFrame, profiles: DataFrame) -> DataFrame:
    """One ``(consultation_id, profile_id, patient_name)`` row per current consultation."""
    cur = current_payload_fields(consultation)
    return resolve_patient_identity(cur, profiles).select(F.col("id").alias("consultation_id"), "profile_id", "patient_name")


def first_transaction(facts_base: DataFrame) -> DataFrame:
    """Per profile: first completed consultation time, completed count and frequency segment.

    ``facts_base`` has one row per consultation with ``profile_id``, ``created_at`` and
    ``consultation_status``. Only exact 'COMPLETED' rows count. A NULL ``created_at``
    sorts first, so the first time is NULL when any completed row lacks one. NULL
    profiles form their own group. One aggregate, combined map-side: a profile with a
    very large share of rows costs no more than any other.
    """
    done = facts_base.where(F.col("consultation_status") == F.lit(COMPLETED))
    agg = done.groupBy("profile_id").agg(
        F.min("created_at").alias("__min_at"),
        F.max(F.col("created_at").isNull().cast("int")).alias("__has_null"),
        F.count(F.lit(1)).alias("max_trx"),
    )
    return agg.select(
        "profile_id",
        F.when(F.col("__has_null") == 1, F.lit(None)).otherwise(F.col("__min_at")).alias("first_trx_date"),
        "max_trx",
        frequency_segment(F.col("max_trx")).alias("consult_per_user"),
    )


def conversion_funnel(consult_ids: DataFrame, order_map: DataFrame, prescription: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per distinct consultation id: ``rx_flag``, ``order_flag`` and ``success_flag`` (0/1).

    Each source is reduced to per-id flags and the three are unioned and aggregated in
    one shuffle, instead of joining the raw sources to the consultations (which would
    multiply rows before aggregating them back).
    """
    ids = consult_ids.select(F.col("consultation_id")).where(F.col("consultation_id").isNotNull()).distinct()
    mapped = order_map.where(F.col("consultation_id").isNotNull()).select(
        "consultation_id", F.lit(1).alias("p"), F.lit(1).alias("o"), F.lit(0).alias("s")
    )
    rx = prescription.where(F.col("consult_id").isNotNull()).select(
        F.col("consult_id").alias("consultation_id"), F.lit(1).alias("p"), F.lit(0).alias("o"), F.lit(0).alias("s")
    )
    ok = ledger.where(F.col("consultation_id").isNotNull() & success_status("status_discharge")).select(
        "consultation_id", F.lit(0).alias("p"), F.lit(0).alias("o"), F.lit(1).alias("s")
    )
    flags = (
        mapped.unionByName(rx)
        .unionByName(ok)
        .groupBy("consultation_id")
        .agg(F.max("p").alias("rx_flag"), F.max("o").alias("order_flag"), F.max("s").alias("success_flag"))
    )
    out = ids.join(flags, "consultation_id", "left")
    return out.select(
        "consultation_id",
        F.coalesce("rx_flag", F.lit(0)).cast("int").alias("rx_flag"),
        F.coalesce("order_flag", F.lit(0)).cast("int").alias("order_flag"),
        F.coalesce("success_flag", F.lit(0)).cast("int").alias("success_flag"),
    )


def consultation_orders(order_map: DataFrame, med_order: DataFrame) -> DataFrame:
    """The greatest mapped order of each consultation, as ``(id, old_consult_id, order_id, order_status)``."""
    mapped = order_map.where(F.col("consultation_id").isNotNull())
    orders = med_order.select(F.col("id").alias("__mo_id"), "order_status")
    found = spread_join(mapped, orders, [("order_id", "__mo_id")]).withColumnRenamed("consultation_id", "id")
    return pick_max_per_key(found, ["id"], [], ["old_consult_id", "order_id", "order_status"])


def card_payors(consults: DataFrame, member_dim: DataFrame) -> DataFrame:
    """Payor and corporate of the consultations whose ``__member_code`` is known, by ``id``."""
    payor = pick_max_per_key(member_dim, ["member_code"], [], ["payor_code", "payor_name", "corporate_name"])
    cards = consults.select("id", F.col("__member_code").alias("member_code"))
    return cards.join(payor, "member_code").drop("member_code")


def consultation_facts(
    consultation: DataFrame,
    order_map: DataFrame,
    med_order: DataFrame,
    member_dim: DataFrame,
    department: DataFrame,
    profiles: DataFrame,
    prescription: DataFrame,
    ledger: DataFrame,
    materialize=None,
) -> DataFrame:
    """The ``consult_and_order`` table: one row per consultation id.

    Every lookup is first reduced to one row per key, the greatest by its values, so no join
    multiplies consultations. Lookups by card, account code and profile move only the columns they need
    and come back by consultation id; whole rows are shuffled by that id alone. ``materialize`` (e.g. a
    checkpoint) lets the lookups share one computation of the current versions and their payload fields.
    """
    cur = current_payload_fields(consultation).drop("old_consult_id", "ingest_date")
    if materialize is not None:
        cur = materialize(cur)
    who = ["id", "created_at", "consultation_status", "patient_profile_id", "__partner_code", "__json_name"]
    patients = resolve_patient_identity(cur.select(*who), profiles)
    visit = ["profile_id", "created_at", "consultation_status"]
    # Only consultations without a profile id of their own are looked up by account code to be counted.
    own = cur.where("patient_profile_id IS NOT NULL").withColumn("profile_id", F.col("patient_profile_id").cast("string"))
    visits = own.select(*visit).unionByName(patients.where("patient_profile_id IS NULL").select(*visit))
    # Plain equality, as in the published table: consultations without a profile get no statistics.
    first = first_transaction(visits).withColumnRenamed("profile_id", "__profile")
    patients = spread_join(patients.select("id", "profile_id", "patient_name"), first, [("profile_id", "__profile")]).drop("__profile")
    ids = cur.select(F.col("id").alias("consultation_id"))
    funnel = conversion_funnel(ids, order_map, prescription, ledger).withColumnRenamed("consultation_id", "id")
    dept = department.groupBy(F.col("id").alias("__dept_id")).agg(F.max("name").alias("doctor_dpt_name"))
    f = cur
    for found in (consultation_orders(order_map, med_order), card_payors(cur, member_dim), patients, funnel):
        # Merge joins leave the rows shuffled by id, as the published table is stored.
        f = f.join(found.hint("merge"), "id", "left")
    f = f.join(dept, F.col("department_id") == F.col("__dept_id"), "left")
    f = f.withColumns({
        "consultation_id": F.col("id"), "user_id": F.col("patient_user_id"), "total": F.col("__total"), "member_code": F.col("__member_code"),
        "order_type": F.lit(ORDER_TYPE), "consultation_type": consultation_type(F.col("__dept_id")),
    })
    return f.select(*FACTS_COLUMNS)
