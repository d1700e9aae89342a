"""Reporting: latest claim per consultation, diagnosis roll-up, claim measures, insurer names.

The portal table (``reporting_rows``) has one row per consultation: the facts,
the ledger row with the latest invoice date, every diagnosis text of the consultation's
claims, the claim amount and effective invoice date, and a canonical insurer name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import local_time, lower_trim, upper_trim, utc_date
from claimflow.operators.reconcile import LEDGER_COLUMNS

# Effective invoice dates before this floor are data-entry artefacts (e.g. 1970-01-01)
# and are replaced by the local creation date.
INVOICE_DATE_FLOOR = dt.date(2022, 1, 1)

# Resolved names that denote a claims administrator rather than an insurer; the
# discharge feed's payor name is reported instead.
ADMINISTRATOR_NAMES = ("AAA", "MEDITAP", "PT TEKNOLOGI PAMADYA ANALITIKA (MEDITAP)")

PORTAL_COLUMNS = [
    "consultation_id", "created_at", "updated_at", "doctor_id", "old_consult_id", "order_id", "profile_id",
    "user_id", "total", "patient_name", "doctor_dpt_name", "consultation_status", "order_status", "order_type",
    "member_code", "consultation_type", "first_trx_date", "max_trx", "consult_per_user", "rx_flag", "order_flag",
    "success_flag", "payor_name_member", "corporate_name_member",
    "rx_total_ops", "rx_approved_price", "consult_total_ops", "consult_approved_price", "coshare",
    "status_discharge", "consultation_date", "corporate_name", "payor_name", "invoice_claim_id", "invoice_order_id",
    "invoice_order_id2", "invoice_consult_fee", "invoice_rx_fee", "invoice_id", "final_status", "invoice_corporate",
    "payor_code", "insurance_name", "created_at_jkt", "updated_at_jkt", "is_b2b_trx_new", "claim_amount_new",
    "invoice_date", "icdx", "insurer_name",
]

_LEDGER_PAYLOAD = [c for c in LEDGER_COLUMNS if c != "consultation_id"]


def claim_rollup(ledger: DataFrame) -> DataFrame:
    """Per non-NULL consultation id, in one aggregate: the latest ledger row and all diagnoses.

    ``__latest`` is the whole ledger row with the latest ``invoice_date`` (NULL lowest;
    ties broken by the row's values). ``__icdx_all`` joins the non-NULL diagnosis texts
    of all the id's rows with ',' (repeats kept, parts sorted), NULL when there are none.
    Both combine map-side, so one shuffle of the ledger serves the portal.
    """
    keyed = ledger.where(F.col("consultation_id").isNotNull())
    packed = F.struct(F.col("invoice_date").alias("__o0"), *[F.col(c) for c in _LEDGER_PAYLOAD])
    agg = keyed.groupBy("consultation_id").agg(
        F.max(packed).alias("__latest"), F.collect_list("icdx").alias("__icdx_list")
    )
    return agg.select(
        "consultation_id",
        "__latest",
        F.when(F.size("__icdx_list") > 0, F.array_join(F.array_sort("__icdx_list"), ",")).alias("__icdx_all"),
    )


def latest_claim(ledger: DataFrame) -> DataFrame:
    """Per non-NULL consultation id, the ledger row with the latest invoice date."""
    r = claim_rollup(ledger)
    return r.select("consultation_id", *[F.col(f"__latest.{c}").alias(c) for c in _LEDGER_PAYLOAD])


def collect_diagnoses(ledger: DataFrame) -> DataFrame:
    """Per non-NULL consultation id, the ledger's diagnosis texts joined with ','."""
    keyed = ledger.where(F.col("consultation_id").isNotNull())
    agg = keyed.groupBy("consultation_id").agg(F.collect_list("icdx").alias("l"))
    return agg.select("consultation_id", F.when(F.size("l") > 0, F.array_join(F.array_sort("l"), ",")).alias("icdx"))


def claim_amount(invoice_rx: Column, approved_rx: Column, invoice_consult: Column, approved_consult: Column) -> Column:
    """Drug plus consultation amount; each is the invoiced fee, else the approved price, else 0."""
    return (F.coalesce(invoice_rx, approved_rx, F.lit(0)) + F.coalesce(invoice_consult, approved_consult, F.lit(0))).cast(
        "decimal(19,2)"
    )


def effective_invoice_date(ledger_date: Column, consultation_date: Column, created_at: Column) -> Column:
    """Ledger date, else consultation date, else local creation date; before the floor, the local creation date."""
    local_created = utc_date(local_time(created_at))
    d = F.coalesce(ledger_date, utc_date(consultation_date), local_created)
    return F.when(d < F.lit(INVOICE_DATE_FLOOR), local_created).otherwise(d)


def b2b_flag(member_code: Column, status_discharge: Column) -> Column:
    """1 when the consultation has a member card or any discharge status, else 0."""
    return F.when(member_code.isNotNull() | status_discharge.isNotNull(), 1).otherwise(0).cast("int")


def insurer_lookups(insurer_alias: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three lookups of insurer resolution, each reduced to one row per key.

    Keys are lower-cased and trimmed. A key with several canonical names keeps the
    smallest, so joins never multiply rows. All three are broadcast after a size check.
    """
    a = insurer_alias.select("alias_kind", lower_trim("alias").alias("key"), "insurance_name")
    codes = (
        a.where((F.col("alias_kind") == "code") & F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("insurance_name").alias("name"))
        .where(F.col("name").isNotNull())
    )
    names = (
        insurer_alias.where(F.col("alias_kind") == "code")
        .select(lower_trim("insurance_name").alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )
    legacy = (
        a.where((F.col("alias_kind") == "legacy_name") & F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("insurance_name").alias("name"))
        .where(F.col("name").isNotNull())
    )
    return codes, names, legacy


def resolve_insurer(df: DataFrame, insurer_alias: DataFrame, raw_col: str = "insurance_name", payor_code_col: str = "payor_code", payor_name_col: str = "payor_name") -> DataFrame:
    """Add ``insurer_name``, the canonical insurer of each row, and the tier that matched.

    ``raw_col`` holds the lower-cased, trimmed raw insurer name and ``payor_code_col``
    the lower-cased member payor code. First match wins: code lookup of the raw name,
    code lookup of the payor code, the raw name when it is itself a canonical name,
    legacy-name lookup, then the discharge payor name. The result is trimmed and
    upper-cased; administrator names fall back to the payor name.
    """
    codes, names, legacy = insurer_lookups(insurer_alias)
    t1 = codes.select(F.col("key").alias("__k1"), F.col("name").alias("__n1"))
    t2 = codes.select(F.col("key").alias("__k2"), F.col("name").alias("__n2"))
    t3 = names.select(F.col("key").alias("__k3"))
    t4 = legacy.select(F.col("key").alias("__k4"), F.col("name").alias("__n4"))
    x = df.join(t1, F.col(raw_col) == F.col("__k1"), "left")
    x = x.join(t2, F.col(payor_code_col) == F.col("__k2"), "left")
    x = x.join(t3, F.col(raw_col) == F.col("__k3"), "left")
    x = x.join(t4, F.col(raw_col) == F.col("__k4"), "left")
    resolved = upper_trim(F.coalesce("__n1", "__n2", "__k3", "__n4", payor_name_col))
    name = F.when(resolved.isin(*ADMINISTRATOR_NAMES), upper_trim(payor_name_col)).otherwise(resolved)
    tier = (
        F.when(F.col("__n1").isNotNull(), 1)
        .when(F.col("__n2").isNotNull(), 2)
        .when(F.col("__k3").isNotNull(), 3)
        .when(F.col("__n4").isNotNull(), 4)
        .otherwise(5)
    )
    return x.withColumn("insurer_name", name).withColumn("__insurer_tier", tier).drop(
        "__k1", "__n1", "__k2", "__n2", "__k3", "__k4", "__n4"
    )


def reporting_rows(facts: DataFrame, ledger: DataFrame, insurer_alias: DataFrame) -> DataFrame:
    """The ``reporting_rows`` table: one row per consultation of ``facts``."""
    roll = claim_rollup(ledger)
    f = facts.withColumnRenamed("payor_name", "payor_name_member").withColumnRenamed(
        "corporate_name", "corporate_name_member"
    ).withColumnRenamed("payor_code", "__member_payor_code")
    # A merge join leaves the rows shuffled by id, as the published table is stored.
    j = f.join(roll.hint("merge"), "consultation_id", "left")
    latest = {c: F.col(f"__latest.{c}") for c in _LEDGER_PAYLOAD}
    portal = j.select(
        *[F.col(c) for c in f.columns if not c.startswith("__")],
        *[latest[c].alias(c) for c in _LEDGER_PAYLOAD if c not in ("invoice_date", "icdx", "insurance_name")],
        F.lower(F.col("__member_payor_code")).alias("payor_code"),
        F.coalesce(lower_trim(latest["insurance_name"]), lower_trim(latest["payor_name"])).alias("insurance_name"),
        local_time(F.col("created_at")).alias("created_at_jkt"),
        local_time(F.col("updated_at")).alias("updated_at_jkt"),
        b2b_flag(F.col("member_code"), latest["status_discharge"]).alias("is_b2b_trx_new"),
        claim_amount(
            latest["invoice_rx_fee"], latest["rx_approved_price"], latest["invoice_consult_fee"], latest["consult_approved_price"]
        ).alias("claim_amount_new"),
        effective_invoice_date(latest["invoice_date"], latest["consultation_date"], F.col("created_at")).alias("invoice_date"),
        F.col("__icdx_all").alias("icdx"),
    )
    return resolve_insurer(portal, insurer_alias).select(*PORTAL_COLUMNS)


def claim_measures(portal: DataFrame) -> DataFrame:
    """Per consultation: claim amount, effective invoice date, B2B flag and local timestamps."""
    return portal.select(
        "consultation_id", "claim_amount_new", "invoice_date", "is_b2b_trx_new", "created_at_jkt", "updated_at_jkt"
    )
