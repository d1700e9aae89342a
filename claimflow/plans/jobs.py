"""Core jobs of the warehouse refresh, one function per published table or building block.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables as
``<name>.parquet``. The jobs of the published tables read their predecessors' tables,
replace their own whole and return it; the others return a lazy DataFrame over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import codes, consultations, reconcile, reporting
from claimflow.plans.pipeline import CODES, FACTS, FLAGS, LEDGER, MASTER, PORTAL, Warehouse
from claimflow.sources.tables import Sources


# -- claims reconciliation -----------------------------------------------------------------
def legacy_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy-to-new consultation id pairs of rows ingested before the migration cutoff."""
    return reconcile.legacy_id_map(Sources(spark, data_dir).consultation)


def discharge_remapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every discharge feed row with its current consultation id and renamed fee columns."""
    return Warehouse(spark, data_dir).discharges


def invoice_remapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice feed row with its current consultation id and the ledger's column names."""
    return Warehouse(spark, data_dir).invoices


def claims_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciled ledger of distinct discharge and invoice pairs (``discharge_and_invoice``)."""
    return Warehouse(spark, data_dir).replace(LEDGER)


# -- diagnosis codes -----------------------------------------------------------------------
def diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ICD-10 code fragments of every ledger row, with the fixed repair list (``icdx``)."""
    return Warehouse(spark, data_dir).replace(CODES)


def diagnosis_codes_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned code fragments, splitting any glued run of codes by pattern instead of the list."""
    return codes.diagnosis_codes(Warehouse(spark, data_dir).ledger, codes.pattern_repair)


# -- consultations -------------------------------------------------------------------------
def consultation_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per consultation id out of its re-ingested versions."""
    return consultations.current_version(Sources(spark, data_dir).consultation)


def member_payor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member cards with their plan's payor code, payor name and corporate name."""
    return Warehouse(spark, data_dir).member_dim


def resolve_patient_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consultation, the patient profile id and name from own fields or the account code."""
    s = Sources(spark, data_dir)
    return consultations.patient_identity(s.consultation, s.profiles)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consultation: prescription-or-order, order and successful-discharge flags."""
    w = Warehouse(spark, data_dir)
    ids = w.src.consultation.select(F.col("id").alias("consultation_id"))
    return consultations.conversion_funnel(ids, w.src.consult_order_map, w.src.prescription, w.ledger)


def first_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient profile: first completed visit, completed count and frequency segment."""
    return consultations.first_transaction(Warehouse(spark, data_dir).facts)


def consultation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enriched row per consultation (``consult_and_order``); raises, and replaces nothing, if an id repeats."""
    return Warehouse(spark, data_dir).replace(FACTS)


# -- reporting -----------------------------------------------------------------------------
def latest_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consultation, the ledger row with the latest invoice date."""
    return reporting.latest_claim(Warehouse(spark, data_dir).ledger)


def collect_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consultation, all raw diagnosis texts of its ledger rows joined with ','."""
    return reporting.collect_diagnoses(Warehouse(spark, data_dir).ledger)


def reporting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that reports read: facts, latest claim, measures and canonical insurer."""
    return Warehouse(spark, data_dir).replace(PORTAL)


def consultation_claim_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consultation: claim amount, effective invoice date, B2B flag, local timestamps."""
    return reporting.claim_measures(Warehouse(spark, data_dir).portal)


def resolve_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consultation, the canonical insurer name."""
    return Warehouse(spark, data_dir).portal.select("consultation_id", "insurer_name")


# -- fraud ---------------------------------------------------------------------------------
def repeat_diagnosis_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultations in a burst of one patient's visits with the same raw diagnosis token."""
    return Warehouse(spark, data_dir).repeat_diagnosis


def repeat_prescription_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultations in a burst of one patient's visits with the same prescription indicator."""
    return Warehouse(spark, data_dir).repeat_prescription


def same_day_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful consultation of a patient-day with more than two of them."""
    return Warehouse(spark, data_dir).same_day


def fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud flag rows (``fraud_flagging``)."""
    return Warehouse(spark, data_dir).replace(FLAGS)


def transaction_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting table (``transaction_master``): one row per consultation."""
    return Warehouse(spark, data_dir).replace(MASTER)
