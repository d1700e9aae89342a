"""Streaming jobs run to completion over a folder of raw tables.

Each function streams its input (a raw table, or a table derived from the raw tables
and written to files first), processes everything available, and returns the
resulting table. Outputs and checkpoints live in a fresh folder below the shared
checkpoint folder, so every call starts a new stream; restarting a stream on the same
folders resumes it (see the streaming tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimflow.plans.pipeline import Warehouse
from claimflow.session import shared_dir
from claimflow.sources.tables import SCHEMAS
from claimflow.streaming import jobs as sj

# Files of a derived table that one micro-batch takes.
FILES_PER_BATCH = 64


def _folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/claimflow/streams/{name}/{uuid.uuid4().hex}"


def consultation_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per consultation id, maintained from the consultation table read as a stream."""
    root = _folder(spark, "consultation_upsert")
    stream = sj.table_stream(spark, data_dir, "consultation", SCHEMAS["consultation"])
    log = sj.consultation_upsert(spark, stream, f"{root}/current", f"{root}/_checkpoint")
    return sj.current_consultations(log).select("id", "created_at", "updated_at", "ingest_date", "consultation_status")


def hourly_consultation_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consultations per local hour and department, each id counted at its current version."""
    root = _folder(spark, "hourly_counts")
    stream = sj.table_stream(spark, data_dir, "consultation", SCHEMAS["consultation"])
    return sj.hourly_counts(spark, stream, f"{root}/out", f"{root}/_checkpoint")


def invoice_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known status of every insurance claim from the invoice feed read as a stream."""
    root = _folder(spark, "invoice_status")
    stream = sj.table_stream(spark, data_dir, "invoice_feed", SCHEMAS["invoice_feed"])
    return sj.invoice_status(spark, stream, f"{root}/status", f"{root}/_checkpoint")


def claims_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claims ledger maintained from the consultation table and both feeds read as streams."""
    root = _folder(spark, "claims_ledger")
    streams = [sj.table_stream(spark, data_dir, name, SCHEMAS[name]) for name in ("consultation", "discharge_feed", "invoice_feed")]
    return sj.claims_ledger_stream(spark, *streams, f"{root}/out", f"{root}/_checkpoint")


def diagnosis_codes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis codes cleaned row by row from the claims ledger read as a stream."""
    root = _folder(spark, "diagnosis_codes")
    ledger = Warehouse(spark, data_dir).ledger.select("consultation_id", "icdx")
    ledger.write.parquet(f"{root}/ledger.parquet")
    stream = sj.table_stream(spark, root, "ledger", ledger.schema, FILES_PER_BATCH)
    sj.diagnosis_codes_stream(stream, f"{root}/icdx", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/icdx")


def _portal_stream(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    portal = Warehouse(spark, data_dir).portal.select(*sj.PORTAL_FRAUD_COLUMNS)
    portal.write.parquet(f"{root}/portal.parquet")
    return sj.table_stream(spark, root, "portal", sj.PORTAL_FRAUD_SCHEMA, FILES_PER_BATCH)


def same_day_visits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day repeat-visit alerts from reporting rows read as a stream."""
    root = _folder(spark, "same_day")
    return sj.same_day_alerts(spark, _portal_stream(spark, data_dir, root), f"{root}/out", f"{root}/_checkpoint")


def fraud_flags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud flags re-evaluated per affected profile as reporting rows stream in."""
    root = _folder(spark, "fraud_flags")
    return sj.fraud_flags_stream(spark, _portal_stream(spark, data_dir, root), f"{root}/out", f"{root}/_checkpoint")


__all__ = [
    "consultation_stream_upsert",
    "hourly_consultation_counts_stream",
    "invoice_status_stream",
    "claims_ledger_stream",
    "diagnosis_codes_stream",
    "same_day_visits_stream",
    "fraud_flags_stream",
]
