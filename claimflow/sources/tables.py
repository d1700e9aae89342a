"""Declared schemas of the raw warehouse tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so a source whose physical
schema drifts fails at the scan instead of producing silently wrong joins. Only the
columns a job selects are read: Parquet column pruning and filter pushdown still apply
because the declared schema is handed to the reader, not applied after a full load.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow import __version__

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "consultation": _schema(
        ("id", T.LongType()),
        ("old_consult_id", T.StringType()),
        ("ingest_date", T.DateType()),
        ("created_at", T.TimestampType()),
        ("updated_at", T.TimestampType()),
        ("doctor_id", T.LongType()),
        ("department_id", T.LongType()),
        ("patient_profile_id", T.LongType()),
        ("patient_user_id", T.LongType()),
        ("consultation_status", T.StringType()),
        ("insurance_data", T.StringType()),
        ("patient_profile_data", T.StringType()),
    ),
    "discharge_feed": _schema(
        ("consultation_id", T.DoubleType()),
        ("old_consultation_id", T.StringType()),
        ("rx_fee_ops_admin", MONEY),
        ("rx_fee_rx_excess", MONEY),
        ("consult_fee_ops", MONEY),
        ("consult_fee_consult_excess", MONEY),
        ("coshare", MONEY),
        ("status_discharge", T.StringType()),
        ("consultation_date", T.TimestampType()),
        ("icdx", T.StringType()),
        ("corporate_name", T.StringType()),
        ("payor_name", T.StringType()),
    ),
    "invoice_feed": _schema(
        ("consult_id", T.DoubleType()),
        ("old_consult_id", T.StringType()),
        ("date", T.TimestampType()),
        ("claim_id", T.StringType()),
        ("payor", T.StringType()),
        ("corporate", T.StringType()),
        ("order_id", T.StringType()),
        ("order_id_2", T.StringType()),
        ("approve_konsul", MONEY),
        ("approve_obat", MONEY),
        ("invoice", T.StringType()),
        ("final_status", T.StringType()),
        ("icdx", T.StringType()),
    ),
    "profiles": _schema(("id", T.LongType()), ("code", T.StringType()), ("name", T.StringType())),
    "plan_member": _schema(("member_code", T.StringType()), ("assigned_plan_id", T.LongType())),
    "assigned_plan": _schema(("id", T.LongType()), ("payor_id", T.LongType()), ("corporate_id", T.LongType())),
    "organization": _schema(
        ("id", T.LongType()), ("kind", T.StringType()), ("name", T.StringType()), ("payor_code", T.StringType())
    ),
    "insurer_alias": _schema(
        ("alias_kind", T.StringType()), ("alias", T.StringType()), ("insurance_name", T.StringType())
    ),
    "department": _schema(("id", T.LongType()), ("name", T.StringType())),
    "consult_order_map": _schema(
        ("consultation_id", T.LongType()), ("old_consult_id", T.StringType()), ("order_id", T.LongType())
    ),
    "med_order": _schema(("id", T.LongType()), ("order_status", T.StringType())),
    "prescription": _schema(("id", T.LongType()), ("consult_id", T.LongType())),
    "feed_arrival": _schema(("feed", T.StringType()), ("feed_id", T.DoubleType()), ("old_id", T.StringType()), ("received_on", T.DateType())),
    "claim_status_log": _schema(
        ("event_id", T.LongType()), ("claim_id", T.StringType()), ("status", T.StringType()), ("changed_at", T.TimestampType())
    ),
}

# Logs about the raw tables. The published tables don't depend on them.
LOG_TABLES = ("feed_arrival", "claim_status_log")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema; raises if the files lack a declared column.

    Without the check, a renamed column would be read as all NULL.
    """
    path = table_path(data_dir, name)
    present = {column.lower() for column in spark.read.parquet(path).columns}
    missing = [column for column in SCHEMAS[name].names if column.lower() not in present]
    if missing:
        raise ValueError(f"table {name} at {path} lacks the columns {missing}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Digest of path, length and modification time of the files that published tables are made from, and the library version."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([table_path(data_dir, name) for name in SCHEMAS if name not in LOG_TABLES])
        .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
    )
    count, total = files.agg(F.count("h"), F.sum("h")).first()
    return hashlib.sha1(f"{__version__} {count} {total}".encode()).hexdigest()[:16]


class Sources:
    """Lazy accessor for the raw tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def consultation(self) -> DataFrame:
        return self.table("consultation")

    @cached_property
    def discharge_feed(self) -> DataFrame:
        return self.table("discharge_feed")

    @cached_property
    def invoice_feed(self) -> DataFrame:
        return self.table("invoice_feed")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("profiles")

    @cached_property
    def plan_member(self) -> DataFrame:
        return self.table("plan_member")

    @cached_property
    def assigned_plan(self) -> DataFrame:
        return self.table("assigned_plan")

    @cached_property
    def organization(self) -> DataFrame:
        return self.table("organization")

    @cached_property
    def insurer_alias(self) -> DataFrame:
        return self.table("insurer_alias")

    @cached_property
    def department(self) -> DataFrame:
        return self.table("department")

    @cached_property
    def consult_order_map(self) -> DataFrame:
        return self.table("consult_order_map")

    @cached_property
    def med_order(self) -> DataFrame:
        return self.table("med_order")

    @cached_property
    def prescription(self) -> DataFrame:
        return self.table("prescription")

    @cached_property
    def feed_arrival(self) -> DataFrame:
        return self.table("feed_arrival")

    @cached_property
    def claim_status_log(self) -> DataFrame:
        return self.table("claim_status_log")
