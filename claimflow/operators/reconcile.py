"""Claims reconciliation: legacy id migration, feed remapping and the discharge/invoice ledger.

The insurer portal delivers discharges and the billing system delivers invoices. Both
carry a consultation id as a double and, for consultations from before the id
migration, the legacy id as text. Each feed row is given its current consultation id,
then discharges and invoices are paired on that id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import round_to_long, utc_date

# Rows ingested strictly before this date carry trustworthy legacy ids.
MIGRATION_CUTOFF = dt.date(2024, 2, 10)

DISCHARGE_RENAMES = {
    "rx_fee_ops_admin": "rx_total_ops",
    "rx_fee_rx_excess": "rx_approved_price",
    "consult_fee_ops": "consult_total_ops",
    "consult_fee_consult_excess": "consult_approved_price",
}

INVOICE_RENAMES = {
    "date": "invoice_date",
    "claim_id": "invoice_claim_id",
    "payor": "insurance_name",
    "corporate": "invoice_corporate",
    "order_id": "invoice_order_id",
    "order_id_2": "invoice_order_id2",
    "approve_konsul": "invoice_consult_fee",
    "approve_obat": "invoice_rx_fee",
    "invoice": "invoice_id",
}

DISCHARGE_REMAPPED_COLUMNS = [
    "consultation_id", "old_consultation_id", "rx_total_ops", "rx_approved_price", "consult_total_ops",
    "consult_approved_price", "coshare", "status_discharge", "consultation_date", "icdx", "corporate_name",
    "payor_name",
]

INVOICE_REMAPPED_COLUMNS = [
    "consultation_id", "old_consult_id", "invoice_date", "invoice_claim_id", "insurance_name", "invoice_corporate",
    "invoice_order_id", "invoice_order_id2", "invoice_consult_fee", "invoice_rx_fee", "invoice_id", "final_status",
    "icdx",
]

LEDGER_COLUMNS = [
    "consultation_id", "invoice_date", "rx_total_ops", "rx_approved_price", "consult_total_ops",
    "consult_approved_price", "coshare", "status_discharge", "consultation_date", "corporate_name", "payor_name",
    "invoice_claim_id", "invoice_order_id", "invoice_order_id2", "invoice_consult_fee", "invoice_rx_fee",
    "invoice_id", "final_status", "icdx", "invoice_corporate", "insurance_name",
]


def legacy_id_map(consultation: DataFrame, cutoff: dt.date = MIGRATION_CUTOFF) -> DataFrame:
    """Distinct (consultation_id, old_consult_id) pairs of rows ingested before ``cutoff``.

    The filter sits directly on the scan so it is pushed into the Parquet reader and
    prunes partitions when the table is partitioned by ``ingest_date``.
    """
    return (
        consultation.where(F.col("old_consult_id").isNotNull() & (F.col("ingest_date") < F.lit(cutoff)))
        .select(F.col("id").alias("consultation_id"), "old_consult_id")
        .distinct()
    )


def remap_ids(feed: DataFrame, id_map: DataFrame, own_id: str, old_id: str) -> DataFrame:
    """Add ``resolved_id``: the mapped id for a known legacy id, else the own id rounded.

    A legacy id on several new ids multiplies the row, as a join does. Most modern
    rows have no legacy id; they aren't looked up, so they aren't shuffled either.
    """
    mapping = id_map.select(F.col("old_consult_id").alias("__old"), F.col("consultation_id").alias("__mapped"))
    own = round_to_long(F.col(own_id))
    legacy = feed.where(F.col(old_id).isNotNull()).join(mapping, F.col(old_id) == F.col("__old"), "left")
    legacy = legacy.withColumn("resolved_id", F.coalesce("__mapped", own)).drop("__old", "__mapped")
    return legacy.unionByName(feed.where(F.col(old_id).isNull()).withColumn("resolved_id", own))


def discharge_remapped(discharge_feed: DataFrame, id_map: DataFrame) -> DataFrame:
    """Every discharge row with its current consultation id and the ledger's fee names."""
    df = remap_ids(discharge_feed, id_map, "consultation_id", "old_consultation_id")
    df = df.drop("consultation_id").withColumnRenamed("resolved_id", "consultation_id")
    for old, new in DISCHARGE_RENAMES.items():
        df = df.withColumnRenamed(old, new)
    return df.select(*DISCHARGE_REMAPPED_COLUMNS)


def invoice_remapped(invoice_feed: DataFrame, id_map: DataFrame) -> DataFrame:
    """Every invoice row with its current consultation id and the ledger's column names."""
    df = remap_ids(invoice_feed, id_map, "consult_id", "old_consult_id")
    df = df.drop("consult_id").withColumnRenamed("resolved_id", "consultation_id")
    for old, new in INVOICE_RENAMES.items():
        df = df.withColumnRenamed(old, new)
    return df.select(*INVOICE_REMAPPED_COLUMNS)


def _ledger_rows(claims: DataFrame, consultation_id: str) -> DataFrame:
    """Distinct ledger rows of discharges and invoices side by side, NULL where there is only one."""
    return claims.select(
        F.col(consultation_id).alias("consultation_id"),
        utc_date(F.coalesce("invoice_date", "consultation_date")).alias("invoice_date"),
        "rx_total_ops", "rx_approved_price", "consult_total_ops", "consult_approved_price", "coshare",
        "status_discharge", "consultation_date", "corporate_name", "payor_name",
        "invoice_claim_id", "invoice_order_id", "invoice_order_id2", "invoice_consult_fee", "invoice_rx_fee",
        "invoice_id", "final_status",
        F.coalesce("__i_icdx", "__d_icdx").alias("icdx"),
        F.coalesce("invoice_corporate", "corporate_name").alias("invoice_corporate"),
        "insurance_name",
    ).distinct()


def reconcile_claims(discharges: DataFrame, invoices: DataFrame) -> DataFrame:
    """Full outer join of remapped discharges and invoices on consultation id, de-duplicated.

    The invoice wins for the diagnosis text and the corporate name; the ledger date is
    the invoice's UTC date, else the discharge consultation date's. Both sides pair
    many-to-many. Rows with an id are shuffled by it once: Spark forgets that layout after a full
    outer join, so discharges (with their invoices) and invoices without a discharge are joined apart,
    and repeated rows are found in place. Rows without an id match nothing and skip the joins.
    """
    d = discharges.select(
        F.col("consultation_id").alias("__did"),
        *[c for c in DISCHARGE_REMAPPED_COLUMNS if c not in ("consultation_id", "old_consultation_id", "icdx")],
        F.col("icdx").alias("__d_icdx"),
    )
    i = invoices.select(
        F.col("consultation_id").alias("__iid"),
        *[c for c in INVOICE_REMAPPED_COLUMNS if c not in ("consultation_id", "old_consult_id", "icdx")],
        F.col("icdx").alias("__i_icdx"),
    )
    sent, billed = d.where("__did IS NOT NULL"), i.where("__iid IS NOT NULL")
    same_id = F.col("__did") == F.col("__iid")
    discharged = sent.join(billed.hint("merge"), same_id, "left")
    only_billed = billed.join(sent.select("__did").hint("merge"), same_id, "left_anti")
    only_billed = only_billed.withColumns({f.name: F.lit(None).cast(f.dataType) for f in d.schema})
    unknown = d.where("__did IS NULL").unionByName(i.where("__iid IS NULL"), allowMissingColumns=True)
    parts = _ledger_rows(discharged, "__did"), _ledger_rows(only_billed, "__iid"), _ledger_rows(unknown, "__did")
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def claims_ledger(consultation: DataFrame, discharge_feed: DataFrame, invoice_feed: DataFrame) -> DataFrame:
    """The ``discharge_and_invoice`` table: distinct discharge and invoice pairs."""
    id_map = legacy_id_map(consultation)
    return reconcile_claims(discharge_remapped(discharge_feed, id_map), invoice_remapped(invoice_feed, id_map))


def with_arrival(feed: DataFrame, arrivals: DataFrame, own_id: str, old_id: str) -> DataFrame:
    """Add ``received_on``, the day each feed row was first delivered; NULL where no dated delivery lists it.

    ``arrivals`` is the delivery log of this feed. A delivery is matched by the row's own id and
    old id as given, NULLs included.
    """
    first = arrivals.groupBy(F.col("feed_id").alias("__id"), F.col("old_id").alias("__old")).agg(F.min("received_on").alias("received_on"))
    return feed.join(first, F.col(own_id).eqNullSafe(F.col("__id")) & F.col(old_id).eqNullSafe(F.col("__old")), "left").drop("__id", "__old")
