"""The warehouse: raw tables in, the published tables out.

Stage order: claims ledger -> consultation facts -> reporting rows -> fraud flags ->
transaction master; the diagnosis codes and the quarantine need only the ledger's
inputs. Each stage is written once as a Parquet table of the current run (see
:class:`claimflow.sources.TableStore`). Later stages and reports read that table, so
their filters and column choices reach its scan. A run belongs to one state of the
input files: changed inputs start a new run and rebuild what is asked for.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import round_to_long
from claimflow.operators import codes, consultations, fraud, quality, reconcile, reporting
from claimflow.session import ensure_checkpoint_dir, shared_dir
from claimflow.sources.store import TableStore
from claimflow.sources.tables import Sources, input_fingerprint

LEDGER = "discharge_and_invoice"
FACTS = "consult_and_order"
PORTAL = "reporting_rows"
FLAGS = "fraud_flagging"
MASTER = "transaction_master"
CODES = "icdx"
QUARANTINE = "feed_quarantine"
# Current consultation versions with parsed payloads, which the facts look up several times.
VERSIONS = "consultation_versions"


def default_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the published tables of one source folder, below the shared checkpoint folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/claimflow/refresh/{digest}"


def delivered(src: Sources, feed: str) -> DataFrame:
    """The ``discharge`` or ``invoice`` feed with ``received_on``, the day of each row's first delivery."""
    own, old = {"discharge": ("consultation_id", "old_consultation_id"), "invoice": ("consult_id", "old_consult_id")}[feed]
    return reconcile.with_arrival(src.table(f"{feed}_feed"), src.feed_arrival.where(F.col("feed") == feed), own, old)


def default_database(root: str) -> str:
    """Catalog database that names the current tables published below ``root``."""
    return f"claimflow_{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's ``spark.checkpoint.dir``."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def one_row_per_consultation(table: DataFrame) -> None:
    """Raise if a consultation id has several rows."""
    repeated = table.groupBy("consultation_id").count().where("count > 1").count()
    if repeated:
        raise RuntimeError(f"{repeated} consultation ids have several rows")


# Checks that a stage's rows must pass before they become its table.
CHECKS = {FACTS: one_row_per_consultation}
# Wide tables that later stages join by this column.
KEYS = {LEDGER: "consultation_id", FACTS: "consultation_id", PORTAL: "consultation_id", VERSIONS: "id"}


class Warehouse:
    """Lazily built stages over the raw tables in ``data_dir``.

    Stages are published tables: the current run's table where it exists, else built
    and written first. A ``refresh`` builds all of them anew.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None, refresh: bool = False):
        self.spark = spark
        self.src = Sources(spark, data_dir)
        self._root = root
        self._refresh = refresh

    @cached_property
    def store(self) -> TableStore:
        store = TableStore(self.spark, self._root or default_root(self.spark, self.src.data_dir))
        store.begin_run(input_fingerprint(self.spark, self.src.data_dir), refresh=self._refresh)
        return store

    def table(self, name: str) -> DataFrame:
        """The stage ``name``: its published table, built and written first where the run lacks it."""
        if self.store.committed_path(name) is None:
            self.store.publish(self.plan(name), name, CHECKS.get(name), KEYS.get(name))
        return self.store.read(name)

    def replace(self, name: str) -> DataFrame:
        """Build the stage ``name`` from its predecessors' tables and replace its table whole."""
        self.store.publish(self.plan(name), name, CHECKS.get(name), KEYS.get(name))
        return self.store.read(name)

    def _stored_versions(self, versions: DataFrame) -> DataFrame:
        self.store.publish(versions, VERSIONS, key=KEYS[VERSIONS])
        return self.store.read(VERSIONS)

    def plan(self, name: str) -> DataFrame:
        """The query that makes the stage ``name`` from its predecessors' tables; writes only those."""
        src = self.src
        if name == LEDGER:
            return reconcile.reconcile_claims(self.discharges, self.invoices)
        if name == FACTS:
            return consultations.consultation_facts(
                src.consultation, src.consult_order_map, src.med_order, self.member_dim, src.department, src.profiles,
                src.prescription, self.ledger, materialize=self._stored_versions,
            )
        if name == PORTAL:
            return reporting.reporting_rows(self.facts, self.ledger, src.insurer_alias)
        if name == FLAGS:
            return fraud.fraud_flags(self.portal)
        if name == MASTER:
            return fraud.transaction_master(self.portal, self.flags, reporting.PORTAL_COLUMNS)
        if name == CODES:
            return codes.diagnosis_codes(self.ledger)
        if name == QUARANTINE:
            return quality.feed_key_quarantine(*self.remapped_keys, src.consultation)
        raise KeyError(name)

    @cached_property
    def id_map(self) -> DataFrame:
        return reconcile.legacy_id_map(self.src.consultation)

    @cached_property
    def discharges(self) -> DataFrame:
        return reconcile.discharge_remapped(self.src.discharge_feed, self.id_map)

    @cached_property
    def invoices(self) -> DataFrame:
        return reconcile.invoice_remapped(self.src.invoice_feed, self.id_map)

    @cached_property
    def remapped_keys(self) -> tuple[DataFrame, DataFrame]:
        """Own, old and resolved consultation id of every discharge and every invoice feed row."""
        feeds = (
            (self.src.discharge_feed, "consultation_id", "old_consultation_id"),
            (self.src.invoice_feed, "consult_id", "old_consult_id"),
        )
        discharge, invoice = (
            reconcile.remap_ids(feed, self.id_map, own, old).select(
                round_to_long(own).alias("feed_id"), F.col(old).alias("old_id"), "resolved_id"
            )
            for feed, own, old in feeds
        )
        return discharge, invoice

    @cached_property
    def current(self) -> DataFrame:
        return consultations.current_version(self.src.consultation)

    @cached_property
    def member_dim(self) -> DataFrame:
        return consultations.member_payor_dimension(self.src.plan_member, self.src.assigned_plan, self.src.organization)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table(LEDGER)

    @cached_property
    def facts(self) -> DataFrame:
        return self.table(FACTS)

    @cached_property
    def portal(self) -> DataFrame:
        return self.table(PORTAL)

    @cached_property
    def repeat_diagnosis(self) -> DataFrame:
        return fraud.repeat_diagnosis_flag(self.portal)

    @cached_property
    def repeat_prescription(self) -> DataFrame:
        return fraud.repeat_prescription_flag(self.portal)

    @cached_property
    def same_day(self) -> DataFrame:
        return fraud.same_day_visits(self.portal)

    @cached_property
    def flags(self) -> DataFrame:
        return self.table(FLAGS)

    @cached_property
    def master(self) -> DataFrame:
        return self.table(MASTER)

    @cached_property
    def codes(self) -> DataFrame:
        return self.table(CODES)
