"""Full refresh: rebuild the published tables in order, resumable after a stop.

Each stage reads only the committed tables its predecessors wrote in the same run (see
:class:`claimflow.plans.pipeline.Warehouse`). Rerunning after a stop resumes the run if
the input files are unchanged and starts a new one if they differ. A run is finished
only after its tables pass their checks; then readers of their fixed names are switched to
them (see :class:`claimflow.sources.publications.Publications`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.plans.pipeline import CODES, FACTS, FLAGS, LEDGER, MASTER, PORTAL, QUARANTINE, Warehouse, default_database
from claimflow.sources.publications import Publications
from claimflow.sources.store import TableStore

PUBLISHED = (LEDGER, FACTS, PORTAL, FLAGS, MASTER, CODES)


def run_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, stop_after: str | None = None, database: str | None = None
) -> TableStore:
    """Run (or resume) a refresh and return its store. ``stop_after`` ends early after that stage.

    Raises, and rejects the run, when a published table violates an invariant. Otherwise
    ``<database>.<table>`` names each new table; without a ``database`` its name follows from the
    tables' folder.
    """
    warehouse = Warehouse(spark, data_dir, root=root, refresh=True)
    for name in (*PUBLISHED, QUARANTINE):
        warehouse.table(name)
        if name == stop_after:
            return warehouse.store
    bad = {r.check: r.violations for r in invariant_violations(warehouse.store).collect() if r.violations != 0}
    warehouse.store.finish_run(accepted=not bad)
    if bad:
        raise RuntimeError(f"refresh invariants violated: {bad}")
    names = Publications(spark, warehouse.store.root, database or default_database(warehouse.store.root))
    for name in PUBLISHED:
        names.switch(warehouse.store.committed_path(name), name)
    return warehouse.store


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every published table from the raw tables; returns the reporting table."""
    return run_refresh(spark, data_dir).read(MASTER)


def invariant_violations(store: TableStore) -> DataFrame:
    """One row per invariant of the published tables with its violation count (0 when right)."""
    facts, portal, master, codes_t = (store.read(t) for t in (FACTS, PORTAL, MASTER, CODES))

    def dup(df):
        return df.agg((F.count(F.lit(1)) - F.countDistinct("consultation_id")).alias("v"))

    checks = [
        ("facts_unique", dup(facts)),
        ("portal_unique", dup(portal)),
        ("master_unique", dup(master)),
        ("order_le_rx", facts.agg(F.count(F.when(F.col("order_flag") > F.col("rx_flag"), 1)).alias("v"))),
        ("claim_amount_null", portal.agg(F.count(F.when(F.col("claim_amount_new").isNull(), 1)).alias("v"))),
        (
            "code_length",
            codes_t.agg(F.count(F.when(F.col("icdx").isNotNull() & ~F.length("icdx").between(3, 6), 1)).alias("v")),
        ),
        ("master_rows", master.agg(F.abs(F.count(F.lit(1)) - portal.agg(F.count(F.lit(1))).scalar()).alias("v"))),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def refresh_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then check the published tables; raises when any invariant is violated."""
    return invariant_violations(run_refresh(spark, data_dir))
