import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimflow.operators import reporting as R
from claimflow.plans import jobs


def test_claim_amount_and_effective_date(spark):
    df = spark.createDataFrame(
        [
            (Decimal("0"), Decimal("50"), None, Decimal("30"), dt.date(1970, 1, 1), None, dt.datetime(2023, 3, 1, 17, 0)),
            (None, None, None, None, dt.date(2022, 1, 1), None, dt.datetime(2023, 3, 1, 17, 0)),
            (None, None, None, None, None, dt.datetime(2023, 5, 5, 20, 0), dt.datetime(2023, 3, 1, 1, 0)),
            (None, None, None, None, None, None, None),
        ],
        "irx decimal(18,2), arx decimal(18,2), ic decimal(18,2), ac decimal(18,2), d date, cd timestamp, c timestamp",
    )
    rows = df.select(
        R.claim_amount(F.col("irx"), F.col("arx"), F.col("ic"), F.col("ac")).alias("a"),
        R.effective_invoice_date(F.col("d"), F.col("cd"), F.col("c")).alias("e"),
    ).collect()
    assert [r.a for r in rows] == [Decimal("30.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]
    assert [r.e for r in rows] == [dt.date(2023, 3, 2), dt.date(2022, 1, 1), dt.date(2023, 5, 5), None]


def test_b2b_flag(spark):
    df = spark.createDataFrame([("MC1", None), (None, "Pending"), (None, None)], "m string, s string")
    assert [r[0] for r in df.select(R.b2b_flag(F.col("m"), F.col("s"))).collect()] == [1, 1, 0]


def alias_frame(spark):
    # Invented insurer names for the test.
    return spark.createDataFrame(
        [
            ("code", " INS-001 ", "Alpha Health"),
            ("code", "ins-002", "Beta Life"),
            ("code", "ins-003", "AAA"),
            ("legacy_name", "Old Gamma ", "Gamma Care"),
            ("code", None, "Nobody"),
            ("code", "ins-009", "Zeta One"),
            ("code", "ins-009", "Zeta Two"),
        ],
        "alias_kind string, alias string, insurance_name string",
    )


def test_insurer_tiers_in_order(spark):
    rows = spark.createDataFrame(
        [
            (1, "ins-001", "ins-002", "acme"),
            (2, "nomatch", "ins-002", "acme"),
            (3, "nomatch", "ins-002 ", "acme"),
            (4, "beta life", None, "acme"),
            (5, "old gamma", None, "acme"),
            (6, "unknown", None, " Acme "),
            (7, "unknown", None, None),
            (8, "ins-003", None, "Delta"),
            (9, "ins-009", None, "x"),
        ],
        "consultation_id long, insurance_name string, payor_code string, payor_name string",
    )
    got = {r.consultation_id: r.insurer_name for r in R.resolve_insurer(rows, alias_frame(spark)).collect()}
    assert got[1] == "ALPHA HEALTH"
    assert got[2] == "BETA LIFE"
    assert got[3] == "ACME"  # the payor code is not trimmed, so it misses the lookup
    assert got[4] == "BETA LIFE"
    assert got[5] == "GAMMA CARE"
    assert got[6] == "ACME"
    assert got[7] is None
    assert got[8] == "DELTA"
    assert got[9] in ("ZETA ONE", "ZETA TWO")


def test_portal_shape_and_invariants(spark, sf01):
    portal = jobs.reporting_rows(spark, sf01)
    assert portal.columns == R.PORTAL_COLUMNS and len(portal.columns) == 50
    n, ids, nulls = portal.agg(
        F.count(F.lit(1)), F.countDistinct("consultation_id"), F.count(F.when(F.col("claim_amount_new").isNull(), 1))
    ).first()
    assert n == ids and nulls == 0
    facts_n = jobs.consultation_facts(spark, sf01).count()
    assert n == facts_n
    # Dates before the floor only come from consultations created before it.
    early = portal.where(F.col("invoice_date") < F.lit(dt.date(2022, 1, 1)))
    assert early.where(F.col("invoice_date") != F.to_date(F.col("created_at_jkt"))).count() == 0


def test_latest_claim_and_collected_diagnoses(spark):
    ledger = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "A"), (1, dt.date(2024, 2, 1), "B"), (1, None, None), (2, None, ""), (None, dt.date(2024, 1, 1), "Z")],
        "consultation_id long, invoice_date date, icdx string",
    )
    for c in R._LEDGER_PAYLOAD:
        if c not in ledger.columns:
            ledger = ledger.withColumn(c, F.lit(None).cast("string"))
    latest = {r.consultation_id: r.icdx for r in R.latest_claim(ledger).collect()}
    assert latest == {1: "B", 2: ""}
    diag = {r.consultation_id: r.icdx for r in R.collect_diagnoses(ledger).collect()}
    assert sorted(diag[1].split(",")) == ["A", "B"] and diag[2] == ""
