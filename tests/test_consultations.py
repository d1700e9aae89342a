import datetime as dt

from pyspark.sql import functions as F

from claimflow.operators import consultations as C
from claimflow.plans import jobs
from claimflow.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 8, 0)


def consult_frame(spark, rows):
    cols = C.CONSULTATION_COLUMNS
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["consultation"])


def test_current_version_prefers_created_then_updated_then_ingest(spark):
    rows = [
        dict(id=1, created_at=T0, updated_at=None, ingest_date=dt.date(2024, 1, 5), consultation_status="A"),
        dict(id=1, created_at=T0, updated_at=T0, ingest_date=dt.date(2024, 1, 2), consultation_status="B"),
        dict(id=1, created_at=T0 - dt.timedelta(days=1), updated_at=T0 + dt.timedelta(days=9), ingest_date=dt.date(2024, 2, 1), consultation_status="C"),
        dict(id=2, created_at=T0, updated_at=T0, ingest_date=dt.date(2024, 1, 2), consultation_status="X"),
        dict(id=2, created_at=T0, updated_at=T0, ingest_date=dt.date(2024, 1, 3), consultation_status="Y"),
        dict(id=3, created_at=None, updated_at=None, ingest_date=dt.date(2024, 1, 3), consultation_status="N"),
        dict(id=3, created_at=None, updated_at=None, ingest_date=dt.date(2024, 1, 3), consultation_status="N"),
    ]
    df = consult_frame(spark, rows)
    got = {r.id: r.consultation_status for r in C.current_version(df).collect()}
    assert got == {1: "B", 2: "Y", 3: "N"}
    # Replays and re-orderings give the same row.
    again = {r.id: r.consultation_status for r in C.current_version(df.unionByName(df).orderBy(F.rand(3))).collect()}
    assert again == got


def test_consultation_type_and_segments(spark):
    df = spark.createDataFrame([(28,), (2,), (None,), (1,)], "d long")
    assert [r[0] for r in df.select(C.consultation_type(F.col("d"))).collect()] == ["GP", "SP", "SP", "GP"]
    n = spark.createDataFrame([(1,), (2,), (3,), (4,)], "n long")
    assert [r[0] for r in n.select(C.frequency_segment(F.col("n"))).collect()] == [
        "1 Consult", "2-3 Consults", "2-3 Consults", "More than 3 Consults"
    ]


def test_first_transaction_null_time_wins_and_status_is_exact(spark):
    rows = [
        ("p1", T0, "COMPLETED"),
        ("p1", T0 - dt.timedelta(days=3), "COMPLETED"),
        ("p1", T0 - dt.timedelta(days=9), "Completed"),
        ("p2", None, "COMPLETED"),
        ("p2", T0, "COMPLETED"),
        (None, T0, "COMPLETED"),
        ("p3", T0, "COMPLETED "),
    ]
    df = spark.createDataFrame(rows, "profile_id string, created_at timestamp, consultation_status string")
    got = {r.profile_id: (r.first_trx_date, r.max_trx, r.consult_per_user) for r in C.first_transaction(df).collect()}
    assert got == {
        "p1": (T0 - dt.timedelta(days=3), 2, "2-3 Consults"),
        "p2": (None, 2, "2-3 Consults"),
        None: (T0, 1, "1 Consult"),
    }


def test_funnel_flags(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "consultation_id long")
    order_map = spark.createDataFrame([(1, None, 99), (None, "OC1", 5)], "consultation_id long, old_consult_id string, order_id long")
    rx = spark.createDataFrame([(10, 2), (11, None)], "id long, consult_id long")
    ledger = spark.createDataFrame([(1, "Unsuccessful"), (3, "Pending"), (4, " SUCCESS")], "consultation_id long, status_discharge string")
    got = {r.consultation_id: (r.rx_flag, r.order_flag, r.success_flag) for r in C.conversion_funnel(ids, order_map, rx, ledger).collect()}
    assert got == {1: (1, 1, 1), 2: (1, 0, 0), 3: (0, 0, 0), 4: (0, 0, 1)}


def test_facts_invariants(spark, sf01):
    facts = jobs.consultation_facts(spark, sf01)
    assert facts.columns == C.FACTS_COLUMNS
    n, ids = facts.agg(F.count(F.lit(1)), F.countDistinct("consultation_id")).first()
    assert n == ids
    assert facts.where(F.col("order_flag") > F.col("rx_flag")).count() == 0
    raw_ids = jobs.consultation_current_version(spark, sf01).count()
    assert n == raw_ids
    # Every consultation type, both member payor outcomes and stats for completed profiles occur.
    assert {r[0] for r in facts.select("consultation_type").distinct().collect()} == {"GP", "SP"}
    assert facts.where(F.col("payor_name").isNotNull()).count() > 0
    assert facts.where(F.col("first_trx_date").isNotNull()).count() > 0


def test_facts_agree_with_identity_and_first_transaction(spark, sf01):
    facts = jobs.consultation_facts(spark, sf01)
    ident = jobs.resolve_patient_identity(spark, sf01)
    # Same profile whenever the account code is not shared between profiles.
    j = facts.join(ident.withColumnRenamed("profile_id", "p2").withColumnRenamed("patient_name", "n2"), "consultation_id")
    assert j.where(~F.col("profile_id").eqNullSafe(F.col("p2"))).count() <= facts.count() * 0.02
    first = jobs.first_transaction(spark, sf01)
    stats = facts.where(F.col("profile_id").isNotNull()).select("profile_id", "max_trx").distinct()
    first = first.select("profile_id", F.col("max_trx").alias("expected"))
    mism = stats.join(first, "profile_id", "left").where(~F.col("max_trx").eqNullSafe(F.col("expected")))
    assert mism.count() == 0


def test_json_defects_report(spark, odd_dir):
    from claimflow.plans import reports

    d = reports.json_payload_defects(spark, odd_dir)
    kinds = {(r.field, r.defect) for r in d.select("field", "defect").distinct().collect()}
    assert ("insurance_data", "non_scalar") in kinds and ("insurance_data", "duplicate_key") in kinds
    assert ("insurance_data", "malformed") in kinds and ("insurance_data", "missing_key") in kinds
    # A malformed payload reports nothing else.
    per = d.groupBy("consultation_id", "field").agg(F.collect_set("defect").alias("s"))
    assert per.where(F.array_contains("s", "malformed") & (F.size("s") > 1)).count() == 0
