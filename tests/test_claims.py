"""Life of claims on small made-up rows: status periods, run-off triangle, settlement median, audit issues, cohorts."""

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.operators import claims
from claimflow.operators.reconcile import DISCHARGE_REMAPPED_COLUMNS, INVOICE_REMAPPED_COLUMNS

INVOICE_TYPES = {"consultation_id": "bigint", "invoice_date": "timestamp", "invoice_consult_fee": "decimal(18,2)", "invoice_rx_fee": "decimal(18,2)"}
DISCHARGE_TYPES = {"consultation_id": "bigint", "consultation_date": "timestamp"}


def frame(spark, columns, types, rows):
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def invoices(spark, rows):
    return frame(spark, INVOICE_REMAPPED_COLUMNS, INVOICE_TYPES, rows)


def discharges(spark, rows):
    return frame(spark, DISCHARGE_REMAPPED_COLUMNS, DISCHARGE_TYPES, rows)


def test_status_periods_hold_their_laws_for_shuffled_and_repeated_rows(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    log = [(i, f"C{rng.randrange(12)}", rng.choice(["PENDING", "pending ", "APPROVED", "Rejected"]), start + dt.timedelta(hours=rng.randrange(40))) for i in range(300)]
    log += [(900, None, "PENDING", start), (901, "C1", None, start), (902, "C1", "PENDING", None)]
    schema = "event_id long, claim_id string, status string, changed_at timestamp"
    plain = sorted(map(tuple, claims.status_history(spark.createDataFrame(log, schema)).collect()))
    mixed = log * 2
    rng.shuffle(mixed)
    assert sorted(map(tuple, claims.status_history(spark.createDataFrame(mixed, schema).repartition(5)).collect())) == plain

    latest = {}
    for event, claim, status, at in log:
        if claim and status and at:
            latest[claim, at] = max(latest.get((claim, at), (-1, "")), (event, status.strip().upper()))
    periods = defaultdict(list)
    for (claim, at), (_, status) in sorted(latest.items()):
        if not periods[claim] or periods[claim][-1][0] != status:
            periods[claim].append((status, at))
    got = defaultdict(list)
    for claim, valid_from, status, valid_to in sorted((c, f, s, t or dt.datetime.max) for c, s, f, t in plain):
        got[claim].append((status, valid_from, valid_to))
    assert {c: [(s, f) for s, f, _ in p] for c, p in got.items()} == periods
    for held in got.values():
        assert [t for *_, t in held] == [f for _, f, _ in held[1:]] + [dt.datetime.max]


def test_runoff_equals_a_plain_triangle(spark):
    rng = random.Random(8)
    visits = [(i, dt.datetime(2023, 1 + i % 7, 10)) for i in range(140)] + [(500, None)]
    rows = []
    for i, created in visits:
        billed = created and rng.choice([None, created - dt.timedelta(days=40), dt.datetime(1970, 1, 1), *(created + dt.timedelta(days=31 * k) for k in range(5))])
        rows.append({"consultation_id": i, "invoice_date": billed, "insurance_name": rng.choice([None, "Alfa ", "ALFA", "Beta"]), "invoice_rx_fee": Decimal(rng.randrange(500)), "invoice_id": str(i)})
    rows += [rows[3] | {"old_consult_id": "again"}, {"consultation_id": 999, "invoice_rx_fee": Decimal(5)}]
    current = spark.createDataFrame(visits, "id long, created_at timestamp")

    cells = defaultdict(float)
    for row, (_, created) in zip(rows, visits):
        if created:
            billed = row["invoice_date"]
            late = (billed.year - 2023) * 12 + billed.month - created.month if billed and billed.year > 2021 else 0
            cells[(row["insurance_name"] or "").strip().upper() or None, created.month, max(late, 0)] += float(row["invoice_rx_fee"])
    upto = lambda who, month, k: sum(v for (w, m, d), v in cells.items() if (w, m) == (who, month) and d <= k)
    expected = {}
    for who, month in {(w, m) for w, m, _ in cells}:
        result = known = upto(who, month, 7 - month)
        for k in range(7 - month, 7):
            months = [m for w, m in {(w, m) for w, m, _ in cells} if w == who and m + k + 1 <= 7]
            before = sum(upto(who, m, k) for m in months)
            result *= sum(upto(who, m, k + 1) for m in months) / before if before else 1
        expected[who, dt.date(2023, month, 1)] = (known, result, upto(who, month, 99))
    got = {(r.insurer, r.visit_month): (float(r.invoiced), r.expected, float(r.outcome)) for r in claims.runoff_estimate(invoices(spark, rows), current).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)


def test_settlement_median_is_exact_for_even_and_odd_counts(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 3, 1, 12)
    lags = {"ODD": [rng.randrange(-3, 60) for _ in range(31)], "EVEN": [rng.randrange(60) for _ in range(44)], "ONE": [5], "NONE": []}
    bills, sent, log = [{"consultation_id": 1, "invoice_claim_id": "open", "insurance_name": "none"}], [{"consultation_id": 1, "consultation_date": start}], []
    for insurer, days in lags.items():
        for lag in days:
            i = len(bills) + 1
            bills += [{"consultation_id": i, "invoice_claim_id": f"C{i}", "insurance_name": insurer.lower() + " "}]
            sent += [{"consultation_id": i, "consultation_date": start + dt.timedelta(days=7)}, {"consultation_id": i, "consultation_date": start}]
            log += [(f"C{i}", "APPROVED", start + dt.timedelta(days=lag), None), (f"C{i}", "PENDING", start, start)]
    history = spark.createDataFrame(log, "claim_id string, status string, valid_from timestamp, valid_to timestamp")
    got = {r.insurer: tuple(r)[1:] for r in claims.settlement_lag(invoices(spark, bills * 2), discharges(spark, sent), history).collect()}
    assert got.pop("NONE") == (1, 0, None, None, None)
    for insurer, row in got.items():
        days = lags[insurer]
        assert row == (len(days), len(days), pytest.approx(statistics.mean(days)), statistics.median(days), max(days))


def test_every_audit_issue_has_a_case_with_and_without_it(spark):
    orders = spark.createDataFrame([(1, "Delivered"), (2, "cancelled "), (3, None)], "id long, order_status string")
    drug = {"invoice_rx_fee": Decimal(9)}
    rows = [
        {"invoice_claim_id": "unknown", "invoice_order_id": "7", **drug}, {"invoice_claim_id": "leading zero", "invoice_order_id": "01", **drug},
        {"invoice_claim_id": "known", "invoice_order_id": " 1\t", "invoice_order_id2": "", **drug}, {"invoice_claim_id": "no drugs", "invoice_order_id": "7"},
        {"invoice_claim_id": "cancelled", "invoice_order_id": "3", "invoice_order_id2": "2", **drug},
        {"invoice_claim_id": "first", "consultation_id": 10}, {"invoice_claim_id": "second", "consultation_id": 10},
        {"invoice_claim_id": "repeated", "consultation_id": 11}, {"invoice_claim_id": "repeated", "consultation_id": 11}, {"consultation_id": 11},
        {"invoice_claim_id": "paid", "consultation_id": 12, "final_status": "Partial approved "}, {"invoice_claim_id": "paid well", "consultation_id": 13, "final_status": "APPROVED"},
        {"invoice_claim_id": "refused", "consultation_id": 12 + 2, "final_status": "REJECTED"}, {"invoice_claim_id": "nowhere", "final_status": "APPROVED"},
    ]
    sent = [{"consultation_id": 12, "status_discharge": "Pending"}, {"consultation_id": 13, "status_discharge": "Unsuccessful"}]
    issues = claims.audit_exceptions(invoices(spark, rows), discharges(spark, sent), orders)
    assert sorted(map(tuple, issues.collect())) == [
        ("cancelled", "order_cancelled"), ("first", "billed_twice"), ("leading zero", "order_unknown"), ("paid", "no_success"),
        ("second", "billed_twice"), ("unknown", "order_unknown"),
    ]


def test_every_patient_is_in_one_cohort(spark, sf001):
    visits = spark.read.parquet(f"{sf001}/consultation.parquet")
    early = visits.limit(40).withColumn("created_at", F.to_timestamp(F.lit("1994-12-31 18:00:00"))).withColumn("consultation_status", F.lit("COMPLETED"))
    rows = claims.retention_cohorts(visits.unionByName(early), "COMPLETED").collect()
    assert {r.share for r in rows if r.months_later == 0} == {1.0}
    patients = visits.where("consultation_status = 'COMPLETED' AND created_at IS NOT NULL").unionByName(early)
    assert sum(r.cohort_profiles for r in rows if r.months_later == 0) == patients.select("patient_profile_id").dropna().distinct().count()
    assert min(r.cohort_month for r in rows) == dt.date(1995, 1, 1) and max(r.months_later for r in rows) > 320
