import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from claimflow.operators import fraud
from claimflow.operators.reporting import PORTAL_COLUMNS
from claimflow.plans.pipeline import FLAGS, Warehouse
from tests.burst_model import burst_model

BASE = dt.date(2024, 1, 1)


def day(n):
    return BASE + dt.timedelta(days=n - 1)


def token_frame(spark, rows):
    return spark.createDataFrame(rows, "consultation_id long, profile_id string, date date, token string")


def flagged_days(spark, days, key="J00"):
    rows = [(i + 1, "p1", day(d), key) for i, d in enumerate(days)]
    got = fraud.burst_flags(token_frame(spark, rows), "token").collect()
    return sorted((r.date - BASE).days + 1 for r in got)


@pytest.mark.parametrize(
    "days,expected",
    [
        ([1, 3], []),
        ([1, 3, 5], []),
        ([1, 5, 5], []),
        ([1, 1, 1], [1, 1, 1]),
        ([1, 1, 5], [1, 1, 5]),
        ([1, 1, 8], [1, 1, 8]),
        ([1, 1, 9], []),
        ([1, 3, 5, 7], [3, 5, 7]),
        ([1, 3, 5, 7, 9], [3, 5, 7]),
        ([1, 3, 5, 101, 103, 105], [5, 101, 103]),
    ],
)
def test_hand_traced_bursts(spark, days, expected):
    assert flagged_days(spark, days) == sorted(expected)


def test_anchor_dates_are_shared_across_keys(spark):
    rows = [(i + 1, "p1", day(d), "A") for i, d in enumerate([1, 3, 5, 7])]
    rows += [(10 + i, "p1", day(d), "B") for i, d in enumerate([3, 5, 7])]
    got = {r.consultation_id for r in fraud.burst_flags(token_frame(spark, rows), "token").collect()}
    assert got == {2, 3, 4, 10, 11, 12}
    alone = [(10 + i, "p1", day(d), "B") for i, d in enumerate([3, 5, 7])]
    assert fraud.burst_flags(token_frame(spark, alone), "token").count() == 0


def test_null_profiles_and_dates_are_never_flagged(spark):
    rows = [(1, None, day(1), "A"), (2, None, day(1), "A"), (3, None, day(1), "A")]
    rows += [(4, "p", None, "A"), (5, "p", day(1), "A"), (6, "p", day(1), "A"), (7, "p", day(1), "A")]
    got = {r.consultation_id for r in fraud.burst_flags(token_frame(spark, rows), "token").collect()}
    assert got == burst_model(rows)
    assert 4 not in got and not ({1, 2, 3} & got)


def test_matches_row_model_on_random_inputs(spark):
    rng = random.Random(7)
    rows = []
    cid = 0
    for p in range(40):
        profile = None if p == 0 else f"p{p}"
        for _ in range(rng.randint(1, 25)):
            cid += 1
            d = None if rng.random() < 0.03 else day(rng.randint(1, 40))
            rows.append((cid, profile, d, rng.choice(["A", "B", "", "C"])))
    expected = burst_model(rows)
    got = {r.consultation_id for r in fraud.burst_flags(token_frame(spark, rows), "token").collect()}
    assert got == expected
    assert {r.consultation_id for r in fraud.burst_rows(token_frame(spark, rows), "token", few_keys=True).collect()} == expected
    # The answer must not depend on how ties are ordered.
    assert burst_model(rows, tie_key=lambda r: -r[0]) == expected
    assert len(expected) > 10


def portal_frame(spark, rows):
    """Minimal portal rows: (id, profile, day, icdx, status, rx price)."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(i, p, day(d) if d else None, icdx, st, None if rx is None else Decimal(rx)) for i, p, d, icdx, st, rx in rows],
        "consultation_id long, profile_id string, invoice_date date, icdx string, status_discharge string, rx_approved_price decimal(18,2)",
    )
    for c in PORTAL_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def test_repeated_token_in_one_consultation_flags_itself(spark):
    portal = portal_frame(spark, [(1, "p", 1, "J00,J00,J00", "Success", 10)])
    assert [r.consultation_id for r in fraud.repeat_diagnosis_flag(portal).collect()] == [1]


def test_visits_without_drugs_form_a_prescription_burst(spark):
    portal = portal_frame(spark, [(i, "p", d, None, "success", None) for i, d in enumerate([1, 3, 5, 7], 1)])
    got = sorted((r.consultation_id, r.prescription_flag) for r in fraud.repeat_prescription_flag(portal).collect())
    assert got == [(2, 0), (3, 0), (4, 0)]
    assert fraud.repeat_diagnosis_flag(portal).count() == 0


def test_three_same_day_visits_give_six_flag_rows_and_three_master_rows(spark):
    portal = portal_frame(spark, [(i, "p", 1, code, "Success", 50) for i, code in enumerate(["A01", "B02", "C03"], 1)])
    by_code = fraud.repeat_diagnosis_flag(portal)
    by_rx = fraud.repeat_prescription_flag(portal)
    by_day = fraud.same_day_visits(portal)
    assert by_code.count() == 0 and by_rx.count() == 3 and by_day.count() == 3
    flags = fraud.merge_fraud_flags(by_code, by_rx, by_day)
    assert flags.count() == 6
    master = fraud.transaction_master(portal, flags, PORTAL_COLUMNS).collect()
    assert len(master) == 3
    for r in master:
        assert (r.is_consult_in_a_day, r.multiple_prescription_order, r.multiple_icdx) == (1, 1, None)


def test_merge_rows_for_each_combination(spark):
    def ids(*xs):
        return spark.createDataFrame([(x, day(1), "p") for x in xs], "consultation_id long, date date, profile_id string")

    by_code, by_rx, by_day = ids(1, 2, 3), ids(2, 4, 5), ids(3, 5, 6)
    merged = fraud.merge_fraud_flags(by_code, by_rx, by_day).select("consultation_id", *fraud.FLAG_COLUMNS)
    got = sorted((tuple(r) for r in merged.collect()), key=lambda t: (t[0], str(t[1:])))
    assert got == sorted([
        (1, None, None, 1),
        (2, None, 1, 1),
        (3, 1, None, 1),
        (4, None, 1, None),
        (5, None, 1, None),
        (5, 1, None, None),
        (6, 1, None, None),
    ], key=lambda t: (t[0], str(t[1:])))


def test_same_day_excludes_null_profile_and_date(spark):
    rows = [(i, None, 1, "A", "success", 0) for i in range(1, 4)] + [(i, "q", None, "A", "success", 0) for i in range(4, 7)]
    rows += [(i, "r", 2, "A", "Unsuccessful", 0) for i in range(7, 10)]
    got = sorted((r.consultation_id, r.consult_in_a_day) for r in fraud.same_day_visits(portal_frame(spark, rows)).collect())
    assert got == [(7, 3), (8, 3), (9, 3)]


def test_tokens_of_one_profile_spread_over_tasks(spark):
    # One profile with 300 tokens on each of 4 days.
    rows = [(i, "clinic", day(1 + i % 4), f"t{i // 4}") for i in range(1200)]
    flagged = fraud.burst_rows(token_frame(spark, rows), "token")
    got = {r.consultation_id for r in flagged.collect()}
    assert got == burst_model(rows) and len(got) >= 900
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*?), \d+\)", plan)
    assert keys and all("," in k for k in keys)


def test_flags_take_few_exchanges(spark, sf001):
    flags = Warehouse(spark, sf001).plan(FLAGS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = flags.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Per burst rule: date groups, profiles, both sides of the join, distinct rows; then same-day visits and the merge.
    assert plan.count("Exchange hashpartitioning") <= 2 * 5 + 3 + 1
