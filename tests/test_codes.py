from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimflow.operators import codes
from claimflow.plans import jobs
from tests.codes_model import clean

# Hand-traced cases: diagnosis text -> cleaned code rows (None is a NULL row).
CASES = [
    (None, []),
    ("", [None]),
    ("nan", [None]),
    ("fever", [None]),
    ("j06.9.", ["J069"]),
    ("['J00', 'K30']", ["J00", "K30"]),
    ("J00,J00", ["J00", "J00"]),
    ("J00&K30", ["J00", "K30"]),
    ("J00 & K30", ["J00", None, None, "K30"]),
    ("acute j06.9", [None, "J069"]),
    ("J00R05K30", ["J00", "R05", "K30"]),
    ("D10-D36", ["D10", "D36"]),
    ("M72.202", ["M722"]),
    ("K05.6Z09.8", [None]),
    ("K52.9.9", ["K5299"]),
    ("E14.900", ["E14 9"]),
    ("J00/K30", ["J00K30"]),
    ("[J00K30]", ["J00K30"]),
    ("H1N1", ["H1N1"]),
    ("A01B02", ["A01B02"]),
    ("J00\n", ["J00"]),
    ("J00　", ["J00"]),
    ("Ｊ06.9", [None]),
]


def spark_codes(spark, texts, repair=None):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "consultation_id long, icdx string")
    rows = codes.diagnosis_codes(df, repair).collect()
    per = {}
    for r in rows:
        per.setdefault(r.consultation_id, []).append(r.icdx)
    return [Counter(per.get(i, [])) for i in range(len(texts))]


def test_hand_traced_cases(spark):
    got = spark_codes(spark, [c[0] for c in CASES])
    for (text, expected), g in zip(CASES, got):
        assert g == Counter(expected), text


def test_pattern_repair_cases(spark):
    texts = ["A01B02", "J00.R50.9", "M72.202", "K52.9.9", "J00R05K30", "D10-D36", "J00"]
    got = spark_codes(spark, texts, codes.pattern_repair)
    assert got == [Counter(clean(t, pattern=True)) for t in texts]
    assert got[0] == Counter(["A01", "B02"]) and got[1] == Counter(["J00", "R509"]) and got[2] == Counter(["M72202"])


def test_rules_are_unique_and_short():
    keys = [k for k, _ in codes.REPAIR_RULES]
    assert len(keys) == 117 and len(set(keys)) == 117
    assert max(len(k) for k in keys) <= 10


@pytest.mark.parametrize("pattern", [False, True], ids=["repair_list", "pattern"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_codes_match_row_model(spark, data_root, folder, pattern):
    data_dir = f"{data_root}/{folder}"
    ledger = jobs.claims_ledger(spark, data_dir).select("consultation_id", "icdx")
    texts = ledger.collect()
    expected = Counter()
    for r in texts:
        for c in clean(r.icdx, pattern=pattern):
            expected[(r.consultation_id, c)] += 1
    repair = codes.pattern_repair if pattern else None
    got = Counter((r.consultation_id, r.icdx) for r in codes.diagnosis_codes(ledger, repair).collect())
    assert got == expected
    assert sum(1 for (_, c) in expected if c is None) > 0


def test_codes_never_outside_length_bounds(spark, sf001):
    df = jobs.diagnosis_codes(spark, sf001)
    assert df.where(F.col("icdx").isNotNull() & ~F.length("icdx").between(3, 6)).count() == 0


def test_cleaning_is_one_narrow_stage(spark, sf001):
    ledger = jobs.claims_ledger(spark, sf001).select("consultation_id", "icdx").checkpoint(eager=True)
    plan = codes.diagnosis_codes(ledger)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
