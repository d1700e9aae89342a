from collections import Counter
from itertools import combinations

from claimflow.operators import insights
from claimflow.plans import jobs, reports


def brute_force_pairs(rows):
    sets = {}
    for cid, code in rows:
        if cid is not None and code is not None:
            sets.setdefault(cid, set()).add(code)
    out = Counter()
    for codes in sets.values():
        for a, b in combinations(sorted(codes), 2):
            out[(a, b)] += 1
    return out


def test_pairs_of_small_frame(spark):
    rows = [
        (1, "J00"), (1, "K30"), (1, "J00"), (1, None),  # repeated code and a NULL code
        (2, "K30"), (2, "J00"), (2, "R05"),
        (3, "R05"),  # a single code makes no pair
        (None, "J00"), (None, "K30"),  # rows without a consultation are ignored
        (4, "a10"), (4, "B10"),  # pairs are ordered by code point, so "B10" < "a10"
    ]
    df = spark.createDataFrame(rows, "consultation_id long, icdx string")
    got = {(r.code_a, r.code_b): r.consultations for r in insights.diagnosis_cooccurrence(df).collect()}
    assert got == {("J00", "K30"): 2, ("J00", "R05"): 1, ("K30", "R05"): 1, ("B10", "a10"): 1}
    assert got == dict(brute_force_pairs(rows))


def test_pairs_match_brute_force_on_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        codes = jobs.diagnosis_codes(spark, folder).collect()
        want = brute_force_pairs([(r.consultation_id, r.icdx) for r in codes])
        res = reports.diagnosis_cooccurrence(spark, folder)
        assert res.columns == ["code_a", "code_b", "consultations"]
        got = Counter({(r.code_a, r.code_b): r.consultations for r in res.collect()})
        assert got == want
        assert sum(want.values()) > 0
