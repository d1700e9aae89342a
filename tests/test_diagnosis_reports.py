"""Diagnosis reports against counts computed row by row in Python."""

import re
from collections import Counter, defaultdict

from claimflow.operators import insights
from claimflow.plans import jobs, reports
from tests.codes_model import clean

STANDARD = re.compile(r"[A-Z][0-9]{2}[A-Z0-9]{0,3}")


def test_code_counts(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        codes = [(r.consultation_id, r.icdx) for r in jobs.diagnosis_codes(spark, folder).collect()]
        present = [(c, x) for c, x in codes if x is not None]
        occ = Counter(x for _, x in present)
        cons = defaultdict(set)
        for c, x in present:
            if c is not None:
                cons[x].add(c)
        got = {r.icdx: (r.occurrences, r.consultations) for r in reports.diagnosis_code_frequency(spark, folder).collect()}
        assert got == {x: (n, len(cons[x])) for x, n in occ.items()} and got
        nonstd = {r.icdx: r.occurrences for r in reports.nonstandard_codes(spark, folder).collect()}
        assert nonstd == {x: n for x, n in occ.items() if not STANDARD.fullmatch(x)}


def test_codes_joined_to_consultations(spark, sf01):
    codes = [(r.consultation_id, r.icdx) for r in jobs.diagnosis_codes(spark, sf01).collect() if r.icdx is not None and r.consultation_id is not None]
    kind = {r.consultation_id: r.consultation_type for r in jobs.consultation_facts(spark, sf01).collect()}
    insurer = {r.consultation_id: r.insurer_name for r in jobs.transaction_master(spark, sf01).collect()}
    by_type = Counter((kind[c], x) for c, x in codes if c in kind)
    got = {(r.consultation_type, r.icdx): r.occurrences for r in reports.diagnosis_by_consultation_type(spark, sf01).collect()}
    assert got == dict(by_type) and got

    per = defaultdict(Counter)
    for c, x in codes:
        if c in insurer:
            per[insurer[c]][x] += 1
    want = set()
    for name, counts in per.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[: insights.TOP_CODES]
        want |= {(name, i + 1, x, n) for i, (x, n) in enumerate(ranked)}
    got_top = {(r.insurer_name, r.rank, r.icdx, r.occurrences) for r in reports.top_diagnoses_per_insurer(spark, sf01).collect()}
    assert got_top == want


def test_texts_without_codes_and_feed_disagreement(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        ledger = jobs.claims_ledger(spark, folder).select("consultation_id", "icdx").collect()
        want = Counter()
        for r in ledger:
            if r.icdx is None:
                continue
            pieces = clean(r.icdx)
            if all(p is None for p in pieces):
                want[(r.consultation_id, r.icdx, len(pieces))] += 1
        got = Counter((r.consultation_id, r.icdx, r.pieces) for r in reports.invalid_diagnosis_text(spark, folder).collect())
        assert got == want and want

        sides = {}
        for name, df in (("d", jobs.discharge_remapped(spark, folder)), ("i", jobs.invoice_remapped(spark, folder))):
            texts = defaultdict(set)
            for r in df.select("consultation_id", "icdx").collect():
                if r.consultation_id is not None and r.icdx is not None:
                    texts[r.consultation_id] |= {c for c in clean(r.icdx) if c is not None}
            sides[name] = texts
        want_dis = {
            cid: (sorted(sides["d"][cid]), sorted(sides["i"][cid]))
            for cid in set(sides["d"]) & set(sides["i"])
            if sides["d"][cid] != sides["i"][cid]
        }
        got_dis = {r.consultation_id: (list(r.discharge_codes), list(r.invoice_codes)) for r in reports.diagnosis_feed_disagreement(spark, folder).collect()}
        assert got_dis == want_dis


class CountingRules(dict):
    """The repair rules, counting every token the cleaning looks up."""

    def __init__(self, rules):
        super().__init__(rules)
        self.looked_up = Counter()

    def get(self, key, default=None):
        self.looked_up[key] += 1
        return super().get(key, default)


def test_repair_hits_count_step_three_tokens(spark, sf01, odd_dir):
    from claimflow.operators.codes import REPAIR_RULES

    for folder in (sf01, odd_dir):
        rules = CountingRules(dict(REPAIR_RULES))
        for r in jobs.claims_ledger(spark, folder).select("icdx").collect():
            clean(r.icdx, rules=rules)
        want = {k: (rules[k], n) for k, n in rules.looked_up.items() if k in rules}
        got = {r.token: (r.replacement, r.hits) for r in reports.diagnosis_repair_hits(spark, folder).collect()}
        assert got == want and want
