"""Insurer, funnel and fraud summaries against sums over the published rows in Python."""

from collections import defaultdict
from decimal import Decimal

from claimflow.plans import jobs, reports


def test_insurer_summaries(spark, sf01):
    master = jobs.transaction_master(spark, sf01).collect()

    monthly = defaultdict(lambda: [0, 0, Decimal(0)])
    funnel = defaultdict(lambda: [0, 0, 0, 0])
    flags = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in master:
        if r.is_b2b_trx_new == 1:
            m = monthly[(r.insurer_name, r.invoice_date.replace(day=1) if r.invoice_date else None)]
            m[0] += 1
            m[1] += int(r.status_discharge is not None and "success" in r.status_discharge.lower())
            m[2] += r.claim_amount_new
        f = funnel[r.insurer_name]
        f[0] += 1
        f[1] += r.rx_flag
        f[2] += r.order_flag
        f[3] += r.success_flag
        g = flags[r.insurer_name]
        marks = (r.is_consult_in_a_day == 1, r.multiple_prescription_order == 1, r.multiple_icdx == 1)
        g[0] += 1
        g[1] += marks[0]
        g[2] += marks[1]
        g[3] += marks[2]
        g[4] += any(marks)

    got = {(r.insurer_name, r.month): [r.consultations, r.successful, r.claim_amount] for r in reports.monthly_claims_by_insurer(spark, sf01).collect()}
    assert got == {k: v for k, v in monthly.items()} and got
    got = {r.insurer_name: (r.consultations, r.rx_rate, r.order_rate, r.success_rate) for r in reports.funnel_rates_by_insurer(spark, sf01).collect()}
    want = {k: (n, rx / n, o / n, s / n) for k, (n, rx, o, s) in funnel.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and all(abs(a - b) < 1e-12 for a, b in zip(got[k][1:], want[k][1:]))
    got = {r.insurer_name: [r.consultations, r.same_day, r.repeat_rx, r.repeat_dx, r.any_flag] for r in reports.fraud_flag_rates_by_insurer(spark, sf01).collect()}
    assert got == dict(flags)


def test_profile_summaries(spark, sf01):
    rows = jobs.fraud_flags(spark, sf01).collect()
    per = defaultdict(lambda: {"ids": set(), "day": set(), "rx": set(), "dx": set(), "dates": []})
    for r in rows:
        p = per[r.profile_id]
        p["ids"].add(r.consultation_id)
        if r.is_consult_in_a_day == 1:
            p["day"].add(r.consultation_id)
        if r.multiple_prescription_order == 1:
            p["rx"].add(r.consultation_id)
        if r.multiple_icdx == 1:
            p["dx"].add(r.consultation_id)
        if r.date is not None:
            p["dates"].append(r.date)
    want = {
        k: (len(p["ids"]), len(p["day"]), len(p["rx"]), len(p["dx"]), min(p["dates"], default=None), max(p["dates"], default=None))
        for k, p in per.items()
    }
    got = {
        r.profile_id: (r.consultations, r.same_day, r.repeat_rx, r.repeat_dx, r.first_date, r.last_date)
        for r in reports.flagged_profile_summary(spark, sf01).collect()
    }
    assert got == want and want

    first = jobs.first_transaction(spark, sf01).collect()
    seg = defaultdict(lambda: [0, 0])
    for r in first:
        if r.profile_id is not None:
            seg[r.consult_per_user][0] += 1
            seg[r.consult_per_user][1] += r.max_trx
    got = {r.consult_per_user: [r.profiles, r.consultations] for r in reports.visit_frequency_segments(spark, sf01).collect()}
    assert got == dict(seg) and got


def test_unresolved_insurer_names(spark, sf01, odd_dir):
    from claimflow.sources.tables import Sources

    for folder in (sf01, odd_dir):
        alias = Sources(spark, folder).insurer_alias.collect()

        def key(s):
            return s.strip().lower() if s is not None else None

        codes = {key(r.alias) for r in alias if r.alias_kind == "code" and key(r.alias) is not None and r.insurance_name is not None}
        names = {key(r.insurance_name) for r in alias if r.alias_kind == "code" and r.insurance_name is not None}
        legacy = {key(r.alias) for r in alias if r.alias_kind == "legacy_name" and key(r.alias) is not None and r.insurance_name is not None}
        want = defaultdict(lambda: [0, 0])
        for r in jobs.reporting_rows(spark, folder).collect():
            raw = r.insurance_name
            if raw is None or raw in codes or raw in names or raw in legacy or (r.payor_code is not None and r.payor_code in codes):
                continue
            want[raw][0] += 1
            want[raw][1] += r.payor_name is None
        got = {r.raw_name: [r.consultations, r.fallback_null] for r in reports.unresolved_insurer_names(spark, folder).collect()}
        assert got == dict(want) and want
