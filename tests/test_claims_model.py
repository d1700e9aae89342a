"""Ledger jobs against a plain row-by-row model of the reconciliation."""

from collections import Counter, defaultdict

from claimflow.operators.reconcile import MIGRATION_CUTOFF
from claimflow.plans import jobs, reports
from claimflow.sources.tables import Sources


def remapped(rows, id_map, own, old):
    """Each feed row once per current id: those of its legacy id, else its own."""
    for r in rows:
        for new in id_map.get(r[old]) or [None if r[own] is None else round(r[own])]:
            yield new, r


def model(spark, data_dir):
    """Current id and row of both feeds, and the distinct pairs of one discharge and one invoice."""
    s = Sources(spark, data_dir)
    id_map = defaultdict(set)
    for r in s.consultation.select("id", "old_consult_id", "ingest_date").collect():
        if r.old_consult_id is not None and r.ingest_date is not None and r.ingest_date < MIGRATION_CUTOFF:
            id_map[r.old_consult_id].add(r.id)
    discharges = list(remapped(s.discharge_feed.collect(), id_map, "consultation_id", "old_consultation_id"))
    invoices = list(remapped(s.invoice_feed.collect(), id_map, "consult_id", "old_consult_id"))
    billed = defaultdict(list)
    for new, r in invoices:
        billed[new].append(r)
    seen = {new for new, _ in discharges if new is not None}
    pairs = [(new, d, i) for new, d in discharges for i in (billed.get(new) if new is not None else None) or [None]]
    pairs += [(new, None, i) for new, i in invoices if new is None or new not in seen]
    return discharges, invoices, pairs


def first(*values):
    return next((v for v in values if v is not None), None)


def ledger_rows(pairs):
    """Ledger columns that tell the pairs apart, without the dates derived from them."""
    rows = set()
    for new, d, i in pairs:
        d, i = d.asDict() if d else defaultdict(lambda: None), i.asDict() if i else defaultdict(lambda: None)
        moment = first(i["date"], d["consultation_date"])
        rows.add((
            new, moment and moment.date(), d["rx_fee_ops_admin"], d["rx_fee_rx_excess"], d["consult_fee_ops"], d["consult_fee_consult_excess"],
            d["coshare"], d["status_discharge"], d["consultation_date"], d["corporate_name"], d["payor_name"], i["claim_id"], i["order_id"],
            i["order_id_2"], i["approve_konsul"], i["approve_obat"], i["invoice"], i["final_status"], first(i["icdx"], d["icdx"]),
            first(i["corporate"], d["corporate_name"]), i["payor"],
        ))
    return rows


def test_ledger_and_its_reports_follow_the_model(spark, sf001):
    discharges, invoices, pairs = model(spark, sf001)
    expected = ledger_rows(pairs)
    got = Counter(map(tuple, jobs.claims_ledger(spark, sf001).collect()))
    assert got == Counter(expected)

    texts, per_id = defaultdict(list), Counter(r[0] for r in expected if r[0] is not None)
    for r in expected:
        texts[r[0]] += [r[18]] if r[18] is not None else []
    joined = {r.consultation_id: r.icdx for r in jobs.collect_diagnoses(spark, sf001).collect()}
    assert joined == {k: ",".join(sorted(texts[k])) if texts[k] else None for k in per_id}

    sent, billed = Counter(n for n, _ in discharges), Counter(n for n, _ in invoices)
    several = {tuple(r) for r in reports.ledger_multiplicity(spark, sf001).collect()}
    assert several == {(k, sent[k], billed[k], n) for k, n in per_id.items() if n > 1}

    differing = set()
    for new, d, i in pairs:
        if d and i:
            consult = None if None in (i.approve_konsul, d.consult_fee_consult_excess) else i.approve_konsul - d.consult_fee_consult_excess
            rx = None if None in (i.approve_obat, d.rx_fee_rx_excess) else i.approve_obat - d.rx_fee_rx_excess
            if consult or rx:
                differing.add((new, i.claim_id, i.invoice, consult, rx))
    assert {tuple(r) for r in reports.claim_fee_discrepancy(spark, sf001).collect()} == differing


def test_member_dimension_follows_the_lookups(spark, sf001):
    s = Sources(spark, sf001)
    plans = {r.id: r for r in s.assigned_plan.collect()}
    names = {r.id: r for r in s.organization.collect()}
    expected = set()
    for card in s.plan_member.collect():
        plan = plans.get(card.assigned_plan_id)
        payor, corporate = (names.get(plan.payor_id), names.get(plan.corporate_id)) if plan else (None, None)
        expected.add((card.member_code, payor and payor.payor_code, payor and payor.name, corporate and corporate.name))
    assert Counter(map(tuple, jobs.member_payor_dimension(spark, sf001).collect())) == Counter(expected)
