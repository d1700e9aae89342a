from collections import Counter

from claimflow.plans import jobs, reports


def test_doctor_flag_rates_match_a_count_over_the_reporting_table(spark, odd_dir):
    master = jobs.transaction_master(spark, odd_dir).collect()
    want = {}
    for r in master:
        flags = (r.is_consult_in_a_day == 1, r.multiple_prescription_order == 1, r.multiple_icdx == 1)
        c = want.setdefault(r.doctor_id, Counter())
        c["consultations"] += 1
        c["same_day"] += flags[0]
        c["repeat_rx"] += flags[1]
        c["repeat_dx"] += flags[2]
        c["any_flag"] += any(flags)
    got = {r.doctor_id: Counter({k: v for k, v in r.asDict().items() if k != "doctor_id"}) for r in reports.doctor_fraud_flag_rates(spark, odd_dir).collect()}
    assert {k: +v for k, v in got.items()} == {k: +v for k, v in want.items()}
    assert sum(c["any_flag"] for c in want.values()) > 0


def test_rejection_rates_add_up(spark, sf001):
    rows = reports.insurer_rejection_rates(spark, sf001).collect()
    invoices = jobs.invoice_remapped(spark, sf001).count()
    assert sum(r.invoices for r in rows) == invoices
    for r in rows:
        assert r.approved + r.partial_approved + r.rejected + r.pending <= r.invoices
        decided = r.approved + r.partial_approved + r.rejected
        assert (r.rejection_rate is None) == (decided == 0)
