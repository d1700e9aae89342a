"""Shared-card rings and profiles against brute force; the full refresh stopped and resumed."""

import shutil
from collections import Counter, defaultdict

import pytest

from claimflow.functions import json_scalar
from claimflow.operators import consultations, graph, visits
from claimflow.plans import jobs, refresh, reports
from claimflow.sources.tables import SCHEMAS, Sources, read_table, table_path


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {x: find(x) for x in list(parent)}


def test_connected_components_of_a_made_up_graph(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("hub", f"leaf{i:02d}") for i in range(30)]
    edges = chain[::-1] + star + [("x", "y"), ("solo", "solo")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    want = union_find_components([e for e in edges if e[0] != e[1]])
    assert got == want


def brute_force_rings(current_rows):
    edges, profiles = [], set()
    by_key = defaultdict(set)
    for r in current_rows:
        if r.patient_profile_id is None:
            continue
        profiles.add(r.patient_profile_id)
        if r.card is not None:
            by_key[("card", r.card)].add(r.patient_profile_id)
        if r.patient_user_id is not None:
            by_key[("user", r.patient_user_id)].add(r.patient_profile_id)
    for members in by_key.values():
        first = min(members)
        edges += [(first, m) for m in members if m != first]
    comp = union_find_components(edges)
    sizes = Counter(comp.values())
    return {p: (comp[p], sizes[comp[p]]) for p in comp if sizes[comp[p]] >= 2}


def current_with_card(spark, folder):
    cur = consultations.current_version(Sources(spark, folder).consultation)
    return cur.select("id", "patient_profile_id", "patient_user_id", "created_at", json_scalar("insurance_data", "member_code").alias("card"))


def test_rings_and_shared_cards_match_brute_force(spark, odd_dir, sf01):
    for folder in (odd_dir, sf01):
        rows = current_with_card(spark, folder).collect()
        want = brute_force_rings(rows)
        got = {r.profile_id: (r.ring_id, r.ring_size) for r in reports.shared_card_rings(spark, folder).collect()}
        assert got == want and want

        per_card = defaultdict(list)
        for r in rows:
            if r.patient_profile_id is not None and r.card is not None:
                per_card[r.card].append(r)
        want_cards = {
            card: (
                len({r.patient_profile_id for r in rs}),
                len(rs),
                min((r.created_at for r in rs if r.created_at), default=None),
                max((r.created_at for r in rs if r.created_at), default=None),
            )
            for card, rs in per_card.items()
            if len({r.patient_profile_id for r in rs}) >= visits.SHARED_CARD_MIN_PROFILES
        }
        got_cards = {r.member_code: (r.profiles, r.consultations, r.first_at, r.last_at) for r in reports.shared_card_profiles(spark, folder).collect()}
        assert got_cards == want_cards


def test_full_refresh_resumes_after_a_stop(spark, sf001, tmp_path):
    root = str(tmp_path / "refresh")
    first = refresh.run_refresh(spark, sf001, root, stop_after=refresh.FACTS)
    assert first.committed_path(refresh.FACTS) and first.committed_path(refresh.PORTAL) is None
    resumed = refresh.run_refresh(spark, sf001, root)
    assert resumed.run_dir == first.run_dir
    assert all(resumed.committed_path(t) for t in refresh.PUBLISHED)
    got = Counter(map(tuple, resumed.read(refresh.MASTER).collect()))
    assert got == Counter(map(tuple, jobs.transaction_master(spark, sf001).collect()))
    assert {r.check: r.violations for r in refresh.invariant_violations(resumed).collect()} == dict.fromkeys(
        [r.check for r in refresh.invariant_violations(resumed).collect()], 0
    )
    later = refresh.run_refresh(spark, sf001, root, stop_after=refresh.LEDGER)
    assert later.run_dir != first.run_dir


def test_changed_inputs_start_a_new_run(spark, sf001, tmp_path):
    source = str(tmp_path / "source")
    (tmp_path / "source").mkdir()
    for name in SCHEMAS:
        if name != "invoice_feed":
            shutil.copy(table_path(sf001, name), table_path(source, name))
    invoices = read_table(spark, sf001, "invoice_feed")
    invoices.where("consult_id is null").write.parquet(table_path(source, "invoice_feed"))
    stopped = refresh.run_refresh(spark, source, str(tmp_path / "a"), stop_after=refresh.FACTS)
    invoices.write.mode("append").parquet(table_path(source, "invoice_feed"))
    again = refresh.run_refresh(spark, source, str(tmp_path / "a"), stop_after=refresh.LEDGER)
    clean = refresh.run_refresh(spark, source, str(tmp_path / "b"), stop_after=refresh.LEDGER)
    assert again.run_dir != stopped.run_dir
    ledgers = [Counter(map(tuple, s.read(refresh.LEDGER).collect())) for s in (again, clean, stopped)]
    assert ledgers[0] == ledgers[1] != ledgers[2]


def test_a_violation_fails_and_rejects_the_run(spark, sf001, tmp_path):
    root = str(tmp_path / "refresh")
    store = refresh.run_refresh(spark, sf001, root, stop_after=refresh.LEDGER)
    too_long = store.read(refresh.LEDGER).selectExpr("consultation_id", "'A00.123456' as icdx")
    store.publish(too_long, refresh.CODES)
    with pytest.raises(RuntimeError, match="code_length"):
        refresh.run_refresh(spark, sf001, root)
    assert refresh.run_refresh(spark, sf001, root, stop_after=refresh.LEDGER).run_dir != store.run_dir


def test_a_missing_source_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "id long, title string").write.parquet(table_path(str(tmp_path), "department"))
    with pytest.raises(ValueError, match="name"):
        read_table(spark, str(tmp_path), "department")


def test_reports_read_pruned_columns_of_published_tables(spark, sf001):
    plan = reports.monthly_claims_by_insurer(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("member_code" not in line and "patient_name" not in line for line in scans)
