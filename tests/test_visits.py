"""Visit analytics against row-by-row models on random visits made up for these tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from claimflow.operators import visits

START = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def rows():
    """(consultation_id, profile_id, created_at) with ties, exact seven-day gaps, a busy profile and NULLs."""
    rng = random.Random(11)
    out = []
    for i in range(400):
        profile = rng.choice([1, 1, 1, *range(2, 30), None])
        at = START + dt.timedelta(hours=rng.randrange(24 * 200), minutes=rng.choice([0, 0, 10, 59]))
        out.append((i, profile, None if rng.random() < 0.03 else at))
    for n, hours in enumerate((0, 168, 336, 505, 505)):
        out.append((1000 + n, 99, START + dt.timedelta(hours=hours)))
    return out


@pytest.fixture(scope="module")
def frame(spark, rows):
    # Instants are built from seconds, so the test doesn't depend on the machine's time zone.
    seconds = [(i, p, None if t is None else int((t - START).total_seconds())) for i, p, t in rows]
    df = spark.createDataFrame(seconds, "consultation_id long, profile_id long, s long")
    return df.selectExpr("consultation_id", "profile_id", "timestamp'2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, s) AS created_at")


def by_profile(rows):
    times = defaultdict(list)
    for i, profile, at in rows:
        if profile is not None and at is not None:
            times[profile].append((at, i))
    return {p: sorted(t) for p, t in times.items()}


def test_episodes_break_after_more_than_seven_days(frame, rows):
    expected = set()
    for profile, times in by_profile(rows).items():
        episodes = []
        for at, _ in times:
            if not episodes or at - episodes[-1][-1] > dt.timedelta(hours=168):
                episodes.append([])
            episodes[-1].append(at)
        for no, e in enumerate(episodes, 1):
            expected.add((profile, no, (e[0] - START).total_seconds(), (e[-1] - START).total_seconds(), len(e)))
    origin = "unix_seconds(timestamp'2024-03-01 00:00:00')"
    got = visits.visit_episodes(frame).selectExpr(
        "profile_id", "episode_no", f"unix_seconds(first_at) - {origin}", f"unix_seconds(last_at) - {origin}", "consultations"
    )
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    assert {e[1:] for e in expected if e[0] == 99} == {(1, 0, 336 * 3600, 3), (2, 505 * 3600, 505 * 3600, 2)}


def test_gaps_look_back_to_the_latest_earlier_visit(frame, rows):
    expected = {}
    for profile, times in by_profile(rows).items():
        for at, i in times:
            earlier = [t for t, _ in times if t < at]
            expected[i] = (profile, (at - max(earlier)).total_seconds() / 3600 if earlier else None)
    got = visits.visit_gaps(frame).collect()
    assert len(got) == len(expected)
    for r in got:
        profile, gap = expected[r.consultation_id]
        assert r.profile_id == profile and r.gap_hours == (None if gap is None else pytest.approx(gap))


def test_bursts_are_three_visits_with_one_code_in_seven_days(spark):
    rng = random.Random(12)
    rows = []
    for i in range(300):
        codes = rng.choices(["J00", " j00", "A01", "", "B02", "C03"], k=rng.randint(1, 3))
        at = None if rng.random() < 0.03 else START.date() + dt.timedelta(days=rng.randrange(90))
        rows.append((i, rng.choice([*"abcdefghij", None]), at, ",".join(codes), rng.choice(["Success", "success", "Rejected"])))
    tokens = defaultdict(set)
    for i, profile, at, icdx, status in rows:
        if profile and at and status != "Rejected":
            for code in {c.strip().upper() for c in icdx.split(",")} - {""}:
                tokens[profile, code].add((at, i))
    expected = Counter()
    for (profile, _), seen in tokens.items():
        for at, i in seen:
            starts = [at - dt.timedelta(days=back) for back in range(8)]
            if any(sum(s <= t <= s + dt.timedelta(days=7) for t, _ in seen) >= 3 for s in starts):
                expected[i, at, profile] += 1
    df = spark.createDataFrame(rows, "consultation_id long, profile_id string, invoice_date date, icdx string, status_discharge string")
    got = {(r.consultation_id, r.date, r.profile_id): r.codes for r in visits.burst_visits(df).collect()}
    assert got == dict(expected) and 0 < len(got) < 200
