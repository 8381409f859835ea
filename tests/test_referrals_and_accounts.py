"""Moves between doctors, unit accounts and lease survival against plain versions, on random rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cuadra.plans import receivables, referrals, rentals
from tests.tables import write_tables

DAY = dt.date(2025, 3, 1)


def minute(text):
    try:
        hour, rest = (text or "").strip(" ").split(":")
        return int(hour) * 60 + int(rest) if len(rest) == 2 and int(hour) < 24 and int(rest) < 60 else 1440
    except ValueError:
        return 1440


def random_vouchers(rng, n, doctors):
    time = lambda: rng.choice(["9:15", "09:05", " 10:00 ", "10:75", "24:00", None, "x"])
    patient = lambda: rng.choice([None, 7, 7, 7, *range(20)])  # one hot patient
    rows = [(i, rng.choice([None, 1, 1, *doctors]), patient(), DAY + dt.timedelta(rng.randrange(60)), time(), rng.choice([None, 5, 70]), dt.datetime(2025, 3, 5)) for i in range(n)]
    later = [(r[0], rng.choice(doctors), *r[2:5], rng.choice([None, 9]), dt.datetime(2025, rng.choice([3, 6]), 9)) for r in rows[: n // 4]]
    return rows + later + later[:5]


def test_scores_equal_a_plain_power_iteration(spark):
    rng = random.Random(5)
    rows = random_vouchers(rng, 400, range(1, 12)) + [(9001, 50, 901, DAY, "09:00", 1, dt.datetime(2025, 3, 5))]  # nobody moves to or from 50
    rows += [(9002, 1, 902, DAY, "09:00", 1, dt.datetime(2025, 3, 5)), (9003, 51, 902, DAY, "9:30", 1, dt.datetime(2025, 3, 5))]  # 51 is never left
    current = {}
    for r in sorted(rows, key=lambda r: r[6]):
        current[r[0]] = r
    visits = sorted((r[2], r[3], minute(r[4]), r[0], r[1]) for r in current.values() if r[1] is not None and r[2] is not None)
    moves = Counter((a[4], b[4]) for a, b in zip(visits, visits[1:]) if a[0] == b[0] and a[4] != b[4])
    doctors = sorted({v[4] for v in visits})
    step = np.zeros((len(doctors), len(doctors)))
    for (a, b), n in moves.items():
        step[doctors.index(a), doctors.index(b)] = n
    out = step.sum(axis=1, keepdims=True)
    step = np.where(out > 0, 0.85 * step / np.maximum(out, 1) + 0.15 / len(doctors), 1 / len(doctors))
    share = np.full(len(doctors), 1 / len(doctors))
    for _ in range(500):
        share = share @ step
    got = {r.doctor_id: r for r in referrals.doctor_referral_rank(spark, write_tables(spark, voucher=rows)).collect()}
    assert sorted(got) == doctors and {50, 51} <= set(doctors)
    for doctor, expected in zip(doctors, share):
        assert got[doctor].score == pytest.approx(expected, abs=1e-9)
        assert got[doctor].moves_in == sum(n for (_, b), n in moves.items() if b == doctor)
        assert got[doctor].moves_out == sum(n for (a, _), n in moves.items() if a == doctor)


def test_last_balances_are_costs_less_payments(spark):
    rng = random.Random(6)
    rows = random_vouchers(rng, 200, range(1, 9))
    paid = [(i, rng.choice([None, 5, 5, 9999, *range(200)]), dt.datetime(2024, 11, 2) + dt.timedelta(rng.randrange(400)), rng.choice([None, 3, 40]), "x") for i in range(150)]
    doctors = [(d, "1", "A", "B", None, None if d == 8 else d % 3, 100, 1) for d in range(1, 9) if d != 7]
    got = receivables.clinic_receivables(spark, write_tables(spark, voucher=rows, payment=paid + paid[:9], doctor=doctors)).collect()
    current = {r[0]: r for r in sorted(rows, key=lambda r: r[6])}
    unit = {d[0]: d[5] for d in doctors}
    owed = defaultdict(int)
    for r in current.values():
        owed[unit.get(r[1])] += r[5] or 0
    for p in paid:
        if p[1] in current:
            owed[unit.get(current[p[1]][1])] -= p[3] or 0
    by_unit = defaultdict(list)
    for r in sorted(got, key=lambda r: r.month):
        by_unit[r.unit_id].append(r)
    assert {u: months[-1].closing for u, months in by_unit.items()} == dict(owed)
    assert len({months[-1].month for months in by_unit.values()}) == 1
    for months in by_unit.values():
        assert months[0].opening == 0 and all(a.closing == b.opening for a, b in zip(months, months[1:]))
        assert all((b.month - a.month).days in range(28, 32) for a, b in zip(months, months[1:]))


def test_running_leases_count_until_their_present_length(spark):
    as_of, start = dt.date(2026, 1, 1), lambda days: dt.date(2026, 1, 1) - dt.timedelta(days)
    leases = [
        (1, 1, 1, start(2000), start(1800)), (2, 1, 1, start(2000), start(1635)),  # ended after 200 and after 365 days
        (3, 1, 1, start(300), None), (4, 1, 1, start(800), dt.date(2026, 5, 1)),  # both still running
        (5, 1, 1, None, None), (6, 1, 1, start(9), start(20)), (7, 1, 1, dt.date(2026, 2, 1), None), (8, 99, 1, start(400), None),
    ]
    folder = write_tables(spark, lease=leases + leases[:2], property=[(1, "x", "b", 1, 1, 1, 1)])
    got = {(r.type_code, r.year): (r.at_risk, r.survival) for r in rentals.lease_survival(spark, folder, as_of).collect()}
    # a quarter ends at 200 days; of the two left at 365 days one ends
    assert got == {("b", 1): (2, pytest.approx(0.75 * 0.5)), ("b", 2): (1, pytest.approx(0.75 * 0.5)), (None, 1): (1, 1.0)}


def test_no_rows(spark):
    folder = write_tables(spark)
    assert referrals.doctor_referral_rank(spark, folder).count() == 0
    assert receivables.clinic_receivables(spark, folder).count() == 0
    assert rentals.lease_survival(spark, folder).count() == 0
