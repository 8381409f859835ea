"""Payment matching and spending bursts against plain versions, on random rows with hot keys."""

import datetime as dt
import random

import pytest

from cuadra.plans import cards, payments
from tests.tables import write_tables

DAY = dt.date(2025, 3, 1)


def greedy(paid, vouchers, max_days):
    """All fitting pairs in order of days, payment and voucher, each side taken once."""
    pairs = sorted((gap, p, v) for p, a, d in paid for v, c, e in vouchers if a == c and 0 <= (gap := (d - e).days) <= max_days)
    taken, out = set(), {p: (sum(q == p for _, q, _ in pairs), None, None) for p, _, _ in paid}
    for gap, p, v in pairs:
        if ("p", p) not in taken and ("v", v) not in taken:
            taken |= {("p", p), ("v", v)}
            out[p] = (out[p][0], v, gap)
    return out


@pytest.mark.parametrize("seed, span, max_days", [(1, 40, 10), (2, 6, 3), (3, 200, 60)])
def test_orphan_payments_are_matched_as_by_plain_greedy_search(spark, seed, span, max_days):
    rng = random.Random(seed)
    amount = lambda: rng.choice([None, 100, 100, 100, 200, 300])  # one hot amount
    vouchers = [(i, 1, 1, DAY + dt.timedelta(rng.randrange(span)), "09:00", amount(), dt.datetime(2025, 1, 1)) for i in range(300)]
    later = [(*v[:5], amount(), dt.datetime(2025, 2, 1)) for v in vouchers[:40]]
    rows = [(i, rng.choice([None, None, 900 + i, rng.randrange(300)]), dt.datetime.combine(DAY, dt.time(23, 59)) + dt.timedelta(rng.randrange(span)), amount(), "x") for i in range(260)]
    folder = write_tables(spark, voucher=vouchers + later + later[:3], payment=rows + rows[:5])
    got = {r.payment_id: (r.candidates, r.matched_voucher_id, r.gap_days) for r in payments.orphan_payment_match(spark, folder, max_days).collect()}
    current = {v[0]: v for v in vouchers + later}
    named = {r[1] for r in rows}
    open_vouchers = [(v[0], v[5], v[3]) for v in current.values() if v[0] not in named and v[5] is not None]
    orphans = [(r[0], r[3], r[2].date()) for r in rows if r[3] is not None and r[1] not in current]
    assert got == greedy(orphans, open_vouchers, max_days)


def test_no_payments_and_no_vouchers(spark):
    folder = write_tables(spark)
    assert payments.orphan_payment_match(spark, folder).count() == 0
    assert payments.payment_voucher_version(spark, folder).count() == 0
    assert cards.card_spend_patterns(spark, folder).count() == 0


def test_payment_takes_the_version_in_force(spark):
    at = lambda day, hour=0, micro=0: dt.datetime(2025, 3, day, hour, 0, 0, micro)
    vouchers = [(1, 1, 1, DAY, "09:00", cost, when) for cost, when in ((10, at(1)), (None, at(2, 5, 7)), (30, at(3)))]
    rows = [(n, v, when, 10, "x") for n, v, when in (
        (1, 1, dt.datetime(2024, 12, 31, 23)), (2, 1, at(1)), (3, 1, at(2, 5, 6)), (4, 1, at(2, 5, 7)), (5, 1, at(3)), (6, 1, at(9)), (7, 2, at(9)), (8, None, at(9)),
    )]
    folder = write_tables(spark, voucher=vouchers + vouchers[:1], payment=rows + rows[:2])
    got = {r.payment_id: (r.version_at, r.cost_then, r.cost_now, r.status) for r in payments.payment_voucher_version(spark, folder).collect()}
    assert got == {
        1: (None, None, 30, "NOT_RECORDED"), 2: (at(1), 10, 30, "REPLACED"), 3: (at(1), 10, 30, "REPLACED"), 4: (at(2, 5, 7), None, 30, "REPLACED"),
        5: (at(3), 30, 30, "CURRENT"), 6: (at(3), 30, 30, "CURRENT"), 7: (None, None, None, "NO_VOUCHER"), 8: (None, None, None, "NO_VOUCHER"),
    }


def plain_bursts(rows, min_txns, days):
    """Every stretch is tried; those inside a longer one are dropped."""
    out = set()
    for card in {r[1] for r in rows}:
        own = sorted((r[4], r[0], r[3], r[5]) for r in rows if r[1] == card and r[3] is not None and r[5] is not None)
        fits = [
            (i, j) for i in range(len(own)) for j in range(i, len(own))
            if all(a[2] < b[2] for a, b in zip(own[i:j], own[i + 1:j + 1])) and len({r[3] for r in own[i:j + 1]}) == j - i + 1 and (own[j][0] - own[i][0]).days <= days
        ]
        longest = [(i, j) for i, j in fits if not any((a, b) != (i, j) and a <= i and j <= b for a, b in fits)]
        out |= {(card, own[i][1], own[j][1], own[i][0], own[j][0], j - i + 1, sum(r[2] for r in own[i:j + 1])) for i, j in longest if j - i + 1 >= min_txns}
    return out


@pytest.mark.parametrize("seed, days", [(1, 7), (2, 2), (3, 30)])
def test_bursts_equal_a_plain_search(spark, seed, days):
    rng = random.Random(seed)
    rows = [
        (i, rng.choice([1, 1, 1, 2, 3]), 1, rng.choice([None, *range(1, 40)]), DAY + dt.timedelta(rng.randrange(60)), rng.choice([None, *range(12)]))
        for i in rng.sample(range(1000), 250)
    ]
    folder = write_tables(spark, card_txn=rows + rows[:20])
    got = list(map(tuple, cards.card_spend_patterns(spark, folder, days=days).collect()))
    assert len(got) == len(set(got)) and set(got) == plain_bursts(rows, 3, days) and got
