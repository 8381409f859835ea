"""Names a typing error apart, and patients of a rolling year, against plain versions."""

import datetime as dt
import random
from collections import Counter

from cuadra.operators.merge import live_parts
from cuadra.plans import analytics, quality
from tests.tables import write_tables


def one_error(a, b):
    if a == b:
        return False
    if len(a) == len(b):
        off = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_typing_errors_equal_a_comparison_of_all_names(spark):
    rng = random.Random(2)
    firsts = ["".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(120)] + ["JOSE", "José", "josé ", "AB", "BA"]
    rows = [(i, "1", f, "So", rng.choice([None, "x"]), None, None) for i, f in enumerate(firsts)]
    got = {r.patient_id: (r.same_name, r.near_name) for r in quality.patient_typo_index(spark, write_tables(spark, patient=rows)).collect()}
    import unicodedata

    names = [" ".join(unicodedata.normalize("NFC", " ".join(p for p in r[2:5] if p)).upper().split()) for r in rows]
    assert got == {i: (names.count(a) - 1, sum(one_error(a, b) for b in names)) for i, a in enumerate(names)}
    assert quality.patient_typo_index(spark, write_tables(spark)).count() == 0


def test_typing_errors_are_found_without_gathering_names_in_one_process(spark):
    rows = [(i, "1", f"Ana{i}", "So", None, None, None) for i in range(50)]
    plan = quality.patient_typo_index(spark, write_tables(spark, patient=rows))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rolling_year_is_close_to_exact_and_extends_by_a_month(spark, tmp_path):
    rng = random.Random(3)
    doctors = [(d, "1", "A", "B", None, None if d == 9 else d % 2, 100, 1) for d in range(10)]
    start = dt.date(2023, 11, 1)
    rows = [
        (i, rng.choice([0, 0, 0, *range(10), None]), rng.choice([None, *range(3000)]), start + dt.timedelta(rng.randrange(500)), "09:00", 1, dt.datetime(2025, 6, 1))
        for i in range(12_000)
    ]
    month = lambda d: (d.year * 12 + d.month - 1)
    cut = dt.date(2025, 3, 1)
    earlier, newer = [r for r in rows if r[3] < cut], [r for r in rows if r[3] >= cut]
    exact, last = {}, max(month(r[3]) for r in rows)
    for r in rows:
        if r[1] is not None and r[1] != 9:
            for end in range(month(r[3]), min(last, month(r[3]) + 11) + 1):
                exact.setdefault((r[1] % 2, end), set()).update({r[2]} - {None})
    table = str(tmp_path / "sketches")
    analytics.unit_patients_rolling_year(spark, write_tables(spark, voucher=earlier, doctor=doctors), table)
    folder = write_tables(spark, voucher=newer, doctor=doctors)  # the new month's vouchers alone
    got = {(r.unit_id, month(r.month)): r.patients_approx for r in analytics.unit_patients_rolling_year(spark, folder, table, since=cut).collect()}
    assert got.keys() == exact.keys() and len(live_parts(spark, table)) == 2
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    assert Counter(k[0] for k in got)[0] > 12
