"""Report rules pinned on small hand-built tables (made-up people and amounts)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cuadra.operators.sinks import ConstraintViolation, current_version
from cuadra.plans import cards, clinic, rentals
from tests.tables import write_tables

D = dt.date
T = dt.datetime


def _doctor(i, position, salary=1000000, unit=11):
    return (i, "K", "Ana", "Soto", None, unit, position, salary)


def test_doctor_revenue_rules(spark):
    folder = write_tables(
        spark,
        doctor=[_doctor(1234567, 200), _doctor(2, None), _doctor(3, 500), _doctor(4, 300)],
        voucher=[
            (1, 1234567, 9, D(2025, 3, 1), "10:00", 1000, T(2025, 3, 1, 12)),
            (1, 1234567, 9, D(2025, 3, 1), "10:00", 1000, T(2025, 3, 1, 12)),  # exact repeat counts again
            (2, 1234567, 9, D(2024, 3, 1), "10:00", 5000, T(2024, 3, 1, 12)),  # other year
            (3, 2, 9, D(2025, 3, 1), "10:00", 7000, T(2025, 3, 1, 12)),  # no position
            (4, 3, 9, D(2025, 3, 1), "10:00", 7000, T(2025, 3, 1, 12)),  # excluded position
            (5, 4, 9, D(2025, 5, 1), "10:00", None, T(2025, 5, 1, 12)),  # only a null cost
        ],
    )
    rows = [tuple(r) for r in clinic.doctor_revenue_rows(spark, folder, as_of="2026-06-30").collect()]
    # sorted by the numeric total ascending; a doctor whose only cost is NULL sorts last
    assert rows == [
        (" 01.234.567-K", "ANA SOTO ", "      $2.000", "Unidad De Atención Ambulatoria"),
        (" 00.000.004-K", "ANA SOTO ", None, "Unidad De Atención Ambulatoria"),
    ]


def test_unpaid_by_specialty_ignores_null_payment_ids_and_multiplies_by_bridge(spark):
    folder = write_tables(
        spark,
        voucher=[
            (1, 7, 9, D(2025, 1, 10), "10:00", 100, T(2025, 1, 10)),
            (2, 7, 9, D(2019, 1, 10), "10:00", 200, T(2019, 1, 10)),
            (3, 8, 9, D(2025, 1, 10), "10:00", 300, T(2025, 1, 10)),
            (None, 8, 9, D(2025, 1, 10), "10:00", 999, T(2025, 1, 10)),
        ],
        payment=[(1, 3, T(2025, 2, 1), 300, "x"), (2, None, T(2025, 2, 1), 5, "x")],
        doctor_specialty=[(7, 1001), (7, 1001), (7, 1002), (8, 1002)],
    )
    got = {r["specialty"]: tuple(r) for r in clinic.unpaid_by_specialty(spark, folder, as_of="2026-01-01").collect()}
    # doctor 7's two unpaid vouchers count twice under cardiology (repeated bridge row)
    assert got["CARDIOLOGÍA"] == ("CARDIOLOGÍA", 4, "         $600", "10-01-2019", "INCOBRABLE")
    assert got["PEDIATRÍA"] == ("PEDIATRÍA", 2, "         $300", "10-01-2019", "INCOBRABLE")


def test_patient_budget_is_empty_without_vouchers_last_year(spark):
    folder = write_tables(
        spark,
        patient=[(1, "1", "Ana", "Soto", None, D(2004, 2, 29), 2001)],
        voucher=[(1, 7, 1, D(2020, 1, 10), "10:00", 100, T(2020, 1, 10))],
    )
    assert clinic.patient_budget_rows(spark, folder, as_of="2023-02-28").count() == 0


def test_patient_budget_threshold_and_leap_day_age(spark):
    folder = write_tables(
        spark,
        patient=[(1, "1", "Ana", "Soto", None, D(2004, 2, 29), 2001), (2, "2", "Eva", "Paz", None, None, 2002), (3, "3", "Sol", "Paz", None, None, 9999)],
        voucher=[(i, 7, 2, D(2022, 5, 1), "10:00", 10, T(2022, 5, 1)) for i in range(3)] + [(9, 7, None, D(2022, 5, 1), "10:00", 10, T(2022, 5, 1))],
    )
    # groups: patient 2 with 3 vouchers, NULL patient with 1 -> mean 2; patient 1 (0) stays, 2 (3) drops, 3 has no insurer
    rows = [tuple(r) for r in clinic.patient_budget_rows(spark, folder, as_of="2023-02-28").collect()]
    assert rows == [(2023, 1, "1", 19, 0, 0, "Isapre")]


def test_doctor_raise_word_and_rounding(spark):
    folder = write_tables(spark, doctor=[_doctor(10, 200, 50), _doctor(11, 300, None), _doctor(12, 400, 100), _doctor(13, 100, 100)])
    rows = [tuple(r) for r in clinic.doctor_raise_rows(spark, folder).collect()]
    # a NULL salary prints a bare '$', a prefix of every other text, so it sorts last descending
    assert sorted(rows) == sorted([
        ("         10-K", "Atención primaria", "$         50", "$         58"),
        ("         11-K", "JEFE DE ATENCIÓN", "$", "$"),
    ])
    assert [r[0] for r in rows] == ["         10-K", "         11-K"]


def test_consultation_repricing_text_time_and_bands(spark):
    folder = write_tables(
        spark,
        patient=[(1, "1", "Ana", "Soto", None, D(1990, 1, 1), 2001), (2, "2", "Eva", "Paz", None, D(1990, 1, 1), 2002)],
        voucher=[
            (1, 7, 1, D(2025, 1, 10), "17:15", 20000, T(2025, 1, 10)),
            (2, 7, 1, D(2025, 1, 10), "17:16", 15000, T(2025, 1, 10)),
            (3, 7, 2, D(2025, 2, 10), "9:00", 25001, T(2025, 2, 10)),
            (4, 7, 2, D(2025, 2, 10), None, 25001, T(2025, 2, 10)),
            (5, 7, 2, D(2024, 2, 10), "18:00", 25001, T(2024, 2, 10)),
        ],
    )
    rows = sorted(tuple(r) for r in clinic.consultation_repricing_rows(spark, folder).collect())
    assert [(r[3], r[4], r[5], r[6]) for r in rows] == [("$     15.000", "17:16", "01-2025", "$     17.250"), ("$     25.001", "9:00", "02-2025", "$     30.001")]


def test_debtor_credit_merges_equal_limits(spark):
    folder = write_tables(
        spark,
        debtor=[(1, "9", "Ana", "Soto", None, 4003), (2, "9", "Leo", "Paz", None, 4001), (3, "9", "Ema", "Paz", None, 4002)],
        card=[(10, 1, 1000, D(2020, 1, 1)), (11, 1, 1000, D(2020, 1, 1)), (20, 2, 500, D(2020, 1, 1)), (30, 3, 500, D(2020, 1, 1))],
        instalment=[(10, 1, 100, D(2021, 1, 1), None), (11, 1, 200, D(2021, 2, 1), None), (20, 1, 50, D(2021, 1, 1), None), (30, 1, 50, D(2021, 3, 1), None)],
    )
    rows = [tuple(r) for r in cards.debtor_credit_rows(spark, folder).collect()]
    assert rows == [
        ("3-9", "EMA PAZ ", 1, 50, "01-03-2021", "SIN INFORMACION", "INGENIERA COMERCIAL", 450),
        ("1-9", "ANA SOTO ", 2, 150, "01-01-2021", "SIN INFORMACION", "ABOGADO", 700),
    ]


def test_card_adjustment_fails_before_writing_on_a_violation(spark, tmp_path):
    folder = write_tables(
        spark,
        card_txn=[
            (1, 370000000000001, 3, 300000, D(2024, 1, 1), 5001),
            (2, 370000000000001, 3, 250000, D(2024, 1, 1), 5003),  # branch address longer than 200 characters
        ],
    )
    table = str(tmp_path / "card_analysis")
    violations = {r["rule"]: r["violations"] for r in cards.card_adjustment_constraints(spark, folder).collect()}
    assert violations == {"analysis_id_unique": 0, "card_no_not_null": 0, "card_no_digits": 0, "instalments_digits": 0, "amount_digits": 0, "address_length": 1}
    with pytest.raises(ConstraintViolation):
        cards.card_adjustment(spark, folder, table=table)
    assert current_version(spark, table) is None


def test_card_adjustment_numbers_and_uprates(spark, tmp_path):
    folder = write_tables(
        spark,
        card_txn=[
            (1, 370000000000002, 3, 300000, D(2024, 1, 1), 5001),
            (2, 370000000000001, 3, 500001, D(2024, 1, 2), 5001),
            (3, 370000000000001, 3, 300001, D(2024, 1, 1), 5001),
            (4, 370000000000001, 3, 199999, D(2024, 1, 1), 5001),
            (5, 370000000000001, 3, 900000, D(2024, 1, 1), 5002),
        ],
    )
    rows = [tuple(r) for r in cards.card_adjustment(spark, folder, table=str(tmp_path / "t")).orderBy("analysis_id").collect()]
    assert [(r[0], int(r[1]), int(r[3]), int(r[6]), r[5]) for r in rows] == [
        (1, 370000000000001, 300001, 321001, "Av.Sur 100, Centro"),
        (2, 370000000000001, 500001, 500001, "Av.Sur 100, Centro"),
        (3, 370000000000002, 300000, 315000, "Av.Sur 100, Centro"),
    ]


def test_property_type_summary_unknown_and_null_codes(spark):
    folder = write_tables(
        spark,
        property=[(1, "x", "F", 700000, None, 82, 1), (2, "y", None, 800000, 1000, 82, 1), (3, "z", "A", 100, 5, 82, 1), (4, "w", "b", None, None, 82, 1)],
    )
    rows = [tuple(r) for r in rentals.property_type_summary(spark, folder, min_avg_rent=600000).collect()]
    assert rows == [("F", None, None, 1, "               $700.000"), (None, None, "              $1.000", 0, "               $800.000")]


def test_open_lease_part_of_a_day_is_dropped(spark):
    folder = write_tables(spark, lease=[(1, 1, 1, D(2024, 1, 1), None)])
    as_of = dt.datetime(2024, 1, 1) + dt.timedelta(days=364, hours=12)
    assert rentals.lease_tenure_calendar(spark, folder, min_days=365, as_of=as_of).count() == 0
    later = as_of + dt.timedelta(hours=12)
    rows = [tuple(r) for r in rentals.lease_tenure_calendar(spark, folder, min_days=365, as_of=later).collect()]
    assert rows == [(1, 1, "01. ene. 2024", "PROPIEDAD ACTUALMENTE ARRENDAD", "    365", 1, "CLIENTE NUEVO")]


def test_report_orders(spark, sf001):
    listing = rentals.property_listing(spark, sf001).collect()
    fees = [r["common_fee"] for r in listing]
    known = [f for f in fees if f is not None]
    assert fees[: len(known)] == known and all(f is None for f in fees[len(known):])
    fixed = [r["days"] for r in rentals.lease_tenure_fixed(spark, sf001).collect()]
    assert fixed == sorted(fixed, reverse=True)
    credit = [r["available_credit"] for r in cards.debtor_credit_rows(spark, sf001).collect()]
    nonnull = [c for c in credit if c is not None]
    assert nonnull == sorted(nonnull) and credit[: len(nonnull)] == nonnull
    raise_text = [r["raised_salary"] for r in clinic.doctor_raise_rows(spark, sf001).collect()]
    assert raise_text == sorted(raise_text, reverse=True)


def _money_value(text):
    return None if text is None else int(text.replace("$", "").replace(".", "").strip() or 0)


def test_more_report_orders(spark, sf001):
    rev = [_money_value(r["total_revenue"]) for r in clinic.doctor_revenue_rows(spark, sf001, as_of="2026-06-30").collect()]
    known = [v for v in rev if v is not None]
    assert known == sorted(known) and rev[: len(known)] == known
    unpaid = [(r["voucher_count"], -_money_value(r["lost_amount"])) for r in clinic.unpaid_by_specialty(spark, sf001, as_of="2026-06-30").collect()]
    assert unpaid == sorted(unpaid)
    budget = clinic.patient_budget_rows(spark, sf001, as_of="2026-06-30").collect()
    amounts = [r["total_amount"] for r in budget]
    assert amounts == sorted(amounts)
    for a, b in zip(budget, budget[1:]):
        if a["total_amount"] == b["total_amount"] and a["age"] is not None and b["age"] is not None:
            assert a["age"] >= b["age"]
        if a["total_amount"] == b["total_amount"] and b["age"] is None:
            assert a["age"] is None  # NULL ages come first when sorting descending
    codes = [r["type_code"] for r in rentals.property_type_summary(spark, sf001).collect()]
    known_codes = [c for c in codes if c is not None]
    assert known_codes == sorted(known_codes) and codes[: len(known_codes)] == known_codes
    spans = rentals.lease_tenure_calendar(spark, sf001, as_of="2026-06-30 12:00:00").collect()
    days = [int(r["days"].replace(".", "")) for r in spans if "#" not in r["days"]]
    assert days == sorted(days, reverse=True)


def test_ages_below_zero_and_open_band_ends(spark):
    from decimal import Decimal

    from cuadra.functions.dates import completed_years
    from cuadra.functions.numbers import band_rate

    days = spark.createDataFrame([(dt.date(2025, 6, 1), dt.date(2025, 1, 1)), (dt.date(2026, 6, 1), dt.date(2025, 1, 1))], "b date, d date")
    assert [r[0] for r in days.select(completed_years(F.col("b"), F.col("d"))).collect()] == [0, -1]
    rates = spark.createDataFrame([(5,), (10**17,)], "v long").select(band_rate(F.col("v"), ((1, 9, "0.1"), (10, None, "0.2"))))
    assert [r[0] for r in rates.collect()] == [Decimal("0.1"), Decimal("0.2")]


def test_tenure_class_uses_the_unrounded_days(spark):
    from decimal import Decimal

    from cuadra.plans.rentals import _tenure_class

    days = spark.createDataFrame([(Decimal("3649.999999"),), (Decimal("3650"),)], "d decimal(20,6)")
    assert [r[0] for r in days.select(_tenure_class(F.col("d"))).collect()] == ["CLIENTE ANTIGUO", "COMPROMISO DE VENTA"]


def test_restatement_sorts_vouchers_once_and_holds_no_tables_of_them(spark):
    folder = write_tables(
        spark,
        voucher=[
            (1, 1, 9, D(2025, 3, 1), "10:00", 1000, T(2025, 3, 1, 12)),
            (1, 1, 9, D(2025, 3, 1), "10:00", 1000, T(2025, 3, 1, 12)),  # a copy
            (1, 1, 9, D(2025, 3, 1), "10:00", 1500, T(2025, 5, 1, 12)),  # corrected after the close
            (2, 1, 9, D(2025, 3, 2), "10:00", 700, T(2025, 4, 6)),  # came as the books closed: late
            (3, 1, 9, D(2025, 3, 3), "10:00", 40, T(2025, 3, 3)),
            (3, 1, 9, D(2025, 4, 3), "10:00", 50, T(2025, 6, 3)),  # moved to a closed month, so late there
        ],
    )
    report = clinic.revenue_restatement(spark, folder)
    assert sorted(map(tuple, report.collect())) == [
        (D(2025, 3, 1), 2, 1040, 700, 460, 2, 2200),
        (D(2025, 4, 1), 0, 0, 50, 0, 1, 50),
    ]
    plan = report._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate(keys=[voucher_id" not in plan
