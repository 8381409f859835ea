"""Hand-computed cases for the column functions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadra.functions.dates import completed_years, day_first_date, day_mon_year, months_between
from cuadra.functions.numbers import band_rate, grouped, money, money_prefixed, rounded_mean, uprated
from cuadra.plans.cards import TXN_BANDS
from cuadra.plans.clinic import CONSULTATION_BANDS
from cuadra.plans.rentals import _tenure_class


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_money_mask(spark):
    got = _one(spark, money(F.col("v")), "v decimal(20,1)", [(Decimal("1234.5"),), (Decimal(0),), (Decimal(-1234),), (None,)])
    assert got == ["       $1.235", "           $0", "      -$1.234", None]


def test_mask_overflow(spark):
    assert _one(spark, grouped(F.col("v"), 4), "v long", [(9999,), (10000,)]) == [" 9.999", "######"]


def test_prefixed_money(spark):
    assert _one(spark, money_prefixed(F.col("v")), "v long", [(15000,), (None,)]) == ["$     15.000", "$"]


def test_month_names(spark):
    rows = [(dt.date(2024, 1, 5),)]
    assert _one(spark, day_mon_year(F.col("d"), ". "), "d date", rows) == ["05. ene. 2024"]
    assert _one(spark, day_mon_year(F.col("d"), "."), "d date", rows) == ["05.ene.2024"]


def test_day_first_dates(spark):
    rows = [("07-10-2026",), (" 5-3-2024 ",), ("31-02-2024",), ("2024-03-05",), ("",), (None,)]
    assert _one(spark, day_first_date(F.col("t")), "t string", rows) == [dt.date(2026, 10, 7), dt.date(2024, 3, 5), None, None, None, None]


def test_tenure_classes(spark):
    got = _one(spark, _tenure_class(F.col("d")), "d long", [(1824,), (1825,), (3649,), (3650,)])
    assert got == ["CLIENTE NUEVO", "CLIENTE ANTIGUO", "CLIENTE ANTIGUO", "COMPROMISO DE VENTA"]


def test_leap_day_age(spark):
    got = _one(spark, completed_years(F.col("b"), F.col("on")), "b date, on date", [(dt.date(2004, 2, 29), dt.date(2023, 2, 28))])
    assert got == [19]


def test_exact_rounding_of_raise(spark):
    assert _one(spark, uprated(F.col("v"), F.lit(Decimal("0.15"))), "v long", [(50,)]) == [58]


def test_consultation_bands(spark):
    expr = uprated(F.col("v"), band_rate(F.col("v"), CONSULTATION_BANDS))
    assert _one(spark, expr, "v long", [(14999,), (15000,), (25000,), (25001,)]) == [14999, 17250, 28750, 30001]


def test_transaction_bands(spark):
    expr = uprated(F.col("v"), band_rate(F.col("v"), TXN_BANDS))
    got = _one(spark, expr, "v long", [(200000,), (300000,), (300001,), (500000,), (500001,)])
    assert got == [210000, 315000, 321001, 535000, 500001]


def test_rounded_mean_is_exact(spark):
    got = _one(spark, rounded_mean(F.col("s"), F.col("n")), "s long, n long", [(5, 2), (-5, 2), (7, 3), (1, 0)])
    assert got == [3, -3, 2, None]


def test_day_arithmetic_ignores_the_session_zone(spark):
    # the tests run in America/Santiago, where 2020-09-06 00:00 did not exist (clocks jumped to 01:00)
    from cuadra.functions.dates import fractional_days, months_between, whole_seconds_between

    df = spark.sql("SELECT DATE'2020-09-06' AS d, TIMESTAMP_NTZ'2020-09-07 00:00:00' AS t, TIMESTAMP_NTZ'2020-10-06 12:00:00' AS m")
    row = df.select(
        fractional_days(F.col("d"), F.col("t")).alias("days"),
        whole_seconds_between(F.col("d"), F.col("t")).alias("secs"),
        months_between(F.col("m"), F.col("d")).alias("months"),
        (F.col("d").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY") == F.col("t")).alias("plus_day"),
    ).first()
    assert row["days"] == 1 and row["secs"] == 86400 and row["months"] == 1.0 and row["plus_day"]


def _python_mask(v, digits, currency, zero_pad):
    if v is None:
        return None
    r = int(Decimal(v).to_integral_value(rounding="ROUND_HALF_UP"))
    width = digits + (digits - 1) // 3 + 1 + (1 if currency else 0)
    if len(str(abs(r))) > digits:
        return "#" * width
    mag = str(abs(r)).zfill(digits) if zero_pad else str(abs(r))
    groups = []
    while len(mag) > 3:
        groups.insert(0, mag[-3:])
        mag = mag[:-3]
    groups.insert(0, mag)
    body = ("-" if r < 0 else "") + ("$" if currency else "") + ".".join(groups)
    return body.rjust(width)


def test_masks_match_a_plain_formatter_on_random_values(spark):
    import random

    rnd = random.Random(11)
    values = [Decimal(rnd.randint(-10**10, 10**10)) / 10 for _ in range(600)]
    values += [Decimal(x) for x in ("0", "0.5", "-0.5", "999999999.4", "999999999.5", "9999.5", "-9999.49")] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(20,1)")
    cases = [(9, True, False), (8, True, False), (8, False, True), (5, False, False), (4, False, False)]
    cols = [grouped(F.col("v"), d, currency=c, zero_pad=z).alias(f"c{i}") for i, (d, c, z) in enumerate(cases)]
    for v, row in zip(values, df.select("v", *cols).collect()):
        for i, (d, c, z) in enumerate(cases):
            assert row[f"c{i}"] == _python_mask(row["v"], d, c, z), (v, d, c, z)


def test_completed_years_are_the_whole_part_of_months_between(spark):
    days = spark.range(20_000).select(
        F.expr("date_add(date'1999-12-01', int(rand(1) * 4000))").alias("a"), F.expr("timestamp_seconds(int(rand(2) * 1.7e9))").alias("b"),
    )
    ends = days.unionByName(days.select(F.last_day("a").alias("a"), F.last_day("b").cast("timestamp").alias("b")))
    off = [~completed_years(F.col(x), F.col(y)).eqNullSafe((months_between(F.col(y), F.col(x)) / 12).cast("bigint")) for x, y in ("ab", "ba")]
    assert ends.where(off[0] | off[1]).count() == 0
