"""Clinic reports: revenue, unpaid vouchers, patient budgets, raises and repricing.

Voucher rows may be corrected by a later row with the same ``voucher_id`` and a later
``recorded_at``; reports that speak of the *current* voucher use ``current_vouchers``.
The printed reports (doctor revenue, unpaid by specialty, patient budget, doctor raise,
consultation repricing) count every voucher row, repeats included, as their users expect.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.dates import (
    as_date,
    completed_years,
    date_literal,
    dd_mm_yyyy,
    in_year,
    mm_yyyy,
    month_start,
    ntz,
    seconds_between,
    whole_seconds_between,
)
from cuadra.functions.ids import keyed_token, rut
from cuadra.functions.numbers import band_rate, money, money_prefixed, rounded_mean, uprated
from cuadra.functions.text import initcap_words, spaced_name
from cuadra.operators.ordered import exact_medians
from cuadra.operators.rows import latest_rows, without_match
from cuadra.sources import codes, read_table

# Positions left out of the doctor revenue report.
EXCLUDED_POSITIONS = (100, 500, 600)
# Consultation repricing: cost bands (inclusive) and their uplift rates.
CONSULTATION_BANDS = ((15000, 25000, "0.15"), (25001, None, "0.20"))


def current_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of every voucher: its latest ``recorded_at`` (repeats collapse)."""
    return latest_rows(read_table(spark, folder, "voucher"), "voucher_id", "recorded_at")


def insurers_with_system(spark: SparkSession, folder: str, how: str = "inner") -> DataFrame:
    """Insurers with their health system (the ``health_system`` code named by ``parent_code``)."""
    ins = codes(spark, folder, "insurer").select(
        F.col("code_id").alias("insurer_id"), F.col("name").alias("insurer"), F.col("parent_code").alias("system_code")
    )
    hs = codes(spark, folder, "health_system").select(F.col("code").alias("system_code"), F.col("name").alias("health_system"))
    return ins.join(hs, "system_code", how)


def doctor_revenue_rows(spark: SparkSession, folder: str, as_of: dt.date | str | None = None, excluded: Sequence[int] = EXCLUDED_POSITIONS) -> DataFrame:
    """Last calendar year's voucher revenue per doctor, with the unit name.

    Every voucher row of year(as_of) - 1 counts; doctors with no position or an excluded
    one drop; the doctors with no such voucher do not appear. Sorted by the numeric sum.
    """
    year = as_date(as_of).year - 1
    v = read_table(spark, folder, "voucher").where(in_year(F.col("voucher_date"), year)).select("doctor_id", "cost")
    d = read_table(spark, folder, "doctor").where(F.col("position_id").isNotNull() & ~F.col("position_id").isin(list(excluded)))
    unit = codes(spark, folder, "unit").select(F.col("code_id").alias("unit_id"), F.col("name").alias("unit_name"))
    # Aggregate the vouchers per doctor before joining: the doctor and unit joins then see
    # one row per doctor instead of one per voucher, and the hot doctor is combined map-side.
    per_doctor = v.groupBy("doctor_id").agg(F.sum("cost").alias("_total"))
    j = per_doctor.join(d, "doctor_id").join(unit, "unit_id")
    j = j.orderBy(F.col("_total").asc_nulls_last(), F.col("doctor_id"))
    return j.select(
        rut(F.col("doctor_id"), F.col("check_digit"), digits=8, zero_pad=True).alias("doctor_rut"),
        F.upper(spaced_name(F.col("first_name"), F.col("surname1"), F.col("surname2"))).alias("doctor_name"),
        money(F.col("_total"), digits=8).alias("total_revenue"),
        initcap_words(F.col("unit_name")).alias("unit_name"),
    )


def unpaid_by_specialty(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Unpaid voucher rows per specialty of their doctor, with the oldest date and
    whether the debt is still collectable (oldest year >= year(as_of) - 1)."""
    year = as_date(as_of).year
    v = read_table(spark, folder, "voucher").select("voucher_id", "doctor_id", "voucher_date", "cost")
    pay = read_table(spark, folder, "payment").select("voucher_id")
    unpaid = without_match(v, pay, "voucher_id")
    bridge = read_table(spark, folder, "doctor_specialty")
    spec = codes(spark, folder, "specialty").select(F.col("code_id").alias("specialty_id"), F.col("name").alias("specialty_name"))
    # Pre-aggregate per doctor first: the bridge then multiplies one row per doctor.
    per_doctor = unpaid.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("cost").alias("_amt"), F.min("voucher_date").alias("_oldest"))
    j = per_doctor.join(bridge, "doctor_id").join(spec, "specialty_id")
    g = j.groupBy("specialty_name").agg(F.sum("_n").alias("voucher_count"), F.sum("_amt").alias("_lost"), F.min("_oldest").alias("_oldest"))
    g = g.orderBy(F.col("voucher_count").asc(), F.col("_lost").desc_nulls_last(), F.col("specialty_name"))
    status = F.when(F.year("_oldest") >= year - 1, F.lit("COBRABLE")).otherwise(F.lit("INCOBRABLE"))
    return g.select(
        F.upper("specialty_name").alias("specialty"),
        F.col("voucher_count").cast("bigint"),
        money(F.col("_lost")).alias("lost_amount"),
        dd_mm_yyyy(F.col("_oldest")).alias("oldest_date"),
        status.alias("status"),
    )


def patient_budget_rows(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Patients whose voucher count in year(as_of) - 1 is at or below the rounded mean count.

    The mean is over the patient groups of that year's vouchers (a NULL patient is one
    group). It is an uncorrelated scalar subquery, evaluated once and compared as a value.
    """
    day = as_date(as_of)
    year = day.year - 1
    clock = date_literal(day)
    p = read_table(spark, folder, "patient").select("patient_id", "check_digit", "birth_date", "insurer_id")
    v = read_table(spark, folder, "voucher").where(in_year(F.col("voucher_date"), year)).select("patient_id", "cost")
    per_patient = v.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("cost").alias("_amt"))
    threshold = per_patient.agg(rounded_mean(F.sum("_n"), F.count(F.lit(1))).alias("_t")).scalar()
    people = p.join(F.broadcast(insurers_with_system(spark, folder)), "insurer_id")
    j = people.join(per_patient, "patient_id", "left")
    j = j.where(F.coalesce(F.col("_n"), F.lit(0)) <= threshold)
    j = j.withColumn("age", completed_years(F.col("birth_date"), clock))
    j = j.orderBy(F.coalesce(F.col("_amt"), F.lit(0)).asc(), F.col("age").desc_nulls_first(), F.col("patient_id"))
    return j.select(
        F.lit(day.year).cast("int").alias("calc_year"),
        "patient_id",
        "check_digit",
        F.col("age").cast("bigint"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("voucher_count"),
        F.coalesce(F.col("_amt"), F.lit(0)).cast("bigint").alias("total_amount"),
        "health_system",
    )


def doctor_raise_rows(spark: SparkSession, folder: str, word: str = "atención", uplift: Decimal = Decimal("1.15")) -> DataFrame:
    """Doctors whose position name, lower-cased, contains ``word`` (accents significant),
    with salary and raised salary; sorted by the raised salary text descending."""
    d = read_table(spark, folder, "doctor").select("doctor_id", "check_digit", "position_id", "salary")
    pos = codes(spark, folder, "position").select(F.col("code_id").alias("position_id"), F.col("name").alias("position"))
    j = d.join(pos.where(F.lower("position").contains(word)), "position_id")
    raised = uprated(F.col("salary"), F.lit(Decimal(str(uplift)) - 1))
    j = j.withColumn("raised_salary", money_prefixed(raised)).orderBy(F.col("raised_salary").desc(), F.col("doctor_id"))
    return j.select(
        rut(F.col("doctor_id"), F.col("check_digit"), digits=8).alias("doctor_rut"),
        "position",
        money_prefixed(F.col("salary")).alias("salary"),
        "raised_salary",
    )


def consultation_repricing_rows(spark: SparkSession, folder: str, year: int = 2025, after: str = "17:15", systems: Sequence[str] = ("I", "F")) -> DataFrame:
    """Late-day consultations of ``year`` for the listed health systems, repriced by
    cost band; the time of day is compared as text."""
    p = read_table(spark, folder, "patient").select("patient_id", "check_digit", "first_name", "surname1", "surname2", "insurer_id")
    v = read_table(spark, folder, "voucher").where(in_year(F.col("voucher_date"), year) & (F.col("visit_time") > F.lit(after)))
    ins = insurers_with_system(spark, folder).where(F.col("system_code").isin(list(systems)))
    j = v.join(p, "patient_id").join(F.broadcast(ins), "insurer_id")
    rate = band_rate(F.col("cost"), CONSULTATION_BANDS)
    return j.select(
        rut(F.col("patient_id"), F.col("check_digit"), digits=8).alias("patient_rut"),
        spaced_name(F.col("first_name"), F.col("surname1"), F.col("surname2")).alias("patient_name"),
        F.col("insurer").alias("health_system"),
        money_prefixed(F.col("cost")).alias("cost"),
        "visit_time",
        mm_yyyy(F.col("voucher_date")).alias("visit_month"),
        money_prefixed(uprated(F.col("cost"), rate)).alias("adjusted_cost"),
    )


# ---------------------------------------------------------------------------
# Voucher and payment analysis
# ---------------------------------------------------------------------------


def unpaid_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct voucher id no payment names, with its latest row's values."""
    pay = read_table(spark, folder, "payment").select("voucher_id")
    cur = current_vouchers(spark, folder)
    return without_match(cur, pay, "voucher_id").select("voucher_id", "doctor_id", "patient_id", "voucher_date", "cost")


def doctors_without_vouchers(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Doctors with no voucher dated in ``year``."""
    d = read_table(spark, folder, "doctor")
    v = read_table(spark, folder, "voucher").where(in_year(F.col("voucher_date"), year) & F.col("doctor_id").isNotNull()).select("doctor_id").distinct()
    return d.join(v, "doctor_id", "left_anti").select("doctor_id", "check_digit", "unit_id", "position_id")


def doctor_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Vouchers, revenue and distinct patients per doctor and month, on current rows.

    One doctor holds about a tenth of the rows; the aggregation combines map-side, so the
    hot doctor costs no more than any other group. The distinct patient count is a second
    aggregation level keyed by (doctor, month, patient), which spreads the hot doctor.
    """
    cur = current_vouchers(spark, folder).where(F.col("doctor_id").isNotNull())
    cur = cur.withColumn("month", month_start(F.col("voucher_date")))
    per_patient = cur.groupBy("doctor_id", "month", "patient_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("cost").alias("_rev"), F.count("cost").alias("_nc"))
    g = per_patient.groupBy("doctor_id", "month").agg(
        F.sum("_n").cast("bigint").alias("vouchers"),
        F.sum("_rev").alias("_rev"),
        F.sum("_nc").alias("_nc"),
        F.count("patient_id").alias("patients"),
    )
    return g.select("doctor_id", "month", "vouchers", F.when(F.col("_nc") > 0, F.col("_rev")).cast("bigint").alias("revenue"), F.col("patients").cast("bigint"))


def _units(spark: SparkSession, folder: str) -> DataFrame:
    return codes(spark, folder, "unit").select(F.col("code_id").alias("unit_id"), F.col("name").alias("unit"))


def unit_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per clinic unit and month with the change against twelve months earlier."""
    cur = current_vouchers(spark, folder).select("doctor_id", "voucher_date", "cost")
    per_doctor = cur.withColumn("month", month_start(F.col("voucher_date"))).groupBy("doctor_id", "month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cost").alias("_rev")
    )
    d = read_table(spark, folder, "doctor").select("doctor_id", "unit_id")
    g = per_doctor.join(d, "doctor_id").join(F.broadcast(_units(spark, folder)), "unit_id").groupBy("unit_id", "unit", "month").agg(
        F.sum("_n").cast("bigint").alias("vouchers"), F.coalesce(F.sum("_rev"), F.lit(0)).cast("bigint").alias("revenue")
    )
    prev = g.select("unit_id", F.add_months(F.col("month"), 12).alias("month"), F.col("revenue").alias("prev_year_revenue"))
    out = g.join(prev, ["unit_id", "month"], "left")
    growth = F.when(F.col("prev_year_revenue").isNotNull() & (F.col("prev_year_revenue") != 0), F.col("revenue") / F.col("prev_year_revenue") - 1)
    return out.select("unit_id", "unit", "month", "vouchers", "revenue", "prev_year_revenue", growth.cast("double").alias("growth"))


def doctor_rank_by_unit(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top ``k`` doctors by yearly revenue within each unit; ties share a rank (1, 1, 3).

    The window runs over one row per (unit, year, doctor), already aggregated."""
    cur = current_vouchers(spark, folder).where(F.col("cost").isNotNull()).select("doctor_id", "voucher_date", "cost")
    per_doctor = cur.groupBy("doctor_id", F.year("voucher_date").alias("year")).agg(F.sum("cost").alias("revenue"))
    d = read_table(spark, folder, "doctor").where(F.col("unit_id").isNotNull()).select("doctor_id", "unit_id")
    j = per_doctor.join(d, "doctor_id")
    w = Window.partitionBy("unit_id", "year").orderBy(F.col("revenue").desc())
    r = j.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    return r.select("unit_id", F.col("year").cast("int"), "doctor_id", F.col("revenue").cast("bigint"), F.col("rank").cast("int"))


def patient_visit_history(spark: SparkSession, folder: str) -> DataFrame:
    """First and last visit, visits, distinct visit days, spend and mean gap per patient.

    The mean gap between consecutive distinct visit days is (last - first) / (days - 1),
    so no per-patient ordering is needed.
    """
    cur = current_vouchers(spark, folder).where(F.col("patient_id").isNotNull())
    per_day = cur.groupBy("patient_id", "voucher_date").agg(F.count(F.lit(1)).alias("_n"), F.sum("cost").alias("_spend"))
    g = per_day.groupBy("patient_id").agg(
        F.min("voucher_date").alias("first_visit"),
        F.max("voucher_date").alias("last_visit"),
        F.sum("_n").cast("bigint").alias("visits"),
        F.count(F.lit(1)).alias("visit_days"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast("bigint").alias("spend"),
    )
    gap = F.when(F.col("visit_days") > 1, F.datediff("last_visit", "first_visit") / (F.col("visit_days") - 1))
    return g.select("patient_id", "first_visit", "last_visit", "visits", F.col("visit_days").cast("bigint"), "spend", gap.cast("double").alias("mean_gap_days"))


# Age bands by the age below which each ends; the last is open.
AGE_BANDS = ((18, "0-17"), (40, "18-39"), (65, "40-64"))


def patient_age_band_usage(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Vouchers, patients and spend per age band and health system for one year."""
    cur = current_vouchers(spark, folder).where(in_year(F.col("voucher_date"), year))
    p = read_table(spark, folder, "patient").select("patient_id", "birth_date", "insurer_id")
    ins = insurers_with_system(spark, folder, "left").select("insurer_id", F.when(F.col("health_system").isNotNull(), F.col("system_code")).alias("system_code"))
    j = cur.join(p, "patient_id").join(F.broadcast(ins), "insurer_id", "left")
    age = completed_years(F.col("birth_date"), F.col("voucher_date"))
    band = F.when(F.col("birth_date").isNull(), F.lit("UNKNOWN"))
    for below, name in AGE_BANDS:
        band = band.when(age < below, F.lit(name))
    band = band.otherwise(F.lit("65+"))
    return j.groupBy(band.alias("band"), "system_code").agg(
        F.count(F.lit(1)).alias("vouchers"), F.count_distinct("patient_id").alias("patients"), F.sum("cost").cast("bigint").alias("spend")
    )


def patient_year_over_year(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Each patient's vouchers and spend in ``year`` against the year before."""
    cur = current_vouchers(spark, folder).where(F.col("patient_id").isNotNull())
    cur = cur.where((F.col("voucher_date") >= F.lit(dt.date(year - 1, 1, 1))) & (F.col("voucher_date") < F.lit(dt.date(year + 1, 1, 1))))
    now = F.year("voucher_date") == year
    g = cur.groupBy("patient_id").agg(
        F.count_if(now).alias("count_now"),
        F.count_if(~now).alias("count_prev"),
        F.coalesce(F.sum(F.when(now, F.col("cost"))), F.lit(0)).cast("bigint").alias("spend_now"),
        F.coalesce(F.sum(F.when(~now, F.col("cost"))), F.lit(0)).cast("bigint").alias("spend_prev"),
    )
    return g.select("patient_id", F.col("count_now").cast("bigint"), F.col("count_prev").cast("bigint"), "spend_now", "spend_prev", (F.col("count_now") - F.col("count_prev")).cast("bigint").alias("change"))


def visit_minute(c) -> F.Column:
    """The minute of the day of a text visit time, h:mm or hh:mm from 0:00 to 23:59, after trimming spaces."""
    t = F.trim(c)
    clock = F.when(t.rlike(r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]\z"), F.split(t, ":"))
    return clock[0].cast("int") * 60 + clock[1].cast("int")


def visit_hour(c) -> F.Column:
    """The hour of a text visit time, h:mm or hh:mm with hour 0-23, after trimming spaces."""
    hour = F.nullif(F.regexp_extract(F.trim(c), r"^([0-9]{1,2}):[0-9]{2}$", 1), F.lit("")).cast("int")
    return F.when(hour <= 23, hour)


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Consultation load by ISO weekday and hour of day, with each cell's share."""
    cur = current_vouchers(spark, folder)
    g = cur.groupBy(F.dayofweek("voucher_date").alias("_dow"), visit_hour(F.col("visit_time")).alias("hour")).agg(F.count(F.lit(1)).alias("vouchers"))
    total = g.agg(F.sum("vouchers")).scalar()
    weekday = ((F.col("_dow") + 5) % 7 + 1).cast("int")
    return g.select(weekday.alias("weekday"), F.col("hour").cast("int"), "vouchers", (F.col("vouchers") / total).cast("double").alias("share"))


AGING_BUCKETS = ((0, 30, "0-30"), (31, 90, "31-90"), (91, 365, "91-365"))


def unpaid_aging(spark: SparkSession, folder: str, as_of: dt.date | str = "2026-06-30") -> DataFrame:
    """Unpaid voucher amounts per unit in age buckets as of a date."""
    day = date_literal(as_of)
    cur = current_vouchers(spark, folder).where(F.col("voucher_date") <= day)
    pay = read_table(spark, folder, "payment").where(F.col("paid_at") <= F.lit(as_date(as_of).isoformat() + " 00:00:00").cast("timestamp_ntz"))
    unpaid = without_match(cur, pay, "voucher_id")
    age = F.datediff(day, F.col("voucher_date"))
    bucket = None
    for lo, hi, name in AGING_BUCKETS:
        cond = age.between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    bucket = bucket.otherwise(F.lit(">365"))
    # a busy doctor is one row a bucket before the join
    each = unpaid.groupBy("doctor_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("_n"), F.sum("cost").alias("_cost"))
    d = read_table(spark, folder, "doctor").select("doctor_id", "unit_id")
    j = each.join(d, "doctor_id").join(F.broadcast(_units(spark, folder).select("unit_id")), "unit_id")
    return j.groupBy("unit_id", "bucket").agg(F.sum("_n").alias("vouchers"), F.coalesce(F.sum("_cost"), F.lit(0)).cast("bigint").alias("amount"))


def specialty_revenue_allocated(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per specialty and year, each voucher split evenly over its doctor's
    distinct specialties (doctors with none go to a NULL specialty), so totals add up."""
    cur = current_vouchers(spark, folder).where(F.col("cost").isNotNull())
    per_doctor = cur.groupBy("doctor_id", F.year("voucher_date").alias("year")).agg(
        F.sum(F.col("cost").cast("decimal(38,0)")).alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    spec = codes(spark, folder, "specialty").select(F.col("code_id").alias("specialty_id"))
    pairs = read_table(spark, folder, "doctor_specialty").join(F.broadcast(spec), "specialty_id").select("doctor_id", "specialty_id").distinct()
    n = pairs.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("_k"))
    split = pairs.join(n, "doctor_id")
    j = per_doctor.join(split, "doctor_id", "left")
    share = F.col("_rev") / F.coalesce(F.col("_k"), F.lit(1))
    g = j.groupBy("specialty_id", "year").agg(F.sum(share).alias("revenue"), F.sum("_n").alias("vouchers"))
    return g.select("specialty_id", F.col("year").cast("int"), F.col("revenue").cast("double"), F.col("vouchers").cast("bigint"))


def salary_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Salary count, range, mean and exact median per doctor position."""
    d = read_table(spark, folder, "doctor")
    pos = codes(spark, folder, "position").select(F.col("code_id").alias("position_id"), F.col("name").alias("position"))
    g = d.groupBy("position_id").agg(
        F.count(F.lit(1)).alias("doctors"),
        F.count("salary").alias("with_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("mean_salary"),
    )
    medians = exact_medians(d, "position_id", "salary", "median_salary").withColumnRenamed("position_id", "_position")
    g = g.join(medians, F.col("position_id").eqNullSafe(F.col("_position")), "left")
    return g.join(F.broadcast(pos), "position_id", "left").select(
        "position_id", "position", "doctors", "with_salary", "min_salary", "max_salary", F.col("mean_salary").cast("double"), "median_salary"
    )


def insurer_late_consultations(spark: SparkSession, folder: str, after: str = "17:15") -> DataFrame:
    """Visits, late visits and late cost per insurer and year (time compared as text)."""
    v = read_table(spark, folder, "voucher").select("patient_id", "voucher_date", "visit_time", "cost")
    p = read_table(spark, folder, "patient").select("patient_id", "insurer_id")
    ins = codes(spark, folder, "insurer").select(F.col("code_id").alias("insurer_id"), F.col("name").alias("insurer"))
    late = F.coalesce(F.col("visit_time") > F.lit(after), F.lit(False))
    # Aggregate per patient and year first; the patient and insurer joins then see fewer rows.
    per_patient = v.groupBy("patient_id", F.year("voucher_date").alias("year")).agg(
        F.count(F.lit(1)).alias("_v"), F.count_if(late).alias("_l"), F.sum(F.when(late, F.col("cost"))).alias("_c")
    )
    j = per_patient.join(p, "patient_id").join(F.broadcast(ins), "insurer_id")
    g = j.groupBy("insurer_id", "insurer", "year").agg(F.sum("_v").alias("visits"), F.sum("_l").alias("late_visits"), F.coalesce(F.sum("_c"), F.lit(0)).alias("late_cost"))
    return g.select(
        "insurer_id", "insurer", F.col("year").cast("int"), F.col("visits").cast("bigint"), F.col("late_visits").cast("bigint"),
        F.col("late_cost").cast("bigint"), (F.col("late_visits") / F.col("visits")).cast("double").alias("late_share"),
    )


def voucher_late_arrivals(spark: SparkSession, folder: str, late_days: int = 30) -> DataFrame:
    """How late voucher rows reach the system, per month of visit (every row counts)."""
    v = read_table(spark, folder, "voucher").select("voucher_date", "recorded_at")
    delay = seconds_between(F.col("voucher_date"), F.col("recorded_at"))
    g = v.groupBy(month_start(F.col("voucher_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(delay > late_days * 86400).alias("late_rows"), F.max(delay).alias("_max")
    )
    return g.select("month", "rows", F.col("late_rows").cast("bigint"), (F.col("late_rows") / F.col("rows")).cast("double").alias("late_share"), (F.col("_max").cast("double") / 86400).alias("max_delay_days"))


def voucher_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Vouchers sent more than once with differing content: first and latest version."""
    v = read_table(spark, folder, "voucher").distinct()
    cols = ["doctor_id", "patient_id", "voucher_date", "visit_time", "cost"]
    row = F.struct("recorded_at", *cols)
    g = v.groupBy("voucher_id").agg(F.count(F.lit(1)).alias("versions"), F.min(row).alias("_first"), F.max(row).alias("_last")).where(F.col("versions") >= 2)
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in sorted(cols)]),
        lambda x: x.isNotNull(),
    )
    return g.select(
        "voucher_id", F.col("versions").cast("bigint"), F.col("_first.recorded_at").alias("first_recorded"), F.col("_last.recorded_at").alias("last_recorded"),
        F.col("_first.cost").alias("first_cost"), F.col("_last.cost").alias("last_cost"), changed.alias("changed"),
    )


def payment_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per payment id, with the method trimmed and upper-cased."""
    p = read_table(spark, folder, "payment").distinct()
    return p.select("payment_id", "voucher_id", "paid_at", "amount", "method", F.upper(F.trim("method")).alias("method_norm"))


def payment_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Payments naming no voucher, or a voucher id that does not exist."""
    p = read_table(spark, folder, "payment").distinct()
    ids = read_table(spark, folder, "voucher").select("voucher_id").distinct()
    no_id = p.where(F.col("voucher_id").isNull()).withColumn("reason", F.lit("NO_VOUCHER_ID"))
    unknown = p.where(F.col("voucher_id").isNotNull()).join(ids, "voucher_id", "left_anti").withColumn("reason", F.lit("UNKNOWN_VOUCHER"))
    return no_id.unionByName(unknown).select("payment_id", "voucher_id", "paid_at", "amount", "reason")


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each voucher's cost against what was paid: PAID, PARTIAL, UNPAID, OVERPAID or NO_COST."""
    cur = current_vouchers(spark, folder).select("voucher_id", "cost")
    pay = read_table(spark, folder, "payment").distinct().where(F.col("voucher_id").isNotNull())
    per = pay.groupBy("voucher_id").agg(F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("payments"), F.max("paid_at").alias("last_paid_at"))
    j = cur.join(per, "voucher_id", "left")
    paid = F.coalesce(F.col("_paid"), F.lit(0))
    n = F.coalesce(F.col("payments"), F.lit(0))
    status = (
        F.when(n == 0, F.lit("UNPAID")).when(F.col("cost").isNull(), F.lit("NO_COST"))
        .when(paid == F.col("cost"), F.lit("PAID")).when(paid < F.col("cost"), F.lit("PARTIAL")).otherwise(F.lit("OVERPAID"))
    )
    return j.select("voucher_id", "cost", paid.cast("bigint").alias("paid"), n.cast("bigint").alias("payments"), "last_paid_at", status.alias("status"))


def doctor_specialty_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct doctor-specialty pairs of known doctors and specialties, with the name."""
    pairs = read_table(spark, folder, "doctor_specialty").distinct()
    doctors = read_table(spark, folder, "doctor").select("doctor_id")
    spec = codes(spark, folder, "specialty").select(F.col("code_id").alias("specialty_id"), F.col("name").alias("specialty"))
    return pairs.join(doctors, "doctor_id", "left_semi").join(F.broadcast(spec), "specialty_id").select("doctor_id", "specialty_id", "specialty")


def voucher_payment_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Days from the visit to the first payment of each current voucher, per month of
    visit: vouchers, paid vouchers, mean and largest delay in days."""
    cur = current_vouchers(spark, folder).select("voucher_id", "voucher_date")
    pay = read_table(spark, folder, "payment").where(F.col("voucher_id").isNotNull()).groupBy("voucher_id").agg(F.min("paid_at").alias("_first"))
    j = cur.join(pay, "voucher_id", "left")
    delay = whole_seconds_between(F.col("voucher_date"), F.col("_first")) / 86400
    g = j.groupBy(month_start(F.col("voucher_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("vouchers"), F.count("_first").alias("paid"), F.avg(delay).alias("mean_delay_days"), F.max(delay).alias("max_delay_days")
    )
    return g.select("month", "vouchers", "paid", F.col("mean_delay_days").cast("double"), F.col("max_delay_days").cast("double"))


def revenue_restatement(spark: SparkSession, folder: str, close_days: int = 5) -> DataFrame:
    """Each month's voucher revenue as known when its books closed, and as known now.

    Books close ``close_days`` days after the month's end. The change is split into vouchers
    that were not in the closed books (late) and vouchers whose cost was corrected since.
    All steps follow each voucher's rows in time, so the vouchers are shuffled and sorted once
    and a task holds one voucher at a time beside that sort.
    """
    rows = read_table(spark, folder, "voucher").select("voucher_id", "recorded_at", "voucher_date", "cost")
    voucher = Window.partitionBy("voucher_id").orderBy("recorded_at")
    everything = voucher.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    again = (F.row_number().over(voucher) > 1) & F.col("recorded_at").eqNullSafe(F.lag("recorded_at").over(voucher))
    versions = rows.withColumn("_again", again).where("NOT _again").withColumn("_to", F.lead("recorded_at").over(voucher))
    month = month_start(F.col("voucher_date"))
    close = ntz(F.date_add(F.add_months(month, 1), close_days))
    known = versions.select("voucher_id", "recorded_at", F.coalesce("cost", F.lit(0)).alias("cost"), ntz(F.col("_to")).alias("_to"), month.alias("month"), close.alias("_close"))
    closed = (ntz(F.col("recorded_at")) < F.col("_close")) & (F.col("_to").isNull() | (F.col("_to") >= F.col("_close")))
    known = known.withColumns({"_closed": F.coalesce(closed, F.lit(False)), "_current": F.col("_to").isNull()})
    # the current row comes last; it is late unless a row of its month was in the closed books
    in_time = F.max(F.col("_closed") & F.col("month").eqNullSafe(F.col("_month_now"))).over(everything)
    known = known.withColumn("_month_now", F.last("month").over(everything)).withColumn("_in_time", in_time)
    months = known.where("_closed OR _current").groupBy("month").agg(
        F.count_if("_closed").alias("closed_vouchers"), F.sum(F.when(F.col("_closed"), F.col("cost")).otherwise(0)).alias("closed_revenue"),
        F.sum(F.when(F.col("_current") & ~F.col("_in_time"), F.col("cost")).otherwise(0)).alias("late_revenue"),
        F.count_if("_current").alias("current_vouchers"), F.sum(F.when(F.col("_current"), F.col("cost")).otherwise(0)).alias("current_revenue"),
    )
    corrected = F.col("current_revenue") - F.col("closed_revenue") - F.col("late_revenue")
    return months.select(
        "month", "closed_vouchers", "closed_revenue", "late_revenue", corrected.alias("corrected_revenue"), "current_vouchers", "current_revenue"
    )


def voucher_research_extract(spark: SparkSession, folder: str, secret: str, k: int = 5) -> DataFrame:
    """Current vouchers for outside analysts, without personal data.

    Patients appear as a keyed hash (HMAC-SHA-256 of the id under ``secret``), so the same
    secret gives the same token and nobody can work it out from the id alone. Vouchers whose
    patient shares decade of birth, health system and clinic unit with fewer than ``k``
    patients are withheld.
    """
    if not secret:
        raise ValueError("the extract needs a secret")
    v = current_vouchers(spark, folder).where(F.col("patient_id").isNotNull()).select("patient_id", "doctor_id", "voucher_date", "cost")
    insurers = codes(spark, folder, "insurer").select(F.col("code_id").alias("insurer_id"), F.col("parent_code").alias("system_code"))
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int")
    people = read_table(spark, folder, "patient").join(insurers, "insurer_id", "left").select("patient_id", decade.alias("birth_decade"), "system_code")
    units = read_table(spark, folder, "doctor").select("doctor_id", "unit_id")
    rows = v.join(people, "patient_id", "left").join(units, "doctor_id", "left")
    group = ["birth_decade", "system_code", "unit_id"]
    # distinct patients first: a large group then adds up from many tasks
    sizes = rows.select(*group, "patient_id").distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.where(F.col("_n") >= k).select(*[F.col(c).alias(f"_{c}") for c in group])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return rows.join(large, same, "left_semi").select(
        keyed_token(F.col("patient_id"), secret).alias("patient_token"), *group, month_start(F.col("voucher_date")).alias("month"), "cost"
    )
