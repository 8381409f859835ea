"""Approximate statistics, audit sampling and numbering over the voucher table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.dates import date_literal, month_start, ntz, ntz_literal
from cuadra.operators.merge import append_batch, read_merged
from cuadra.operators.ordered import number_rows
from cuadra.operators.rows import latest_rows
from cuadra.plans.clinic import current_vouchers
from cuadra.session import fresh_path
from cuadra.sources import read_table


def distinct_patients_per_doctor_approx(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct patients per doctor and year.

    A DataSketches HLL sketch per group (``2**lg_config_k`` buckets, relative standard
    error about 1.04 / sqrt(buckets), 0.8% at the default) merges map-side, so the cost is
    one pass with no per-patient shuffle. Small groups are counted exactly by the sketch's
    coupon modes, where a one-off error would already exceed a relative bound.
    """
    v = read_table(spark, folder, "voucher").select("doctor_id", "voucher_date", "patient_id")
    g = v.groupBy("doctor_id", F.year("voucher_date").cast("int").alias("year")).agg(
        F.hll_sketch_agg("patient_id", lg_config_k).alias("_sketch")
    )
    return g.select("doctor_id", "year", F.hll_sketch_estimate("_sketch").cast("bigint").alias("patients_approx"))


def _merged_sketches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("unit_id", "month").agg(F.hll_union_agg("patients").alias("patients"))


def add_unit_patients(spark: SparkSession, folder: str, table: str, since: dt.date | str | None = None, lg_config_k: int = 14) -> None:
    """Add a sketch of the patients per clinic unit and month to the stored ``table``.

    Only vouchers dated ``since`` or later are read, so a new month costs what it holds. A month
    that is added again changes nothing but for vouchers that came late. Vouchers are summed up
    per doctor before they meet the doctors, so a busy doctor is one row a month.
    """
    vouchers = read_table(spark, folder, "voucher")
    if since is not None:
        vouchers = vouchers.where(F.col("voucher_date") >= date_literal(since))
    each = vouchers.groupBy("doctor_id", month_start(F.col("voucher_date")).alias("month")).agg(F.hll_sketch_agg("patient_id", lg_config_k).alias("patients"))
    units = read_table(spark, folder, "doctor").where("unit_id is not null").select("doctor_id", "unit_id")
    append_batch(_merged_sketches(each.join(units, "doctor_id")), table, _merged_sketches)


def unit_patients_rolling_year(spark: SparkSession, folder: str, table: str | None = None, since: dt.date | str | None = None) -> DataFrame:
    """Approximate number of different patients of each clinic unit in the twelve months up to each month.

    The stored monthly sketches are merged over the window, so a patient of several months counts
    once. With the ``table`` of an earlier run, only vouchers from ``since`` on are read; without, all are.
    """
    table = table or fresh_path(spark, "tables", "unit_patients")
    add_unit_patients(spark, folder, table, since)
    months = read_merged(spark, table, _merged_sketches)
    ends = F.explode(F.sequence(F.col("month"), F.least(F.add_months("month", 11), F.col("last")), F.expr("interval 1 month")))
    spread = months.crossJoin(F.broadcast(months.agg(F.max("month").alias("last")))).select("unit_id", "patients", ends.alias("month"))
    return _merged_sketches(spread).select("unit_id", "month", F.hll_sketch_estimate("patients").cast("bigint").alias("patients_approx"))


def cost_quantiles_by_specialty_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of current voucher cost per specialty of
    the voucher's doctor (rank error at most n / accuracy), with the exact count."""
    cur = current_vouchers(spark, folder).where(F.col("cost").isNotNull()).select("doctor_id", "cost")
    pairs = read_table(spark, folder, "doctor_specialty").distinct()
    j = cur.join(pairs, "doctor_id")
    g = j.groupBy("specialty_id").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("cost", [0.25, 0.5, 0.75, 0.95], accuracy).alias("_q"))
    return g.select("specialty_id", "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p95"))])


def voucher_audit_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A repeatable stratified sample of current vouchers per (unit, month).

    Each voucher draws a uniform number from a hash of (seed, voucher id), so the same seed
    gives the same sample on any cluster; it is chosen when the number is below
    ``fraction``. A stratum whose count would be off by more than three standard deviations
    is topped up or trimmed to that bound in the order of the draws, and none stays empty.
    """
    cur = current_vouchers(spark, folder).select("voucher_id", "doctor_id", "patient_id", "voucher_date", "cost")
    d = read_table(spark, folder, "doctor").select("doctor_id", "unit_id")
    v = cur.join(d, "doctor_id", "left").withColumn("month", month_start(F.col("voucher_date")))
    draw = (F.xxhash64(F.lit(seed), F.col("voucher_id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    v = v.withColumn("_u", draw)
    mean, spread = F.col("_n") * fraction, 3 * F.sqrt(F.col("_n") * fraction * (1 - fraction))
    wanted = F.greatest(F.lit(1), F.ceil(mean - spread), F.least(F.col("_k"), F.floor(mean + spread)))
    strata = v.groupBy(F.col("unit_id").alias("_unit"), F.col("month").alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_u") < fraction).alias("_k")
    ).select("_unit", "_month", wanted.alias("_wanted"), (4 * fraction + 40 / F.col("_n")).alias("_low"))
    v = v.join(strata, v["unit_id"].eqNullSafe(strata["_unit"]) & (v["month"] == strata["_month"]))
    # only low draws can be chosen, so just those are ranked
    rank = F.row_number().over(Window.partitionBy("unit_id", "month").orderBy("_u", "voucher_id"))
    chosen = v.where(F.col("_u") < F.col("_low")).withColumn("_rank", rank).where(F.col("_rank") <= F.col("_wanted"))
    return chosen.select("voucher_id", "unit_id", "month", "doctor_id", "patient_id", "cost")


def voucher_number_sequence(spark: SparkSession, folder: str, start: int = 1, step: int = 1) -> DataFrame:
    """Number every voucher row consecutively in (date, time, id, recorded_at) order
    across the whole table, without moving it to one task."""
    v = read_table(spark, folder, "voucher")
    order = [F.col("voucher_date").asc_nulls_last(), F.col("visit_time").asc_nulls_last(), F.col("voucher_id").asc_nulls_last(), F.col("recorded_at").asc_nulls_last()]
    n = number_rows(v, order, name="seq", start=start, step=step)
    return n.select("seq", "voucher_id", "doctor_id", "patient_id", "voucher_date", "visit_time", "cost", "recorded_at")


def unit_demand_forecast(spark: SparkSession, folder: str, year: int = 2026, seed: int = 0) -> DataFrame:
    """Each clinic unit's expected vouchers and revenue in every month of ``year``.

    Only rows recorded before the year count. A unit's yearly level is the mean of its past
    years, each weighing four fifths of the next; the months share it as they do over all
    units together, which is steadier than the past months of one small unit. Nothing is
    drawn at random, so a rerun gives the same forecast with any ``seed``.
    """
    start = ntz_literal(f"{year}-01-01")
    known = latest_rows(read_table(spark, folder, "voucher").where(ntz(F.col("recorded_at")) < start), "voucher_id", "recorded_at")
    past = known.where(F.year("voucher_date") < year).groupBy("doctor_id", F.trunc("voucher_date", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("cost"), F.lit(0)).alias("_cost")
    )
    units = read_table(spark, folder, "doctor").where("unit_id is not null").select("doctor_id", "unit_id")
    weight = F.pow(F.lit(0.8), year - 1 - F.year("_month"))
    monthly = past.join(units, "doctor_id").groupBy("unit_id", "_month").agg(F.sum("_n").alias("_n"), F.sum("_cost").alias("_cost")).select(
        "unit_id", F.year("_month").alias("_year"), F.month("_month").alias("_m"), (F.col("_n") * weight).alias("_n"), (F.col("_cost") * weight).alias("_cost")
    )
    # one row: what the weights of all past years add up to
    years = monthly.select("_year").distinct().agg(F.sum(F.pow(F.lit(0.8), year - 1 - F.col("_year"))).alias("_years"))
    level = monthly.groupBy("unit_id").agg(F.sum("_n").alias("_unit_n"), F.sum("_cost").alias("_unit_cost"))
    whole = monthly.agg(F.sum("_n").alias("_all_n"), F.sum("_cost").alias("_all_cost"))
    season = monthly.groupBy("_m").agg(F.sum("_n").alias("_month_n"), F.sum("_cost").alias("_month_cost"))
    calendar = level.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_m")).join(season, "_m", "left")
    rows = calendar.join(F.broadcast(years)).join(F.broadcast(whole))

    def expected(what: str):
        share = F.try_divide(F.coalesce(f"_month_{what}", F.lit(0.0)), F.col(f"_all_{what}"))
        return F.greatest(F.coalesce(F.col(f"_unit_{what}") / F.col("_years") * share, F.lit(0.0)), F.lit(0.0))

    return rows.select("unit_id", F.make_date(F.lit(year), "_m", F.lit(1)).alias("month"), expected("n").alias("vouchers"), expected("cost").alias("revenue"))
