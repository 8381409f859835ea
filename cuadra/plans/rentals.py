"""Rental agency reports: listings, lease tenure, type summaries and occupancy."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.dates import (
    date_literal,
    day_first_date,
    day_mon_year,
    days_in_year,
    epoch_day,
    fractional_days,
    from_epoch_day,
    months_between,
    ntz,
    ntz_literal,
)
from cuadra.functions.numbers import exact, grouped, money, round_half_up, rounded_mean
from cuadra.operators.ordered import exact_medians, segmented_scan
from cuadra.sources import read_table

# Far-future day number standing for "still open" in ordered scans over periods.
OPEN_END = 10**9

# Property type codes and their descriptions.
PROPERTY_TYPES = {"A": "Casa", "B": "Departamento", "C": "Local", "D": "Parcela sin casa", "E": "Parcela con casa"}

# Tenure classes by lease length in days, 10 and 5 years of 365 (thresholds inclusive).
TENURE_SALE, TENURE_OLD = 3650, 1825


def _tenure_class(days) -> F.Column:
    return (
        F.when(days >= TENURE_SALE, F.lit("COMPROMISO DE VENTA"))
        .when(days >= TENURE_OLD, F.lit("CLIENTE ANTIGUO"))
        .otherwise(F.lit("CLIENTE NUEVO"))
    )


def property_listing(spark: SparkSession, folder: str, max_rent: int = 800000, districts: Sequence[int] = (82, 84, 87), uplift: Decimal = Decimal("1.1")) -> DataFrame:
    """Properties in the chosen districts with rent strictly under ``max_rent``, with the
    common fee and the fee after ``uplift``, as money text; by fee (nulls last), rent desc."""
    p = read_table(spark, folder, "property")
    rows = p.where(F.col("district_id").isin(list(districts)) & F.col("bedrooms").isNotNull() & (F.col("rent") < max_rent))
    ordered = rows.orderBy(F.col("common_fee").asc_nulls_last(), F.col("rent").desc_nulls_first(), F.col("property_id").asc())
    return ordered.select(
        "property_id",
        F.upper("address").alias("address"),
        money(F.col("rent")).alias("rent"),
        money(F.col("common_fee")).alias("common_fee"),
        money(exact("common_fee") * F.lit(Decimal(str(uplift)))).alias("adjusted_fee"),
        F.concat(F.lit("Propiedad ubicada en comuna "), F.col("district_id").cast("string")).alias("location"),
    )


def _tenure(lease: DataFrame, clock, min_days: int) -> DataFrame:
    end = F.coalesce(ntz(F.col("end_date")), clock)
    return lease.withColumn("_end", end).withColumn("_d", fractional_days(F.col("start_date"), F.col("_end"))).where(F.col("_d") >= min_days)


def lease_tenure_calendar(spark: SparkSession, folder: str, min_days: int = 365, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Length and tenure class of every lease row as of the run's clock (``as_of``,
    default now): days with their fraction, years as calendar months / 12."""
    lease = read_table(spark, folder, "lease")
    t = _tenure(lease, ntz_literal(as_of), min_days)
    t = t.orderBy(F.col("_d").desc(), F.col("property_id"), F.col("tenant_id"))
    return t.select(
        "property_id",
        "tenant_id",
        day_mon_year(F.col("start_date"), ". ").alias("start_date"),
        F.coalesce(day_mon_year(F.col("end_date"), ". "), F.lit("PROPIEDAD ACTUALMENTE ARRENDAD")).alias("end_date"),
        grouped(F.col("_d"), 5).alias("days"),
        F.round(months_between(F.col("_end"), F.col("start_date")) / 12, 0).cast("bigint").alias("years"),
        _tenure_class(F.col("_d")).alias("tenure_class"),
    )


def lease_tenure_fixed(spark: SparkSession, folder: str, min_days: int = 365, as_of: str = "07-10-2026") -> DataFrame:
    """Lease length and tenure class as of a fixed day (day first), in 365-day years; sorted by the
    printed days, as text, descending."""
    lease = read_table(spark, folder, "lease")
    t = _tenure(lease, ntz(day_first_date(F.lit(as_of))), min_days).withColumn("_days", grouped(F.col("_d"), 4))
    t = t.orderBy(F.col("_days").desc(), F.col("_d").desc(), F.col("property_id"), F.col("tenant_id"))
    return t.select(
        "property_id",
        "tenant_id",
        day_mon_year(F.col("start_date"), ".").alias("start_date"),
        F.coalesce(day_mon_year(F.col("end_date"), "."), F.lit("PROPIEDAD ACTUALMENTE ARRENDADA")).alias("end_date"),
        F.col("_days").alias("days"),
        round_half_up(F.col("_d") / F.lit(365)).alias("years"),
        _tenure_class(F.col("_d")).alias("tenure_class"),
    )


def property_type_summary(spark: SparkSession, folder: str, min_avg_rent: int = 600000) -> DataFrame:
    """Average fee, average rent and count per type code, for types whose exact average
    rent reaches ``min_avg_rent``."""
    p = read_table(spark, folder, "property")
    g = p.groupBy("type_code").agg(
        F.sum("rent").alias("_rent_sum"),
        F.count("rent").alias("_rent_n"),
        F.sum("common_fee").alias("_fee_sum"),
        F.count("common_fee").alias("_fee_n"),
        F.count("type_code").alias("property_count"),
    )
    # exact test of mean >= threshold: sum >= threshold * count
    g = g.where((F.col("_rent_n") > 0) & (F.col("_rent_sum").cast("decimal(38,0)") >= F.col("_rent_n").cast("decimal(38,0)") * F.lit(min_avg_rent)))
    desc = None
    for code, name in PROPERTY_TYPES.items():
        cond = F.col("type_code") == code
        desc = F.when(cond, F.lit(name)) if desc is None else desc.when(cond, F.lit(name))
    return g.orderBy(F.col("type_code").asc_nulls_last()).select(
        "type_code",
        desc.alias("description"),
        F.lpad(money(rounded_mean(F.col("_fee_sum"), F.col("_fee_n"))), 20, " ").alias("avg_fee"),
        F.col("property_count").cast("bigint"),
        F.lpad(money(rounded_mean(F.col("_rent_sum"), F.col("_rent_n"))), 23, " ").alias("avg_rent"),
    )


def _periods(lease: DataFrame, open_end: F.Column | None = None) -> DataFrame:
    """Distinct leases with a start and a non-empty period, as day numbers [s, e)."""
    e = epoch_day(F.col("end_date"))
    if open_end is not None:
        e = F.coalesce(e, open_end)
    else:
        e = F.coalesce(e, F.lit(OPEN_END))
    rows = lease.select("lease_id", "property_id", "tenant_id", "start_date", "end_date").distinct()
    rows = rows.withColumn("_s", epoch_day(F.col("start_date"))).withColumn("_e", e.cast("bigint"))
    return rows.where(F.col("_s").isNotNull() & (F.col("_e") > F.col("_s")))


def lease_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of leases of one property whose periods [start, end) share a day.

    Leases of a property sorted by start: the later leases overlapping lease ``a`` are
    exactly those that start before ``a`` ends, a contiguous run of positions. One ordered
    scan over start and end events gives each lease its position and the number of starts
    before its end; the pairs are then produced by position, never by pairing every lease
    of a property with every other.
    """
    lease = read_table(spark, folder, "lease")
    per = _periods(lease)
    starts = per.select("property_id", "lease_id", F.col("_s").alias("day"), F.lit(1).alias("kind"), F.lit(1).cast("bigint").alias("one"), "start_date", "end_date")
    ends = per.select("property_id", "lease_id", F.col("_e").alias("day"), F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("one"), "start_date", "end_date")
    scanned = segmented_scan(starts.unionByName(ends), ["property_id"], ["day", "kind", "lease_id"], [("one", "sum", "starts")])
    # a start event's count is the lease's position; an end event's is the starts before its end
    pos = scanned.where(F.col("kind") == 1).select("property_id", "lease_id", F.col("starts_before").alias("pos"), "start_date", "end_date")
    reach = scanned.where(F.col("kind") == 0).select("property_id", "lease_id", F.col("starts_before").alias("reach"))
    a = pos.join(reach, ["property_id", "lease_id"]).where(F.col("reach") - 1 >= F.col("pos") + 1)
    a = a.select(
        "property_id",
        F.col("lease_id").alias("a_id"),
        F.col("end_date").alias("a_end"),
        F.explode(F.sequence(F.col("pos") + 1, F.col("reach") - 1)).alias("b_pos"),
    )
    b = pos.select("property_id", F.col("pos").alias("b_pos"), F.col("lease_id").alias("b_id"), F.col("start_date").alias("b_start"), F.col("end_date").alias("b_end"))
    pairs = a.join(b, ["property_id", "b_pos"])
    ov_end = F.when(F.col("a_end").isNull(), F.col("b_end")).when(F.col("b_end").isNull(), F.col("a_end")).otherwise(F.least("a_end", "b_end"))
    return pairs.select(
        "property_id",
        F.least("a_id", "b_id").alias("lease_a"),
        F.greatest("a_id", "b_id").alias("lease_b"),
        F.col("b_start").alias("overlap_start"),
        ov_end.alias("overlap_end"),
        F.datediff(ov_end, F.col("b_start")).cast("bigint").alias("overlap_days"),
    )


def property_occupancy_by_year(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Days let and occupancy share per property and calendar year, overlapping leases
    counted once; open leases run to ``as_of``.

    Sorted by start, a lease adds only the days after everything that started before it
    has ended: ``[max(start, prior_max_end), end)``. These pieces are disjoint, so
    clipping them to years and summing gives the distinct covered days.
    """
    clock = date_literal(as_of)
    lease = read_table(spark, folder, "lease")
    props = read_table(spark, folder, "property").select("property_id").distinct()
    per = _periods(lease.join(props, "property_id", "left_semi"), open_end=epoch_day(clock))
    scanned = segmented_scan(per.select("property_id", "lease_id", "_s", "_e"), ["property_id"], ["_s", "_e", "lease_id"], [("_e", "max", "reach")])
    piece_s = F.greatest(F.col("_s"), F.coalesce(F.col("reach_before"), F.col("_s")))
    pieces = scanned.select("property_id", piece_s.alias("ps"), F.col("_e").alias("pe")).where(F.col("pe") > F.col("ps"))
    years = pieces.select(
        "property_id", "ps", "pe",
        F.explode(F.sequence(F.year(from_epoch_day(F.col("ps"))), F.year(from_epoch_day(F.col("pe") - 1)))).alias("year"),
    ).where(F.col("year") <= F.year(clock))
    y0 = epoch_day(F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    y1 = epoch_day(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
    clipped = years.select("property_id", "year", (F.least("pe", y1) - F.greatest("ps", y0)).alias("days"))
    g = clipped.groupBy("property_id", "year").agg(F.sum("days").cast("bigint").alias("let_days")).where(F.col("let_days") > 0)
    return g.select("property_id", F.col("year").cast("int"), "let_days", (F.col("let_days") / days_in_year(F.col("year"))).cast("double").alias("occupancy"))


def lease_vacancy_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Vacant periods between consecutive occupied spans of each property.

    Sorted by start, a gap opens before a lease exactly when it starts after the latest
    end of every lease before it; the gap runs from that end to this start.
    """
    lease = read_table(spark, folder, "lease")
    per = _periods(lease)
    scanned = segmented_scan(per.select("property_id", "lease_id", "_s", "_e"), ["property_id"], ["_s", "_e", "lease_id"], [("_e", "max", "reach")])
    gaps = scanned.where(F.col("reach_before").isNotNull() & (F.col("_s") > F.col("reach_before")))
    return gaps.select(
        "property_id",
        from_epoch_day(F.col("reach_before")).alias("gap_start"),
        from_epoch_day(F.col("_s")).alias("gap_end"),
        (F.col("_s") - F.col("reach_before")).cast("bigint").alias("gap_days"),
    )


def district_rent_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, exact median and range of listed rents per district."""
    p = read_table(spark, folder, "property").where(F.col("district_id").isNotNull())
    g = p.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("properties"),
        F.count("rent").alias("rented_values"),
        F.avg("rent").alias("mean_rent"),
        F.min("rent").alias("min_rent"),
        F.max("rent").alias("max_rent"),
    )
    return g.join(exact_medians(p, "district_id", "rent", "median_rent"), "district_id").select(
        "district_id", "properties", "rented_values", F.col("mean_rent").cast("double"), "median_rent", "min_rent", "max_rent"
    )


def tenant_lease_history(spark: SparkSession, folder: str) -> DataFrame:
    """Leases, properties, first start, last end, open leases and days let per tenant.

    After collapsing exact repeats each lease id is one row, so only the property count
    needs a distinct aggregate.
    """
    lease = read_table(spark, folder, "lease").distinct()
    span = F.when(F.col("end_date") > F.col("start_date"), F.datediff("end_date", "start_date"))
    return lease.groupBy("tenant_id").agg(
        F.count("lease_id").alias("leases"),
        F.count_distinct("property_id").alias("properties"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.count_if(F.col("end_date").isNull()).alias("open_leases"),
        F.coalesce(F.sum(span), F.lit(0)).cast("bigint").alias("total_days"),
    )


def property_lease_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Properties no lease names, and leases naming a property that does not exist."""
    props = read_table(spark, folder, "property").select("property_id")
    lease = read_table(spark, folder, "lease").select("lease_id", "property_id").distinct()
    never = props.join(lease.select("property_id"), "property_id", "left_anti").select(
        F.lit("NEVER_LEASED").alias("kind"), "property_id", F.lit(None).cast("bigint").alias("lease_id")
    )
    unknown = lease.join(props, "property_id", "left_anti").select(F.lit("UNKNOWN_PROPERTY").alias("kind"), "property_id", "lease_id")
    return never.unionByName(unknown)


def lease_survival(spark: SparkSession, folder: str, as_of: dt.date | str = "2026-06-30") -> DataFrame:
    """Per property type, the share of leases expected to last each number of 365-day years.

    The product-limit estimate: a lease still running on ``as_of`` counts among those that could
    end up to its present length, and not beyond. Leases are counted per type and length
    first, so what is ordered has at most one row per type and day.
    """
    day = date_literal(as_of)
    lease = read_table(spark, folder, "lease").dropDuplicates(["lease_id"]).where(
        (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    )
    ended = F.coalesce(F.col("end_date") <= day, F.lit(False))
    length = F.datediff(F.when(ended, F.col("end_date")).otherwise(day), "start_date")
    each = lease.groupBy("property_id", length.alias("length")).agg(F.count(F.lit(1)).alias("leases"), F.count_if(ended).alias("ended"))
    types = read_table(spark, folder, "property").select("property_id", "type_code")
    lengths = each.join(types, "property_id", "left").groupBy("type_code", "length").agg(F.sum("leases").alias("leases"), F.sum("ended").alias("ended"))
    # a row without leases at the end of each year reads the curve there
    last = lengths.groupBy("type_code").agg(F.floor(F.max("length") / 365).cast("int").alias("years")).where("years > 0")
    marks = last.select("type_code", F.explode(F.sequence(F.lit(1), "years")).alias("year")).select(
        "type_code", (F.col("year") * 365).alias("length"), F.lit(0).alias("leases"), F.lit(0).alias("ended"), "year"
    )
    by_type = Window.partitionBy("type_code")
    curve = lengths.unionByName(marks, allowMissingColumns=True).withColumn("at_risk", F.sum("leases").over(by_type.orderBy(F.col("length").desc())))
    stays = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_type.orderBy("length"))
    return curve.withColumn("survival", stays).where("year is not null").select("type_code", "year", "at_risk", "survival")
