"""Date expressions: printed dates, year ranges, fractional day counts and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Spanish month abbreviations, January to December.
SPANISH_MONTHS = ("ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic")


def month_abbr(d: Column, names: tuple[str, ...] = SPANISH_MONTHS) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(d))


def day_mon_year(d: Column, sep: str = ". ", names: tuple[str, ...] = SPANISH_MONTHS) -> Column:
    """``'05. ene. 2024'`` (``sep='. '``) or ``'05.ene.2024'`` (``sep='.'``)."""
    return F.concat(F.date_format(d, "dd"), F.lit(sep), month_abbr(d, names), F.lit(sep), F.date_format(d, "yyyy"))


def dd_mm_yyyy(d: Column) -> Column:
    return F.date_format(d, "dd-MM-yyyy")


def day_first_date(text: Column) -> Column:
    """The date in text like ``07-10-2026`` or ``7-10-2026``, outer spaces aside; null if there is none."""
    day = F.trim(text)
    return F.when(day.rlike(r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"), F.try_to_date(day, "d-M-yyyy"))


def mm_yyyy(d: Column) -> Column:
    return F.date_format(d, "MM-yyyy")


def in_year(d: Column, year: int) -> Column:
    """``year(d) = year`` written as a range, so the test reaches the Parquet scan."""
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def as_timestamp(value: dt.date | dt.datetime | str | None) -> dt.datetime:
    """A run clock as a naive timestamp; dates mean midnight, ``None`` means now."""
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime(value.year, value.month, value.day)


def as_date(value: dt.date | dt.datetime | str | None) -> dt.date:
    return as_timestamp(value).date()


def ntz(c: Column) -> Column:
    """A date or timestamp as a wall-clock timestamp, independent of the session time zone."""
    return c.cast("timestamp_ntz")


def _second_of_day(c: Column) -> Column:
    t = ntz(c)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` (dates or wall-clock timestamps), as a decimal.

    Computed from calendar fields, so no time zone is involved: Spark's own timestamp
    difference reads wall-clock values through the session zone, which loses an hour on a
    day whose local midnight does not exist.
    """
    days = F.datediff(F.to_date(ntz(end)), F.to_date(ntz(start))).cast("decimal(38,6)")
    return days * 86400 + (_second_of_day(end) - _second_of_day(start)).cast("decimal(38,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return seconds_between(start, end).cast("bigint")


def fractional_days(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` with their fraction, as an exact decimal."""
    return seconds_between(start, end) / F.lit(86400)


def months_between(end: Column, start: Column) -> Column:
    """Fractional months from ``start`` to ``end``: whole on equal day numbers or when both
    are month ends (time of day ignored), otherwise the day and time difference counts in
    months of 31 days. Computed from calendar fields, independent of the session zone."""
    e, s = ntz(end), ntz(start)
    whole = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    both_ends = (F.dayofmonth(e) == F.dayofmonth(F.last_day(e))) & (F.dayofmonth(s) == F.dayofmonth(F.last_day(s)))
    same_day = (F.dayofmonth(e) == F.dayofmonth(s)) | both_ends
    part = ((F.dayofmonth(e) - F.dayofmonth(s)) * 86400 + _second_of_day(e) - _second_of_day(s)).cast("double") / (31 * 86400)
    return F.when(e.isNull() | s.isNull(), F.lit(None).cast("double")).otherwise(whole.cast("double") + F.when(same_day, F.lit(0.0)).otherwise(part))


def completed_years(birth: Column, on: Column) -> Column:
    """Whole years from ``birth`` to ``on``, cut toward zero (born 29 Feb 2004, on 28 Feb
    2023: 19; half a year before birth: 0).

    The whole part of ``months_between`` / 12. Only the sign of the days beyond full months
    matters for it, so whole numbers do."""
    e, s = F.to_date(ntz(on)), F.to_date(ntz(birth))
    whole = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    both_ends = (e == F.last_day(e)) & (s == F.last_day(s))
    beyond = F.when(both_ends, 0).otherwise(F.signum(F.dayofmonth(e) - F.dayofmonth(s)).cast("int"))
    return F.call_function("div", whole * 2 + beyond, F.lit(24)).cast("bigint")


def ntz_literal(value: dt.date | dt.datetime | str | None) -> Column:
    """A run clock as a ``timestamp_ntz`` literal, built from text so no time zone applies."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date | dt.datetime | str | None) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def epoch_day(d: Column) -> Column:
    """A date as a day number (days since 1970-01-01), for ordered scans over dates."""
    return F.unix_date(d).cast("bigint")


def from_epoch_day(n: Column) -> Column:
    return F.date_from_unix_date(n.cast("int"))


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(t: Column) -> Column:
    """A wall-clock timestamp as microseconds since 1970, for ordered scans over timestamps."""
    return (seconds_between(F.lit(_EPOCH), t) * 1_000_000).cast("bigint")


def from_epoch_micros(n: Column) -> Column:
    return F.timestamp_add("MICROSECOND", n, ntz(F.lit(_EPOCH)))


def days_in_year(year: Column) -> Column:
    return F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))
