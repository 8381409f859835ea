"""Exact rounding and the fixed-width number masks used by the printed reports.

Masks print whole numbers grouped in threes by a separator (``.`` by default, the
clinic's locale). A mask with ``digits`` digit positions has one extra leading slot for
the sign, so its printed width is ``digits + groups + 1`` (+1 more for a currency sign).
A value with more digits than the mask holds prints as ``#`` over the whole width.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_GROUP_SEP = "."

# Exact decimal type for money arithmetic: rates never pass through doubles.
MONEY = "decimal(38,12)"


def exact(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def round_half_up(c: Column) -> Column:
    """Round to a whole number, halves away from zero, as a bigint.

    ``F.round`` on a decimal rounds HALF_UP (away from zero); doubles are cast to an
    exact decimal first so that ``x.5`` is not decided by binary representation.
    """
    return F.round(exact(c), 0).cast("bigint")


def rounded_mean(total: Column, count: Column) -> Column:
    """Exact mean ``total / count`` rounded half away from zero, from a sum and a count.

    Integer arithmetic (``sign * floor((2|S| + n) / 2n)``) avoids the four-digit scale of
    a decimal ``avg`` and the binary fraction of a double one.
    """
    s = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    q = F.floor((F.abs(s) * 2 + n) / (n * 2))
    return F.when(n > 0, (F.signum(s) * q).cast("bigint"))


def width_of(digits: int, currency: bool = False) -> int:
    return digits + (digits - 1) // 3 + 1 + (1 if currency else 0)


def _group(digit_text: Column, sep: str) -> Column:
    return F.regexp_replace(digit_text, r"(\d)(?=(\d{3})+$)", "$1" + sep.replace("$", r"\$"))


def grouped(
    c: Column,
    digits: int,
    currency: bool = False,
    zero_pad: bool = False,
    pad: bool = True,
    sep: str = DEFAULT_GROUP_SEP,
) -> Column:
    """Print a number rounded half away from zero through a grouped mask.

    * ``digits``   - digit positions of the mask (``999G999G999`` has 9).
    * ``currency`` - ``$`` directly before the first digit (after a ``-``).
    * ``zero_pad`` - leading zeros up to ``digits`` (a mask starting with ``0``).
    * ``pad``      - right-align to the mask width; without it the text is trimmed.

    NULL stays NULL. ``grouped(1234.5, 9, currency=True)`` is ``'       $1.235'``.
    """
    r = round_half_up(c)
    mag = F.abs(r).cast("string")
    if zero_pad:
        mag = F.lpad(mag, digits, "0")
    body = F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$" if currency else ""), _group(mag, sep))
    width = width_of(digits, currency)
    text = F.lpad(body, width, " ") if pad else body
    overflow = F.length(F.abs(r).cast("string")) > digits
    return F.when(r.isNull(), F.lit(None).cast("string")).when(overflow, F.lit("#" * width)).otherwise(text)


def money(c: Column, digits: int = 9, sep: str = DEFAULT_GROUP_SEP) -> Column:
    """Money with ``$`` next to the first digit, right-aligned (``$999G999G999`` is 13 wide)."""
    return grouped(c, digits, currency=True, sep=sep)


def money_prefixed(c: Column, digits: int = 8, sep: str = DEFAULT_GROUP_SEP) -> Column:
    """``$`` at the left edge followed by the right-aligned grouped number; NULL prints ``$``."""
    return F.concat(F.lit("$"), F.coalesce(grouped(c, digits, sep=sep), F.lit("")))


def band_rate(amount: Column, bands: Iterable[tuple[object, object, object]], default: object = 0) -> Column:
    """The rate of the first band ``(low, high, rate)`` holding ``amount`` (inclusive ends; a
    ``high`` of None is open)."""
    expr = None
    for low, high, rate in bands:
        cond = amount >= F.lit(Decimal(str(low)))
        if high is not None:
            cond &= amount <= F.lit(Decimal(str(high)))
        val = F.lit(Decimal(str(rate)))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    d = F.lit(Decimal(str(default)))
    return d if expr is None else expr.otherwise(d)


def uprated(amount: Column, rate: Column) -> Column:
    """``amount x (1 + rate)`` in exact decimals, rounded half away from zero."""
    return round_half_up(exact(amount) * (F.lit(Decimal(1)) + rate))
