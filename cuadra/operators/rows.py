"""Row selection: current versions, de-duplication and reconciliation against a key set."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str | Sequence[str], order: str, earliest: bool = False) -> DataFrame:
    """One row per key: the row with the latest (or earliest) ``order`` value.

    Rows tied on (key, order) must be identical copies, so any of them may win. The
    ``row_number() = 1`` filter lets Spark insert a partial group limit before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    o = F.col(order).asc() if earliest else F.col(order).desc()
    w = Window.partitionBy(*keys).orderBy(o)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def without_match(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` with a non-null key that no non-null key of ``other`` equals.

    ``NOT IN`` returns nothing once ``other`` holds a NULL, and a plain anti join keeps
    NULL keys, so both sides are filtered first.
    """
    other_key = other_key or key
    keys = other.where(F.col(other_key).isNotNull()).select(F.col(other_key).alias("_k")).distinct()
    return df.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_k"), "left_anti")


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is true, or NULL when the row passes.

    A condition that evaluates to NULL counts as not failing, so rules should test for
    NULL explicitly where NULL is a failure.
    """
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
