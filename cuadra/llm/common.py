"""Small helpers shared by the text operators."""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.operators.ordered import range_sorted

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def id_remainder(doc_id: str, parts: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def broadcast_within(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; else the planner joins it by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def running_total(df: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including each, in ``order``.

    The rows are range-partitioned and checkpointed, summed within each partition, and
    shifted by the sums of the earlier partitions: one row per partition, so no task sees
    more than one range however large a group of equal keys is.
    """
    ranged = range_sorted(df, order).withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    total = ranged.withColumn(name, F.sum(value).over(within)).join(F.broadcast(offsets), "_part")
    return total.withColumn(name, F.col(name) + F.col("_offset")).drop("_part", "_at", "_offset")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in ``ids``; rows with a null id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti")


def whole_vector(vector: Column, scale: int) -> Column:
    """Each component of ``vector`` as the whole number floor(scale x component).

    Null if the vector is null or holds a null or non-finite component. Numbers of 2^20 or more
    raise an error: sums of their products would no longer be exact.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    small = F.forall(whole, lambda x: F.abs(x) < 1 << 20)
    checked = F.when(small, whole).otherwise(F.raise_error(F.lit("a scaled vector component is 2^20 or more")).cast("array<bigint>"))
    return F.when(F.coalesce(finite, F.lit(False)), checked)


def stacked(column: pa.ListArray, size: int) -> np.ndarray:
    """An Arrow column of lists of ``size`` numbers as a matrix, one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
