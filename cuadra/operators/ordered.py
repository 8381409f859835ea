"""Order-dependent operators that stay distributed and survive skewed keys.

``number_rows`` gives every row a consecutive number in a global order; ``segmented_scan``
computes running aggregates (sum, max, min, last, count) within groups in an order. A
``Window.orderBy`` without partitioning would move the whole table to one task, and a
window partitioned by a hot key would move that key's rows to one task. Both operators
instead:

1. range-partition on (key, order), so a hot key is spread over many tasks,
2. sort within partitions and ``checkpoint()`` to the shared checkpoint folder, so
   partition boundaries do not move if a task or executor is lost and recomputed,
3. compute local positions or running values per partition, and
4. add the carry-in of earlier partitions, taken from a summary with one row per
   partition: a table bounded by the partition count, which is the only broadcast.
"""

from __future__ import annotations

import sys

from typing import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cuadra.session import ensure_checkpoint_dir

# The functions of this module run inside tasks; ship them with the task by value so
# executors need not have this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PID = "_part"
_POS = "_local_pos"
_ID_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort_columns(cols: Sequence[Column | str]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def range_sorted(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, checkpointed so boundaries hold."""
    ensure_checkpoint_dir(df.sparkSession)
    cols = _sort_columns(order)
    return df.repartitionByRange(_partitions(df, partitions), *cols).sortWithinPartitions(*cols).checkpoint(eager=True)


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "seq", start: int = 1, step: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name = start + step * (position - 1)``, positions 1..N in ``order``.

    Ties in ``order`` are numbered one after another in an unspecified but stable order.
    """
    ranged = range_sorted(df, order, partitions)
    local = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), _ID_BITS)
    )
    counts = local.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), _PID).withColumn(
        name, F.lit(start) + F.lit(step) * (F.col("_offset") + F.col(_POS))
    )
    return numbered.drop(_PID, _POS, "_offset")


# ---------------------------------------------------------------------------
# Segmented scans
# ---------------------------------------------------------------------------

# How a task's running value takes in what earlier tasks leave of the same group.
_JOIN = {"max": np.maximum, "min": np.minimum, "last": lambda own, earlier: own}


def _seg_cumulative(values: np.ndarray, valid: np.ndarray, seg: np.ndarray, op: str) -> tuple[np.ndarray, np.ndarray]:
    """Inclusive cumulative ``op`` within consecutive segments; returns (values, has_value).

    Vectorised over the whole batch (group-wise cumulative operations run in C), so a
    partition with millions of small groups costs no Python work per group.
    """
    n = len(values)
    if n == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
    if op == "sum":
        run = np.cumsum(np.where(valid, values, 0))
        starts = np.flatnonzero(np.r_[True, seg[1:] != seg[:-1]])
        before_segment = np.r_[0, run][starts]
        lengths = np.diff(np.r_[starts, n])
        return run - np.repeat(before_segment, lengths), np.ones(n, dtype=bool)
    if op == "last":
        starts = np.flatnonzero(np.r_[True, seg[1:] != seg[:-1]])
        latest = np.maximum.accumulate(np.where(valid, np.arange(n), -1))
        return values[latest], latest >= np.repeat(starts, np.diff(np.r_[starts, n]))
    fill = np.iinfo(np.int64).min if op == "max" else np.iinfo(np.int64).max
    frame = pd.DataFrame({"seg": seg, "v": np.where(valid, values, fill), "ok": valid})
    grouped = frame.groupby("seg", sort=False)
    out = (grouped["v"].cummax() if op == "max" else grouped["v"].cummin()).to_numpy(dtype=np.int64)
    has = grouped["ok"].cummax().to_numpy(dtype=bool)
    return out, has


def _key_arrays(batch: pa.RecordBatch, keys: Sequence[str]):
    arrs = []
    for k in keys:
        col = batch.column(batch.schema.get_field_index(k))
        nulls = col.is_null().to_numpy(zero_copy_only=False)
        if pa.types.is_integer(col.type) or pa.types.is_date(col.type):
            vals = col.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
        else:
            vals = col.to_numpy(zero_copy_only=False)
        arrs.append((vals, nulls))
    return arrs


def _scalar(v):
    return v.item() if hasattr(v, "item") else v


def _make_local_scan(keys: Sequence[str], aggs: Sequence[tuple[str, str, str]], summary: bool, summary_schema: pa.Schema | None = None):
    """Build the per-partition scan. ``aggs`` holds (value column, op, output prefix)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pid = TaskContext.get().partitionId()
        last_key = None  # tuple of (value, is_null) per key column
        carry = {prefix: None for _, _, prefix in aggs}
        first_key = None
        pos_carry = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            karrs = _key_arrays(batch, keys)
            change = np.zeros(n, dtype=bool)
            for vals, nulls in karrs:
                if n > 1:
                    diff = (nulls[1:] != nulls[:-1]) | ((vals[1:] != vals[:-1]) & ~nulls[1:] & ~nulls[:-1])
                    change[1:] |= diff
            cur_first = tuple((vals[0], bool(nulls[0])) for vals, nulls in karrs)
            continues = last_key is not None and all(
                (a[1] and b[1]) or (not a[1] and not b[1] and a[0] == b[0]) for a, b in zip(cur_first, last_key)
            )
            change[0] = not continues
            seg = np.cumsum(change)
            first_seg = seg == seg[0]
            if first_key is None:
                first_key = cur_first
            cols = {}
            # positions within the segment (a count scan)
            ones = np.ones(n, dtype=np.int64)
            through_n, _ = _seg_cumulative(ones, np.ones(n, dtype=bool), seg, "sum")
            if continues:
                through_n[first_seg] += pos_carry
            pos_before = through_n - 1
            cols["_seg_pos"] = pos_before
            for value_col, op, prefix in aggs:
                col = batch.column(batch.schema.get_field_index(value_col))
                valid = ~col.is_null().to_numpy(zero_copy_only=False)
                vals = col.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                through, has = _seg_cumulative(vals, valid, seg, op)
                c = carry[prefix] if continues else None
                if c is not None:
                    if op == "sum":
                        through[first_seg] += c
                    else:
                        fs = first_seg
                        through[fs] = np.where(has[fs], _JOIN[op](through[fs], c), c)
                    has[first_seg] = True
                # exclusive value: the inclusive value of the previous row of the segment
                before = np.empty(n, dtype=np.int64)
                before_has = np.zeros(n, dtype=bool)
                before[1:] = through[:-1]
                before_has[1:] = has[:-1]
                before[0] = 0 if c is None else c
                before_has[0] = c is not None
                new_seg = change.copy()
                before_has[new_seg] = False
                if continues:
                    before_has[0] = c is not None
                if op == "sum":
                    before = np.where(before_has, before, 0)
                    before_has[:] = True
                cols[prefix + "_through"] = (through, has)
                cols[prefix + "_before"] = (before, before_has)
                carry[prefix] = int(through[-1]) if has[-1] else None
            pos_carry = int(through_n[-1])
            last_key = tuple((vals[-1], bool(nulls[-1])) for vals, nulls in karrs)
            if summary:
                continue
            arrays = list(batch.columns)
            names = list(batch.schema.names)
            arrays.append(pa.array(np.full(n, pid, dtype=np.int64)))
            names.append(_PID)
            arrays.append(pa.array(cols["_seg_pos"]))
            names.append("_seg_pos")
            for _, _, prefix in aggs:
                for suffix in ("_through", "_before"):
                    v, h = cols[prefix + suffix]
                    arrays.append(pa.array(v, mask=~h))
                    names.append(prefix + suffix)
            yield pa.RecordBatch.from_arrays(arrays, names=names)
        if summary and last_key is not None:
            row = {_PID: [pid], "_tail_n": [pos_carry]}
            for i, k in enumerate(keys):
                row["_first_" + k] = [None if first_key[i][1] else _scalar(first_key[i][0])]
                row["_last_" + k] = [None if last_key[i][1] else _scalar(last_key[i][0])]
            for _, _, prefix in aggs:
                row["_tail_" + prefix] = [carry[prefix]]
            yield pa.RecordBatch.from_pydict(row, schema=summary_schema)

    return scan


def segmented_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggs: Sequence[tuple[str, str, str]],
    partitions: int | None = None,
) -> DataFrame:
    """Running aggregates within groups of ``keys`` in ``order``.

    ``aggs`` lists ``(value column, op, prefix)`` with ``op`` in sum/max/min/last over bigint
    values. For each it adds ``<prefix>_through`` (including the row) and
    ``<prefix>_before`` (rows strictly earlier in the group; 0 for a sum, else null
    when there is none). Nulls are skipped. ``seg_pos`` is the 0-based position of the row
    in its group. Rows tied on (keys, order) take a stable but unspecified order.
    """
    ranged = range_sorted(df, [*keys, *order], partitions)
    schema = ranged.schema
    key_fields = [schema[k] for k in keys]

    extra = [StructField(_PID, LongType()), StructField("_seg_pos", LongType())]
    for _, _, prefix in aggs:
        extra += [StructField(prefix + "_through", LongType()), StructField(prefix + "_before", LongType())]
    local = ranged.mapInArrow(_make_local_scan(keys, aggs, summary=False), StructType(list(schema.fields) + extra))

    summary_fields = [StructField(_PID, LongType()), StructField("_tail_n", LongType())]
    for f in key_fields:
        summary_fields += [StructField("_first_" + f.name, f.dataType), StructField("_last_" + f.name, f.dataType)]
    for _, _, prefix in aggs:
        summary_fields.append(StructField("_tail_" + prefix, LongType()))
    needed = list(dict.fromkeys([*keys, *[v for v, _, _ in aggs]]))
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32()}
    summary_arrow = pa.schema([pa.field(f.name, arrow_types[f.dataType.simpleString()]) for f in summary_fields])
    scan = _make_local_scan(keys, aggs, summary=True, summary_schema=summary_arrow)
    summary = ranged.select(*needed).mapInArrow(scan, StructType(summary_fields))

    # Carry-in per partition: the tails of the run of directly preceding partitions whose
    # last key equals this partition's first key. The summary has one row per partition.
    w = Window.orderBy(_PID)
    same_prev = F.lit(True)
    for k in keys:
        same_prev = same_prev & F.col("_last_" + k).eqNullSafe(F.lag("_last_" + k).over(w))
    run = summary.withColumn("_new_run", F.coalesce(~same_prev, F.lit(True)).cast("int"))
    run = run.withColumn("_run", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy("_run").orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    cum = {"_cum_n": F.sum("_tail_n").over(wr)}
    for v, op, prefix in aggs:
        fn = {"sum": F.sum, "max": F.max, "min": F.min, "last": lambda c: F.last(c, ignorenulls=True)}[op]
        cum["_cum_" + prefix] = fn("_tail_" + prefix).over(wr)
    run = run.withColumns(cum)
    carry_cols = [F.col(_PID)]
    matches = F.lit(True)
    for k in keys:
        matches = matches & F.lag("_last_" + k).over(w).eqNullSafe(F.col("_first_" + k))
    carry_cols.append(F.when(matches, F.lag("_cum_n").over(w)).otherwise(F.lit(0)).alias("_carry_n"))
    for _, _, prefix in aggs:
        carry_cols.append(F.when(matches, F.lag("_cum_" + prefix).over(w)).alias("_carry_" + prefix))
    for k in keys:
        carry_cols.append(F.col("_first_" + k))
    offsets = run.select(*carry_cols)

    joined = local.join(F.broadcast(offsets), _PID)
    in_first = F.lit(True)
    for k in keys:
        in_first = in_first & F.col(k).eqNullSafe(F.col("_first_" + k))
    out = {"seg_pos": F.col("_seg_pos") + F.when(in_first, F.coalesce(F.col("_carry_n"), F.lit(0))).otherwise(F.lit(0))}
    for _, op, prefix in aggs:
        carry = F.when(in_first, F.col("_carry_" + prefix))
        for suffix in ("_through", "_before"):
            local_v = F.col(prefix + suffix)
            if op == "sum":
                out[prefix + suffix] = local_v + F.coalesce(carry, F.lit(0))
            else:
                fn = {"max": F.greatest, "min": F.least, "last": F.coalesce}[op]
                out[prefix + suffix] = fn(local_v, carry)
    result = joined.withColumns(out)
    drop = [_PID, "_seg_pos", "_carry_n", *["_carry_" + p for _, _, p in aggs], *["_first_" + k for k in keys]]
    return result.drop(*drop)


def exact_medians(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``key`` and ``name``: the exact median of the non-null whole numbers in ``value`` per key.

    Equal values are counted first, then the middle is found from running counts, so no
    task holds all values of a key. A null key is a group of its own.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = segmented_scan(counts, [key], [value], [("_n", "sum", "_rows")])
    totals = placed.groupBy(F.col(key).alias("_key")).agg(F.max("_rows_through").alias("_all"))

    def holds(at: str) -> Column:
        return F.expr(f"int(_rows_before <= {at} AND _rows_through > {at})")

    times = holds("(_all - 1) div 2") + holds("_all div 2")  # the two middle rows, often one value
    middle = placed.join(totals, F.col(key).eqNullSafe(F.col("_key"))).withColumn("_times", times).where("_times > 0")
    return middle.groupBy(key).agg((F.sum(F.col(value) * F.col("_times")) / 2).cast("double").alias(name))
