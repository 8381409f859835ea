"""Tables kept current by small batches: committed deltas, merged when read.

Every batch is written to a new folder and becomes visible by a commit marker written after
its data. Nothing stored is ever changed or removed, so a run that stops at any point leaves
the table as it was before or after the batch, and a batch costs what it holds. Reading
merges the deltas by a rule of the table (``latest``, or a sum), which must give the same rows
when some deltas are merged first. More than ``compact_after`` deltas in a row are merged into one
folder of the next tier, as many of those into one of the tier above, and so on. So a row is
rewritten once per tier, and the number of tiers grows with the logarithm of the number of
batches. Merged folders are committed the same way, and the folders they cover can be deleted by
the operator's retention policy. One writer at a time per table.

Batches carry a number. A batch that is written again under its number, as a stream does
after a stop, takes the place of its first attempt and is not counted twice.
"""

from __future__ import annotations

import time
import uuid
from typing import Callable, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.rows import latest_rows
from cuadra.operators.sinks import COMMIT_MARKER, _fs

Merge = Callable[[DataFrame], DataFrame]


class Part(NamedTuple):
    """A committed folder with the batches ``first`` to ``last``: one batch's delta (tier 0), or merged ones."""

    first: int
    last: int
    tier: int
    written: int
    path: str


def _committed(spark: SparkSession, table: str) -> list[Part]:
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    parts = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batches-") and fs.exists(status.getPath().suffix("/" + COMMIT_MARKER)):
            parts.append(Part(*map(int, name.split("-")[1:5]), f"{table.rstrip('/')}/{name}"))
    return parts


def live_parts(spark: SparkSession, table: str) -> list[Part]:
    """The folders that make up the table now, oldest batches first: of each batch the highest
    tier that holds it, and there the last attempt."""
    live: list[Part] = []
    for part in sorted(_committed(spark, table), key=lambda p: (-p.tier, -p.written)):
        if not any(p.first <= part.first and part.last <= p.last for p in live):
            live.append(part)
    return sorted(live)


def _write(rows: DataFrame, table: str, first: int, last: int, tier: int) -> None:
    path = f"{table.rstrip('/')}/batches-{first:012d}-{last:012d}-{tier:02d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").parquet(path)
    fs, marker = _fs(rows.sparkSession, path + "/" + COMMIT_MARKER)
    fs.create(marker, False).close()


def read_merged(spark: SparkSession, table: str, merge: Merge) -> DataFrame | None:
    """The table's rows, or None before the first batch."""
    parts = live_parts(spark, table)
    return merge(spark.read.parquet(*[p.path for p in parts])) if parts else None


def append_batch(rows: DataFrame, table: str, merge: Merge, batch: int | None = None, compact_after: int = 20) -> None:
    """Commit ``rows`` as batch number ``batch`` (default: the next one)."""
    spark = rows.sparkSession
    parts = live_parts(spark, table)
    number = max((p.last for p in parts), default=-1) + 1 if batch is None else batch
    if any(p.tier and number <= p.last for p in parts):
        return  # written before, and merged with others by now
    _write(rows, table, number, number, 0)
    tier = 0
    while len(run := [p for p in live_parts(spark, table) if p.tier == tier]) > compact_after:
        tier += 1
        _write(merge(spark.read.parquet(*[p.path for p in run])), table, run[0].first, run[-1].last, tier)


def latest(key: str | list[str], order: str) -> Merge:
    """Keep each key's row with the latest ``order``."""
    return lambda rows: latest_rows(rows, key, order)


def upsert_latest(batch: DataFrame, table: str, key: str, order: str, number: int | None = None, compact_after: int = 20) -> DataFrame:
    """Merge ``batch`` into the table at ``table``, the latest row of each key winning; returns
    the merged table. Applying a batch again gives the same table."""
    rule = latest(key, order)
    append_batch(latest_rows(batch, key, order), table, rule, number, compact_after)
    return read_merged(batch.sparkSession, table, rule)
