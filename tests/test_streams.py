"""Streaming jobs over a feed that arrives in several files, stopped and restarted.

After all files are drained the result equals the batch SQL over the whole table: nothing
is lost or counted twice across batches and restarts.
"""

import os
import shutil
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cuadra.plans.sql import reference_sql
from cuadra.streaming import jobs
from tests.compare import assert_same_rows, sql_engine

STREAMS = [
    ("voucher_revenue_stream", "voucher", "recorded_at"),
    ("voucher_stream_dedup", "voucher", "recorded_at"),
    ("voucher_current_stream", "voucher", "voucher_id"),
    ("card_txn_alert_stream", "card_txn", "txn_id"),
    ("branch_daily_stream", "card_txn", "txn_id"),
    ("payment_status_stream", "payment", "paid_at"),
]


def _split(folder: str, table: str, order: str, parts: int = 3) -> list[str]:
    data = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[(order, "ascending")]))
    out = tempfile.mkdtemp(prefix="cuadra-feed-parts-")
    size = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        files.append(path)
    return files


def test_late_voucher_rows_go_to_the_side_table(spark, sf001):
    work = tempfile.mkdtemp(prefix="cuadra-stream-")
    target = os.path.join(work, "target")
    jobs.voucher_revenue_stream(spark, sf001, target=target, checkpoint=os.path.join(work, "cp"))
    late = spark.read.parquet(target + "-late").count()
    want = sql_engine(sf001).execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM voucher WHERE recorded_at > CAST(voucher_date AS TIMESTAMP) + INTERVAL 31 DAY)"
    ).fetchone()[0]
    assert late == want > 0


def test_delayed_feed_files_lose_no_rows(spark, sf001):
    files = _split(sf001, "voucher", "recorded_at")
    feed, work = tempfile.mkdtemp(prefix="cuadra-feed-"), tempfile.mkdtemp(prefix="cuadra-stream-")
    for i, f in enumerate(reversed(files)):  # the oldest rows come last
        dest = shutil.copy(f, feed)
        os.utime(dest, (time.time() - 100 + i, time.time() - 100 + i))
    target = os.path.join(work, "target")
    on_time = jobs.voucher_revenue_stream(spark, sf001, feed=feed, target=target, checkpoint=os.path.join(work, "cp"), files_per_batch=1)
    late = spark.read.parquet(target + "-late").count()
    distinct = spark.read.parquet(os.path.join(sf001, "voucher.parquet")).select("voucher_id", "recorded_at").distinct().count()
    assert sum(r["rows"] for r in on_time.collect()) + late == distinct


@pytest.mark.parametrize("name,table,order", [s for s in STREAMS if s[0] in ("payment_status_stream", "voucher_revenue_stream", "voucher_current_stream", "branch_daily_stream")])
def test_replayed_batch_is_not_applied_twice(spark, sf001, name, table, order):
    files = _split(sf001, table, order, parts=2)
    feed = tempfile.mkdtemp(prefix="cuadra-feed-")
    work = tempfile.mkdtemp(prefix="cuadra-stream-")
    target, checkpoint = os.path.join(work, "target"), os.path.join(work, "checkpoint")
    for i, f in enumerate(files):
        dest = shutil.copy(f, feed)
        os.utime(dest, (time.time() - 100 + i, time.time() - 100 + i))
    run = getattr(jobs, name)
    run(spark, sf001, feed=feed, target=target, checkpoint=checkpoint, files_per_batch=1)
    # a stop after the sink wrote batch 1 but before the checkpoint recorded it: the
    # restart runs batch 1 again (the commit entry and its checksum removed are ones this test just made)
    for entry in ("1", ".1.crc"):
        path = os.path.join(checkpoint, "commits", entry)
        if os.path.exists(path):
            os.remove(path)
    final = run(spark, sf001, feed=feed, target=target, checkpoint=checkpoint, files_per_batch=1).collect()
    want = sql_engine(sf001).execute(reference_sql()[name]).fetchall()
    assert_same_rows(final, want)
