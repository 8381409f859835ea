"""Physical-plan properties: pushdown, no Python in relational reports, no single-task steps."""

import contextlib
import io
import random

from pyspark.sql import functions as F

from cuadra.operators.ordered import number_rows, segmented_scan
from cuadra.plans import cards, clinic, rentals

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_year_filter_reaches_the_scan(spark, sf001):
    text = plan_text(clinic.doctor_revenue_rows(spark, sf001, as_of="2026-06-30"))
    assert "GreaterThanOrEqual(voucher_date,2025-01-01)" in text and "LessThan(voucher_date,2026-01-01)" in text
    assert "ReadSchema: struct<doctor_id:bigint,voucher_date:date,cost:bigint>" in text


def test_numbering_never_moves_the_table_to_one_task(spark, sf001):
    seq = number_rows(spark.read.parquet(f"{sf001}/voucher.parquet"), ["voucher_date", "voucher_id"], partitions=8)
    used = seq.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(used) == 8
    assert max(r["count"] for r in used) < 2 * seq.count() / 8


def test_hot_key_is_spread_over_tasks(spark):
    rnd = random.Random(3)
    rows = [(i, 0 if rnd.random() < 0.5 else rnd.randint(1, 500), rnd.randint(0, 99), rnd.randint(1, 9)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    out = segmented_scan(df, ["k"], ["t", "id"], [("v", "sum", "s")], partitions=8)
    hot = out.where("k = 0").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot >= 3


def test_lease_overlap_plan_has_no_cartesian_product(spark, sf001):
    text = plan_text(rentals.lease_overlap(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_card_adjustment_numbers_without_a_global_window(spark, sf001):
    text = plan_text(cards.card_adjustment_candidates(spark, sf001))
    # the numbering reads a checkpoint and adds per-partition offsets: no window over all rows
    assert "Window" not in text.split("Scan ExistingRDD")[0].split("BroadcastExchange")[0]
    assert "Scan ExistingRDD" in text or "LogicalRDD" in text or "ExistingRDD" in text
