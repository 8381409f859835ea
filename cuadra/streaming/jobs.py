"""The streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.numbers import band_rate, uprated
from cuadra.operators.merge import append_batch, latest, read_merged
from cuadra.operators.rows import latest_rows
from cuadra.plans.cards import TXN_BANDS
from cuadra.plans.clinic import current_vouchers
from cuadra.sources import codes
from cuadra.streaming.feeds import feed_of, path_exists, paths, read_feed, run_until_drained

VOUCHER_COLUMNS = ["voucher_id", "doctor_id", "patient_id", "voucher_date", "visit_time", "cost", "recorded_at"]


def voucher_revenue_stream(
    spark: SparkSession, folder: str, feed: str | None = None, target: str | None = None, checkpoint: str | None = None,
    late_table: str | None = None, allowed_lateness_days: int = 30, files_per_batch: int | None = None,
) -> DataFrame:
    """Revenue per doctor and day from the voucher feed, leaving out rows that arrive too late.

    A row is on time when ``recorded_at <= voucher_date + 1 day + allowed lateness``; late
    rows go to a side table, one folder per batch. Exact repeats (same voucher and
    ``recorded_at``) count once. Their keys stay in the checkpoint's state for good: files may
    be delivered in any order, and a watermark would drop the rows of a delayed one without
    trace. Each micro-batch commits its totals as a delta of the target under its own number,
    so a restart neither loses nor double counts rows.
    """
    target, checkpoint = paths(spark, "voucher_revenue", target, checkpoint)
    late_table = late_table or target + "-late"
    rows = read_feed(spark, feed_of(folder, "voucher", feed), "voucher", files_per_batch)
    rows = rows.dropDuplicates(["voucher_id", "recorded_at"])
    deadline = F.col("voucher_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {allowed_lateness_days + 1} DAYS")
    rows = rows.withColumn("_late", F.col("recorded_at") > deadline)

    def added(parts: DataFrame) -> DataFrame:
        return parts.groupBy("doctor_id", "voucher_date").agg(F.sum("rows").alias("rows"), F.sum("revenue").alias("revenue"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("_late")).drop("_late").write.mode("overwrite").parquet(f"{late_table}/batch={batch_id}")
        totals = batch.where(~F.col("_late")).groupBy("doctor_id", "voucher_date").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"), F.coalesce(F.sum("cost"), F.lit(0)).cast("bigint").alias("revenue")
        )
        append_batch(totals, target, added, batch_id)
        batch.unpersist()

    q = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_drained(q)
    stored = read_merged(spark, target, added)
    return stored if stored is not None else spark.createDataFrame([], "doctor_id bigint, voucher_date date, rows bigint, revenue bigint")


def voucher_stream_dedup(
    spark: SparkSession, folder: str, feed: str | None = None, target: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Pass the voucher feed on with each voucher id delivered once, as first seen.

    Per micro-batch the earliest row of each id is kept and ids already delivered by
    earlier batches are dropped; the rows are written to the batch's own output folder,
    so a replayed batch rewrites the same rows and the output holds each id once.
    """
    target, checkpoint = paths(spark, "voucher_dedup", target, checkpoint)
    rows = read_feed(spark, feed_of(folder, "voucher", feed), "voucher", files_per_batch)

    def emit(batch: DataFrame, batch_id: int) -> None:
        first = latest_rows(batch, "voucher_id", "recorded_at", earliest=True)
        if path_exists(spark, target):
            earlier = spark.read.parquet(target).where(F.col("batch") < batch_id).select("voucher_id")
            first = first.join(earlier, "voucher_id", "left_anti")
        first.select(*VOUCHER_COLUMNS).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    q = rows.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_drained(q)
    return spark.read.parquet(target).select(*VOUCHER_COLUMNS)


def voucher_current_stream(
    spark: SparkSession, folder: str, feed: str | None = None, target: str | None = None, checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep a table of each voucher's current version from the feed: every micro-batch is
    committed as a delta, and a row never replaces one with a later ``recorded_at``.
    Replaying a batch after a stop is harmless."""
    target, checkpoint = paths(spark, "voucher_current", target, checkpoint)
    newest = latest("voucher_id", "recorded_at")
    rows = read_feed(spark, feed_of(folder, "voucher", feed), "voucher", files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(latest_rows(batch.select(*VOUCHER_COLUMNS), "voucher_id", "recorded_at"), target, newest, batch_id)

    q = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_drained(q)
    stored = read_merged(spark, target, newest)
    return stored if stored is not None else spark.createDataFrame([], rows.schema).select(*VOUCHER_COLUMNS)


def card_txn_alert_stream(
    spark: SparkSession, folder: str, feed: str | None = None, target: str | None = None, checkpoint: str | None = None,
    prefix: str = "A", min_amount: int = 200000, files_per_batch: int | None = None,
) -> DataFrame:
    """Alert once for every large transaction at a branch whose address starts with
    ``prefix``. The branch list is a static broadcast lookup; the alerted ids are kept in
    the de-duplication state and the file sink's log, so each alert is delivered once
    across restarts."""
    target, checkpoint = paths(spark, "card_alerts", target, checkpoint)
    txn = read_feed(spark, feed_of(folder, "card_txn", feed), "card_txn", files_per_batch)
    branch = codes(spark, folder, "branch").where(F.upper("name").startswith(prefix)).select(F.col("code_id").alias("branch_id"))
    alerts = txn.where(F.col("amount") >= min_amount).join(F.broadcast(branch), "branch_id").dropDuplicates(["txn_id"])
    alerts = alerts.select("txn_id", "card_no", "amount", "txn_date", uprated(F.col("amount"), band_rate(F.col("amount"), TXN_BANDS)).alias("adjusted_amount"))
    q = alerts.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    run_until_drained(q)
    return spark.read.parquet(target)


def branch_daily_stream(
    spark: SparkSession, folder: str, feed: str | None = None, target: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Daily transaction totals per branch kept current from the card transaction feed.

    Rows may arrive in any order and none is dropped for lateness, so the aggregation
    state is kept for every (branch, day); each micro-batch commits its updated groups as a
    delta of the target, where the last batch's row of a group counts."""
    target, checkpoint = paths(spark, "branch_daily", target, checkpoint)
    newest = latest(["branch_id", "txn_date"], "_batch")
    txn = read_feed(spark, feed_of(folder, "card_txn", feed), "card_txn", files_per_batch).dropDuplicates(["txn_id"])
    daily = txn.groupBy("branch_id", "txn_date").agg(F.count(F.lit(1)).alias("txns"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    daily = daily.select("branch_id", "txn_date", F.col("txns").cast("bigint"), F.col("amount").cast("bigint"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), target, newest, batch_id)

    q = daily.writeStream.foreachBatch(merge).outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_drained(q)
    stored = read_merged(spark, target, newest)
    return stored.drop("_batch") if stored is not None else spark.createDataFrame([], daily.schema)


def payment_status_stream(
    spark: SparkSession, folder: str, feed: str | None = None, target: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Each voucher's paid amount from the payment feed, flagged once fully paid.

    Payments are de-duplicated by id in the stream's state, and each micro-batch commits its
    new ones as a delta of the target. The status of a voucher adds them up in order of
    payment, whatever the order of delivery, against the cost in the voucher's current row,
    so a corrected cost counts at once.
    """
    target, checkpoint = paths(spark, "payment_status", target, checkpoint)
    pay = read_feed(spark, feed_of(folder, "payment", feed), "payment", files_per_batch)
    pay = pay.where(F.col("voucher_id").isNotNull()).dropDuplicates(["payment_id"]).select("voucher_id", "payment_id", "paid_at", "amount")

    def all_rows(parts: DataFrame) -> DataFrame:
        return parts

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, target, all_rows, batch_id)

    q = pay.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_drained(q)
    payments = read_merged(spark, target, all_rows)
    if payments is None:
        payments = spark.createDataFrame([], pay.schema)
    amount = F.coalesce(F.col("amount"), F.lit(0))
    in_order = Window.partitionBy("voucher_id").orderBy("paid_at", "payment_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    costs = current_vouchers(spark, folder).select("voucher_id", "cost")
    known = payments.withColumn("_run", F.sum(amount).over(in_order)).join(costs, "voucher_id", "left")
    return known.groupBy("voucher_id").agg(
        F.sum(amount).cast("bigint").alias("paid"), F.first("cost").alias("cost"),
        F.min(F.when(F.col("_run") >= F.col("cost"), F.col("paid_at"))).alias("fully_paid_at"),
    )
