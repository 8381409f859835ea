"""Placing payments: on unpaid vouchers that they don't name, and in the history of those they do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import epoch_day, epoch_micros, from_epoch_micros
from cuadra.operators.ordered import segmented_scan
from cuadra.operators.rows import latest_rows
from cuadra.plans.clinic import payment_orphans, unpaid_vouchers
from cuadra.sources import read_table


def orphan_payment_match(spark: SparkSession, folder: str, max_days: int = 60) -> DataFrame:
    """Payments that name no known voucher, each with the unpaid voucher it most likely pays.

    A payment fits vouchers of its amount from the ``max_days`` days up to it. The closest pair
    in days is taken first, then the next of what is left (ties: smaller payment, then smaller voucher).
    That is how brackets match: in the order of days a voucher opens one and a payment closes the
    last one open. So the pairs follow from the depth of each row, a running count, and no
    amount has to fit into one task. ``candidates`` counts the fitting vouchers.
    """
    orphans = payment_orphans(spark, folder).where("amount is not null").dropDuplicates(["payment_id"]).select(
        "payment_id", "paid_at", "amount", epoch_day(F.to_date("paid_at")).alias("day")
    ).checkpoint()
    vouchers = unpaid_vouchers(spark, folder).join(orphans.select(F.col("amount").alias("cost")).distinct(), "cost", "left_semi")
    # kind 0 marks the first day from which a payment takes vouchers
    rows = (
        vouchers.select(F.col("cost").alias("amount"), epoch_day(F.col("voucher_date")).alias("day"), F.lit(1).alias("kind"), F.col("voucher_id").alias("id"))
        .unionByName(orphans.select("amount", (F.col("day") - max_days).alias("day"), F.lit(0).alias("kind"), F.col("payment_id").alias("id")))
        .unionByName(orphans.select("amount", "day", F.lit(2).alias("kind"), F.col("payment_id").alias("id")))
    )
    rows = rows.withColumns({
        "place": F.when(F.col("kind") == 1, -F.col("id")).otherwise(F.col("id")),
        "opens": (F.col("kind") == 1).cast("long"),
        "step": F.when(F.col("kind") == 0, 0).when(F.col("kind") == 1, 1).otherwise(-1).cast("long"),
    })
    scanned = segmented_scan(rows, ["amount"], ["day", "kind", "place"], [("step", "sum", "depth"), ("opens", "sum", "vouchers")])
    scanned = scanned.withColumnRenamed("seg_pos", "at").checkpoint()
    fitting = scanned.where("kind != 1").groupBy(F.col("id").alias("payment_id")).agg((F.max("vouchers_before") - F.min("vouchers_before")).alias("candidates"))

    level = F.when(F.col("kind") == 1, F.col("depth_through")).otherwise(F.col("depth_before"))
    levels = scanned.where("kind != 0").select("amount", "day", "kind", "id", "at", level.alias("level"))
    before = segmented_scan(levels, ["amount", "level"], ["at"], [("at", "max", "previous")])
    opened = scanned.where("kind = 1").select("amount", F.col("at").alias("previous_before"), F.col("id").alias("matched_voucher_id"), F.col("day").alias("from_day"))
    gap = F.col("day") - F.col("from_day")
    pairs = before.where("kind = 2").join(opened, ["amount", "previous_before"]).where(gap <= max_days).select(
        F.col("id").alias("payment_id"), "matched_voucher_id", gap.alias("gap_days")
    )
    return orphans.join(fitting, "payment_id").join(pairs, "payment_id", "left").select(
        "payment_id", "paid_at", "amount", "candidates", "matched_voucher_id", "gap_days"
    )


def payment_voucher_version(spark: SparkSession, folder: str) -> DataFrame:
    """The version of its voucher that was in force when each payment was made.

    Versions and payments are put in one order of time per voucher, and every payment takes
    the last version before it from a running scan. So the work grows with the rows, not with
    payments times versions, and a voucher of any size spreads over tasks.
    """
    payments = read_table(spark, folder, "payment").select("payment_id", "voucher_id", "paid_at", "amount").dropDuplicates(["payment_id"])
    versions = read_table(spark, folder, "voucher").select("voucher_id", "recorded_at", "cost").dropDuplicates(["voucher_id", "recorded_at"])
    none = -(1 << 63)  # stands for a version without a cost, which still replaces the one before
    rows = versions.select("voucher_id", F.col("recorded_at").alias("at"), F.coalesce("cost", F.lit(none)).alias("cost")).unionByName(
        payments.where("voucher_id is not null").withColumnRenamed("paid_at", "at"), allowMissingColumns=True
    )
    rows = rows.withColumns({"paid": F.col("payment_id").isNotNull().cast("int"), "version": F.when(F.col("payment_id").isNull(), epoch_micros(F.col("at")))})
    placed = segmented_scan(rows, ["voucher_id"], ["at", "paid", "payment_id"], [("cost", "last", "cost"), ("version", "last", "version")])
    latest = latest_rows(versions, "voucher_id", "recorded_at").select("voucher_id", F.col("cost").alias("cost_now"), "recorded_at")
    known = placed.where("paid = 1").join(latest, "voucher_id", "left")
    status = (
        F.when(F.col("recorded_at").isNull(), "NO_VOUCHER").when(F.col("version_at").isNull(), "NOT_RECORDED")
        .when(F.col("version_at") == F.col("recorded_at"), "CURRENT").otherwise("REPLACED")
    )
    named = known.withColumn("version_at", from_epoch_micros(F.col("version_before"))).select(
        "payment_id", "voucher_id", F.col("at").alias("paid_at"), "amount", "version_at",
        F.when(F.col("cost_before") != none, F.col("cost_before")).alias("cost_then"), "cost_now", status.alias("status"),
    )
    unnamed = payments.where("voucher_id is null").withColumn("status", F.lit("NO_VOUCHER"))
    return named.unionByName(unnamed, allowMissingColumns=True)
