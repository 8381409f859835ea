"""What is owed to each clinic unit, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.dates import month_start
from cuadra.sources import read_table


def receivable_entries(spark: SparkSession, folder: str) -> DataFrame:
    """``(doctor_id, month, billed, corrected, collected)`` for every known voucher and month with an entry.

    Versions and payments of a voucher are summed up per month before they are put in order, so
    no order holds more rows than months, however often a voucher was corrected or paid.
    """
    cost = F.coalesce("cost", F.lit(0))
    versions = read_table(spark, folder, "voucher").groupBy("voucher_id", month_start(F.col("recorded_at")).alias("month")).agg(
        F.min_by(cost, "recorded_at").alias("first_cost"),
        F.max_by(F.struct(cost.alias("cost"), "doctor_id"), "recorded_at").alias("latest"),
    )
    payments = read_table(spark, folder, "payment").where("voucher_id is not null").dropDuplicates(["payment_id"]).groupBy(
        "voucher_id", month_start(F.col("paid_at")).alias("month")
    ).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("collected"))
    months = Window.partitionBy("voucher_id").orderBy("month")
    rows = versions.join(payments, ["voucher_id", "month"], "full").withColumns({
        "before": F.last("latest.cost", ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, -1)),
        "newest": F.last("latest", ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    billed = F.when(F.col("before").isNull(), F.col("first_cost"))
    return rows.where("newest is not null").select(
        F.col("newest.doctor_id").alias("doctor_id"), "month", F.coalesce(billed, F.lit(0)).alias("billed"),
        F.coalesce(F.col("latest.cost") - F.coalesce("before", "first_cost"), F.lit(0)).alias("corrected"), F.coalesce("collected", F.lit(0)).alias("collected"),
    )


def clinic_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly account of each clinic unit: opening balance, billed, corrected, collected, closing balance.

    A voucher bills its first cost when it is recorded; later versions correct it. Its
    entries belong to the unit of its latest doctor, or to none. Months without entries are
    listed too, up to the last month of any unit.
    """
    amounts = ("billed", "corrected", "collected")
    sums = [F.sum(a).cast("bigint").alias(a) for a in amounts]
    units = read_table(spark, folder, "doctor").select("doctor_id", "unit_id")
    entries = receivable_entries(spark, folder).groupBy("doctor_id", "month").agg(*sums)  # a busy doctor is one row a month
    monthly = entries.join(units, "doctor_id", "left").groupBy("unit_id", "month").agg(*sums).checkpoint()
    last = monthly.agg(F.max("month").alias("last"))
    spans = monthly.groupBy("unit_id").agg(F.min("month").alias("first")).crossJoin(F.broadcast(last))
    empty = spans.select("unit_id", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"), *[F.lit(0).cast("bigint").alias(a) for a in amounts])
    account = monthly.unionByName(empty).groupBy("unit_id", "month").agg(*sums)
    change = F.col("billed") + F.col("corrected") - F.col("collected")
    closing = F.sum(change).over(Window.partitionBy("unit_id").orderBy("month"))
    return account.withColumn("closing", closing).select("unit_id", "month", (F.col("closing") - change).alias("opening"), *amounts, "closing")
