"""Loads of raw files into clean tables, with quarantine of rejected rows.

Each load reads the raw files with the declared schema, decides per row (or per key)
whether it passes, and writes two tables: the clean rows and the rejects with the first
rule they break. Both writes are versioned, so a failed load leaves the previous tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import day_first_date
from cuadra.operators.rows import first_failure, latest_rows
from cuadra.operators.merge import upsert_latest
from cuadra.operators.sinks import replace_table
from cuadra.session import ensure_checkpoint_dir, work_path
from cuadra.sources import codes, read_table

# A valid text time of day after trimming: h:mm or hh:mm, hour 0-23, minute 0-59.
VALID_TIME = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"


def _known(df: DataFrame, ids: DataFrame, col: str, flag: str) -> DataFrame:
    """Add ``flag``: whether ``col`` appears among ``ids`` (a left join on distinct ids)."""
    keys = ids.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, df[col] == keys["_k"], "left").drop("_k").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _store_parts(checked: DataFrame, clean: list, clean_table: str, rejected: list, quarantine_table: str) -> DataFrame:
    """Store the rows without and with a ``reason`` in two tables; returns the clean one.
    The checks, with their joins, run once: both tables are written from their checkpoint."""
    ensure_checkpoint_dir(checked.sparkSession)
    checked = checked.checkpoint()
    replace_table(checked.where(F.col("reason").isNotNull()).select(*rejected), quarantine_table)
    return replace_table(checked.where(F.col("reason").isNull()).select(*clean), clean_table)


def voucher_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Current voucher rows with the first rule each breaks (``reason``, NULL if none)."""
    cur = latest_rows(read_table(spark, folder, "voucher", declared=True), "voucher_id", "recorded_at")
    cur = _known(cur, read_table(spark, folder, "doctor"), "doctor_id", "_doctor_ok")
    cur = _known(cur, read_table(spark, folder, "patient"), "patient_id", "_patient_ok")
    rules = [
        ("NO_DOCTOR", F.col("doctor_id").isNull()),
        ("UNKNOWN_DOCTOR", ~F.col("_doctor_ok")),
        ("NO_PATIENT", F.col("patient_id").isNull()),
        ("UNKNOWN_PATIENT", ~F.col("_patient_ok")),
        ("NO_COST", F.col("cost").isNull()),
        ("NEGATIVE_COST", F.col("cost") < 0),
        ("BAD_TIME", F.col("visit_time").isNull() | ~F.trim("visit_time").rlike(VALID_TIME)),
    ]
    return cur.withColumn("reason", first_failure(rules)).drop("_doctor_ok", "_patient_ok")


def _hh_mm(c) -> F.Column:
    t = F.trim(c)
    return F.concat(F.lpad(F.split(t, ":")[0], 2, "0"), F.lit(":"), F.split(t, ":")[1])


VOUCHER_COLUMNS = ["voucher_id", "doctor_id", "patient_id", "voucher_date", "visit_time", "cost", "recorded_at"]


def voucher_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the voucher load: rejected current rows and their first rule."""
    checked = voucher_checks(spark, folder)
    return checked.where(F.col("reason").isNotNull()).select("voucher_id", "reason", "doctor_id", "patient_id", "visit_time", "cost", "recorded_at")


def voucher_ingest(spark: SparkSession, folder: str, clean_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Load the raw voucher files: one current row per voucher, rejects quarantined, the
    visit time normalised to ``HH:MM``. Returns the stored clean table."""
    clean = [_hh_mm(F.col(c)).alias(c) if c == "visit_time" else c for c in VOUCHER_COLUMNS]
    return _store_parts(
        voucher_checks(spark, folder), clean, clean_table or work_path(spark, "tables", "voucher_clean"),
        ["voucher_id", "reason", "doctor_id", "patient_id", "visit_time", "cost", "recorded_at"],
        quarantine_table or work_path(spark, "tables", "voucher_quarantine"),
    )


def lease_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lease rows with the first rule each breaks; a lease id whose rows differ
    is rejected whole."""
    lease = read_table(spark, folder, "lease", declared=True).distinct()
    versions = lease.groupBy("lease_id").agg(F.count(F.lit(1)).alias("_versions"))
    lease = lease.join(versions, "lease_id")
    lease = _known(lease, read_table(spark, folder, "property"), "property_id", "_property_ok")
    rules = [
        ("CONFLICTING_ROWS", F.col("_versions") > 1),
        ("NO_START", F.col("start_date").isNull()),
        ("END_BEFORE_START", F.col("end_date") < F.col("start_date")),
        ("UNKNOWN_PROPERTY", ~F.col("_property_ok")),
    ]
    return lease.withColumn("reason", first_failure(rules)).drop("_versions", "_property_ok")


def lease_ingest(spark: SparkSession, folder: str, clean_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Load the raw lease files into a clean lease table with ``is_open``; rejects go to a
    quarantine table with their reason. Returns the stored clean table."""
    cols = ["lease_id", "property_id", "tenant_id", "start_date", "end_date"]
    return _store_parts(
        lease_checks(spark, folder), [*cols, F.col("end_date").isNull().alias("is_open")], clean_table or work_path(spark, "tables", "lease_clean"),
        [*cols, "reason"], quarantine_table or work_path(spark, "tables", "lease_quarantine"),
    )


def card_txn_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct card transactions with the first rule each breaks."""
    t = read_table(spark, folder, "card_txn", declared=True).distinct()
    t = _known(t, read_table(spark, folder, "card"), "card_no", "_card_ok")
    branch = codes(spark, folder, "branch").select(F.col("code_id").alias("branch_id"))
    t = _known(t, branch, "branch_id", "_branch_ok")
    rules = [
        ("UNKNOWN_CARD", ~F.col("_card_ok")),
        ("BAD_AMOUNT", F.col("amount").isNull() | (F.col("amount") <= 0)),
        ("BAD_INSTALMENTS", ~F.col("instalments").between(1, 999)),
        ("BAD_BRANCH", F.col("branch_id").isNull() | ~F.col("_branch_ok")),
    ]
    return t.withColumn("reason", first_failure(rules)).drop("_card_ok", "_branch_ok")


def card_txn_ingest(spark: SparkSession, folder: str, clean_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Load the raw card transaction files: one row per transaction, rejects quarantined.
    Returns the stored clean table."""
    cols = ["txn_id", "card_no", "instalments", "amount", "txn_date", "branch_id"]
    return _store_parts(
        card_txn_checks(spark, folder), cols, clean_table or work_path(spark, "tables", "card_txn_clean"),
        [*cols, "reason"], quarantine_table or work_path(spark, "tables", "card_txn_quarantine"),
    )


def txn_instalment_ingest(spark: SparkSession, folder: str, clean_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Load the billing extract, whose due dates are day-first text, into a typed instalment
    table; rejects go to a quarantine table with their reason. Returns the stored clean table."""
    rows = read_table(spark, folder, "txn_instalment", declared=True).dropDuplicates(["txn_id", "instalment_no"])
    rows = _known(rows.withColumn("due_date", day_first_date(F.col("due_on"))), read_table(spark, folder, "card_txn"), "txn_id", "_txn_ok")
    rules = [("BAD_DATE", F.col("due_date").isNull()), ("NO_AMOUNT", F.col("amount").isNull()), ("UNKNOWN_TXN", ~F.col("_txn_ok"))]
    return _store_parts(
        rows.withColumn("reason", first_failure(rules)), ["txn_id", "instalment_no", "amount", "due_date"],
        clean_table or work_path(spark, "tables", "txn_instalment_clean"),
        ["txn_id", "instalment_no", "amount", "due_on", "reason"], quarantine_table or work_path(spark, "tables", "txn_instalment_quarantine"),
    )


def merge_latest(spark: SparkSession, table: str, batch: DataFrame, key: str = "voucher_id", order: str = "recorded_at") -> DataFrame:
    """Merge ``batch`` into a stored current-row table by ``key``, the row with the latest
    ``order`` winning (ties are identical rows). Matched keys are updated, new keys
    inserted, and only the batch itself is written; rerunning it gives the same table. Returns the merged table."""
    return upsert_latest(batch, table, key, order)


def lease_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the lease load: rejected distinct lease rows with their reason."""
    checked = lease_checks(spark, folder)
    return checked.where(F.col("reason").isNotNull()).select("lease_id", "property_id", "tenant_id", "start_date", "end_date", "reason")


def card_txn_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the card transaction load: rejected transactions and their first rule."""
    checked = card_txn_checks(spark, folder)
    return checked.where(F.col("reason").isNotNull()).select("txn_id", "card_no", "instalments", "amount", "txn_date", "branch_id", "reason")


def voucher_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected current voucher rows per reason and month of visit, with the month's share,
    to follow the quality of the voucher load over time."""
    checked = voucher_checks(spark, folder).withColumn("month", F.trunc("voucher_date", "month"))
    per_month = checked.groupBy("month").agg(F.count(F.lit(1)).alias("month_vouchers"))
    rejected = checked.where(F.col("reason").isNotNull()).groupBy("reason", "month").agg(F.count(F.lit(1)).alias("rejected"))
    j = rejected.join(per_month, "month")
    return j.select("reason", "month", "rejected", "month_vouchers", (F.col("rejected") / F.col("month_vouchers")).cast("double").alias("share"))
