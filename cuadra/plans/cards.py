"""Card issuer reports: debtor credit, large-transaction adjustment, utilisation,
instalment aging and schedules, monthly spend, running balances and quantiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType, VarcharType

from cuadra.functions.dates import date_literal, dd_mm_yyyy, epoch_day, from_epoch_day, month_start
from cuadra.functions.ids import rut
from cuadra.functions.numbers import band_rate, rounded_mean, uprated
from cuadra.functions.text import initcap_words, spaced_name
from cuadra.operators.ordered import number_rows, segmented_scan
from cuadra.operators.sinks import constraint_violations, digits, typed_load
from cuadra.session import work_path
from cuadra.sources import codes, read_table

# Uplift bands of large card transactions (inclusive), rate added to 1.
TXN_BANDS = ((200000, 300000, "0.05"), (300001, 500000, "0.07"))

# Typed table of the card analysis load.
CARD_ANALYSIS_SCHEMA = StructType(
    [
        StructField("analysis_id", LongType(), False),
        StructField("card_no", DecimalType(15, 0), False),
        StructField("instalments", DecimalType(3, 0), True),
        StructField("amount", DecimalType(12, 0), True),
        StructField("txn_date", DateType(), True),
        StructField("address", VarcharType(200), True),
        StructField("adjusted_amount", DecimalType(12, 0), True),
    ]
)


def _instalments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct instalment rows (rows equal in card and number are copies)."""
    return read_table(spark, folder, "instalment").distinct()


def _outstanding(spark: SparkSession, folder: str, as_of) -> DataFrame:
    day = date_literal(as_of)
    inst = _instalments(spark, folder)
    return inst.where(F.col("due_date").isNotNull() & (F.col("paid_on").isNull() | (F.col("paid_on") > day)))


def debtor_credit_rows(spark: SparkSession, folder: str, exclude: str = "INGENIERO") -> DataFrame:
    """Instalment count, rounded mean, oldest due date and remaining credit per debtor and
    credit limit, leaving out occupations whose upper-cased name contains ``exclude``.

    Cards of one debtor with equal limits merge and the limit counts once. Instalments are
    aggregated per card before any join, so the joins carry one row per card.
    """
    inst = read_table(spark, folder, "instalment")
    per_card = inst.groupBy("card_no").agg(
        F.count("instalment_no").alias("_n"), F.sum("amount").alias("_sum"), F.count("amount").alias("_na"), F.min("due_date").alias("_oldest")
    )
    card = read_table(spark, folder, "card").select("card_no", "debtor_id", "credit_limit")
    debtor = read_table(spark, folder, "debtor")
    occ = codes(spark, folder, "occupation").select(F.col("code_id").alias("occupation_id"), F.col("name").alias("_occ"))
    occ = occ.where(~F.upper("_occ").contains(exclude))
    j = per_card.join(card, "card_no").join(debtor, "debtor_id").join(F.broadcast(occ), "occupation_id")
    keys = ["debtor_id", "check_digit", "first_name", "surname1", "surname2", "credit_limit", "_occ"]
    g = j.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.sum("_na").alias("_na"), F.min("_oldest").alias("_oldest"))
    g = g.withColumn("available_credit", (F.col("credit_limit") - F.col("_sum")).cast("bigint"))
    g = g.orderBy(F.col("available_credit").asc_nulls_last(), F.col("debtor_id"), F.col("credit_limit"))
    return g.select(
        F.trim(rut(F.col("debtor_id"), F.col("check_digit"), digits=8, pad=False)).alias("debtor_rut"),
        F.upper(spaced_name(F.col("first_name"), F.col("surname1"), F.col("surname2"))).alias("debtor_name"),
        F.col("_n").cast("bigint").alias("instalment_count"),
        rounded_mean(F.col("_sum"), F.col("_na")).alias("avg_instalment"),
        dd_mm_yyyy(F.col("_oldest")).alias("oldest_due_date"),
        F.lit("SIN INFORMACION").alias("phone"),
        F.upper("_occ").alias("occupation"),
        "available_credit",
    )


def card_adjustment_candidates(spark: SparkSession, folder: str, prefix: str = "A", min_amount: int = 200000) -> DataFrame:
    """Large transactions at branches whose upper-cased address starts with ``prefix``,
    numbered 1..N in (card, date, amount, instalments, address) order and uprated by band.

    Every row counts, repeats included. Numbering is a distributed ordered operator, not
    a global window, so the table is never moved to one task.
    """
    txn = read_table(spark, folder, "card_txn").where(F.col("amount") >= min_amount)
    branch = codes(spark, folder, "branch").select(F.col("code_id").alias("branch_id"), F.col("name").alias("_addr"))
    branch = branch.where(F.upper("_addr").startswith(prefix))
    j = txn.join(F.broadcast(branch), "branch_id").select(
        "card_no", "instalments", "amount", "txn_date", initcap_words(F.col("_addr")).alias("address")
    )
    j = j.withColumn("adjusted_amount", uprated(F.col("amount"), band_rate(F.col("amount"), TXN_BANDS)))
    order = [F.col(c).asc_nulls_last() for c in ("card_no", "txn_date", "amount", "instalments", "address")]
    numbered = number_rows(j, order, name="analysis_id")
    return numbered.select("analysis_id", "card_no", "instalments", "amount", "txn_date", "address", "adjusted_amount")


def card_adjustment_constraints(spark: SparkSession, folder: str, prefix: str = "A", min_amount: int = 200000) -> DataFrame:
    """Violations of each rule of the typed card analysis table among the rows to load."""
    rows = card_adjustment_candidates(spark, folder, prefix, min_amount)
    return _card_rules(rows)


def _card_rules(rows: DataFrame) -> DataFrame:
    """The rules of the typed card analysis table, counted over the rows to load."""
    return constraint_violations(
        rows,
        key="analysis_id",
        key_rule="analysis_id_unique",
        rules=[
            ("card_no_not_null", F.col("card_no").isNull()),
            ("card_no_digits", digits(F.col("card_no")) > 15),
            ("instalments_digits", digits(F.col("instalments")) > 3),
            ("amount_digits", (digits(F.col("amount")) > 12) | (digits(F.col("adjusted_amount")) > 12)),
            ("address_length", F.length("address") > 200),
        ],
    )


def card_adjustment(spark: SparkSession, folder: str, table: str | None = None, prefix: str = "A", min_amount: int = 200000) -> DataFrame:
    """Load the typed card analysis table: check every rule on all rows first, write
    nothing and fail on any violation, else replace the table; returns the stored rows."""
    rows = card_adjustment_candidates(spark, folder, prefix, min_amount)
    target = table or work_path(spark, "tables", "card_analysis")
    return typed_load(rows, target, CARD_ANALYSIS_SCHEMA, _card_rules(rows))


def card_utilization(spark: SparkSession, folder: str, as_of: dt.date | str = "2026-06-30") -> DataFrame:
    """Per card: limit, outstanding instalments and available credit, as of a date."""
    out = _outstanding(spark, folder, as_of).groupBy("card_no").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))
    card = read_table(spark, folder, "card").select("card_no", "debtor_id", "credit_limit")
    j = card.join(out, "card_no", "left")
    amt = F.coalesce(F.col("_amt"), F.lit(0))
    util = F.when(F.col("credit_limit").isNotNull() & (F.col("credit_limit") != 0), amt / F.col("credit_limit"))
    return j.select(
        "card_no", "debtor_id", "credit_limit", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("outstanding_count"),
        amt.cast("bigint").alias("outstanding_amount"), (F.col("credit_limit") - amt).cast("bigint").alias("available"), util.cast("double").alias("utilization"),
    )


def debtor_over_limit(spark: SparkSession, folder: str, as_of: dt.date | str = "2026-06-30") -> DataFrame:
    """Debtors whose outstanding instalments over all cards exceed their summed limits."""
    out = _outstanding(spark, folder, as_of).groupBy("card_no").agg(F.sum("amount").alias("_amt"))
    card = read_table(spark, folder, "card").select("card_no", "debtor_id", "credit_limit")
    per_debtor = card.join(out, "card_no", "left").groupBy("debtor_id").agg(
        F.count(F.lit(1)).alias("cards"), F.coalesce(F.sum("credit_limit"), F.lit(0)).alias("total_limit"), F.coalesce(F.sum("_amt"), F.lit(0)).alias("outstanding")
    )
    debtors = read_table(spark, folder, "debtor").select("debtor_id")
    j = per_debtor.join(debtors, "debtor_id", "left_semi").where(F.col("outstanding") > F.col("total_limit"))
    return j.select("debtor_id", F.col("cards").cast("bigint"), F.col("total_limit").cast("bigint"), F.col("outstanding").cast("bigint"), (F.col("outstanding") - F.col("total_limit")).cast("bigint").alias("excess"))


def occupation_credit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Debtors, cards, mean limit and instalment debt per occupation (NULL is a group)."""
    inst = _instalments(spark, folder).groupBy("card_no").agg(F.sum("amount").alias("_amt"))
    card = read_table(spark, folder, "card").select("card_no", "debtor_id", "credit_limit").join(inst, "card_no", "left")
    per_debtor = card.groupBy("debtor_id").agg(
        F.count(F.lit(1)).alias("_cards"), F.sum("credit_limit").alias("_lim"), F.count("credit_limit").alias("_nl"), F.sum("_amt").alias("_amt")
    )
    debtor = read_table(spark, folder, "debtor").select("debtor_id", "occupation_id").join(per_debtor, "debtor_id", "left")
    g = debtor.groupBy("occupation_id").agg(
        F.count_distinct("debtor_id").alias("debtors"), F.coalesce(F.sum("_cards"), F.lit(0)).alias("cards"),
        (F.sum("_lim") / F.sum("_nl")).alias("mean_limit"), F.coalesce(F.sum("_amt"), F.lit(0)).alias("instalment_amount"),
    )
    occ = codes(spark, folder, "occupation").select(F.col("code_id").alias("occupation_id"), F.col("name").alias("occupation"))
    return g.join(F.broadcast(occ), "occupation_id", "left").select(
        "occupation_id", "occupation", F.col("debtors").cast("bigint"), F.col("cards").cast("bigint"), F.col("mean_limit").cast("double"), F.col("instalment_amount").cast("bigint")
    )


def _txns(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct card transactions (rows equal in txn_id are copies)."""
    return read_table(spark, folder, "card_txn").distinct()


def card_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, amount and largest amount per card and month.

    One card holds about 6% of the rows; the aggregation combines map-side, so its group
    reaches the shuffle as one partial row per task.
    """
    t = _txns(spark, folder)
    return t.groupBy("card_no", month_start(F.col("txn_date")).alias("month")).agg(
        F.count("txn_id").alias("txns"), F.sum("amount").cast("bigint").alias("amount"), F.max("amount").alias("max_amount")
    )


def branch_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction volume per branch and month with the banded uprate total."""
    t = _txns(spark, folder)
    adj = uprated(F.col("amount"), band_rate(F.col("amount"), TXN_BANDS))
    g = t.groupBy("branch_id", month_start(F.col("txn_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("txns"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"), F.coalesce(F.sum(adj), F.lit(0)).alias("adjusted")
    )
    branch = codes(spark, folder, "branch").select(F.col("code_id").alias("branch_id"), F.col("name").alias("branch"))
    return g.join(F.broadcast(branch), "branch_id", "left").select(
        "branch_id", "branch", "month", F.col("txns").cast("bigint"), F.col("amount").cast("bigint"), F.col("adjusted").cast("bigint")
    )


def instalment_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction expanded into its monthly instalments; the last takes the remainder."""
    t = _txns(spark, folder).where(F.col("amount").isNotNull() & (F.col("instalments") >= 1))
    e = t.select("txn_id", "card_no", "amount", "txn_date", "instalments", F.explode(F.sequence(F.lit(1), F.col("instalments").cast("int"))).alias("k"))
    base = F.expr("(amount - pmod(amount, instalments)) div instalments")  # rounds down below zero too
    last = F.col("amount") - base * (F.col("instalments") - 1)
    return e.select(
        "txn_id", "card_no", F.col("k").cast("int"), F.add_months(F.col("txn_date"), F.col("k")).alias("due_date"),
        F.when(F.col("k") < F.col("instalments"), base).otherwise(last).cast("bigint").alias("amount"),
    )


def card_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Running spend per card in (date, id) order, with the transaction's rank.

    A window partitioned by card would put the corporate card (about 6% of rows) in one
    task; the segmented scan spreads it over range partitions instead.
    """
    t = _txns(spark, folder).select("txn_id", "card_no", "txn_date", "amount")
    s = segmented_scan(t, ["card_no"], ["txn_date", "txn_id"], [("amount", "sum", "run")])
    return s.select("txn_id", "card_no", "txn_date", "amount", F.col("run_through").alias("running_amount"), (F.col("seg_pos") + 1).alias("txn_rank"))


OVERDUE_BUCKETS = ((1, 30, "1-30"), (31, 60, "31-60"), (61, 90, "61-90"))


def instalment_overdue_aging(spark: SparkSession, folder: str, as_of: dt.date | str = "2026-06-30") -> DataFrame:
    """Overdue instalments per debtor in day buckets as of a date."""
    day = date_literal(as_of)
    inst = _instalments(spark, folder).where((F.col("due_date") < day) & (F.col("paid_on").isNull() | (F.col("paid_on") > day)))
    days = F.datediff(day, F.col("due_date"))
    bucket = None
    for lo, hi, name in OVERDUE_BUCKETS:
        bucket = F.when(days.between(lo, hi), F.lit(name)) if bucket is None else bucket.when(days.between(lo, hi), F.lit(name))
    bucket = bucket.otherwise(F.lit(">90"))
    per_card = inst.groupBy("card_no", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))
    card = read_table(spark, folder, "card").select("card_no", "debtor_id")
    g = per_card.join(card, "card_no").groupBy("debtor_id", "bucket").agg(F.sum("_n").alias("instalments"), F.coalesce(F.sum("_amt"), F.lit(0)).alias("amount"))
    return g.select("debtor_id", "bucket", F.col("instalments").cast("bigint"), F.col("amount").cast("bigint"))


def card_txn_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id with the number of copies it had."""
    t = read_table(spark, folder, "card_txn")
    cols = ["txn_id", "card_no", "instalments", "amount", "txn_date", "branch_id"]
    return t.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def card_spend_patterns(spark: SparkSession, folder: str, min_txns: int = 3, days: int = 7) -> DataFrame:
    """Bursts of ever larger purchases on one card, each at another branch, within ``days`` days.

    A burst is a stretch of neighbouring purchases that can't be made longer at either end. How far
    back a purchase can reach is the latest of three places: the last amount that didn't rise,
    the last purchase at a branch seen again since, and the first one recent enough. All three
    are running values of ordered scans, so a card of any size spreads over tasks.
    """
    txn = read_table(spark, folder, "card_txn").where("amount is not null and branch_id is not null").dropDuplicates(["txn_id"])
    txn = txn.select("card_no", "txn_id", "branch_id", "amount", epoch_day(F.col("txn_date")).alias("day"), F.lit(1).cast("long").alias("one"), F.lit(0).cast("long").alias("old"))
    # the day on which a purchase gets too old counts it out, before that day's own purchases
    aged = txn.select("card_no", "txn_id", "branch_id", F.lit(None).cast("long").alias("amount"), (F.col("day") + days + 1).alias("day"), F.lit(0).cast("long").alias("one"), F.lit(1).cast("long").alias("old"))
    seen = segmented_scan(txn.unionByName(aged), ["card_no"], ["day", "one", "txn_id"], [("one", "sum", "count"), ("old", "sum", "aged"), ("amount", "last", "last"), ("amount", "sum", "spent")])
    seen = seen.where("one = 1").select("card_no", "txn_id", "branch_id", "amount", "day", F.col("count_before").alias("at"), "aged_before", "last_before", "spent_before", "spent_through")
    seen = segmented_scan(seen, ["card_no", "branch_id"], ["at"], [("at", "max", "branch")]).drop("seg_pos")
    rises = F.col("amount") > F.col("last_before")
    start = F.greatest(F.when(rises, F.lit(0)).otherwise(F.col("at")), F.col("aged_before"), F.coalesce(F.col("branch_before") + 1, F.lit(0)))
    seen = segmented_scan(seen.withColumn("start", start), ["card_no"], ["at"], [("start", "max", "first")])
    longest = seen.groupBy("card_no", F.col("first_through").alias("at")).agg(F.max(F.struct(F.col("at").alias("end"), "txn_id", "day", "spent_through")).alias("last"))
    bursts = longest.where(F.col("last.end") - F.col("at") + 1 >= min_txns)
    return bursts.join(seen.select("card_no", "at", "txn_id", "day", "spent_before"), ["card_no", "at"]).select(
        "card_no", F.col("txn_id").alias("first_txn_id"), F.col("last.txn_id").alias("last_txn_id"),
        from_epoch_day(F.col("day")).alias("first_date"), from_epoch_day(F.col("last.day")).alias("last_date"),
        (F.col("last.end") - F.col("at") + 1).alias("txns"), (F.col("last.spent_through") - F.col("spent_before")).alias("amount"),
    )


def txn_amount_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of amount per branch and year (rank error
    at most n / accuracy), with the exact count."""
    t = _txns(spark, folder).where(F.col("amount").isNotNull())
    g = t.groupBy("branch_id", F.year("txn_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("amount", [0.5, 0.99], accuracy).alias("_q")
    )
    return g.select("branch_id", F.col("year").cast("int"), "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p99"))


def instalment_punctuality(spark: SparkSession, folder: str, as_of: dt.date | str = "2026-06-30") -> DataFrame:
    """How each debtor pays instalments due before ``as_of``: on time, late or still
    unpaid, with the mean days late of the late ones. Instalments are aggregated per card
    before the card join, so the join carries one row per card and class."""
    day = date_literal(as_of)
    inst = _instalments(spark, folder).where(F.col("due_date") < day)
    late = F.col("paid_on").isNotNull() & (F.col("paid_on") <= day) & (F.col("paid_on") > F.col("due_date"))
    open_ = F.col("paid_on").isNull() | (F.col("paid_on") > day)
    per_card = inst.groupBy("card_no").agg(
        F.count(F.lit(1)).alias("_due"),
        F.count_if(~late & ~open_).alias("_on_time"),
        F.count_if(late).alias("_late"),
        F.count_if(open_).alias("_open"),
        F.sum(F.when(late, F.datediff("paid_on", "due_date"))).alias("_late_days"),
    )
    card = read_table(spark, folder, "card").select("card_no", "debtor_id")
    g = per_card.join(card, "card_no").groupBy("debtor_id").agg(
        F.sum("_due").alias("due"), F.sum("_on_time").alias("on_time"), F.sum("_late").alias("late"), F.sum("_open").alias("unpaid"), F.sum("_late_days").alias("_late_days")
    )
    mean_late = F.when(F.col("late") > 0, F.col("_late_days") / F.col("late"))
    return g.select(
        "debtor_id", *[F.col(c).cast("bigint") for c in ("due", "on_time", "late", "unpaid")],
        mean_late.cast("double").alias("mean_days_late"), (F.col("on_time") / F.col("due")).cast("double").alias("on_time_share"),
    )


def card_txn_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each card transaction against the instalments billed for it, with a status that says
    whether they add up. Instalments of unknown transactions are listed too."""
    txn = read_table(spark, folder, "card_txn").select("txn_id", "card_no", "instalments", "amount").dropDuplicates(["txn_id"])
    parts = read_table(spark, folder, "txn_instalment").select("txn_id", "instalment_no", F.col("amount").alias("_part"))
    billed = parts.dropDuplicates(["txn_id", "instalment_no"]).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("_part"), F.lit(0)).alias("_billed")
    )
    both = txn.withColumn("_known", F.lit(True)).join(billed, "txn_id", "full")
    both = both.withColumn("billed_amount", F.coalesce("_billed", F.lit(0))).withColumn("difference", F.col("billed_amount") - F.col("amount"))
    status = (
        F.when(F.col("_known").isNull(), "UNKNOWN_TXN").when(F.col("_n").isNull(), "NOT_BILLED").when(F.col("amount").isNull(), "NO_AMOUNT")
        .when(F.col("difference") == 0, "MATCH").when(F.col("difference") < 0, "UNDER").otherwise("OVER")
    )
    return both.select(
        "txn_id", "card_no", "instalments", "amount", F.coalesce("_n", F.lit(0)).alias("billed_instalments"), "billed_amount", "difference", status.alias("status")
    )
