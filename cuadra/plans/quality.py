"""Data-quality reports over the person tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.ids import expected_check
from cuadra.functions.text import joined_name, match_key
from cuadra.operators.graph import connected_components
from cuadra.session import ensure_checkpoint_dir
from cuadra.sources import read_table

PERSON_TABLES = (("doctor", "doctor_id"), ("patient", "patient_id"), ("debtor", "debtor_id"))


def national_id_check_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors, patients and debtors whose stored check character is missing or does not
    match the modulo-11 check of their id ('k' equals 'K', outer spaces ignored)."""
    parts = []
    for table, id_col in PERSON_TABLES:
        t = read_table(spark, folder, table).select(F.col(id_col).alias("person_id"), F.col("check_digit").alias("stored"))
        t = t.withColumn("expected", expected_check(F.col("person_id")))
        bad = t.where(F.col("stored").isNull() | ~F.upper(F.trim("stored")).eqNullSafe(F.col("expected")))
        parts.append(bad.select(F.lit(table).alias("source"), "person_id", "stored", "expected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def person_name_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Patient and doctor full names normalised for matching: composed Unicode, trimmed,
    single-spaced and upper-cased, so names differing only in those respects are equal."""
    parts = []
    for table, id_col in (("patient", "patient_id"), ("doctor", "doctor_id")):
        t = read_table(spark, folder, table)
        name = match_key(joined_name(F.col("first_name"), F.col("surname1"), F.col("surname2")))
        parts.append(t.select(F.lit(table).alias("source"), F.col(id_col).alias("person_id"), name.alias("full_name")))
    return parts[0].unionByName(parts[1])


def patient_master_index(spark: SparkSession, folder: str) -> DataFrame:
    """The master id of every patient record: the smallest id among the records of one person.

    Two records belong together if they agree in birth date, first name and one of the
    surnames (normalised; missing values agree with nothing), directly or through others.
    Records that agree are linked to the smallest id among them, never to each other.
    """
    def part(name: str):
        return F.nullif(match_key(F.col(name)), F.lit(""))

    people = read_table(spark, folder, "patient").select("patient_id", "birth_date", *[part(c).alias(c) for c in ("first_name", "surname1", "surname2")])
    surnames = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).alias("surname")) for i, c in enumerate(("surname1", "surname2"))])
    named = people.select("patient_id", "birth_date", "first_name", F.inline(surnames)).dropna()
    alike = ["birth_date", "first_name", "place", "surname"]
    first = named.groupBy(*alike).agg(F.min("patient_id").alias("first_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    links = named.join(first, alike).select("patient_id", "first_id")
    joined = connected_components(links, "patient_id", "first_id", "patient_id", "master_id")
    masters = people.select("patient_id").join(joined, "patient_id", "left").select("patient_id", F.coalesce("master_id", "patient_id").alias("master_id"))
    return masters.join(masters.groupBy("master_id").agg(F.count(F.lit(1)).alias("records")), "master_id").select("patient_id", "master_id", "records")


def patient_typo_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, how many others have the same name and how many one that is a typing error away.

    An error adds, drops or replaces a character or swaps two neighbours. Two such names become equal
    when each loses at most one character, so every different name is looked up by what is
    left of it without each of its characters. The names that meet there differ in one place only,
    which keeps their number small however many patients there are.

    A name has as many rests as characters, which the planner's size estimates don't know. The
    joins therefore ask for a merge of sorted rows: no process ever holds a whole side.
    """
    ensure_checkpoint_dir(spark)
    patients = read_table(spark, folder, "patient")
    named = patients.select("patient_id", match_key(joined_name(F.col("first_name"), F.col("surname1"), F.col("surname2"))).alias("name"))
    names = named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def without(at):  # place 0 leaves the name whole
        rest = F.concat(F.substring("name", 1, at - 1), F.substring("name", at + 1, F.length("name")))
        return F.struct(F.when(at == 0, F.col("name")).otherwise(rest).alias("rest"), at.alias("at"), F.substring("name", at, F.lit(1)).alias("lost"))

    def whole(at: str, lost: str):  # the name again, so that it need not travel beside its rests
        return F.when(F.col(at) == 0, F.col("rest")).otherwise(F.concat(F.substring("rest", 1, F.col(at) - 1), F.col(lost), F.substring("rest", F.col(at), F.length("rest"))))

    shorter = names.select("n", F.inline(F.transform(F.sequence(F.lit(0), F.length("name")), without)))
    other = shorter.select(F.col("n").alias("others"), "rest", F.col("at").alias("other_at"), F.col("lost").alias("other_lost"))
    swapped = (F.abs(F.col("at") - F.col("other_at")) == 1) & (F.col("lost") == F.col("other_lost"))
    one_error = (F.col("at") == 0) | (F.col("other_at") == 0) | (F.col("at") == F.col("other_at")) | swapped
    met = shorter.join(other.hint("merge"), "rest").where(one_error)
    near = met.select(whole("at", "lost").alias("name"), whole("other_at", "other_lost").alias("other"), "others").where("name != other").distinct()
    counts = names.join(near.groupBy("name").agg(F.sum("others").alias("near")).hint("merge"), "name", "left").hint("merge")
    return named.join(counts, "name").select("patient_id", (F.col("n") - 1).alias("same_name"), F.coalesce("near", F.lit(0)).cast("bigint").alias("near_name"))
