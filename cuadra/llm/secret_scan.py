"""Finding secrets in versioned texts, with a ledger of what has been scanned by which rule."""

from __future__ import annotations

from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.merge import append_batch, read_merged
from cuadra.session import fresh_path
from cuadra.sources.tables import read_table


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters. A changed
    rule gets a new ``version``, so that texts scanned by the old one are scanned again."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", 1, "[0-9a-f]{32,}", 0, 32),
)
_SPANS = "array<struct<rule:string,start:int,end:int>>"


def rule_spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches ``text``: rule, start and end (exclusive) in characters."""
    pattern = F.lit(rule.pattern)
    # what lies between the matches gives their places
    steps = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + F.length(s["before"])
        end = start + F.coalesce(F.length(s["match"]), F.lit(0))
        span = F.array(F.struct(F.lit(rule.name).alias("rule"), start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(s["value"]) >= rule.least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan_versions(versions: DataFrame, key: str, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets in every version of every file, scanning only what no earlier run has scanned.

    ``versions`` has one row per version: ``key`` (its path, revision or id) and text. A text's SHA-256 is its address. The
    stored table ``ledger`` holds, per address, the rules it was scanned by and what they found.
    Texts are scanned once however many versions share them, and only by rules whose name and
    version the ledger lacks for them. A run that stops leaves the ledger as it was.

    Returns ``key``, blob (the address) and spans (rule, start, end; in the order of start,
    then of ``rules``) for every row of ``versions``, repeated ones too. A null text is an empty one; other columns are ignored.
    """
    spark = versions.sparkSession
    names = F.array(*[F.lit(r.name) for r in rules])
    texts = versions.select(key, F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    missing, known = texts.select("blob", "text").withColumn("todo", names), read_merged(spark, ledger, lambda rows: rows)
    if known is not None:
        done = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
        todo = F.array_except(names, F.coalesce("done", F.array().cast("array<string>")))
        missing = missing.join(done, "blob", "left").select("blob", "text", todo.alias("todo")).where(F.size("todo") > 0)
    spans = [F.when(F.array_contains("todo", r.name), rule_spans(F.col("text"), r)).otherwise(F.array().cast(_SPANS)) for r in rules]
    scanned = missing.dropDuplicates(["blob"]).select("blob", F.col("todo").alias("rules"), F.concat(*spans).alias("spans"))
    append_batch(scanned, ledger, lambda rows: rows)

    wanted = F.filter("spans", lambda s: F.array_contains(names, s["rule"]))
    hits = read_merged(spark, ledger, lambda rows: rows).select("blob", wanted.alias("spans")).where(F.size("spans") > 0)
    ordered = F.transform(F.flatten(F.collect_list("spans")), lambda s: F.struct(s["start"].alias("start"), F.array_position(names, s["rule"]).alias("place"), s.alias("span")))
    hits = hits.groupBy("blob").agg(F.transform(F.array_sort(ordered), lambda s: s["span"]).alias("spans"))
    return texts.select(key, "blob").join(hits, "blob", "left").select(key, "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, counted by kind, with their places as text and as a digest.

    The run starts a ledger of its own unless one is given.
    """
    found = scan_versions(read_table(spark, folder, "documents"), "doc_id", ledger or fresh_path(spark, "secret_ledger"))
    places = F.transform("spans", lambda s: F.concat_ws(":", F.split_part(s["rule"], F.lit(":"), F.lit(1)), s["start"], s["end"]))
    text = F.array_join(places, ",")
    counts = [F.size(F.filter("spans", lambda s: s["rule"] == r.name)).cast("bigint").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))
