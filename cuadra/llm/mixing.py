"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.llm.common import WORD, running_total
from cuadra.sources.tables import read_table


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """The number of words each source is to give, from its size.

    ``sizes`` holds one row per source: source, source_size. Sources in code-point order,
    null last, take the weights in turn. Together they give ``share`` times all words; a
    source stops at ``repeats`` times its own size and the excess is shared again by
    weight among the others. That ends at one common level L with target =
    min(weight x L, cap), found here directly from the sources ordered by cap / weight.
    """
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    caps = sizes.select("source", "source_size", weight.alias("_w"), (F.col("source_size") * repeats).cast("double").alias("_cap"))
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_w").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    levels = caps.withColumn("_level", (F.sum("source_size").over(all_rows) * share - before) / rest)
    reached = F.max(F.when(F.col("_level") <= F.col("_cap") / F.col("_w"), F.col("_level"))).over(all_rows)
    return levels.select("source", "source_size", F.least("_cap", F.coalesce(F.col("_w") * reached, "_cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 29) -> DataFrame:
    """Choose which documents a training mix takes, and how often, by weighted fair queueing.

    Each source is a queue of its documents in a seeded shuffled order, followed by the
    same documents again up to ``repeats`` times. A document's virtual finish time is the
    number of words its queue has served by its end, divided by the source's target. All
    queues are sorted together by that time, and the mix ends where the running total of
    words reaches the budget (the sum of the targets), so at every point of the mix the
    sources stand in the proportion of their targets.

    Returns doc_id, source, size (words), source_size, target (of the source), copies (0 to
    ``repeats``) and taken (size x copies). Documents are taken whole. A null text has no
    words; documents without words are never taken. A null source is a source of its own.
    An empty table gives no rows; columns other than doc_id, source and text are ignored.
    """
    rows = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_shuffled"),
    )
    served = running_total(rows, ["_source", "_shuffled", "doc_id", "size"], "size", "_served").checkpoint()
    sizes = served.groupBy("_source").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"),
        F.min(F.col("_served") - F.col("size")).alias("_before"),
    )
    targets = source_targets(sizes, weights, share, repeats).join(
        sizes.select(F.col("source").alias("_s"), "_source", "_before"), F.col("source").eqNullSafe(F.col("_s"))
    ).drop("_s", "source").checkpoint()
    queued = served.join(targets, "_source").withColumn("_served", F.col("_served") - F.col("_before"))

    def finish(copy: int):
        return F.when((F.col("size") > 0) & (F.col("target") > 0), (F.col("_served") + F.col("source_size") * copy) / F.col("target"))

    times = [finish(copy) for copy in range(repeats)]
    queue = queued.select("size", F.explode(F.array(*times)).alias("_finish")).where("_finish is not null")
    budget = targets.agg(F.sum("target").alias("_budget"))
    last = (
        running_total(queue, ["_finish"], "size", "_total").join(F.broadcast(budget))
        .where("_total <= _budget").agg(F.max("_finish").alias("_last"))
    )
    copies = sum((F.when(t <= F.col("_last"), 1).otherwise(0) for t in times), F.lit(0))
    return queued.join(F.broadcast(last)).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("bigint").alias("taken")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words each document gives to a mix that repeats no document more than twice."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as ``mix_sources`` chose.

    Rows that share a doc_id are taken equally often.
    """
    chosen = mix_sources(docs, **options).where("copies > 0")
    copies = chosen.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return taken.select(*docs.columns)
