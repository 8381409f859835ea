"""Cutting a corpus into training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.ordered import number_rows
from cuadra.sources.tables import read_table


def interleave_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Deal documents into ``shards`` by proportional stratified interleaving.

    The documents of each source are ranked in a seeded shuffled order. Ordering all
    documents by their fractional rank ``(rank - 1/2) / source size`` spreads every source
    evenly over the whole order, and cutting that order into equal runs gives shards whose
    row counts differ by one at most and whose mixture matches the corpus: each shard's part
    of a source is off by fewer documents than there are sources.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 8), text_crc32 (null for a
    null text), shard (0 to ``shards`` - 1) and slot (the place within the shard, gapless
    from 0). Documents with a null source form a source of their own; equal rows get a slot
    each; an empty table gives no rows. Other columns are ignored.
    """
    rows = docs.select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_shuffled"),
    )
    ranked = number_rows(rows, ["_source", "_shuffled", "doc_id", "text_crc32"], "_rank")
    # one row per source: its size and the number of rows before it
    counts = ranked.groupBy("_source").agg(F.count(F.lit(1)).alias("_n"), (F.min("_rank") - 1).alias("_before"))
    placed = ranked.join(counts, "_source").withColumn(
        "_fraction", (F.col("_rank") - F.col("_before") - 0.5) / F.col("_n")
    )
    order = number_rows(placed.drop("_shuffled", "_n", "_before"), ["_fraction", "_rank"], "_at", start=0)
    total = counts.agg(F.sum("_n").alias("_total"))
    return order.join(F.broadcast(total)).select(
        "doc_id", "source", "size", "text_crc32",
        F.expr(f"_at * {shards} div _total").cast("int").alias("shard"),
        F.expr(f"_at - ((_at * {shards} div _total) * _total + {shards - 1}) div {shards}").alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents dealt into shards of equal row counts and equal mixture."""
    dealt = interleave_shards(read_table(spark, folder, "documents"), shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
