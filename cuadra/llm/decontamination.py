"""Finding benchmark questions in training text, also with other numbers, names and units."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.common import broadcast_within, without_ids
from cuadra.sources.tables import read_table

# Marks put before a number, a unit, a name, and a word that may be a name or just start a
# sentence; the value follows the mark.
_NUMBER, _UNIT, _NAME, _FIRST = "\u0001", "\u0002", "\u0003", "\u0004"
_MARKS = _NUMBER + _UNIT + _NAME + _FIRST
_AFTER_MARKS = "\u0005"
UNITS = (
    "mm|cm|m|km|in|inch|inches|ft|feet|yards?|miles?|mg|g|kg|tons?|lbs?|pounds?|oz|ml|l|litres?|liters?|gallons?|"
    "s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|cents?|dollars?|euros?|pesos?|percent|degrees?|"
    "meters?|metres?|kilometers?|kilometres?|grams?|kilograms?|mph|kmh|watts?|volts?"
)


def marked_text(text: Column) -> Column:
    """The words of ``text``, lower-cased, without punctuation and one space apart; numbers,
    units after a number, names (capitalised words inside a sentence) and other capitalised
    words carry a mark."""
    joined = F.regexp_replace(text, "([0-9])[.,](?=[0-9])", "$1")
    units = F.regexp_replace(joined, f"(?i)([0-9])[ -]?({UNITS})\\b", f"$1 {_UNIT}$2")
    numbers = F.regexp_replace(units, "[0-9]+", f"{_NUMBER}$0")
    counted = F.when(text.rlike("[0-9]"), numbers).otherwise(text)
    named = F.regexp_replace(counted, r"(?<=[\p{Ll},] )(\p{Lu}\p{Ll})", f"{_NAME}$1")
    first = F.regexp_replace(named, rf"(?<![\p{{L}}\p{{M}}\p{{N}}{_MARKS}])(\p{{Lu}}\p{{Ll}})", f"{_FIRST}$1")
    return F.trim(F.regexp_replace(F.lower(first), rf"[^\p{{L}}\p{{M}}\p{{N}}{_MARKS}]+", " "))


def template_windows(rows: DataFrame, key: str, sizes: Sequence[int], min_literal: int) -> DataFrame:
    """Every run of as many words as ``sizes`` says: key, at (its place, from 0), template (a hash
    of the words with the marked values left out) and slots (the marked words in order, or null).

    A run with a sentence's first word comes twice: with that word as it is, and as a name. Runs
    with fewer than ``min_literal`` words besides marked ones are hashed with their values.

    Every word is hashed once. The last two bits of its number say what it is: 0 a word, 1 a
    value, whose number is that of its mark, 2 the first word of a sentence. What a run hashes
    to, and how many values it has, then follows from the numbers of its words.
    """

    def number(w: Column) -> Column:
        value, first = w < _FIRST, w < _AFTER_MARKS
        shown = F.when(value, F.substring(w, 1, 1)).when(first, F.substring(w, 2, 1 << 20)).otherwise(w)
        return F.xxhash64(shown).bitwiseAND(F.lit(-4)).bitwiseOR(F.when(value, 1).when(first, 2).otherwise(0).cast("long"))

    name = F.xxhash64(F.lit(_NAME)).bitwiseAND(F.lit(-4)).bitwiseOR(F.lit(1).cast("long"))
    words = rows.select(key, F.split(marked_text(F.col("text")), " ").alias("_words")).select("*", F.transform("_words", number).alias("_numbers"))
    # side by side: the numbers from each place on, so that a row holds a run
    beside = F.arrays_zip(*[F.slice("_numbers", k + 1, F.greatest(F.size("_numbers"), F.lit(1))).alias(f"w{k}") for k in range(max(sizes))])
    places = words.select(key, "_words", F.posexplode(beside).alias("at", "_run")).select(
        key, "_words", "at", *[F.col("_run")[f"w{k}"].alias(f"_w{k}") for k in range(max(sizes))]
    )

    def forms(size: int) -> list[Column]:
        run = [F.col(f"_w{k}") for k in range(size)]
        values, firsts = (sum(F.shiftright(n.bitwiseAND(F.lit(1 << bit)), bit) for n in run) for bit in (0, 1))
        own = F.xxhash64(F.translate(F.array_join(F.slice("_words", F.col("at") + 1, size), " "), _MARKS, ""))
        named = [F.when(n.bitwiseAND(F.lit(2)) == 2, name).otherwise(n) for n in run]
        whole = run[-1].isNotNull()
        return [
            F.struct(F.lit(size).alias("size"), F.lit(form).alias("form"), template.alias("template"))
            for form, template in (
                ("own", F.when(whole & (size - values < min_literal), own)),
                ("values", F.when(whole & (size - values >= min_literal), F.xxhash64(F.lit(size), *run))),
                ("names", F.when(whole & (firsts > 0) & (size - values - firsts >= min_literal), F.xxhash64(F.lit(size), *named))),
            )
        ]

    runs = places.select(key, "_words", "at", F.inline(F.array(*[form for size in sizes for form in forms(size)]))).where("template is not null")
    shown = F.concat(F.lit(" "), F.array_join(F.slice("_words", F.col("at") + 1, F.col("size")), " "))
    shown = F.when(F.col("form") == "names", F.translate(shown, _FIRST, _NAME)).otherwise(shown)
    slots = F.regexp_extract_all(shown, F.lit(f" ([{_NUMBER}{_UNIT}{_NAME}][^ ]+)"), F.lit(1))
    return runs.select(key, "at", "template", F.when(F.col("form") != "own", slots).alias("slots"))


def consistent(a: Column, b: Column) -> Column:
    """Whether replacing each value of ``a`` by the one at its place in ``b`` is one to one."""
    pairs = F.size(F.array_distinct(F.arrays_zip(a.alias("a"), b.alias("b"))))
    return (pairs == F.size(F.array_distinct(a))) & (pairs == F.size(F.array_distinct(b)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_literal: int = 5, max_broadcast: int = 2_000_000) -> DataFrame:
    """Documents that hold part of a benchmark item, whatever its numbers, names and units.

    Texts become templates in which those values are typed placeholders. All ``window``-word
    templates of the benchmark are joined by hash with all of the documents. An item of fewer
    words is one template of its own length. Where a template has placeholders, the values must
    correspond one to one over all matching runs of a copy: a value that the item repeats must repeat
    in the document. Runs with the item's own values count in any case. With fewer
    than ``min_literal`` words besides placeholders, the values must be the same.

    Returns one row per document and item: doc_id, item_id, windows (how many match) and
    first_word (where in the document). Null and empty texts match nothing; repeated rows
    count once per document and item; other columns are ignored. The benchmark's windows are
    broadcast only up to ``max_broadcast``; beyond, the join shuffles.
    """
    text = marked_text(F.col("text"))
    sized = benchmark.select("item_id", "text", F.when(text != "", F.least(F.size(F.split(text, " ")), F.lit(window))).alias("_size"))
    sizes = sorted(r["_size"] for r in sized.where("_size is not null").select("_size").distinct().collect())
    items = [template_windows(sized.where(F.col("_size") == size), "item_id", [size], min_literal) for size in sizes or [window]]
    items = reduce(DataFrame.unionByName, items).select("template", "item_id", F.col("at").alias("item_at"), F.col("slots").alias("item_slots")).distinct()
    found = template_windows(docs, "doc_id", sizes or [window], min_literal).join(broadcast_within(items, max_broadcast), "template")
    # a copy keeps its distance to the item, so its runs are judged together
    none = F.array().cast("array<string>")
    runs = F.collect_set(F.struct("at", F.coalesce("item_slots", none).alias("item"), F.coalesce("slots", none).alias("doc")))
    copies = found.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("_shift")).agg(runs.alias("_runs"))
    item, doc = (F.flatten(F.transform("_runs", lambda r: r[side])) for side in ("item", "doc"))
    right = F.when(consistent(item, doc), F.col("_runs")).otherwise(F.filter("_runs", lambda r: r["item"] == r["doc"]))
    return copies.select("doc_id", "item_id", F.explode(right["at"]).alias("at")).groupBy("doc_id", "item_id").agg(
        F.count_distinct("at").alias("windows"), (F.min("at") + 1).alias("first_word")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items it holds."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    return without_ids(docs, find_leaks(docs, benchmark))
