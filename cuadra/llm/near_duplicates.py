"""Grouping near-duplicate documents by DartMinHash signatures."""

from __future__ import annotations

from typing import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.common import without_ids
from cuadra.operators.graph import connected_components
from cuadra.operators.ordered import range_sorted
from cuadra.sources.tables import read_table

BAND = 8  # coordinates of a band, one byte each
BANDS = 40
UNSURE = 0.1  # estimates this close to the threshold (over four standard errors) are checked exactly


def _mixed(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finalizer of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


def shingles(words: list[str], hashes: dict, width: int) -> np.ndarray:
    """A hash for every run of ``width`` words; a shorter text is one run."""
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(h))
    runs = np.zeros(len(h) - width + 1, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - width + k + 1]
    return _mixed(runs)


# The chance that a cell holds more than 0, 1, 2, ... darts: Poisson with mean 1.
_MORE = 1 - np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1), initial=1.0) for k in range(12)])


def dart_signature(runs: np.ndarray, size: int = BAND * BANDS) -> bytes:
    """One byte for each of ``size`` coordinates; two texts agree in a coordinate with the
    probability of their weighted Jaccard similarity (and by chance in one of 256).

    The weight of a run of words is the number of times it occurs. Each unit of weight is a
    lane along which darts lie at random, one per unit of length on average, in places that
    depend on the run and the unit alone. Every dart belongs to a random coordinate, whose
    earliest dart is kept. About size x (ln size + 2) darts, so a stretch of each lane that
    shrinks with the total weight, fill all coordinates; if one stays empty, the stretch doubles.
    """
    runs = np.sort(runs)
    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    unit = np.arange(len(runs)) - np.repeat(starts, np.diff(np.r_[starts, len(runs)]))
    lanes = _mixed(runs + unit.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    reach = size * (np.log(size) + 2) / len(runs)
    while True:
        cells = np.arange(int(np.ceil(reach)), dtype=np.uint64)
        cell = _mixed(lanes[:, None] ^ _mixed(cells + np.uint64(1))[None, :]).ravel()
        count = np.searchsorted(-_MORE, -((cell >> np.uint64(11)) * 2.0**-53), side="right")
        dart = np.repeat(cell, count)
        number = np.arange(len(dart)) - np.repeat(np.cumsum(count) - count, count)
        dart = _mixed(dart + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F))
        place = np.repeat(np.tile(cells, len(lanes)), count) + (dart >> np.uint64(32)) * 2.0**-32
        thrown = np.flatnonzero(place <= reach)
        last_first = thrown[np.argsort(-place[thrown], kind="stable")]
        kept = np.full(size, -1, np.int64)
        kept[(dart[last_first] & np.uint64(0xFFFFFF)).astype(np.int64) % size] = (dart[last_first] >> np.uint64(24)).astype(np.int64) & 0xFF
        if (kept >= 0).all():
            return kept.astype(np.uint8).tobytes()
        reach *= 2


def signatures(docs: DataFrame, width: int = 5) -> DataFrame:
    """doc_id and signature of each document; null for a text without words."""

    @F.pandas_udf("binary")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _WordHashes()
        for texts in batches:
            words = (t.split() if t else None for t in texts)
            yield pd.Series([dart_signature(shingles(w, hashes, width)) if w else None for w in words], dtype=object)

    return docs.select("doc_id", signed("text").alias("signature"))


def _agreeing(similarity: float) -> float:
    """How many coordinates of two signatures agree at a similarity, with those that do by chance."""
    return BAND * BANDS * (similarity + (1 - similarity) / 256)


class _Joined(dict):
    """Which ids are joined by the links so far. Beyond a million ids it starts anew, which only
    lets some links be repeated."""

    def root(self, x: int) -> int:
        while (up := self.get(x, x)) != x:
            self[x] = x = self.get(up, up)
        return x

    def links(self, a: int, others: Iterable[int], sure: bool) -> list[tuple[int, int, bool]]:
        """The links that join ``a`` with all ``others``; each names the smallest ids of two groups
        that were apart, so that chains stay short."""
        found = []
        if len(self) > 1_000_000:
            self.clear()
        for b in others:
            low, high = sorted((self.root(a), self.root(b)))
            if low != high:
                self[high] = low
                found.append((high, low, sure))
        return found


def _bucket_links(threshold: float, window: int, unsure: float):
    """Scans rows sorted by bucket and links each to earlier ones that it resembles. Sure links
    join what is certainly similar, the others what may be; neither repeats a join."""
    levels = [(_agreeing(threshold + unsure), True)] + ([(_agreeing(threshold - unsure), False)] if unsure else [])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, ids, signs, joined = None, [], np.empty((0, BAND * BANDS), np.uint8), []
        for rows in batches:
            found = []
            table = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
            for i, (key, doc) in enumerate(zip(zip(rows["band"], rows["key"]), rows["id"])):
                if key != bucket:
                    bucket, ids, signs, joined = key, [], signs[:0], [_Joined() for _ in levels]
                if ids:
                    alike = (signs == table[i]).sum(axis=1)
                    for (least, sure), groups in zip(levels, joined):
                        found += groups.links(doc, [ids[j] for j in np.flatnonzero(alike >= least)], sure)
                ids = (ids + [doc])[-window:]
                signs = np.vstack([signs, table[i:i + 1]])[-window:]
            yield _links(found)

    return scan


def _links(found: list[tuple[int, int, bool]]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=["a", "b", "sure"]).astype({"a": "int64", "b": "int64", "sure": "bool"})


def bucket_rows(signed: DataFrame) -> DataFrame:
    """The rows of buckets that at least two documents share: band, key, id, signature.

    ``signed`` has one row per different signature: id, signature. Documents meet in a bucket
    if a band of their signatures is equal; with 40 bands of 8, two of similarity 0.8 do with
    probability 0.999. The rows are range-sorted by bucket and, inside, by the following
    bands, so that a huge bucket spreads over many tasks and alike signatures lie side by side.
    """
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.struct(
        b.alias("band"), F.substring("signature", b * BAND + 1, F.lit(BAND)).alias("key"),
        F.substring("signature", (b + 1) % BANDS * BAND + 1, F.lit(2 * BAND)).alias("near"),
    ))
    rows = signed.select("id", F.explode(bands).alias("_b")).select("id", "_b.*")
    shared = rows.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = rows.join(shared, ["band", "key"]).join(signed, "id")
    return range_sorted(met, ["band", "key", "near", "id"]).select("band", "key", "id", "signature")


def _class_links(threshold: float, unsure: float):
    """Links classes by the signatures of a block of stragglers and a block of their bucket."""
    levels = [(_agreeing(threshold + unsure), True)] + ([(_agreeing(threshold - unsure), False)] if unsure else [])

    def compare(few: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found, joined = [], [_Joined() for _ in levels]
        if len(few) and len(rows):
            table = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
            classes = rows["class_id"].to_numpy()
            for mine, signature in zip(few["class_id"], few["signature"]):
                alike = (table == np.frombuffer(signature, np.uint8)).sum(axis=1)
                for (least, sure), groups in zip(levels, joined):
                    found += groups.links(mine, np.unique(classes[alike >= least]).tolist(), sure)
        return _links(found)

    return compare


def _exact_class_links(threshold: float, width: int):
    """Links classes by the exact similarity of their texts: a block of stragglers looks up its
    runs of words in an index of the other block's."""

    def compare(few: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found, joined, hashes = [], _Joined(), _WordHashes()

        def runs(text: str) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(shingles(text.split(), hashes, width), return_counts=True)

        if len(few) and len(rows):
            texts, classes = list(map(runs, rows["text"])), rows["class_id"].to_numpy()
            value, times = map(np.concatenate, zip(*texts))
            owner = np.repeat(np.arange(len(texts)), [len(x) for x, _ in texts])
            order, sizes = np.argsort(value), np.array([n.sum() for _, n in texts])
            value, times, owner = value[order], times[order], owner[order]
            for mine, (x, n) in zip(few["class_id"], map(runs, few["text"])):
                first = np.searchsorted(value, x)
                many = np.searchsorted(value, x, side="right") - first
                at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
                both = np.bincount(owner[at], np.minimum(times[at], np.repeat(n, many)), len(texts))
                alike = both / (sizes + n.sum() - both) >= threshold
                found += joined.links(mine, np.unique(classes[alike]).tolist(), True)
        return _links(found)

    return compare


def _blocks_apart(rows: DataFrame, keys: list[str], size: Column, block: int) -> DataFrame:
    """The ``keys`` that hold several classes, with the largest of these, and how many blocks of
    ``block`` (in the unit of ``size``) all rows and those outside it make."""
    sizes = rows.groupBy(*keys, "class_id").agg(F.sum(size).alias("n"))
    return sizes.groupBy(*keys).agg(F.max(F.struct("n", "class_id")).alias("top"), F.sum("n").alias("n")).where("n > top.n").select(
        *keys, F.col("top.class_id").alias("largest"),
        F.ceil(F.col("n") / block).alias("blocks"), F.ceil((F.col("n") - F.col("top.n")) / block).alias("few_blocks"),
    )


def _compared(rows: DataFrame, keys: list[str], compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Compares all rows outside the largest class of a key with all its rows, block by block.
    Any two rows of different classes include one outside the largest, so no link is lost."""

    def blocks(df: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        return df.toDF(*df.columns).withColumns({  # renamed, as both sides come from one table
            own: F.pmod(F.xxhash64("id"), F.col(own_count)), other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)),
        }).drop("largest", "blocks", "few_blocks").groupBy(*keys, "p", "q")

    few = blocks(rows.where("class_id != largest"), "p", "few_blocks", "q", "blocks")
    return few.cogroup(blocks(rows, "q", "blocks", "p", "few_blocks")).applyInPandas(compare, "a long, b long, sure boolean").distinct()


def straggler_links(met: DataFrame, signed: DataFrame, classes: DataFrame, threshold: float, window: int, unsure: float = 0.0, block: int = 2_000) -> DataFrame:
    """Links between classes that the scan of ``met`` left apart.

    The scan compares a bucket in full if it has up to ``window`` + 1 rows in one partition;
    every other bucket that holds several classes is compared here.
    """
    placed = met.select("band", "key", "id", F.spark_partition_id().alias("part"))
    partly = placed.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("part").alias("first"), F.max("part").alias("last")
    ).where((F.col("n") > window + 1) | (F.col("first") != F.col("last")))
    rows = _with_class(placed.drop("part").join(partly.select("band", "key"), ["band", "key"]), classes)
    apart = _blocks_apart(rows, ["band", "key"], F.lit(1), block)
    return _compared(rows.join(apart, ["band", "key"]).join(signed, "id").checkpoint(), ["band", "key"], _class_links(threshold, unsure))


def _with_class(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rows`` with the class of their id; an id without one is its own."""
    return rows.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))


def exact_links(links: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float, width: int, block: int = 2_000_000) -> DataFrame:
    """Links between ``classes`` whose texts (id, text) have a similarity of ``threshold`` or more.

    Only texts that ``links``, sure or not, connect with those of another class are compared. Each
    is sent to the blocks of its group, of about ``block`` characters, and never once per pair.
    """
    members = _with_class(connected_components(links, "a", "b", "id", "group"), classes)
    mixed = members.groupBy("group").agg(F.min("class_id").alias("one"), F.max("class_id").alias("other")).where("one != other").select("group")
    rows = members.join(mixed, "group").join(texts, "id").checkpoint()
    apart = _blocks_apart(rows, ["group"], F.length("text"), block)
    return _compared(rows.join(apart, "group"), ["group"], _exact_class_links(threshold, width))


def linked_classes(signed: DataFrame, threshold: float = 0.8, window: int = 64, texts: DataFrame | None = None, width: int = 5) -> DataFrame:
    """``(id, class_id)`` of all documents that a chain of similarities of ``threshold`` or more
    joins to others; ``signed`` has one row per different signature.

    Each row of a bucket is first compared with the ``window`` rows before it, which joins
    most of a large group; then what that left apart is compared in full. Where signatures
    are too close to the threshold to tell, the ``texts`` (id, text) decide; without them the signatures do.
    """
    unsure = 0.0 if texts is None else UNSURE
    met = bucket_rows(signed)
    near = met.mapInPandas(_bucket_links(threshold, window, unsure), "a long, b long, sure boolean").distinct().checkpoint()
    classes = connected_components(near.where("sure"), "a", "b", "id", "class_id").checkpoint()
    links = near.unionByName(straggler_links(met, signed, classes, threshold, window, unsure)).checkpoint()
    exact = links.limit(0) if texts is None else exact_links(links, classes, texts, threshold, width)
    return connected_components(links.where("sure").unionByName(exact), "a", "b", "id", "class_id")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """doc_id and class_id: the smallest doc_id among the documents it is linked to, directly
    or through others, by a similarity of ``threshold`` or more.

    Similarity is the weighted Jaccard similarity of the runs of ``width`` words. It is estimated
    from 320 coordinates (standard error 0.02 at 0.8), and computed from the texts where the
    estimate is near the threshold. Texts of equal signature are one class
    from the start, so exact copies never meet in a bucket. A text that is null or has no
    words is a class of its own; a text of under ``width`` words is a single run. Repeated
    doc_ids stay, with one class; other columns are ignored.
    """
    signed = signatures(docs, width).checkpoint()
    different = signed.where("signature is not null").groupBy("signature").agg(F.min("doc_id").alias("id")).checkpoint()
    texts = docs.where(F.col("text").rlike(r"\S")).select(F.col("doc_id").alias("id"), "text")
    classes = _with_class(different, linked_classes(different, threshold, texts=texts, width=width)).select("signature", "class_id")
    return signed.join(classes, "signature", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, the one of smallest doc_id."""
    return without_ids(docs, near_duplicate_classes(docs).where("doc_id != class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
