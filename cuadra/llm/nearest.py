"""Nearest neighbours by cosine from balanced posting lists."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.sources.tables import read_table


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(vectors: pd.Series) -> np.ndarray:
    m = np.array(vectors.tolist(), np.float64)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Unit vectors at the centres of ``lists`` clusters of similar size."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        near = (sample @ centres.T).argmax(axis=1)
        sizes = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        # balance: a centre with few members moves into a crowded cluster
        poor, rich = np.flatnonzero(sizes < 0.2 * sizes.mean()), np.argsort(-sizes)
        for p, r in zip(poor, rich[sizes[rich] > 0]):
            sums[p] = sample[rng.choice(np.flatnonzero(near == r))]
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def link_centres(centres: np.ndarray, links: int = 16, seed: int = 3) -> np.ndarray:
    """The graph: each centre's nearest others, and four random ones to cross gaps."""
    near = np.argsort(-(centres @ centres.T), axis=1)[:, 1:links + 1]
    return np.hstack([near, np.random.default_rng(seed).integers(0, len(centres), (len(centres), 4))])


def search_centres(centres: np.ndarray, links: np.ndarray, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's ``beam`` nearest centres found by walking along links, nearest first, and their distances."""
    n, beam = len(vectors), min(beam, len(centres))
    step = max(1, 20_000 // beam)  # vectors at a time, to bound the memory of a wide beam
    if n > step:
        parts = [search_centres(centres, links, vectors[at:at + step], beam) for at in range(0, n, step)]
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])
    best = np.tile(np.linspace(0, len(centres) - 1, beam).astype(np.int64), (n, 1))
    while True:
        around = np.sort(np.hstack([best, links[best].reshape(n, -1)]), axis=1)
        # a few columns at a time, as each names a whole centre per vector
        near = np.hstack([np.einsum("nd,nkd->nk", vectors, centres[around[:, at:at + beam]]) for at in range(0, around.shape[1], beam)])
        near[:, 1:][around[:, 1:] == around[:, :-1]] = -2  # named twice
        top = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        found = np.take_along_axis(around, top, axis=1)
        if (np.sort(found, axis=1) == np.sort(best, axis=1)).all():
            return found, np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, top, axis=1), 0))
        best = found


def _listed(rows: DataFrame, graph, most: int, ratio: float, held: np.ndarray | None = None, enough: int = 0) -> DataFrame:
    """``id, v, list``: each vector in those of its ``most`` nearest lists that are at most
    ``ratio`` times as far as the first; and in further ones until they hold ``enough`` rows, by
    the lists' sizes ``held``."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                found, far = search_centres(*graph.value, _directions(part["v"]), max(most, 8))
                keep = far[:, :most] <= ratio * far[:, :1] + 1e-9
                if held is not None:
                    before = held[found[:, :most]]
                    keep |= before.cumsum(axis=1) - before < enough
                row, col = np.nonzero(keep)
                yield pd.DataFrame({"id": part["id"].to_numpy()[row], "v": part["v"].to_numpy()[row], "list": found[row, col]})

    return rows.mapInPandas(place, "id long, v array<float>, list long")


def lists_of_nearest(vectors: DataFrame, posted: DataFrame, asked: np.ndarray, k: int) -> list[tuple[int, set[int]]]:
    """For the exact ``k`` nearest ``vectors`` to each row of ``asked``, found by comparing all:
    the row's number and the lists that hold the neighbour. Equal directions don't count."""
    shared = vectors.sparkSession.sparkContext.broadcast(asked)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ask = shared.value
        ids, scores = np.zeros((len(ask), 0), np.int64), np.zeros((len(ask), 0))
        for batch in batches:
            if batch.empty:
                continue
            near = ask @ _directions(batch["v"]).T
            near[near > 1 - 1e-12] = -2
            scores = np.hstack([scores, near])
            ids = np.hstack([ids, np.tile(batch["id"].to_numpy(), (len(ask), 1))])
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            ids, scores = np.take_along_axis(ids, top, 1), np.take_along_axis(scores, top, 1)
        rows = np.repeat(np.arange(len(ask)), ids.shape[1])
        yield pd.DataFrame({"asked": rows, "id": ids.ravel(), "score": scores.ravel()})

    found = vectors.select("id", "v").mapInPandas(best, "asked long, id long, score double").where("score > -2")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "id"))
    nearest = found.withColumn("rank", rank).where(F.col("rank") <= k)
    rows = nearest.join(posted.select("id", "list"), "id").groupBy("asked", "id").agg(F.collect_set("list").alias("lists")).collect()
    return [(r["asked"], set(r["lists"])) for r in rows]


def enough_ratio(centres: np.ndarray, links: np.ndarray, asked: np.ndarray, nearest: list[tuple[int, set[int]]], recall: float, most: int) -> tuple[float, int]:
    """How many times as far as its nearest list a query has to read for the share ``recall`` of
    ``nearest`` to be in what it reads, and how many lists it may find, from ``most`` on."""
    while True:
        found, far = search_centres(centres, links, asked, most)
        ratios = (far + 1e-9) / (far[:, :1] + 1e-9)
        # the list that holds a neighbour and is read first
        needed = np.sort([np.where(np.isin(found[row], list(lists)), ratios[row], np.inf).min() for row, lists in nearest])
        ratio = needed[int(np.ceil(recall * len(needed))) - 1] if len(needed) else 1.0
        if ratio < np.inf or most >= len(centres):
            return float(ratio), min(most, len(centres))
        most += (most + 1) // 2


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, list_size: int = 500, copies: int = 4, copy_ratio: float = 1.1,
    probes: int = 24, recall: float = 0.97, tests: int = 200, max_sample: int = 20_000, max_lists: int = 4_096, seed: int = 3,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each of ``queries`` by cosine (both: vec_id, embedding).

    Cluster centres are fitted on a sample of at most about ``max_sample`` vectors and linked
    to a graph that every task holds. All vectors go to posting lists: those near a border
    to several, up to ``copies``, whose centres are at most ``copy_ratio`` times as far as the
    nearest. A query finds its nearest lists along the graph and reads those within a ratio
    of the nearest one's distance. The ratio is the smallest that finds the share ``recall`` of the
    true neighbours of ``tests`` of the queries, which are compared with all vectors; if
    ``probes`` lists are too few for it, more are looked for. Small lists are read until they
    hold ``k`` other vectors. A list of more than four times ``list_size`` is split by id and all its
    parts are read, so no task holds a crowded region. Equal vectors are stored once, with
    their ``k`` + 1 smallest ids, as no other of them can be among the nearest; equal queries
    are asked once.

    Returns query_id, rank (from 1), vec_id and score, the exact cosine in double precision;
    ties go to the smaller vec_id. Vectors that are null, zero, or hold a null or non-finite
    component take no part, nor does any vector whose length differs from the most common one.
    """
    good = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<float>").alias("v"))
    sizes = good.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    out = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], out)
    good = good.where(F.size("v") == sizes["d"])
    asked = queries.where(usable(F.col("embedding")) & (F.size("embedding") == sizes["d"])).select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<float>").alias("v")
    )
    total = sizes["count"]
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < int(min(1.0, max_sample / total) * 1_000_000)
    sample = good.where(drawn).orderBy("id").select("v").toPandas()["v"]
    sample = sample if len(sample) else good.limit(1).toPandas()["v"]
    lists = int(min(max_lists, max(1, total // list_size)))
    centres = fit_centres(_directions(sample), lists, seed=seed)
    links = link_centres(centres, seed=seed)
    graph = vectors.sparkSession.sparkContext.broadcast((centres, links))

    of_equal = F.dense_rank().over(Window.partitionBy("v").orderBy("id"))
    different = good.withColumn("_nth", of_equal).where(F.col("_nth") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    different = different.withColumn("id", F.col("ids")[0]).checkpoint()
    questions = asked.groupBy("v").agg(F.min("id").alias("id"))
    posted = _listed(different.select("id", "v"), graph, copies, copy_ratio).checkpoint()
    tried = questions.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(tests).select("v").toPandas()["v"]
    ratio = 1.0
    if len(tried):
        tried = _directions(tried)
        ratio, probes = enough_ratio(centres, links, tried, lists_of_nearest(different, posted, tried, k), recall, probes)
    held = np.zeros(len(centres), np.int64)
    for r in posted.groupBy("list").count().collect():  # at most max_lists rows
        held[r["list"]] = r["count"]
    parts = posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / (4 * list_size)).cast("long").alias("parts"))
    parts = F.broadcast(parts)  # one row per list, at most max_lists
    stored = posted.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("parts")
    read = _listed(questions, graph, probes, ratio, held, copies * (k + 1)).join(parts, "list").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    ).drop("parts")

    def compare(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame({"question": [], "id": [], "score": []})
        v = v.sort_values("id")
        ids, stack = v["id"].to_numpy(), np.array(v["v"].tolist(), np.float64)
        length, found = np.linalg.norm(stack, axis=1), []
        for at in range(0, len(q), 512):
            part = q.iloc[at:at + 512]
            ask = np.array(part["v"].tolist(), np.float64)
            score = (ask @ stack.T) / (np.linalg.norm(ask, axis=1)[:, None] * length)
            top = np.argsort(-score, axis=1, kind="stable")[:, :k + 1]
            rows = np.repeat(part["id"].to_numpy(), top.shape[1])
            found.append(pd.DataFrame({"question": rows, "id": ids[top].ravel(), "score": np.take_along_axis(score, top, 1).ravel()}))
        return pd.concat(found)

    near = read.groupBy("list", "part").cogroup(stored.groupBy("list", "part")).applyInPandas(compare, "question long, id long, score double")

    def nearest(found: DataFrame, query: str, many: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(query).orderBy(F.desc("score"), "vec_id"))
        once = found.groupBy(query, "vec_id").agg(F.max("score").alias("score"))  # ids can repeat
        return once.withColumn("rank", rank).where(F.col("rank") <= many)

    once = near.groupBy("question", "id").agg(F.max("score").alias("score"))
    answers = once.join(different.select("id", "ids"), "id").select("question", F.explode("ids").alias("vec_id"), "score")
    answers = nearest(answers, "question", k + 1).groupBy("question").agg(F.collect_list(F.struct("vec_id", "score")).alias("_near"))
    same = asked.join(questions.select("v", F.col("id").alias("question")), "v").select(F.col("id").alias("query_id"), "question")
    each = same.join(answers, "question").select("query_id", F.inline("_near")).where("vec_id != query_id")
    return nearest(each, "query_id", k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
