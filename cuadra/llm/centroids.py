"""Exact centroid clustering of whole-number vectors, filtered by rotated coordinates."""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.common import stacked, whole_vector
from cuadra.sources.tables import read_table


def leading_axes(whole: DataFrame, size: int, lead: int) -> np.ndarray:
    """The ``lead`` directions in which the vectors vary most, as columns of length one."""
    if len(whole.head(2)) < 2:
        return np.eye(size)[:, :lead]
    return PCA(k=lead, inputCol="v", outputCol="rotated").fit(whole.select(array_to_vector("v").alias("v"))).pc.toArray()


def rotated(v: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coordinates of each row along ``axes``, and the length of what they leave out."""
    leading = v @ axes
    return leading, np.linalg.norm(v - leading @ axes.T, axis=1)


def nearest_centroids(v: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row of ``v`` (ties: the first) and its exact squared distance.

    The squared distance along the leading axes plus the squared difference of the remaining
    lengths is never above the true one. Only centroids whose bound doesn't exceed the best
    distance so far are compared in whole numbers; ``slack`` covers the bound's rounding.
    """
    centre, centre_rest = rotated(centroids, axes)
    bound = ((leading[:, None, :] - centre) ** 2).sum(axis=2) + (rest[:, None] - centre_rest) ** 2
    slack = 1e-9 * (1 + (leading**2).sum(axis=1) + rest**2 + (centroids**2).sum(axis=1).max())
    cluster = bound.argmin(axis=1)
    distance = ((v - centroids[cluster]) ** 2).sum(axis=1)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, c] <= distance + slack) & (cluster != c))
        exact = ((v[rows] - centroid) ** 2).sum(axis=1)
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = c, exact[closer]
    return cluster, distance


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, size: int = 64, lead: int = 16, seed: int = 1) -> DataFrame:
    """Lloyd's algorithm in whole numbers, so that every run on every cluster gives one result.

    ``vectors`` holds vec_id and embedding. Each component x becomes floor(scale * x). The
    first centroids are the ``k`` vectors whose ids, after ``seed`` and a colon, have the smallest SHA-256. Each
    of ``rounds`` puts every vector to its nearest centroid and replaces each centroid by the
    rounded-down mean of its vectors; one without vectors stays. The vectors are stored once with their ``lead``
    leading principal coordinates and the length of the rest, which spare most exact distances.

    Returns vec_id, cluster, distance (squared, to its centroid), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256. Vectors that are null,
    are not of ``size`` components, or hold a null or non-finite one take no part; repeated rows each count; with
    fewer than ``k`` vectors there are fewer clusters; other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = vectors.where(F.size("embedding") == size).select(F.col("vec_id").cast("bigint"), whole_vector(F.col("embedding"), scale).alias("v")).where("v is not null")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r["v"] for r in whole.orderBy(drawn.asc_nulls_last(), "v").select("v").limit(k).collect()], np.int64)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    axes = leading_axes(whole, size, lead)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotated(stacked(batch.column("v"), size), axes)
            coordinates = pa.ListArray.from_arrays(pa.array(np.arange(len(rest) + 1) * lead, pa.int32()), pa.array(leading.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, coordinates, pa.array(rest)], ["vec_id", "v", "leading", "rest"])

    stored = whole.mapInArrow(rotate, "vec_id long, v array<long>, leading array<double>, rest double").checkpoint()

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        v = stacked(batch.column("v"), size)
        return v, *nearest_centroids(v, stacked(batch.column("leading"), lead), batch.column("rest").to_numpy(), centroids, axes)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), np.int64)  # the last column counts
        for batch in batches:
            v, cluster, _ = assigned(batch)
            for c in np.unique(cluster):
                mine = v[cluster == c]
                sums[c] += np.r_[mine.sum(axis=0), len(mine)]
        cluster, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, sums)], ["cluster", "place", "total"])

    for _ in range(rounds):
        totals = np.zeros((len(centroids), size + 1), np.int64)
        for r in stored.mapInArrow(add_up, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            totals[r["cluster"], r["place"]] = r["total"]
        count = totals[:, size:]
        centroids = np.where(count > 0, totals[:, :size] // np.maximum(count, 1), centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    final = stored.mapInArrow(label, "vec_id long, cluster int, distance long").checkpoint()
    inertia = {r["cluster"]: r["inertia"] for r in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, total, sum(inertia.values()), names[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return final.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding among sixteen."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
