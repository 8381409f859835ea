"""Mining hard negatives with exact whole-number scores, several to a multiplication."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.llm.common import whole_vector
from cuadra.sources.tables import read_table


def packed_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``a`` with every row of ``b`` (whole numbers), exactly.

    A bias makes all components non-negative. Several rows of ``b`` then share one wide
    number per component, each in a field of bits that holds any score, so one multiplication
    per component of ``a`` serves them all. The wide numbers are doubles as long as the sums stay
    below 2^53, where doubles are exact, and Python's unbounded integers beyond.
    """
    size = a.shape[1]
    bias = int(max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)))
    bits = (size * (2 * bias) ** 2).bit_length()
    fields = max(1, 53 // max(bits, 1))
    kind = np.float64 if bits <= 53 else object
    groups = -(-len(b) // fields)
    padded = np.zeros((groups * fields, size), np.int64)
    padded[:len(b)] = b + bias
    wide = sum(padded[f::fields].astype(kind) * 2 ** (bits * f) for f in range(fields))
    sums = ((a + bias).astype(kind) @ wide.T).astype(np.int64 if kind is np.float64 else object)
    scores = np.stack([(sums >> (bits * f)) & ((1 << bits) - 1) for f in range(fields)], axis=2).reshape(len(a), -1)[:, :len(b)]
    return (scores - bias * (a.sum(axis=1)[:, None] + b.sum(axis=1) + size * bias)).astype(np.int64)


def _first(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest fitting scores of each row, ties by smaller id."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(fits, scores, lowest)
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), lowest)
    row, column = np.nonzero((scores >= least[:, None]) & fits)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _best(k: int, same_label: bool):
    """The ``k`` best rows of a block for each question of a block, as (question, id, score)."""

    def best(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "id": [], "score": []}, dtype="int64")]
        if len(asked) and len(rows):
            b, ids, labels = np.stack(rows["v"]), rows["id"].to_numpy(), rows["label"].to_numpy()
            asked = asked.sort_values("anchor_id", kind="stable")
            for at in range(0, len(asked), 256):
                part = asked.iloc[at:at + 256]
                anchors, first, which = np.unique(part["anchor_id"], return_index=True, return_inverse=True)
                scores = packed_products(np.stack(part["v"].iloc[first]), b)[which]
                fits = (part["label"].to_numpy()[:, None] == labels) == same_label
                fits &= (part["anchor_id"].to_numpy()[:, None] != ids) & (100 * scores >= part["low"].to_numpy()[:, None]) & (100 * scores <= part["high"].to_numpy()[:, None])
                row, column = _first(scores, fits, ids, k)
                found.append(pd.DataFrame({
                    "anchor_id": part["anchor_id"].to_numpy()[row], "positive_id": part["positive_id"].to_numpy()[row], "id": ids[column], "score": scores[row, column],
                }))
        return pd.concat(found)

    return best


def _ranked(asked: DataFrame, rows: DataFrame, k: int, same_label: bool, ask_blocks: int, row_blocks: int) -> DataFrame:
    """The ``k`` best of all ``rows`` for each question; blocks of both meet in one task each."""

    def blocks(df: DataFrame, key: str, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return df.toDF(*df.columns).withColumns({  # renamed, as both sides come from one table
            own: F.pmod(F.xxhash64(key), F.lit(own_count)), other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))),
        }).groupBy("_p", "_q")

    met = blocks(asked, "anchor_id", "_p", ask_blocks, "_q", row_blocks).cogroup(blocks(rows, "id", "_q", row_blocks, "_p", ask_blocks))
    found = met.applyInPandas(_best(k, same_label), "anchor_id long, positive_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, block: int = 10_000
) -> DataFrame:
    """Rows of other labels that score close to an anchor's positives, but safely below them.

    ``vectors`` holds vec_id, embedding and label; ``anchors`` is a condition on vec_id. Components x become
    floor(scale * x), and a row's score is its inner product with the anchor. An anchor's
    positives are its ``positives`` best rows of the same label. For each of them, the
    negatives are the ``negatives`` best rows of other labels whose score is ``low`` to
    ``high`` per cent of the positive's. Anchors meet all rows in blocks of ``block``.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score; ties
    go to the smaller id. Rows with a null id, label or vector, or with a null or non-finite component take no part,
    nor do vectors whose length differs from the most common one. Of rows with one vec_id the
    smallest by label and vector counts. Positives without a fitting negative give no row; other columns are ignored.
    """
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint"), whole_vector(F.col("embedding"), scale).alias("v"))
    once = usable.where("id is not null and label is not null and v is not null").groupBy("id").agg(F.min(F.struct("label", "v")).alias("_row"))
    rows = once.select("id", "_row.*").checkpoint()
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("v") == (size["size"] if size else 0))
    chosen = rows.withColumnRenamed("id", "vec_id").where(anchors).withColumnRenamed("vec_id", "anchor_id")
    ask_blocks, row_blocks = (max(1, -(-df.count() // block)) for df in (chosen, rows))
    any_score = {"positive_id": F.lit(-1).cast("long"), "low": F.lit(-(1 << 62)), "high": F.lit(1 << 62)}
    near = _ranked(chosen.withColumns(any_score), rows, positives, True, ask_blocks, row_blocks).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    ).checkpoint()
    asked = chosen.join(near, "anchor_id").withColumns({"low": F.col("positive_score") * low, "high": F.col("positive_score") * high})
    found = _ranked(asked.drop("positive_score"), rows, negatives, False, ask_blocks, row_blocks)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, where every seventh has the next label of ten."""
    vectors = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)
