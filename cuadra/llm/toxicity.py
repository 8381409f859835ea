"""Grading how toxic texts are, by ordinal regression on the words they hold."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.sources.tables import read_table

_WORD = re.compile(r"[^\W\d_]+")


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Proportional odds: P(grade <= k) = sigmoid(thresholds[k] - sum of the weights of the
    text's words). All thresholds share the words' weights."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def grades(self, texts: pd.Series) -> np.ndarray:
        """P(grade = k) for each text (rows) and k from 0 (columns)."""
        known = self.weights
        score = np.array([sum(known[w] for w in known.keys() & set(_WORD.findall(t.lower()))) if t else 0.0 for t in texts], float)
        upto = _sigmoid(self.thresholds[None, :] - score[:, None])
        return np.diff(np.hstack([np.zeros((len(score), 1)), upto, np.ones((len(score), 1))]), axis=1)

    def column(self, text: Column) -> Column:
        """struct(severity: the expected grade, p_toxic: the probability of any grade above 0)."""

        @F.pandas_udf("severity double, p_toxic double")
        def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                p = self.grades(texts)
                yield pd.DataFrame({"severity": p @ np.arange(p.shape[1]), "p_toxic": 1 - p[:, 0]})

        return graded(text)


def fit_cumulative_link(rows: np.ndarray, words: np.ndarray, grade: np.ndarray, n_words: int, steps: int = 400, ridge: float = 1e-4):
    """Weights and thresholds of the most likely proportional-odds model, by Adam.

    ``rows`` and ``words`` list the non-zero features: text ``rows[i]`` holds word ``words[i]``.
    """
    levels, n = int(grade.max()), len(grade)
    at_most = np.array([np.mean(grade <= k) for k in range(levels)]).clip(1e-4, 1 - 1e-4)
    first = np.log(at_most / (1 - at_most))
    # thresholds stay in order: the first one, then the logarithms of the gaps
    param = np.concatenate([np.zeros(n_words), first[:1], np.log(np.diff(first).clip(1e-2))])
    m, v = np.zeros_like(param), np.zeros_like(param)
    for step in range(1, steps + 1):
        w, gaps = param[:n_words], np.exp(param[n_words + 1:])
        cuts = np.concatenate([[-40.0], param[n_words] + np.concatenate([[0.0], np.cumsum(gaps)]), [40.0]])
        score = np.bincount(rows, w[words], n)
        above, below = _sigmoid(cuts[grade + 1] - score), _sigmoid(cuts[grade] - score)
        p = np.maximum(above - below, 1e-12)
        d_score = above + below - 1
        d_cut = np.bincount(grade + 1, above * (1 - above) / p, levels + 2) - np.bincount(grade, below * (1 - below) / p, levels + 2)
        tails = np.cumsum(d_cut[1:-1][::-1])[::-1]  # a gap moves all later thresholds
        slope = -np.concatenate([np.bincount(words, d_score[rows], n_words), tails[:1], tails[1:] * gaps]) / n
        slope[:n_words] += ridge * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        param -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return param[:n_words], param[n_words] + np.concatenate([[0.0], np.cumsum(np.exp(param[n_words + 1:]))])


def distinct_words(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``words``, the distinct lower-cased words of ``text``."""

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set(_WORD.findall(t.lower()))) if t else [])

    return docs.select(*keep, found("text").alias("words"))


def fit_severity(docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000, max_words: int = 3_000, seed: int = 11) -> SeverityModel:
    """Learn severity grades 0 to 3 from documents labelled toxic or not.

    The labels don't say how toxic a text is. A clean text has grade 0; a toxic one has grade
    1, 2 or 3 if it holds up to 2, up to 5 or more different words that are typical for toxic
    texts (in at least three, and ten times as frequent as among clean ones). The features are
    the ``max_words`` most telling of these words; ordinary words have no weight, so a long
    text doesn't hide its toxic passages. At most about
    ``max_training_rows`` labelled documents are used, drawn by a hash of their id. Null
    labels are ignored. Without both kinds of label every text gets grade 0.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = max(1, known.count())
    share = int(min(1.0, max_training_rows / total) * 1_000_000)
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # bounded by max_training_rows
    held = distinct_words(texts, "doc_id", "toxic").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    size = {r["toxic"]: r["count"] for r in held.groupBy("toxic").count().collect()}
    if not size.get(0) or not size.get(1):
        return SeverityModel({}, np.array([40.0]))
    held_words = held.select("row", F.explode("words").alias("word"), "toxic")
    counts = held_words.groupBy("word").agg(
        (F.sum("toxic") / size[1]).alias("bad"), (F.sum(1 - F.col("toxic")) / size[0]).alias("good"), F.count(F.lit(1)).alias("n")
    )
    typical = counts.where("n >= 3 AND bad > 10 * good")
    words = typical.orderBy(F.desc(F.col("bad") - F.col("good")), "word").limit(max_words).toPandas()
    number = held.sparkSession.createDataFrame(
        [(w, i) for i, w in enumerate(words["word"])], "word string, i int"
    )
    features = held_words.join(F.broadcast(number), "word").select("row", "i").toPandas()
    rows = held.select("row", "toxic").toPandas().sort_values("row")
    at = np.searchsorted(rows["row"].to_numpy(), features["row"].to_numpy())
    word = features["i"].to_numpy(np.int64)
    marks = np.bincount(at, minlength=len(rows))
    grade = np.where(rows["toxic"].to_numpy() > 0, 1 + (marks > 2) + (marks > 5), 0).astype(np.int64)
    present, grade = np.unique(grade, return_inverse=True)
    weights, thresholds = fit_cumulative_link(at, word, grade, len(words))
    return SeverityModel(dict(zip(words["word"], weights.tolist())), thresholds)


def grade_documents(docs: DataFrame, model: SeverityModel, toxic_from: float = 0.2) -> DataFrame:
    """doc_id, severity (expected grade), p_toxic and toxic (p_toxic of ``toxic_from`` or more).

    The default is low because toxic texts are rare among the labelled ones: without any
    typical word p_toxic is a few hundredths, and a single telling word lifts it over 0.2.

    A null or empty text, or one without known words, gets the grade of a text without marks.
    Equal texts get equal grades; repeated rows stay; other columns are ignored.
    """
    graded = docs.select("doc_id", model.column(F.col("text")).alias("_g"))
    return graded.select("doc_id", "_g.severity", "_g.p_toxic", (F.col("_g.p_toxic") >= toxic_from).alias("toxic"))


def without_toxic(docs: DataFrame, model: SeverityModel, toxic_from: float = 0.2) -> DataFrame:
    """``docs`` without the texts that the model finds toxic."""
    return docs.where(model.column(F.col("text"))["p_toxic"] < toxic_from)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The severity of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return grade_documents(docs, fit_severity(docs, read_table(spark, folder, "labels")))
