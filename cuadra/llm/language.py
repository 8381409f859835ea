"""Naming the language of a text by hyperdimensional letter profiles."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.common import id_remainder
from cuadra.sources.tables import read_table

_SYMBOLS = 128  # 0: no letter; 1 to 26: a to z; the rest is shared by all other letters
_TABLED = 0x3000


class LetterProfiles:
    """Texts as bundles of their letter trigrams.

    Every letter has a random vector of +1 and -1. A trigram is the product of its letters'
    vectors, rotated by two places, one and none, so that order counts. A text is the sum
    over its trigrams, all in ``size`` dimensions.
    """

    def __init__(self, size: int = 1024, seed: int = 7):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (_SYMBOLS, size))
        self.size, self.places = size, [np.roll(letters, k, axis=1) for k in (2, 1, 0)]
        self.table = np.array([self._symbol(c) for c in range(_TABLED)], np.int64)

    @staticmethod
    def _symbol(code: int) -> int:
        if 97 <= code <= 122:
            return code - 96
        return 27 + code % 100 if chr(code).isalpha() else 0

    def symbols(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
        found = self.table[np.minimum(codes, _TABLED - 1)]
        far = codes >= _TABLED
        if far.any():
            other, where = np.unique(codes[far], return_inverse=True)
            found[far] = np.array([self._symbol(int(c)) for c in other])[where]
        return found

    def vectors(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """A unit vector for each text, and whether it has any letter."""
        grams, counts, letters = [], [], []
        for text in texts:
            s = self.symbols(text or "")
            letters.append(bool((s > 0).any()))
            s = np.concatenate([[0], s[(s > 0) | (np.roll(s, 1) > 0)], [0]])
            grams.append((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:])
            counts.append(len(grams[-1]))
        every = np.concatenate(grams)
        seen = np.flatnonzero(np.bincount(every, minlength=1))
        place = np.zeros(seen[-1] + 1 if len(seen) else 1, np.int64)
        place[seen] = np.arange(len(seen))
        text_of = np.repeat(np.arange(len(texts)), counts)
        table = np.bincount(text_of * len(seen) + place[every], minlength=len(texts) * len(seen)).reshape(len(texts), len(seen))
        a, b, c = self.places
        bound = a[seen // _SYMBOLS**2] * b[seen // _SYMBOLS % _SYMBOLS] * c[seen % _SYMBOLS]
        bundle = table.astype(np.float32) @ bound.astype(np.float32)
        length = np.linalg.norm(bundle, axis=1, keepdims=True)
        return bundle / np.maximum(length, 1e-9), np.array(letters)


def _slices(texts: pd.Series, most: int = 200) -> Iterator[list]:
    for at in range(0, len(texts), most):
        yield texts.iloc[at:at + most].tolist()


def learn_languages(labelled: DataFrame, max_training_rows: int = 20_000, size: int = 1024, seed: int = 7) -> dict[str, np.ndarray]:
    """A prototype for each non-null ``lang``: the sum of the vectors of its texts.

    At most about ``max_training_rows`` of the labelled texts are used, drawn by their hash.
    """
    usable = labelled.where("lang is not null and text is not null").select("lang", "text")
    share = int(min(1.0, max_training_rows / max(1, usable.count())) * 1_000_000)
    drawn = usable.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < share)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, total = LetterProfiles(size, seed), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in _slices(texts):
                    vectors, letters = profiles.vectors(part)
                    total[lang] = total.get(lang, 0) + vectors[letters].sum(axis=0, dtype=float)
        yield pd.DataFrame({"lang": list(total), "total": [t.tolist() for t in total.values()]})

    parts = drawn.mapInPandas(sums, "lang string, total array<double>").select("lang", F.posexplode("total").alias("i", "x"))
    found = parts.groupBy("lang", "i").agg(F.sum("x").alias("x")).toPandas().sort_values(["lang", "i"])
    return {lang: g["x"].to_numpy() for lang, g in found.groupby("lang") if g["x"].any()}


def language_column(text: Column, prototypes: dict[str, np.ndarray], size: int = 1024, seed: int = 7) -> Column:
    """struct(lang_pred, score): the language with the prototype of the largest cosine, and
    that cosine (0 if negative). ``und`` with score 0 for a text that is null or has no
    letter, or if no language was learned; ties go to the first language by name."""
    names = sorted(prototypes)

    @F.pandas_udf("lang_pred string, score double")
    def named(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiles = LetterProfiles(size, seed)
        known = np.array([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names]).reshape(len(names), size)
        for texts in batches:
            langs, scores = [], []
            for part in _slices(texts):
                vectors, letters = profiles.vectors(part)
                near = vectors @ known.T if names else np.zeros((len(part), 1))
                langs += [names[i] if ok and names else "und" for i, ok in zip(near.argmax(axis=1), letters)]
                scores += np.where(letters, near.max(axis=1).clip(0, 1), 0.0).tolist()
            yield pd.DataFrame({"lang_pred": langs, "score": scores})

    return named(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents whose id's CRC-32 leaves 2 when divided by 4 are held out from learning.
    """
    docs = read_table(spark, folder, "documents")
    held = (id_remainder("doc_id", 4) == 2).alias("held_out")
    prototypes = learn_languages(docs.where(id_remainder("doc_id", 4) != 2))
    return docs.select("doc_id", held, language_column(F.col("text"), prototypes).alias("_l")).select("doc_id", "held_out", "_l.*")
