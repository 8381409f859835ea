"""Token ids of whole documents in Parquet files made for selective reads."""

from __future__ import annotations

import os
import sys
import zlib
from itertools import repeat
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cuadra.llm.common import running_total
from cuadra.session import fresh_path
from cuadra.sources.tables import read_table

# Ids are repetitive, so their list column is dictionary encoded; the ascending doc_id and
# the row lengths suit the delta encodings of the second writer version. Small pages with a
# page index let a reader fetch single documents, and doc_id or n_tokens without the ids.
FILE_FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}

# How byte-level vocabularies write a space at the start of a token.
_SPACE = "\u0120"


class _Encoder:
    """Token ids, as 32-bit integers, of many texts at a time.

    A byte-level tokenizer starts a word at every single space, and only there does a token
    start with one. So the text between spaces is encoded by itself, once in a batch. A batch is
    cut at its spaces and put together again as Arrow arrays; Python sees each different piece
    once. Pieces that a batch repeats are remembered for later ones. Whenever more than ``most``
    were met since the last time, those not among them are forgotten.
    """

    def __init__(self, vocabulary: str, most: int = 200_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most, self.recent, self.older = Tokenizer.from_str(vocabulary), most, {}, {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        tokens = self.tokenizer.get_vocab()
        self.spaced = np.zeros(1 + max(tokens.values()), bool)
        self.spaced[[i for token, i in tokens.items() if token.startswith(_SPACE)]] = True

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _after_space(self, pieces: list[str]) -> Iterable[bytes]:
        """Ids of each piece with a space before it; none where white space follows that space,
        as the tokenizer's words don't simply start there."""
        even = [p for p in pieces if p and not p[0].isspace()]
        held = b"".join(self._whole([" " + " ".join(even[at:at + 50]) for at in range(0, len(even), 50)]))
        starts = (np.flatnonzero(self.spaced[np.frombuffer(held, "<u4")]) * 4).tolist()
        ids = map(held.__getitem__, map(slice, starts, [*starts[1:], len(held)]))
        return ids if len(even) == len(pieces) else map(dict(zip(even, ids)).get, pieces, repeat(b""))

    def _remembered(self, pieces: list[str], often: np.ndarray) -> list[bytes]:
        """What ``_after_space`` gives for different pieces, computed only for unknown ones.
        Of these, the ones to be met ``often`` are kept."""
        if len(self.recent) > self.most:
            self.recent, self.older = {}, self.recent
        ids = list(map(self.recent.get, pieces))
        new = []
        for i in [i for i, known in enumerate(ids) if known is None]:
            ids[i] = self.older.get(pieces[i])
            if ids[i] is None:
                new.append(i)
            else:
                self.recent[pieces[i]] = ids[i]
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            for i, found in zip(part, self._after_space([pieces[i] for i in part])):
                ids[i] = found
        self.recent.update((pieces[i], ids[i]) for i in new if often[i])
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text, then ``end_id``. A null text counts as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        # a text that spells out a special token is encoded whole
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        # one more space gives each text a last piece, whose place the end id takes
        cut = pc.split_pattern(pc.binary_join_element_wise(pc.if_else(pa.array(whole), "", texts), "", " "), " ")
        coded = cut.flatten().dictionary_encode()
        pieces, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        offsets = cut.offsets.to_numpy()
        first, last = offsets[:-1], offsets[1:] - 1

        ids = self._remembered(pieces, np.bincount(at) > 1)
        uneven = np.fromiter((not known for known in ids), bool, len(ids))[at]
        uneven[first] = uneven[last] = False
        whole |= np.logical_or.reduceat(uneven, first)
        # first pieces have no space before them; whole texts take the place of their first piece
        heads = [texts[row].as_py() if all_of_it else pieces[i] for row, (i, all_of_it) in enumerate(zip(at[first], whole))]
        at[np.repeat(whole, np.diff(offsets))] = len(ids)
        at[first] = len(ids) + 1 + np.arange(len(first))
        at[last] = len(ids) + 1 + len(first)
        parts = [*ids, b"", *self._whole(heads), np.asarray([end_id], "<u4").tobytes()]

        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))
        placed = lists.take(pa.array(at))
        return pa.ListArray.from_arrays(placed.offsets.take(pa.array(offsets)), placed.values)


def _encoder(vocabulary: str) -> _Encoder:
    """The encoder of this Python worker, which serves many tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; threads of its own only get in the way
    kept = sys.__dict__.setdefault("_token_encoders", {})
    if vocabulary not in kept:
        kept[vocabulary] = _Encoder(vocabulary)
    return kept[vocabulary]


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, rows_per_batch: int = 2000) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` in ascending doc_id order: the token ids of each whole text,
    then ``end_id``. A null text counts as empty; rows that repeat an id are all encoded."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for whole in batches:
            for at in range(0, whole.num_rows, rows_per_batch):
                batch = whole.slice(at, rows_per_batch)
                ids = encoder.encode(batch.column("text"), end_id)
                sizes = pc.list_value_length(ids).cast(pa.int64())
                done = pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, ids], ["doc_id", "n_tokens", "ids"])
                yield from (done.slice(i, 500) for i in range(0, done.num_rows, 500))  # Spark holds each whole

    ordered = docs.select(docs["doc_id"].cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encoded, "doc_id long, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode ``docs`` and write the ids below ``path``, which must be new."""
    encode_documents(docs, tokenizer_file, end_id).write.options(**FILE_FORMAT).parquet(path)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it in
    ascending doc_id order), n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at, values = ids.offsets.to_numpy(), np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"]
            )

    read = spark.read.parquet(path).select("doc_id", "ids").mapInArrow(digest, "doc_id long, n_tokens long, ids_crc32 long").checkpoint()  # the sort below reads it twice
    total = running_total(read, ["doc_id", "n_tokens", "ids_crc32"], "n_tokens", "_end")
    return total.selectExpr("doc_id", "_end - n_tokens AS start", "n_tokens", "ids_crc32")


def byte_level_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def store_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and return their index."""
    path = fresh_path(spark, "token_files", "run")
    write_token_files(docs, path, tokenizer_file or byte_level_vocabulary())
    return token_file_index(spark, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, and what reading them back gives for each."""
    return store_tokens(spark, read_table(spark, folder, "documents"))
