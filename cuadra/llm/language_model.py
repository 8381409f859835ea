"""Scoring texts with a backoff n-gram model walked as an automaton."""

from __future__ import annotations

from itertools import chain
from math import nan
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.common import id_remainder
from cuadra.sources.tables import read_table

END = "\n"  # no word holds white space


def tokens(text: str | None) -> list[str]:
    """The words of a text with A-Z lower-cased, then one end."""
    # bytes, unlike str, know only ASCII white space and ASCII case
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return b"\n".join([*words, b""]).decode("utf-8", "surrogatepass").split("\n")[:-1] + [END]


class _WordKeys(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit keys of longer n-grams, from those of their start and their last word."""
    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def _squeezed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all their lowest bytes first, then all the next ones."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _numbers(squeezed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(squeezed), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def text_blocks(docs: DataFrame, learns: Column, size: int) -> DataFrame:
    """``docs`` in blocks of about ``size`` bytes of text, one compressed row each, stored so
    that a block holds the same texts whenever it is read."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            total = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
            starts = np.unique(total // size, return_index=True)[1].tolist()
            for start, end in zip(starts, [*starts[1:], len(total)]):
                block, sink = batch.slice(start, end - start), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))) as out:
                    out.write_batch(block)
                yield pa.RecordBatch.from_arrays([pa.array([block.nbytes]), pa.array([sink.getvalue().to_pybytes()])], ["size", "texts"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    return rows.mapInArrow(packed, "size long, texts binary").withColumn("block", F.monotonically_increasing_id()).checkpoint()


class Block:
    """The n-grams of a block's texts.

    ``ngrams[k]`` holds the sorted keys of its different n-grams of k + 1 tokens, ``which[k]``
    for each token the place there of the n-gram that it ends. A text's first token follows an
    end and ends no n-gram of three: its place is -1. Of the keys of n-grams of two and three
    tokens only the first ``key_bits`` bits are kept.
    """

    def __init__(self, packed: bytes, keys: _WordKeys, key_bits: int) -> None:
        self.ids, learns, lengths, words = [], [], [], []
        whole = pa.ipc.open_stream(packed).read_next_batch()
        for batch in (whole.slice(at, 500) for at in range(0, whole.num_rows, 500)):
            lines = [tokens(text) for text in batch.column("text").to_pylist()]
            lengths += map(len, lines)
            words.append(np.fromiter(map(keys.__getitem__, chain.from_iterable(lines)), np.uint64))
            self.ids += batch.column("doc_id").to_pylist()
            learns += batch.column("learns").to_pylist()
        self.starts = np.r_[0, np.cumsum(lengths)]
        self.learned = np.repeat(learns, lengths)
        word = np.concatenate(words)
        first = self.starts[:-1]
        before = np.r_[word[:1], word[:-1]]
        before[first] = keys[END]
        pair = _joined(before, word)
        self.inner = np.ones(len(word), bool)
        self.inner[first] = False
        three = _joined(np.r_[pair[:1], pair[:-1]], word)[self.inner]
        self.ngrams, self.which = [], []
        kept = np.uint64((1 << 64) - (1 << (64 - key_bits)))
        for key in (word, pair & kept, three & kept):
            different, place = np.unique(key, return_inverse=True)
            self.ngrams.append(different)
            self.which.append(place)
        places = np.full(len(word), -1)
        places[self.inner] = self.which[2]
        self.which[2] = places

    def counts(self, k: int) -> np.ndarray:
        """How often the texts to learn from hold each of ``ngrams[k]``."""
        learned = self.which[k][self.learned]
        return np.bincount(learned[learned >= 0], minlength=len(self.ngrams[k]))


def count_ngrams(blocks: DataFrame, bits: int, key_bits: int) -> DataFrame:
    """``(block, size, range, n, tokens, distinct)``: for each block and size of n-gram, how
    often the other blocks' texts to learn from hold each of its n-grams, in the order of their
    keys. Most are in no other block, so that ``n`` compresses well.

    Keys are dealt into ``2 ** bits`` ranges. Each block sends an n-gram once, with its own
    count, so that a very common one is sent no more often than there are blocks. ``tokens`` and ``distinct`` add up to all tokens learned and the different ones.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = _WordKeys()
        for batch in batches:
            for name, packed in zip(batch.column("block").to_pylist(), batch.column("texts")):
                block = Block(packed.as_py(), keys, key_bits)
                for k, ngrams in enumerate(block.ngrams):
                    ranges, starts = np.unique(ngrams >> np.uint64(64 - bits), return_index=True)
                    parts = zip(np.split(ngrams, starts[1:]), np.split(block.counts(k), starts[1:])) if len(ranges) else ()
                    sides = [(_squeezed(np.diff(part, prepend=np.uint64(0))), _squeezed(n)) for part, n in parts]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ranges), name)), pa.array(np.full(len(ranges), k, np.int32)), pa.array(ranges.astype(np.int64)),
                         pa.array([steps for steps, _ in sides], pa.binary()), pa.array([n for _, n in sides], pa.binary())],
                        ["block", "size", "range", "steps", "n"],
                    )

    def summed(rows: pa.Table) -> pa.Table:
        ngrams = [np.cumsum(_numbers(steps.as_py())) for steps in rows["steps"]]
        different, place = np.unique(np.concatenate(ngrams), return_inverse=True)
        own = np.concatenate([_numbers(n.as_py()) for n in rows["n"]])
        total = np.bincount(place, own, len(different)).astype(np.int64)
        replies = [_squeezed(part) for part in np.split(total[place] - own, np.cumsum([*map(len, ngrams)])[:-1])]
        words = rows["size"][0].as_py() == 0
        once = np.arange(rows.num_rows) == 0  # the sums stand in one row
        return rows.select(["block", "size", "range"]).append_column("n", pa.array(replies, pa.binary())).append_column(
            "tokens", pa.array(once * (int(total.sum()) if words else 0))
        ).append_column("distinct", pa.array(once * (int((total > 0).sum()) if words else 0)))

    rows = blocks.select("block", "texts").mapInArrow(sent, "block long, size int, range long, steps binary, n binary")
    return rows.groupBy("size", "range").applyInArrow(summed, "block long, size int, range long, n binary, tokens long, distinct long")


class Automaton:
    """The part of the model that a block's texts can reach.

    A state is the one or two tokens last read. Reading a token follows the arc of the n-gram
    that it completes. If no text to learn from holds that n-gram, the failure arc leads to the
    state with one token less, at a price, and the token is tried again there. Without any
    context every token has an arc.

    An n-gram's probability mixes its share of its context with that after the shorter context.
    The shorter one weighs (1 + n / a) ** -b, where n counts the context: all for an unseen
    context, ever less for a common one. So the probabilities after each context add up to one.
    """

    def __init__(self, block: Block, counts: list[np.ndarray], total: int, distinct: int, mix: tuple[tuple[float, float], ...]) -> None:
        chance = (counts[0] + 0.5) / (total + 0.5 * (distinct + 1))
        self.arcs, self.fails = [np.log10(chance)], []
        self.end = int(block.which[0][-1])  # the last text's last token
        for k, (a, b) in enumerate(mix, 1):
            ends_at = np.zeros(len(block.ngrams[k]), np.int64)  # a place in the texts where each n-gram ends
            places = np.flatnonzero(block.which[k] >= 0)
            ends_at[block.which[k][places]] = places
            context = block.which[k - 1][ends_at - 1]
            if k == 1:
                context = np.where(block.inner[ends_at], context, self.end)
            shorter = (1 + counts[k - 1] / a) ** -b
            share = counts[k] / np.maximum(counts[k - 1][context], 1)
            chance = (1 - shorter[context]) * share + shorter[context] * chance[block.which[k - 1][ends_at]]
            self.arcs.append(np.where(counts[k] > 0, np.log10(chance), np.nan))  # not a number: no arc
            self.fails.append(np.log10(shorter))

    def read(self, block: Block) -> Iterator[float]:
        """The log10 probability of each text of ``block``, read from left to right."""
        (one, two, three), (leave_word, leave_pair) = (map(np.ndarray.tolist, side) for side in (self.arcs, self.fails))
        for start, end in zip(block.starts[:-1], block.starts[1:]):
            total, last, last_pair = 0.0, self.end, None  # a text starts in the state of an end
            for word, pair, triple in zip(*(places[start:end].tolist() for places in block.which)):
                score = nan if last_pair is None else three[triple]
                if score != score:
                    if last_pair is not None:
                        total += leave_pair[last_pair]
                    score = two[pair]
                    if score != score:
                        total += leave_word[last] + one[word]
                        score = 0.0
                total += score
                last, last_pair = word, pair
            yield total


def score_texts(
    docs: DataFrame, learns: Column, mix: tuple[tuple[float, float], ...] = ((1.0, 0.1), (0.5, 0.2)), block_bytes: int = 8 << 20
) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from the rows where ``learns`` holds.

    The model has all n-grams of up to three tokens, however rare, so it grows with the corpus.
    No task holds it whole: texts are taken in blocks of ``block_bytes``, and each block fetches
    the counts of its own n-grams, from which it builds the automaton that reads its texts.
    N-grams of two and three tokens travel as hashes, longer for larger corpora, so that fewer
    than one in a million is taken for another.
    ``mix`` holds the a and b of `Automaton` for contexts of one and of two tokens.

    Returns doc_id, n_tokens (words and one end), n_known (of them seen in learning),
    train_tokens, base_score (each token by itself, counts raised by one half) and score
    (the model's). A null text is an empty one: just an end. A row with a null ``learns`` is not
    learned from. Equal texts score alike, repeated rows stay, an empty table gives an empty
    result, other columns are ignored. A very long text makes a block of its own. Without texts
    to learn from no token is known.
    """
    blocks = text_blocks(docs, learns, block_bytes)
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    key_bits = min(64, size.bit_length() + 18)
    counts = count_ngrams(blocks, max(3, (size // block_bytes).bit_length()), key_bits).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = _WordKeys()
        for batch in batches:
            for packed, replies in zip(batch.column("texts"), batch.column("replies")):
                block = Block(packed.as_py(), keys, key_bits)
                parts: list[list[bytes]] = [[], [], []]
                for reply in replies.as_py():
                    parts[reply["size"]].append(_numbers(reply["n"]))
                known = [block.counts(k) + np.concatenate([np.zeros(0, np.int64), *part]) for k, part in enumerate(parts)]
                model = Automaton(block, known, total, distinct, mix)
                starts, words = block.starts, block.which[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.ids, pa.int64()), pa.array(np.diff(starts)), pa.array(np.add.reduceat((known[0] > 0)[words].astype(np.int64), starts[:-1])),
                     pa.array(np.add.reduceat(model.arcs[0][words], starts[:-1])), pa.array(model.read(block), pa.float64())],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    replies = counts.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("size", "range", "n"))).alias("replies"))
    scored = blocks.join(replies, "block").select("texts", "replies").mapInArrow(
        walked, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(int(total)).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of four fifths of them.

    Documents whose id's CRC-32 leaves 1 when divided by 5 are held out from learning.
    """
    held_out = id_remainder("doc_id", 5) == 1
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
