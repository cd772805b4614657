"""Scores texts for toxicity with averaged subword embeddings.

A text is the bag of the 3- to 5-byte sequences of its words, word borders
included, each hashed to an embedding. The weighted mean of the embeddings goes
into a linear softmax over the two classes. Embeddings and softmax are trained
together on a bounded sample of labelled texts. Misspelt and inflected words
share most of their sequences with known ones, so they need not have been seen.

Since the softmax is linear, each sequence's embedding folds into one number
after training; scoring adds those up over whole texts of any length. Null and
empty texts get the score of an empty bag, a low one. Labels that are null are
not learned from, and repeated labels for a document count as often as they stand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scribeflow.llm.texts import ALPHANUMERIC, annotate, column_bytes, row_sums

SIZES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 4
#: At most so many toxic texts, and twice as many others, are learned from.
SAMPLE_TOXIC = 1200
#: Subwords of fewer sampled texts would only serve to recognise those texts.
MIN_TEXTS = 4
#: Gradient steps in all; a small sample is gone through more often, up to 100 times.
STEPS = 40_000
RATE = 0.1
#: A sequence of this share of all sequences gets half the weight of a rare one.
COMMON = 2e-4
#: So many neutral subwords join every text, lest a few words decide.
NEUTRAL = 100

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _subwords(column: pa.Array):
    """For each size, the buckets of all subwords and the positions they begin at; also the rows' offsets."""
    edge = pa.scalar("\n", column.type)
    data, rows = column_bytes(pc.binary_join_element_wise(edge, column, edge, pa.scalar("", column.type)))
    data = _LOWER[data]
    outside = ~ALPHANUMERIC[data]
    data = np.where(outside, np.uint8(0x20), data).astype(np.uint32)
    n = len(data)
    border = np.where(outside, np.arange(n), n)
    border = np.append(np.minimum.accumulate(border[::-1])[::-1][1:], n)
    room = border - np.arange(n)  # bytes up to the next border
    code = np.zeros(n, np.uint32)
    found = []
    for k in range(max(SIZES)):
        code[: n - k] = code[: n - k] * np.uint32(0x01000193) + data[k:] + np.uint32(1)
        if k + 1 in SIZES:
            at = np.flatnonzero(room >= k)
            h = code[at] * np.uint32(0x85EBCA6B)
            h ^= h >> np.uint32(15)
            found.append((at, (h * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)))
    return found, rows


@dataclass
class SubwordModel:
    """What each bucket adds to the log-odds of a text's mean, the weights it is averaged with, and the bias."""

    effects: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        found, rows = _subwords(column)
        total, count = np.zeros(len(column)), np.zeros(len(column))
        for at, buckets in found:
            first = np.searchsorted(at, rows)
            total += row_sums(self.effects[buckets].astype(np.float64), first)
            count += np.diff(first)
        return 1 / (1 + np.exp(-np.clip(total / (count + NEUTRAL) + self.bias, -30, 30)))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 3) -> SubwordModel:
    """Fits embeddings and softmax to bags of (buckets, counts) by gradient steps, one text at a time."""
    rng = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    seen, texts = np.zeros(size), np.zeros(size, int)
    for buckets, counts in bags:
        seen[buckets] += counts / counts.sum()
        texts[buckets] += 1
    weights = np.where(texts >= MIN_TEXTS, COMMON / (COMMON + seen / max(len(bags), 1)), 0)
    shares = []
    for buckets, counts in bags:
        share = counts / (counts.sum() + NEUTRAL) * weights[buckets]
        shares.append(share.astype(np.float32))
    # Means are small numbers; bring a typical one to length one.
    scale = 1 / max(np.median([np.sqrt((s * s).sum()) for s in shares]) if shares else 1.0, 1e-9)
    embeddings = rng.normal(0, 0.01, (size, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 1 / np.sqrt(DIMENSIONS), (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = min(100, -(-STEPS // max(len(bags), 1)))
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        for k in rng.permutation(len(bags)):
            buckets, share = bags[k][0], shares[k] * scale
            mean = share @ embeddings[buckets]
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            back = softmax @ error
            softmax -= 0.1 * rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            embeddings[buckets] -= rate * np.outer(share, back)
    effects = embeddings @ (softmax[:, 1] - softmax[:, 0]) * weights * scale
    return SubwordModel(effects.astype(np.float32), float(bias[1] - bias[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, most: int = SAMPLE_TOXIC) -> SubwordModel:
    """A model from at most ``most`` toxic and twice as many other labelled texts that meet ``learn_from``.

    ``labels`` has ``doc_id`` and ``toxic``; ``learn_from`` is a condition on ``doc_id``.
    """
    usable = labels.where(learn_from & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(n) for k, n in ((0, 2 * most), (1, most))]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def bag(column: pa.Array) -> list:
        found, rows = _subwords(column)
        bags = []
        for row in range(len(column)):
            parts = [buckets[np.searchsorted(at, rows[row]) : np.searchsorted(at, rows[row + 1])] for at, buckets in found]
            buckets, counts = np.unique(np.concatenate(parts), return_counts=True)
            bags.append((buckets.astype("<u4").tobytes(), counts.astype("<u4").tobytes()))
        return list(zip(*bags, strict=True))

    fields = [T.StructField("buckets", T.BinaryType()), T.StructField("counts", T.BinaryType())]
    rows = annotate(sample, ["doc_id", "toxic"], fields, lambda: bag).collect()  # bounded by the sample
    rows = sorted((r for r in rows if r.buckets), key=lambda r: (r.doc_id, r.toxic, bytes(r.buckets)))
    bags = [(np.frombuffer(r.buckets, "<u4"), np.frombuffer(r.counts, "<u4")) for r in rows]
    return train(bags, np.array([r.toxic for r in rows], int))


def score_toxicity(docs: DataFrame, model: SubwordModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with the ``score`` from 0 to 1 that a text is toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, keep, [T.StructField("score", T.DoubleType())], lambda: lambda column: [sent.value.score(column)])


def _fold() -> Column:
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5))


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores all documents with a model that never sees the labels of the held-out fifth."""
    model = learn_toxicity(docs, labels, _fold() != 0)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents scored 0.5 or more; all their columns stay."""
    model = learn_toxicity(docs, labels, _fold() != 0)
    return score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model, ("row",)).where("score < 0.5").select("row.*")
