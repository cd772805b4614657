"""A hashed maximum-entropy language model with a class-factored softmax.

The chance of a word is the chance of its class after the words before it, times
the word's smoothed share of its class. Classes are told by a word's last two
bytes. The softmax over classes has a weight for each class and each hashed
feature: the word before (n-gram), the two words before together, and the words
two and three places back (skips). Tables have a fixed size, so the weights can
be sent to every task whatever the corpus.

Training goes through every training text once, in rounds. In a round each task
takes gradient steps on its share from the common weights, and the weights are
averaged, each row by how often it was used. Word counts are exact and stay
distributed: blocks of text ask for the counts of their distinct words.

Words are fingerprinted with 64 bits. Null and empty texts are one end token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scribeflow import storage
from scribeflow.llm.texts import Numbering, Words, mix, row_sums, slices

CLASSES = 32
BUCKETS = 4096
FEATURES = 4
BLOCK_BYTES = 16 << 20
ROUNDS = 2
BATCH = 8192
RATE = 0.3
_END = np.array([0x5851F42D4C957F2D], np.uint64)
_PARTS = 16

_BLOCKS = "block long, doc_id array<long>, held_out array<boolean>, tokens array<int>, codes binary, words binary, classes binary"


def _classes(words: Words) -> np.ndarray:
    """The class of each word, below ``CLASSES - 1``; the last class is the end of a text."""
    last, before = words.data[words.end - 1].astype(np.uint32), words.data[np.maximum(words.end - 2, words.start)]
    return ((last * np.uint32(769) + before * np.uint32(31)) % np.uint32(CLASSES - 1)).astype(np.uint8)


def _encode_blocks(batches):
    """Packs texts into blocks: each token is its number in the block's list of distinct words."""
    task, made = TaskContext.get().partitionId(), 0

    def fresh():
        known = Numbering()
        known.add(_END)
        return known, [_END], [np.array([CLASSES - 1], np.uint8)], [], [], [], [], 0

    known, hashes, classes, codes, ids, held, sizes, size = fresh()

    def packed():
        return pa.RecordBatch.from_arrays(
            [
                pa.array([task << 32 | made], pa.int64()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([held], pa.list_(pa.bool_())),
                pa.array([sizes], pa.list_(pa.int32())),
                *(pa.array([np.concatenate(x).tobytes()], pa.binary()) for x in (codes, hashes, classes)),
            ],
            names=["block", "doc_id", "held_out", "tokens", "codes", "words", "classes"],
        )

    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"), lower=True)
            distinct, where = np.unique(words.hash, return_index=True)
            new = known.find(distinct) < 0
            known.add(distinct[new])
            hashes.append(distinct[new])
            classes.append(_classes(words)[where[new]])
            codes.append(np.insert(known.find(words.hash), words.first[1:], 0).astype("<u4"))
            ids += part.column("doc_id").to_pylist()
            held += part.column("held_out").to_pylist()
            sizes += (words.per_row + 1).tolist()
            size += len(words.data)
            if size >= BLOCK_BYTES:
                yield packed()
                made += 1
                known, hashes, classes, codes, ids, held, sizes, size = fresh()
    if ids:
        yield packed()


class _Block:
    """A block's tokens with their classes and feature buckets."""

    def __init__(self, row: dict):
        self.row = row
        self.codes = np.frombuffer(row["codes"], "<u4")
        self.words = np.frombuffer(row["words"], np.uint64)
        self.classes = np.frombuffer(row["classes"], np.uint8)
        self.first = np.append(0, np.cumsum(np.array(row["tokens"], np.int64)))

    def batches(self, of: np.ndarray | None = None):
        """Positions, feature buckets and classes of the tokens, or of those of the marked texts."""
        count = len(self.codes)
        wanted = np.arange(count) if of is None else np.flatnonzero(np.repeat(of, np.diff(self.first)))
        place = np.arange(count) - np.repeat(self.first[:-1], np.diff(self.first))
        for at in range(0, len(wanted), BATCH):
            here = wanted[at : at + BATCH]
            back = [np.where(place[here] >= k, self.words[self.codes[here - k]], np.uint64(k)) for k in (1, 2, 3)]
            keys = np.stack([back[0], mix(back[0] * np.uint64(3) + back[1]), back[1], back[2]])
            yield here, (mix(keys) >> np.uint64(52)).astype(np.int64), self.classes[self.codes[here]]


def _chances(weights: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    logits = weights[FEATURES, 0] + sum(weights[k][buckets[k]] for k in range(FEATURES))
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _step(weights: np.ndarray, used: np.ndarray, buckets: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step on a batch of tokens."""
    error = _chances(weights, buckets)
    error[np.arange(len(classes)), classes] -= 1
    weights[FEATURES, 0] -= RATE * error.mean(axis=0)
    used[FEATURES, 0] += len(classes)
    for k in range(FEATURES):
        order = np.argsort(buckets[k].astype(np.uint16), kind="stable")
        rows, first, counts = np.unique(buckets[k][order], return_index=True, return_counts=True)
        weights[k][rows] -= RATE * np.add.reduceat(error[order], first) / np.sqrt(counts)[:, None]
        used[k][rows] += counts


def _train_round(blocks: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The average of the weights that the tasks reach, each row weighted by its use."""
    sent = blocks.sparkSession.sparkContext.broadcast(weights)
    size = weights.size // _PARTS

    def learn(batches):
        own, used = sent.value.copy(), np.zeros(weights.shape[:2], np.float32)
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                for _, buckets, classes in block.batches(~np.array(row["held_out"], bool)):
                    _step(own, used, buckets, classes)
        moved = ((own - sent.value) * used[..., None]).ravel()
        counted = np.repeat(used.ravel(), CLASSES)
        task = TaskContext.get().partitionId()
        for k in range(_PARTS):
            both = np.stack([x[k * size : (k + 1) * size] for x in (moved, counted)])
            yield pa.RecordBatch.from_pydict({"part": [k], "salt": [task % 64], "sums": [both.astype("<f4").tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(2 * size, np.float32)
        for sums in table.column("sums"):
            total += np.frombuffer(sums.as_buffer(), "<f4")
        return table.slice(0, 1).set_column(2, "sums", pa.array([total.tobytes()], pa.binary()))

    schema = "part long, salt long, sums binary"
    sums = blocks.mapInArrow(learn, schema).groupBy("part", "salt").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema)
    out = weights.copy().ravel()
    for row in sums.collect():  # the fixed-size weights, in parts
        moved, used = np.frombuffer(row.sums, "<f4").reshape(2, size)
        out[row.part * size : (row.part + 1) * size] += moved / np.maximum(used, 1)
    return out.reshape(weights.shape)


def score_texts(docs: DataFrame, held_out: Column, rounds: int = ROUNDS) -> DataFrame:
    """Scores every text with a model that learns from those not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``,
    both log10 probabilities of the whole text.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    path = storage.fresh_dir(spark, "encoded-texts")
    source.mapInArrow(_encode_blocks, _BLOCKS).write.parquet(path)
    blocks = spark.read.schema(_BLOCKS).parquet(path)

    def distinct_words(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                learned = np.repeat(~np.array(row["held_out"], bool), np.diff(block.first))
                counts = np.bincount(block.codes[learned], minlength=len(block.words))
                for at in range(0, len(counts), 1 << 16):
                    some = slice(at, at + (1 << 16))
                    n = len(counts[some])
                    yield pa.RecordBatch.from_pydict(
                        {
                            "word": block.words[some].view(np.int64),
                            "block": np.full(n, row["block"]),
                            "place": np.arange(at, at + n, dtype=np.int32),
                            "class": block.classes[some].astype(np.int32),
                            "n": counts[some],
                        }
                    )

    asked = blocks.mapInArrow(distinct_words, "word long, block long, place int, class int, n long")
    same = Window.partitionBy("word")
    counted = asked.select("*", F.sum("n").over(same).alias("count"), (F.min("block").over(same) == F.col("block")).alias("first"))
    counts_path = storage.fresh_dir(spark, "word-counts")
    counted.select("block", "place", "class", "n", "count", "first").write.parquet(counts_path)
    counted = spark.read.parquet(counts_path)
    totals = counted.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("first") & (F.col("count") > 0)).alias("v")).collect()
    in_class, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in totals:
        in_class[row["class"]], kinds[row["class"]] = row.n, row.v
    train_tokens, vocabulary = int(in_class.sum()), int(kinds.sum())

    weights = np.zeros((FEATURES + 1, BUCKETS, CLASSES), np.float32)
    weights[FEATURES, 0] = np.log((in_class + 1) / (train_tokens + CLASSES))
    for k in range(rounds):
        weights = _train_round(blocks.where(F.pmod(F.xxhash64("block"), F.lit(rounds)) == k), weights)
    sent = spark.sparkContext.broadcast(weights)

    def score(one: pa.Table, counts: pa.Table) -> pa.Table:
        out = []
        for row in one.to_pylist():
            block = _Block(row)
            known = np.zeros(len(block.words))
            known[counts.column("place").to_numpy()] = counts.column("count").to_numpy()
            share = np.log10(known + 1)
            chance = np.zeros(len(block.codes))
            for here, buckets, classes in block.batches():
                chance[here] = np.log10(_chances(sent.value, buckets)[np.arange(len(here)), classes])
            of_class = np.log10(in_class + kinds + 1)
            counted = row_sums(share[block.codes], block.first)
            n = np.diff(block.first)
            out.append(
                pa.table(
                    {
                        "doc_id": pa.array(row["doc_id"], pa.int64()),
                        "held_out": pa.array(row["held_out"], pa.bool_()),
                        "n_tokens": n,
                        "n_known": row_sums((known > 0)[block.codes], block.first),
                        "train_tokens": np.full(len(n), train_tokens),
                        "base_score": counted - n * np.log10(train_tokens + vocabulary + 1),
                        "score": counted + row_sums(chance - of_class[block.classes[block.codes]], block.first),
                    }
                )
            )
        return pa.concat_tables(out)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(counted.select("block", "place", "count").groupBy("block")).applyInArrow(score, schema)


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Scores all documents, holding out a seventh of them by a checksum of their id."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_texts(docs, F.pmod(checksum, F.lit(7)) == 2)
