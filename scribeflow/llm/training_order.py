"""Writes tokenized sequences in a keyed random order as fixed-stride binary shards.

Documents are tokenized and laid end to end into sequences of equal length. A
keyed Feistel permutation with cycle-walking gives each sequence its global
slot, so the training order is a function of key and position: no shuffle table
is kept, and a run resumes at any slot. Slots are cut into ranges, one file
each, and every record has the same number of bytes: the sequence's ids as
16-bit little-endian numbers and one zero id. A reader seeks to
``slot % shard_sequences * stride`` in shard ``slot // shard_sequences``.

The number of sequences of each input partition must be known before slots can
be given, so sequences are first written to the shared work folder, numbered
within their partition. Null and empty texts add one end token; repeated rows are
all written. The last sequence of a partition is filled up with end tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scribeflow import storage
from scribeflow.llm.bpe_transducer import once
from scribeflow.llm.texts import slices
from scribeflow.llm.word_tokens import WordTokenizer

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 2048
END_ID = 1
ROUNDS = 4
_RECORD_END = "\x00\x00"


def permuted_slots(positions: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of ``range(total)`` at the given positions.

    A four-round Feistel network permutes the smallest even power of two that
    holds all positions; results at or beyond ``total`` are permuted again until
    they fall below it.
    """
    half = max(1, -(-max(total - 1, 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    slots = positions.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> np.uint64(half), slots[walking] & mask
        for k in range(ROUNDS):
            h = right + np.uint64((key * ROUNDS + k) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
            h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (h ^ h >> np.uint64(31)) & mask
        slots[walking] = left << np.uint64(half) | right
        walking = walking[slots[walking] >= total]
    return slots.astype(np.int64)


def _sequences(batches, tokenizer: WordTokenizer, length: int):
    """Blocks of whole sequences from a partition's texts, laid end to end."""
    rest = np.zeros(0, np.uint16)
    for batch in batches:
        for part in slices(batch, "text"):
            ids, starts = tokenizer.encode(part.column("text").to_pylist())
            rest = np.concatenate([rest, np.insert(ids, starts[1:], END_ID).astype("<u2")])
            whole = len(rest) // length * length
            if whole:
                yield rest[:whole].reshape(-1, length)
            rest = rest[whole:]
    if len(rest):
        yield np.pad(rest, (0, length - len(rest)), constant_values=END_ID).reshape(1, length)


def write_training_order(
    docs: DataFrame,
    tokenizer_path: str,
    out_path: str,
    key: int = 1,
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> int:
    """Writes the shards to ``out_path/shard=N`` and returns the number of sequences."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))

    def tokenizer() -> WordTokenizer:
        return once(("words", hash(sent.value)), lambda: WordTokenizer(sent.value))

    def cut(batches):
        number = 0
        for block in _sequences(batches, tokenizer(), length):
            columns = [pa.array([TaskContext.get().partitionId()] * len(block), pa.int64()), pa.array(range(number, number + len(block)), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([x.tobytes() for x in block], pa.binary())], names=["part", "number", "ids"])
            number += len(block)

    staged = storage.fresh_dir(spark, "sequences")
    texts.mapInArrow(cut, "part long, number long, ids binary").write.option("compression", "zstd").parquet(staged)
    sequences = spark.read.parquet(staged)
    # One small row per input partition.
    counts = {r.part: r.n for r in sequences.groupBy("part").agg((F.max("number") + 1).alias("n")).collect()}
    total = sum(counts.values())
    sizes = np.zeros(max(counts, default=0) + 1, np.int64)
    sizes[list(counts)] = list(counts.values())
    firsts = spark.sparkContext.broadcast(np.cumsum(sizes) - sizes)
    shards = max(1, -(-total // shard_sequences))

    def place(batches):
        for batch in batches:
            slots = permuted_slots(firsts.value[batch.column("part").to_numpy()] + batch.column("number").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots // shard_sequences), pa.array(slots), batch.column("ids")], names=["shard", "slot", "ids"])

    placed = sequences.mapInArrow(place, "shard long, slot long, ids binary")
    (
        placed.repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("ids").cast("string").alias("value"))
        .write.partitionBy("shard")
        .option("lineSep", _RECORD_END)
        .text(out_path)
    )
    return total


def read_training_order(
    spark: SparkSession, path: str, first_slot: int = 0, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES
) -> DataFrame:
    """The sequences from ``first_slot`` on: ``slot``, ``shard``, ``byte_offset`` in it, and ``ids`` (16-bit little-endian)."""
    stride = 2 * length + len(_RECORD_END)
    schema = "slot long, shard long, byte_offset long, ids binary"
    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # no input, no shards
        return spark.createDataFrame([], schema)
    files = files.where(F.col("shard") >= first_slot // shard_sequences)

    def cut(batches):
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                content = content.as_buffer()
                if content.size % stride:
                    raise ValueError(f"shard {shard} does not hold whole records")
                offsets = range(max(0, first_slot - shard * shard_sequences) * stride, content.size, stride)
                for k in range(0, len(offsets), 512):
                    some = offsets[k : k + 512]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([shard * shard_sequences + at // stride for at in some], pa.int64()),
                            pa.array([shard] * len(some), pa.int64()),
                            pa.array(some, pa.int64()),
                            pa.array([content[at : at + 2 * length].to_pybytes() for at in some], pa.binary()),
                        ],
                        names=["slot", "shard", "byte_offset", "ids"],
                    )

    return files.select("shard", "content").mapInArrow(cut, schema)
