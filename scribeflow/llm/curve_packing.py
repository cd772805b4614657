"""Packs documents into training sequences along a space-filling curve.

Each document's token counts, hashed by token, are projected to three
dimensions. Documents are range-sorted by the Hilbert key of that point, so
neighbours in the order resemble each other, and the order is cut into sequences
of ``length`` tokens. A document may continue in the next sequence; only the
last sequence of a partition is padded.

Tokenized documents are written once to the shared work folder, since the sort
reads them twice. Copies of one text share a key and are told apart by document
id, so they spread over partitions. A null or empty text is one end token.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scribeflow import storage
from scribeflow.llm.bpe_transducer import once
from scribeflow.llm.texts import annotate, row_sums
from scribeflow.llm.word_tokens import WordTokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
DIMENSIONS = 3
KEY_BITS = 10


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of integer points (one row per dimension) below ``2**bits``."""
    x = points.astype(np.int64)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for row in x:
            inverts = (row & q) > 0
            x[0] ^= np.where(inverts, q - 1, 0)
            swap = np.where(inverts, 0, (x[0] ^ row) & (q - 1))
            x[0] ^= swap
            row ^= swap
        q >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flips = np.zeros_like(x[0])
    q = top
    while q > 1:
        flips ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def tokenize(docs: DataFrame, tokenizer_path: str, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns with ``ids`` (16-bit little-endian, end token included) and the projected ``point``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        tokenizer = once(("words", hash(definition.value)), lambda: WordTokenizer(definition.value))
        directions = np.random.default_rng(11).normal(size=(DIMENSIONS, 1 << 16))

        def encode(column: pa.Array) -> list:
            ids, starts = tokenizer.encode(column.to_pylist())
            ids = np.insert(ids, starts[1:], END_ID)
            starts = starts + np.arange(len(starts))
            points = [row_sums(d[ids], starts) / np.diff(starts) for d in directions]
            offsets = pa.py_buffer((starts * 2).astype(np.int32).tobytes())
            packed = pa.Array.from_buffers(pa.binary(), len(column), [None, offsets, pa.py_buffer(ids.astype("<u2").tobytes())])
            return [packed, *points]

        return encode

    fields = [T.StructField("ids", T.BinaryType())] + [T.StructField(f"x{k}", T.DoubleType()) for k in range(DIMENSIONS)]
    return annotate(docs, keep, fields, start)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per piece of a document: its ``ids`` (32-bit little-endian) and where it stands.

    ``start`` counts the document's tokens before the piece, ``offset`` those of
    its sequence; ``doc_tokens`` is the whole document's count.
    """
    spark = docs.sparkSession
    path = storage.fresh_dir(spark, "tokenized")
    tokenize(docs.select(F.struct(*keep).alias("kept"), "text"), tokenizer_path, ("kept",)).write.parquet(path)
    tokenized = spark.read.parquet(path)
    axes = [f"x{k}" for k in range(DIMENSIONS)]
    spread = tokenized.agg(*(f(x).alias(f"{f.__name__}_{x}") for x in axes for f in (F.avg, F.stddev))).first()
    scale = [(spread[f"avg_{x}"] or 0.0, spread[f"stddev_{x}"] or 1.0) for x in axes]

    @F.pandas_udf("long")
    def curve_key(*point):
        # Two and a half deviations to either side fill the cube.
        cells = [(np.asarray(x) - mean) / deviation / 5 + 0.5 for x, (mean, deviation) in zip(point, scale, strict=True)]
        return pd.Series(hilbert_key(np.clip(np.stack(cells) * (1 << KEY_BITS), 0, (1 << KEY_BITS) - 1), KEY_BITS))

    order = ["curve", "tie", "ids"]
    keyed = tokenized.select("kept", "ids", curve_key(*axes).alias("curve"), F.xxhash64("kept").alias("tie"))
    schema = T.StructType(
        [tokenized.schema["kept"]]
        + [T.StructField(x, T.LongType()) for x in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())]
    )

    def fill(batches):
        sequence, offset = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            rows, found = [], []
            for row, ids in enumerate(batch.column("ids")):
                ids = np.frombuffer(ids.as_buffer(), "<u2").astype("<u4")
                at = 0
                while at < len(ids):
                    size = min(length - offset, len(ids) - at)
                    rows.append(row)
                    found.append((at, size, len(ids), sequence, offset, ids[at : at + size].tobytes()))
                    at, offset = at + size, offset + size
                    if offset == length:
                        sequence, offset = sequence + 1, 0
            columns = list(zip(*found, strict=True)) or [()] * 6
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("kept").take(pa.array(rows, pa.int64())), *arrays], names=schema.names)

    packed = keyed.repartitionByRange("curve", "tie").sortWithinPartitions(*order).select("kept", "ids").mapInArrow(fill, schema)
    return packed.select("kept.*", *schema.names[1:])


def packing_plan(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids."""
    pieces = pack_documents(docs, tokenizer_path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
