"""Finds passages of evaluation benchmarks in training documents.

Words are lower-cased alphanumeric runs. A benchmark item is known by its
windows of ten consecutive words (a shorter item by all its words). The windows'
fingerprints go to every task as one sorted set; tasks slide over the words of
whole documents, look each window up, and compare the words themselves wherever
a fingerprint is met. Benchmarks are sent in blocks of at most ``block_bytes``
of text, each a pass over the documents, so a task's share of memory is bounded
however large the benchmark is.

A null or empty document has no words and is clean; null, empty and repeated
texts of items are harmless, and an item's id counts once per document. Passages
of an item without an id are found too; only the list of ids leaves it out.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scribeflow.llm.texts import ALPHANUMERIC, Words, annotate

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 20

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class WindowSet:
    """The windows of some benchmark items: sorted fingerprints, words and item ids."""

    def __init__(self, items: list[tuple[str | None, str]], size: int = WINDOW_WORDS):
        found: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        lengths = np.minimum(words.per_row, size)
        for length in np.unique(lengths[lengths > 0]):
            at, hashes = words.windows(int(length))
            for k, h in zip(at.tolist(), hashes.tolist(), strict=True):
                row = int(np.searchsorted(words.first, k, "right")) - 1
                if lengths[row] == length:
                    found[int(length)][h][words.text(k, int(length))].add(items[row][0])
        self.windows = {length: {h: dict(texts) for h, texts in by.items()} for length, by in found.items()}

    def lookup(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each window length a bit filter over the low bits and the sorted fingerprints."""
        out = {}
        for length, by in self.windows.items():
            hashes = np.sort(np.fromiter(by, np.uint64, len(by)))
            bits = np.zeros(1 << _FILTER_BITS, bool)
            bits[hashes & np.uint64((1 << _FILTER_BITS) - 1)] = True
            out[length] = bits, hashes
        return out


def _scanner(windows: WindowSet):
    lookup = windows.lookup()

    def scan(column: pa.Array) -> list:
        words = Words(column, ALPHANUMERIC, lower=True)
        spans: list[list] = [[] for _ in range(len(column))]
        items: list[set] = [set() for _ in range(len(column))]
        for length, (bits, known) in lookup.items():
            at, hashes = words.windows(length)
            near = np.flatnonzero(bits[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
            place = np.minimum(np.searchsorted(known, hashes[near]), len(known) - 1)
            near = near[known[place] == hashes[near]]
            rows = np.searchsorted(words.first, at[near], "right") - 1
            for k, h, row in zip(at[near].tolist(), hashes[near].tolist(), rows.tolist(), strict=True):
                ids = windows.windows[length][h].get(words.text(k, length))
                if ids:
                    first = k - int(words.first[row])
                    if spans[row] and spans[row][-1]["start"] <= first <= spans[row][-1]["end"]:
                        spans[row][-1]["end"] = max(spans[row][-1]["end"], first + length)
                    else:
                        spans[row].append({"start": first, "end": first + length})
                    items[row] |= ids - {None}
        return [words.per_row, spans, [sorted(x) for x in items]]

    return scan


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``n_words``, ``n_hit`` and the ids of the ``items`` found.

    ``benchmark`` has ``item_id`` and ``text``. ``hit_spans`` lists the word
    ranges that lie in a benchmark window, as found (ranges may overlap).
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    spark = docs.sparkSession
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_spans", SPANS), T.StructField("items", T.ArrayType(T.StringType()))]
    out = None
    for block in range(blocks):
        # Each block is a bounded part of the benchmark, so it may be sent whole.
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(WindowSet([(r.id, r.text) for r in rows], window_words))
        if out is None:
            held = docs.select(F.struct(*keep).alias("kept"), "text")
            out = annotate(held, ["kept"] + ["text"] * (blocks > 1), fields, lambda sent=sent: _scanner(sent.value))
        else:
            earlier = out.select(F.struct("kept", "text", "hit_spans", "items").alias("earlier"), "text")
            out = annotate(earlier, ["earlier"], fields, lambda sent=sent: _scanner(sent.value)).select(
                "earlier.kept",
                "earlier.text",
                "n_words",
                F.concat("earlier.hit_spans", "hit_spans").alias("hit_spans"),
                F.array_union("earlier.items", "items").alias("items"),
            )
    return out.select("kept.*", "n_words", _covered("hit_spans").alias("n_hit"), "hit_spans", "items")


def _covered(spans: str):
    """How many words lie in at least one of the spans."""
    step = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda a, s: F.struct(
            (a.n + F.greatest(F.lit(0), s.end - F.greatest(a.to, s.start))).cast("long").alias("n"),
            F.greatest(a.to, s.end).alias("to"),
        ),
    )
    return step.n


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document how many of its words lie in benchmark windows, and a digest of the items found."""
    found = find_benchmark_passages(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; all their columns stay."""
    found = find_benchmark_passages(docs.select(F.struct("*").alias("row"), "text"), benchmark, keep=("row",))
    return found.where("n_hit = 0").select("row.*")
