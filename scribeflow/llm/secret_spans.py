"""Finds secrets in texts: known forms by pattern, others by how random they look.

Three patterns catch assignments to words like ``token``, access keys and long
hexadecimal strings. Beyond them, every unbroken string of 20 or more key
characters is scored by two first-order Markov models of characters, one of
random strings and one of ordinary identifiers; a high log-likelihood ratio marks
a ``random`` span. All documents are searched for strings to learn from: those
inside pattern matches are labelled random, the others ordinary, and a bounded
sample is drawn from each of the two, so that rare secrets are learned from too.

Null and empty texts have no spans. With no labelled random string in any document
only the patterns apply. Positions count code points; texts are read whole.
"""

from __future__ import annotations

import heapq
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scribeflow import storage
from scribeflow.llm.texts import annotate

#: Kinds of spans with their pattern, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = [*PATTERNS, "random"]
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Strings of each label that the models learn from, and how much of a longer one.
SAMPLE_STRINGS = 10_000
SAMPLE_CHARACTERS = 1000
#: A string so many spreads above the ordinary median is not ordinary.
ORDINARY_SPREADS = 5
TRAINING_PASSES = 5
PAIR_PRIOR = 20

SPANS = T.ArrayType(
    T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())])
)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the known forms, by start and then in the order of ``PATTERNS``."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _other_strings(text: str, spans: list) -> list[tuple[int, int]]:
    """Candidate strings that touch none of the spans."""
    found = (m.span() for m in _CANDIDATE.finditer(text))
    return [(a, b) for a, b in found if not any(a < end and start < b for start, end, _ in spans)]


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of each character after each other one, and the mean ratio from which a string counts as random."""

    ratios: np.ndarray
    threshold: float

    @staticmethod
    def _codes(string: str) -> np.ndarray:
        return np.frombuffer(string.encode("ascii"), np.uint8)

    def score(self, string: str) -> float:
        codes = self._codes(string)
        return float(self.ratios[codes[:-1], codes[1:]].mean())

    @classmethod
    def train(cls, strings: list[str], random: list[bool]) -> RandomnessModel | None:
        """Learns from labelled strings, of which the ordinary ones may hold secrets of unknown form.

        Strings far above the ordinary median are taken out of the ordinary ones
        and the models learned anew, until none is left. The threshold lies
        between the medians of both labels; the ordinary spread is taken below
        the median, where unknown secrets do not show.
        """
        if not any(random):
            return None
        labels = np.array(random, bool)
        codes = [cls._codes(string) for string in strings]
        ordinary = ~labels
        for _ in range(TRAINING_PASSES):
            model = cls(cls._likely(codes, labels) - cls._likely(codes, ordinary), 0.5)
            if labels.all():
                break
            scores = np.array([model.ratios[c[:-1], c[1:]].mean() for c in codes])
            (low, middle), (low_random, middle_random) = (np.quantile(scores[x], [0.16, 0.5]) for x in (~labels, labels))
            spread, spread_random = middle - low + 0.05, middle_random - low_random + 0.05
            between = (middle * spread_random + middle_random * spread) / (spread + spread_random)
            cut = float(min(middle + ORDINARY_SPREADS * spread, between))
            model.threshold = max(0.5, cut)
            before, ordinary = ordinary, ~labels & (scores <= cut)
            if (before == ordinary).all():
                break
        return model

    @staticmethod
    def _likely(codes: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
        """Log-likelihood of each character after each other one; rare pairs lean on how common the second character is."""
        counts = np.zeros((128, 128))
        for k in np.flatnonzero(chosen):
            np.add.at(counts, (codes[k][:-1], codes[k][1:]), 1)
        common = counts.sum(axis=0) + 1
        counts += PAIR_PRIOR * common / common.sum()
        return np.log(counts / counts.sum(axis=1, keepdims=True))


def _rank(string: str) -> tuple[int, str]:
    return zlib.crc32(string.encode("ascii")), string


def learn_randomness(docs: DataFrame, most: int = SAMPLE_STRINGS) -> RandomnessModel | None:
    """Trains on at most ``most`` random and as many ordinary strings, drawn by checksum from all documents."""
    spark = docs.sparkSession

    def draw(batches):
        drawn = {True: set(), False: set()}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                drawn[True].update(m[0][:SAMPLE_CHARACTERS] for a, b, _ in spans for m in re.finditer(r"[A-Za-z0-9+/_=-]{16,}", text[a:b]))
                drawn[False].update(text[a:b][:SAMPLE_CHARACTERS] for a, b in _other_strings(text, spans))
                for label, strings in drawn.items():
                    if len(strings) > 2 * most:
                        drawn[label] = set(heapq.nsmallest(most, strings, key=_rank))
        for label, strings in drawn.items():
            lowest = heapq.nsmallest(most, strings, key=_rank)
            yield pa.RecordBatch.from_arrays([pa.array(lowest, pa.string()), pa.array([label] * len(lowest), pa.bool_())], names=["s", "random"])

    path = storage.fresh_dir(spark, "key-strings")
    docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(draw, "s string, random boolean").write.parquet(path)
    strings, labels = [], []
    for label in (True, False):
        found = spark.read.schema("s string, random boolean").parquet(path).where(F.col("random") == label).select("s").distinct()
        rows = found.orderBy(F.crc32(F.col("s").cast("binary")), "s").limit(most).collect()
        strings += [r.s for r in rows]
        labels += [label] * len(rows)
    return RandomnessModel.train(strings, labels)


def find_secrets(docs: DataFrame, model: RandomnessModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``secrets`` (start, end, kind, in order) and ``redacted``, the text with those masked."""

    def scan(column: pa.Array) -> list:
        out = []
        for text in column.to_pylist():
            spans = pattern_spans(text)
            if model:
                more = [(a, b, "random") for a, b in _other_strings(text, spans) if model.score(text[a:b]) > model.threshold]
                spans = sorted(spans + more, key=lambda s: (s[0], KINDS.index(s[2]))) if more else spans
            pieces, at = [], 0
            for start, end, kind in spans:
                if end > at:
                    pieces += [text[at:start] if start > at else "", f"[{kind}]" if start >= at else ""]
                    at = end
            out.append(([dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans], "".join([*pieces, text[at:]]) if spans else text))
        return list(zip(*out, strict=True))

    return annotate(docs, keep, [T.StructField("secrets", SPANS), T.StructField("redacted", T.StringType())], lambda: scan)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each known form, a digest of those, and all spans."""
    found = find_secrets(docs, learn_randomness(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    known = F.filter("secrets", lambda s: s.kind != "random")
    kinds = F.transform("secrets", lambda s: s.kind)
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def with_secrets_masked(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret replaced by its kind in brackets; ``n_chars`` follows the text, null texts stay null."""
    model = learn_randomness(docs)
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"), model, ("row",))
    masked = F.when(F.col("row.text").isNotNull(), F.col("redacted"))
    changed = {"text": masked, "n_chars": F.when(F.size("secrets") > 0, F.length("redacted").cast("long")).otherwise(F.col("row.n_chars"))}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
