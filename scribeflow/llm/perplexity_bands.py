"""Quality rules with a character n-gram model and perplexity bands per language.

Spark counts all four-character sequences of the corpus over a folded alphabet
of 48 symbols, so a model never holds more than 48^4 entries. A sequence counts
once in each stretch of 256 bytes it occurs in: repetitive junk then says little
about what text looks like. An interpolated modified Kneser-Ney model is built
from those counts and kept as sorted arrays of n-gram keys with their values.
Where several characters share a symbol, the counts of byte pairs say how likely
each of them is after the byte before it, so every script and sign is told apart.
Each document's perplexities, by character and by word, are then compared with
bands of its language: text far above a band is noise, text far below it is
boilerplate or repetition. A band is set from the quartiles of each source of the
language, by their median over the sources, so that one large source of noise
does not decide what is usual.

Null and empty texts have no words and fail the base rules. Documents without a
language share one band. Repeated documents are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scribeflow import storage
from scribeflow.llm.texts import NOT_SPACE, Words, annotate, byte_table, column_bytes, mix, row_sums, slices

ALPHABET = 48
ORDER = 4
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STRETCH = 256
#: A band reaches this many interquartile ranges beyond the quartiles, and
#: further for documents of fewer than BAND_WORDS words, whose means vary more.
BAND_RANGES = 3.0
BAND_WORDS = 200
#: Sources with fewer documents in a language have no quartiles of their own and share theirs.
SOURCE_DOCUMENTS = 20

_SYMBOL_BYTES = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_NOT_NEWLINE = ~byte_table((0x0A, 0x0A))


def _folded_alphabet() -> np.ndarray:
    """Byte to symbol: letters stay apart, capitals, digits and rare signs are grouped."""
    table = np.zeros(256, np.int64)
    table[0x21:0x7F] = 30 + np.arange(0x21, 0x7F) % 4
    table[0x61:0x7B] = 1 + np.arange(26)
    table[0x41:0x5B] = 27
    table[0x30:0x3A] = 28
    table[0x0A] = 29
    table[ord(".")], table[ord(",")] = 34, 35
    table[0x80:0xC0] = 36 + np.arange(0x40) % 11
    table[0xC0:] = 47
    return table


_FOLD = _folded_alphabet()


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the four-symbol sequences that end at each byte, and the rows' offsets; texts begin after blanks."""
    data, rows = column_bytes(column)
    folded = _FOLD[data]
    codes = folded.copy()
    starts = rows[:-1][np.diff(rows) > 0]
    for back in range(1, ORDER):
        earlier = np.zeros(len(data), np.int64)
        earlier[back:] = folded[:-back] if back < len(data) else 0
        for k in range(back):
            at = starts + k
            earlier[at[at < len(data)]] = 0
        codes += earlier * ALPHABET**back
    return codes, rows


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each byte with the one before it, and the rows' offsets; texts begin after a zero byte."""
    data, rows = column_bytes(column)
    before = np.zeros(len(data), np.int64)
    before[1:] = data[:-1]
    before[rows[:-1][np.diff(rows) > 0]] = 0
    return before * 256 + data, rows


def _in_stretches(docs: DataFrame, codes_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], size: int) -> DataFrame:
    """In how many stretches of all texts each code (``gram``), of ``size`` at most, occurs (``n``)."""

    def run(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                codes, _ = codes_of(part.column(0))
                keys = np.sort(np.arange(len(codes)) // STRETCH * size + codes)
                keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
                np.add.at(counts, keys % size, 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], names=["gram", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def count_grams(docs: DataFrame) -> DataFrame:
    """In how many stretches of all texts each folded four-character sequence (``gram``) occurs (``n``)."""
    return _in_stretches(docs, _grams, ALPHABET**ORDER)


def count_pairs(docs: DataFrame) -> DataFrame:
    """In how many stretches of all texts each pair of bytes (``gram``) occurs (``n``)."""
    return _in_stretches(docs, _pairs, 256**2)


def pair_bits(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The cost in bits of telling a byte from the others of its symbol, given the byte before it; 0 where it has a symbol of its own."""
    seen = np.zeros(256**2)
    seen[pairs] = counts
    seen = seen.reshape(256, 256)
    member = (_FOLD[:, None] == np.arange(ALPHABET)).astype(np.float64)
    anywhere = seen.sum(0) + 1
    share = anywhere / (anywhere @ member)[_FOLD]
    # The more different bytes followed, the more weight goes to what is usual anywhere.
    unseen = ((seen > 0) @ member + 1)[:, _FOLD]
    return -np.log2((seen + unseen * share) / ((seen @ member)[:, _FOLD] + unseen)).astype(np.float32).ravel()


@dataclass
class KneserNey:
    """Sorted n-gram keys of each order with their discounted shares, and the weight each context leaves to the next lower order."""

    keys: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> KneserNey:
        order = np.argsort(grams)
        keys, values = grams[order], counts[order]
        model = cls([], [], [], [])
        for n in range(ORDER, 0, -1):
            seen = [max(int((values == k).sum()), 1) for k in range(1, 5)]
            y = seen[0] / (seen[0] + 2 * seen[1])
            cuts = np.clip([0, *(k - (k + 1) * y * seen[k] / seen[k - 1] for k in (1, 2, 3))], 0, [0, 0.95, 1.95, 2.95])
            cut = cuts[np.minimum(values, 3)]
            contexts, inverse = np.unique(keys // ALPHABET, return_inverse=True)
            total = np.bincount(inverse, values)
            model.keys.append(keys)
            model.shares.append((values - cut) / total[inverse])
            model.contexts.append(contexts)
            model.weights.append(np.bincount(inverse, cut) / total)
            # Lower orders count the different symbols that a sequence follows.
            keys, values = np.unique(keys % ALPHABET ** (n - 1), return_counts=True)
        return model

    def bits(self) -> np.ndarray:
        """The cost in bits of every four-symbol sequence's last symbol, given the first three."""
        lower = np.full(1, 1 / ALPHABET)
        for n in range(1, ORDER + 1):
            keys, shares, contexts, weights = (x[ORDER - n] for x in (self.keys, self.shares, self.contexts, self.weights))
            left = np.ones(ALPHABET ** (n - 1))
            left[contexts] = weights
            own = np.tile(lower, ALPHABET) if n > 1 else np.repeat(lower, ALPHABET)
            own *= np.repeat(left, ALPHABET)
            own[keys] += shares
            lower = own
        return -np.log2(lower).astype(np.float32)


def _repeats(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks the entries whose fingerprint occurs more than once in their row; the first of each is marked 1, later ones 2."""
    keys = mix(hashes ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(len(keys), np.int8)
    marks[order[:-1][same]] = 1
    marks[order[1:][same]] = 2
    return marks


def _measures(bits: np.ndarray, within: np.ndarray):
    def measure(column: pa.Array) -> list:
        words = Words(column)
        characters = (words.data & 0xC0) != 0x80
        in_words = NOT_SPACE[words.data]
        lines = Words(column, _NOT_NEWLINE)
        has_word = np.add.reduceat(np.append(in_words, False).astype(np.int64), lines.start) if len(lines) else np.zeros(0)
        real = np.flatnonzero(has_word)
        line_row = lines.row[real]
        later = _repeats(line_row, lines.hash[real]) == 2
        at, hashes = words.windows(3)
        twice = at[_repeats(words.row[at], hashes) > 0]
        repeated = np.zeros(len(words), bool)
        for k in range(3):
            repeated[twice + k] = True
        codes, rows = _grams(column)
        cost = row_sums(bits[codes].astype(np.float64) + within[_pairs(column)[0]], rows)
        return [
            words.per_row,
            row_sums(characters & in_words, rows),
            row_sums(_SYMBOL_BYTES[words.data], rows),
            np.bincount(line_row[later], minlength=len(column)),
            row_sums(repeated, words.first),
            cost / np.maximum(np.diff(rows), 1),
            cost / np.maximum(words.per_row, 1),
        ]

    return measure


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BITS = ["byte_bits", "word_bits"]


def measure_quality(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """The ``keep`` columns with word, symbol and repetition counts, and the mean bits a byte and a word cost under the corpus model."""
    counts = count_grams(docs).toPandas()  # at most ALPHABET**ORDER rows
    model = KneserNey.from_counts(counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))
    pairs = count_pairs(docs).toPandas()  # at most 256**2 rows
    within = pair_bits(pairs["gram"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64))
    sent = docs.sparkSession.sparkContext.broadcast((model, within))
    fields = [T.StructField(x, T.LongType()) for x in MEASURES] + [T.StructField(x, T.DoubleType()) for x in BITS]
    return annotate(docs, keep, fields, lambda: _measures(sent.value[0].bits(), sent.value[1]))


def language_bands(measured: DataFrame) -> DataFrame:
    """The lower and upper quartile of each of ``BITS`` by ``band_lang``: medians over its sources, weighted by the root of their size."""
    sizes = measured.groupBy(F.col("lang").alias("size_lang"), F.col("source").alias("size_source")).agg(F.count("*").alias("size"))
    sized = measured.join(sizes, F.col("lang").eqNullSafe(F.col("size_lang")) & F.col("source").eqNullSafe(F.col("size_source")))
    large = F.col("size") >= SOURCE_DOCUMENTS
    by_source = sized.groupBy(F.col("lang").alias("band_lang"), large.alias("large"), F.when(large, F.col("source")).alias("band_source")).agg(
        F.ceil(F.sum(1 / F.sqrt("size"))).alias("weight"), *(F.percentile_approx(x, [0.25, 0.75], 10000).alias(x) for x in BITS)
    )
    medians = [F.array(*(F.percentile(F.col(x)[k], 0.5, F.col("weight")) for k in (0, 1))).alias(f"{x}_quartiles") for x in BITS]
    return by_source.groupBy("band_lang").agg(*medians)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per document its measures, perplexity, the band of its language and whether it is ``kept``.

    Documents without a column ``source`` count as one source.
    """
    spark = docs.sparkSession
    path = storage.fresh_dir(spark, "quality-measures")
    sourced = docs if "source" in docs.columns else docs.withColumn("source", F.lit(None).cast("string"))
    measure_quality(sourced, ("doc_id", "lang", "source")).write.parquet(path)
    measured = spark.read.parquet(path).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    )
    bands = language_bands(measured.where(~F.col("base_failed")))
    wider = F.sqrt(F.greatest(F.lit(1.0), BAND_WORDS / F.greatest("n_words", F.lit(1))))
    columns, inside = [], ~F.col("base_failed")
    for x in BITS:
        low, high = F.col(f"{x}_quartiles")[0], F.col(f"{x}_quartiles")[1]
        reach = BAND_RANGES * (high - low) * wider
        inside &= F.coalesce(F.col(x).between(low - reach, high + reach), F.lit(False))
        name = x.replace("_bits", "_perplexity")
        columns += [F.pow(F.lit(2.0), v).alias(name + end) for v, end in ((F.col(x), ""), (low - reach, "_low"), (high + reach, "_high"))]
    banded = measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    return banded.select("doc_id", *MEASURES, "base_failed", inside.alias("kept"), *columns)
