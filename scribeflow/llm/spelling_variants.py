"""Groups the spelling variants of a corpus' vocabulary: words one edit apart.

A word is a run of Latin letters (A-Z and U+00C0 to U+00FF, A-Z lower-cased) with
at least ``MIN_LENGTH`` letters and ``MIN_COUNT`` occurrences. Two words are near
if one inserted, deleted or replaced letter turns one into the other. A word's
form is its most frequent near word, if that is ``FORM_RATIO`` times as frequent.

The search scans the sorted vocabulary. Words that share a prefix are a range of
it, so the edit matrix row of that prefix is computed once and reused by the whole
range; the common prefixes of neighbours say where ranges split. Of a row only the
band within one edit matters: the prefix with a replaced letter and the prefix
with an added one. A range whose prefix needs more edits is skipped.

One edit leaves the first or the last half of a word as it was. Words are dealt to
buckets by each half, and each bucket's list is scanned from the shared half on
(backwards if that is the last one). Buckets hold distinct words, however often
those occur, and a scan takes near-linear time.

Null texts have no words; repeated rows count each time; only the text is read. An
empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow import storage

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH, MIN_COUNT, FORM_RATIO = 7, 2, 10
#: Distinct words that a task counts, and words that it scans or asks for, at a time.
_COUNTED, _SCANNED, _ASKED = 400_000, 100_000, 50_000
_SCANNED_BYTES = 1 << 24


def ascii_lower(text: str) -> str:
    """``text`` with only A-Z lower-cased."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame) -> DataFrame:
    """The vocabulary: each ``word`` and its number of occurrences ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    found.update(w for w in RUN.findall(ascii_lower(text.as_py())) if len(w) >= MIN_LENGTH)
                if len(found) >= _COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _buckets(vocabulary: DataFrame) -> DataFrame:
    """Each word in the buckets where it can meet the words near it.

    ``size`` is the length of the shorter word of a pair: a word's own length or,
    as the longer one, one less. ``shared`` is the length of the half in common.
    """
    length = F.length("word")
    sizes = F.filter(F.array(length, length - 1), lambda s: s >= MIN_LENGTH)
    sized = vocabulary.select("word", "n", F.explode(sizes).alias("size")).withColumn("front", F.expr("size div 2").cast("int"))
    first = F.struct(F.lit(False).alias("backwards"), F.col("front").alias("shared"), F.expr("left(word, front)").alias("half"))
    last = F.struct(F.lit(True).alias("backwards"), (F.col("size") - F.col("front")).alias("shared"), F.expr("right(word, size - front)").alias("half"))
    dealt = sized.select("word", "n", "size", F.explode(F.array(first, last)).alias("b"))
    return dealt.select(F.xxhash64("size", "b.backwards", "b.half").alias("bucket"), "word", "n", "size", "b.backwards", "b.shared")


class SortedList:
    """Words sorted by bucket, each bucket by its words' letters, and the ranges that share a prefix."""

    def __init__(self, letters: np.ndarray, bucket: np.ndarray):
        width = letters.shape[1]
        differ = letters[1:] != letters[:-1]
        common = np.where(differ.any(1), differ.argmax(1), width)
        self.letters = letters
        self.common = np.concatenate([[-1], np.where(bucket[1:] == bucket[:-1], common, -1)])
        self.levels: dict[int, tuple] = {}

    def level(self, depth: int) -> tuple[np.ndarray, ...]:
        """First words of the ranges that share ``depth`` letters and of those that share one
        more, where each range's parts begin among these, their last letters, and keys to find one by range and letter."""
        if depth in self.levels:
            return self.levels[depth]
        starts, below = np.flatnonzero(self.common < depth), np.flatnonzero(self.common <= depth)
        children = np.searchsorted(below, np.append(starts, len(self.letters)))
        letter = self.letters[below, depth].astype(np.int64)
        level = starts, below, children, letter, np.repeat(np.arange(len(starts)), np.diff(children)) << 8 | letter
        if depth < 32:
            self.levels[depth] = level
        return level

    def near(self, words: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ``words`` and list entries that share ``shared`` letters and then need one
        replaced or one added letter. Numbers are positions in the list."""
        letters, found = self.letters, [(np.zeros(0, np.int64),) * 2]
        # Ranges within one edit: the word that asks, the range, and how many letters the range's prefix has more.
        word, node, extra = (np.zeros(0, np.int64) for _ in range(3))
        for depth in range(int(shared.min(initial=letters.shape[1])), letters.shape[1]):
            starts, below, children, letter, keys = self.level(depth)
            # After its edit a range must go on as the word does; a letter of 0 ends both.
            wanted = letters[word, depth - extra].astype(np.int64)
            at = np.minimum(np.searchsorted(keys, node << 8 | wanted), len(keys) - 1)
            kept = keys[at] == (node << 8 | wanted)
            ended = kept & (wanted == 0)
            found.append((word[ended], below[at[ended]]))
            kept &= wanted != 0
            # The word's own prefix needs no edit yet, so each other letter that follows it may be the edit.
            own = words[(shared <= depth) & (letters[words, depth - 1] != 0)]
            home = np.searchsorted(starts, own, "right") - 1
            many = children[home + 1] - children[home]
            ends = np.cumsum(many)
            child = np.arange(many.sum()) - np.repeat(ends - many - children[home], many)
            asks = np.repeat(own, many)
            other = (letter[child] != 0) & (letter[child] != letters[asks, depth])
            child, asks = child[other], asks[other]
            replaced = letters[asks, depth] != 0
            word = np.concatenate([word[kept], asks[replaced], asks])
            node = np.concatenate([at[kept], child[replaced], child])
            extra = np.concatenate([extra[kept], np.zeros(int(replaced.sum()), np.int64), np.ones(len(asks), np.int64)])
        return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _scan(bucket: np.ndarray, words: list[bytes], count: np.ndarray, size: np.ndarray, backwards: np.ndarray, shared: np.ndarray):
    """Per word with near words in these buckets: its number, how many, and the number of the best."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    plain = np.array(words)
    turned = np.array([w[::-1] if b else w for w, b in zip(words, backwards.tolist(), strict=True)], f"S{int(length.max()) + 2}")
    order = np.lexsort((turned, bucket))
    letters = turned[order].view(np.uint8).reshape(len(words), -1)
    listed = SortedList(letters, bucket[order])
    asking = np.flatnonzero(length[order] == size[order])
    pairs = []
    for at in range(0, len(asking), _ASKED):
        word, near = listed.near(asking[at : at + _ASKED], shared[order][asking[at : at + _ASKED]])
        # Pairs that share both halves are found by their first one alone.
        a, b = order[word], order[near]
        twice = backwards[a].copy()
        half = size[a] - shared[a]
        for k in range(int(half.max(initial=0))):
            twice &= (k >= half) | (letters[word, np.maximum(length[a] - 1 - k, 0)] == letters[near, np.maximum(length[b] - 1 - k, 0)])
        a, b = a[~twice], b[~twice]
        longer = length[b] > length[a]
        pairs.append((np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.zeros(0, np.int64),) * 2
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(plain, kind="stable")] = np.arange(len(words))
    best = np.lexsort((rank[b], -count[b], a))
    a, b = a[best], b[best]
    first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])) if len(a) else a
    return a[first], np.diff(np.append(first, len(a))), b[first]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Parts of each word's near words: ``word``, how many (``n_near``), and the best one (``near``, ``near_n``).

    A word's parts name different near words; a word without any has no part.
    """
    columns = ["bucket", "n", "size", "backwards", "shared"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scanned(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            # Words of similar length together, so that a long one doesn't widen the matrix of all.
            width = np.ceil(np.log2(np.maximum(rows.column("size").to_numpy(), 31) + 1))
            for w in np.unique(width):
                yield scanned_alike(rows.filter(pa.array(width == w)))

        def scanned_alike(rows: pa.Table) -> pa.RecordBatch:
            arrays = [rows.column(c).to_numpy() for c in columns]
            words = [w.encode("latin-1") for w in rows.column("word").to_pylist()]
            word, many, near = _scan(arrays[0], words, *arrays[1:])
            text = rows.column("word").combine_chunks()
            return pa.RecordBatch.from_arrays(
                [text.take(pa.array(word)), pa.array(many, pa.int64()), text.take(pa.array(near)), pa.array(arrays[1][near], pa.int64())],
                names=["word", "n_near", "near", "near_n"],
            )

        held, rows = [], 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            rows += len(batch)
            if rows >= _SCANNED or sum(b.nbytes for b in held) >= _SCANNED_BYTES:
                # The last bucket may go on in the next batch.
                table = pa.Table.from_batches(held)
                bucket = table.column("bucket").to_numpy()
                whole = int(np.searchsorted(bucket, bucket[-1]))
                if whole:
                    yield from scanned(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
                    rows = len(table) - whole
        if rows:
            yield from scanned(pa.Table.from_batches(held))

    dealt = _buckets(vocabulary).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(run, "word string, n_near long, near string, near_n long")


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = storage.fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the vocabulary with its occurrences ``n``, its ``form`` (null if none) and
    that one's count ``form_n``, the last form reached from it (``root``), and ``n_near``."""
    vocabulary = _saved(word_counts(docs), "vocabulary")
    parts = near_words(vocabulary).select("word", F.lit(0).cast("long").alias("n"), "n_near", F.struct((-F.col("near_n")).alias("less"), "near").alias("best"))
    alone = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(parts.schema["best"].dataType).alias("best"))
    words = alone.union(parts).groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    has_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    words = _saved(
        words.select("word", "n", "n_near", F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")),
        "spelling-forms",
    )
    return words.join(_roots(words), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(words: DataFrame) -> DataFrame:
    """The last form of each word that has one.

    Each form is ``FORM_RATIO`` times as frequent as the word before, so the most
    frequent word bounds the length of a chain; each join doubles the steps taken.
    """
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    steps = math.log(max(most / MIN_COUNT, 1), FORM_RATIO)
    for _ in range(math.ceil(math.log2(steps + 1))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = _saved(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return links
