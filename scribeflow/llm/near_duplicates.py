"""Groups near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is its set of distinct five-word shingles; two are linked if the sets
overlap by 75 % or more. Signatures of 60 minima are split into 12 chunks of 5. If
two signatures differ in at most 23 minima, some chunk differs in at most one
(pigeonhole), so each chunk is indexed five times, each time without one of its
minima, and such pairs surely meet. A pair at exactly 75 % is missed with a chance
below 1 in 100,000; pairs that meet are confirmed on their full sets.

Documents with the same set are one node. Comparing all members of a bucket would
grow with its square, so first each is compared with the most central one, links
are joined to components, and then only members of different components are
compared. Most of those pairs are ruled out before any set is read: by sizes and
signatures, and because a pair has no rare shingle in common unless it is on the short
list of the nodes that hold one.
Buckets, links and components stay distributed tables in the shared work folder.

Texts of fewer than five words are one shingle. Null and empty texts, or texts
without words, are linked with nothing. Repeated rows are copies like any other.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scribeflow import storage
from scribeflow.llm.texts import Words, annotate, mix, slices

SHINGLE_WORDS = 5
PERCENT = 75
CHUNKS, CHUNK = 12, 5
#: Linked pairs differ in at most 15 of the 60 minima on average; beyond this
#: (a chance of 1 in a million at exactly 75 %) a pair is not looked at further.
MOST_APART = 31
_LOWEST_OF_FOUR = 0x111111111111111
#: Bits of the filter that tells which texts to read again, 8 MB. Beyond some
#: hundred million candidates it lets most texts pass, which costs time only.
FILTER_BITS = 1 << 26
#: Shingles of at most so many nodes are rare: all pairs of their nodes are listed.
RARE = 12
_BITS = [f"bits{k}" for k in range(4)]

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, CHUNKS * CHUNK, dtype=np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(6).integers(1, 1 << 63, (CHUNKS, CHUNK), dtype=np.uint64) | np.uint64(1)
_SALTS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)).reshape(CHUNKS, CHUNK)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle fingerprints of each text."""
    words = Words(column, lower=True)
    at, hashes = words.windows(SHINGLE_WORDS)
    cuts = np.searchsorted(at, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.per_row == size)
        if len(short):
            at, hashes = words.windows(size)
            for row, h in zip(short, hashes[np.searchsorted(at, words.first[short])], strict=True):
                sets[row] = np.array([h])
    return sets


def _node(shingles: np.ndarray) -> int:
    """A fingerprint of the whole set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each fingerprint of a sorted set, byte plane by byte plane: the first planes compress well."""
    return np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, :1:-1].T).tobytes()


def _unpacked(value: pa.BinaryScalar) -> np.ndarray:
    """The sorted 48-bit fingerprints; two different shingles of a pair agree with a chance of about 1 in 10^8 for texts of a thousand words."""
    planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(6, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, 5::-1] = planes.T
    return out.view(np.int64).ravel()


def _sign(column: pa.Array) -> list:
    out = []
    for shingles in shingle_sets(column):
        if not len(shingles):
            out.append((0, None, *[None] * 4, None))
            continue
        minima = np.concatenate([(shingles * _FACTORS[k : k + 12, None]).min(axis=1) for k in range(0, len(_FACTORS), 12)])
        minima = mix(minima)
        placed = minima.reshape(CHUNKS, CHUNK) * _PLACES
        keys = mix((placed.sum(axis=1, keepdims=True) - placed) + _SALTS)
        nibbles = (minima & np.uint64(15)).reshape(4, 15) << np.arange(0, 60, 4, dtype=np.uint64)
        bits = nibbles.sum(axis=1).astype(np.int64).tolist()
        out.append((len(shingles), _node(shingles), *bits, keys.ravel().astype(np.int64).tolist()))
    return list(zip(*out, strict=True))


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as a table in the shared folder: later steps read them back instead of computing them anew."""
    spark = df.sparkSession
    path = storage.fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _sets_of(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``node`` and full set (``shingles``) of at least the ``chosen`` documents.

    Texts are not shuffled to find the chosen ones: a filter of fixed size, sent
    to every task, tells them apart from nearly all others.
    """
    bit = chosen.select(F.pmod("doc_key", F.lit(FILTER_BITS)).alias("bit"))
    words = bit.groupBy(F.shiftright("bit", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits"))
    found = words.toArrow()
    bits = np.zeros(FILTER_BITS >> 5, np.uint32)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    sent = keyed.sparkSession.sparkContext.broadcast(bits)

    def read(batches):
        for batch in batches:
            at = batch.column("doc_key").to_numpy() % FILTER_BITS
            wanted = batch.filter(pa.array(sent.value[at >> 5] >> (at & 31).astype(np.uint32) & 1 == 1))
            for part in slices(wanted, "text"):
                sets = [s for s in shingle_sets(part.column("text")) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in sets], pa.int64()), pa.array([_packed(s) for s in sets], pa.binary())], names=["node", "shingles"]
                )

    texts = keyed.select("doc_key", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(read, "node long, shingles binary")


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and signatures leave a link possible: the minima that differ are told by the four bits kept of each."""

    def differing(x: str) -> Column:
        bits = F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))
        bits = bits.bitwiseOR(F.shiftright(bits, 1))
        bits = bits.bitwiseOR(F.shiftright(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(_LOWEST_OF_FOUR)))

    alike = 100 * F.least(f"{a}.size", f"{b}.size") >= PERCENT * F.greatest(f"{a}.size", f"{b}.size")
    return alike & (reduce(Column.__add__, map(differing, _BITS)) <= MOST_APART)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets overlap enough."""

    def check(batches):
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                one, other = _unpacked(one), _unpacked(other)
                small, large = sorted((one, other), key=len)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                common = int((large[at] == small).sum())
                keep.append(100 * common >= PERCENT * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_one = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
    both = with_one.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
    return both.select("a", "b", "one", "other").mapInArrow(check, "a long, b long")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """The ``nodes`` (2 to ``RARE``, or only one) that hold each of the shingles few nodes of ``sets`` hold."""

    def each(batches):
        for batch in batches:
            for node, shingles in zip(batch.column("node").to_pylist(), batch.column("shingles"), strict=True):
                shingles = _unpacked(shingles)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), node)), pa.array(shingles)], names=["node", "shingle"])

    met = sets.select("node", "shingles").mapInArrow(each, "node long, shingle long")
    # Frequent shingles are left out before their nodes are gathered.
    rare = met.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= RARE)
    return met.join(rare, "shingle").groupBy("shingle").agg(F.sort_array(F.collect_list("node")).alias("nodes"))


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node of its connected ``component``.

    Every round moves each node to the smallest node around it and on to that
    one's, and keeps only links between nodes that are still apart. So the links
    dwindle from round to round, and a large group is read in full only once.
    """
    levels = []
    while True:
        both = _written(links.union(links.select("b", "a")).distinct(), "links")
        if levels and both.isEmpty():
            break
        up = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("up"))
        moved = _written(up.join(up.select(F.col("node").alias("up"), F.col("up").alias("component")), "up").select("node", "component"), "components")
        levels.append(moved)
        one, other = (moved.select(F.col("node").alias(x), F.col("component").alias(f"{x}_in")) for x in "ab")
        between = both.join(one, "a").join(other, "b").select("a_in", "b_in")
        # Where a node arrived is itself a node that may have moved on.
        onward = one.select(F.col("a_in").alias("b")).distinct().join(other, "b").select("b", "b_in")
        links = between.union(onward).toDF("a", "b").where("a != b").distinct()
    found = levels[0]
    for level in levels[1:]:
        further = level.select(F.col("node").alias("component"), F.col("component").alias("further"))
        found = found.join(further, "component", "left").select("node", F.coalesce("further", "component").alias("component"))
    return found if len(levels) == 1 else _written(found, "components")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``doc_key`` (a fingerprint of id and text), ``n_shingles``, its group's ``component`` and smallest id ``component_id``."""
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    longs = T.LongType()
    fields = [T.StructField(x, longs) for x in ("n_shingles", "node", *_BITS)] + [T.StructField("keys", T.ArrayType(longs))]
    signed = _written(annotate(keyed, ["doc_id", "doc_key"], fields, lambda: _sign), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("doc_key").alias("doc_key"), F.min("n_shingles").alias("size"), *(F.min(x).alias(x) for x in _BITS)
    )
    # One copy of each set is indexed, however many there are.
    indexed = signed.join(nodes.select("doc_key"), "doc_key", "left_semi").select("node", F.explode("keys").alias("key"))
    # Counting nodes, not rows, reads the same columns as the join below, so both use one shuffle.
    shared = indexed.groupBy("key").agg(F.count("node").alias("n")).where("n > 1")
    members = _written(indexed.join(shared, "key").distinct(), "buckets")

    linked_nodes = members.select("node").distinct()
    chosen = _written(nodes.join(linked_nodes, "node", "left_semi"), "candidates")
    sets = _written(_sets_of(keyed, chosen).dropDuplicates(["node"]), "shingle-sets")
    bits = chosen.select("node", "size", F.struct(*_BITS, "size").alias("s"))

    def near(pairs: DataFrame) -> DataFrame:
        with_bits = pairs.join(bits.select(F.col("node").alias("a"), F.col("s").alias("sa")), "a")
        other = bits.select(F.col("node").alias("other"), F.col("s").alias("sb"))
        return with_bits.join(other, (F.col("b") == F.col("other")) & _may_link("sa", "sb")).select("a", "b")

    # The least changed copy meets the most others in the most buckets.
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = members.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("centre"))
    to_centre = members.join(centres, "key").select(F.col("centre.node").alias("a"), F.col("node").alias("b"))
    links = _written(_confirmed(near(to_centre.where("a != b").distinct()), sets), "links")
    groups = components(links)

    # What is left: members of one bucket that are not yet in one component.
    labelled = members.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    sizes = labelled.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    open_members = labelled.join(main.select("key", F.col("main.component").alias("main")), "key")
    open_members = _written(open_members.join(bits, "node"), "open-buckets")
    rare = _written(_rare_shingles(sets.join(open_members.select("node").distinct(), "node", "left_semi")), "rare-shingles")
    held = rare.select(F.explode("nodes").alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("rare"))
    open_members = open_members.join(held, "node", "left").withColumn("common", F.col("size") - F.coalesce("rare", F.lit(0)))
    # A pair may meet in many buckets; it is listed in the first that it shares.
    open_members = open_members.join(open_members.groupBy("node").agg(F.collect_list("key").alias("keys")), "node")
    sharing = rare.where("size(nodes) > 1").select("nodes").distinct().select(F.explode("nodes").alias("a"), "nodes")
    sharing = sharing.select("a", F.explode("nodes").alias("b")).where("a < b").distinct()
    a, b = open_members.where("component != main").alias("a"), open_members.alias("b")
    apart = (F.col("a.component") != F.col("b.component")) & ((F.col("b.component") == F.col("b.main")) | (F.col("a.node") < F.col("b.node")))
    most = F.least("a.common", "b.common")
    enough = 100 * most >= PERCENT * (F.col("a.size") + F.col("b.size") - most)
    first = F.col("a.key") == F.array_min(F.array_intersect("a.keys", "b.keys"))
    across = a.join(b, (F.col("a.key") == F.col("b.key")) & apart & enough & _may_link("a.s", "b.s") & first)
    across = across.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
    more = _confirmed(across.union(near(sharing)).distinct(), sets)
    for x in "ab":
        more = more.join(groups.withColumnRenamed("node", x), x, "left").withColumn(x, F.coalesce("component", x)).select("a", "b")
    merged = components(_written(more.where("a != b").distinct(), "links")).select(F.col("node").alias("component"), F.col("component").alias("merged"))

    grouped = signed.select("doc_id", "doc_key", "n_shingles", "node").join(groups, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node")).join(merged, "component", "left")
    grouped = grouped.withColumn("component", F.coalesce("merged", "component")).drop("merged")
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "doc_key", "n_shingles", "component", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document the size of its set, the smallest id of its group and whether it is the one to keep."""
    found = near_duplicates(docs)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one of the smallest id; all columns stay."""
    found = near_duplicates(docs)
    grouped = found.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "doc_key")).alias("kept"))
    one_each = grouped.select("kept.doc_key").union(found.where("component is null").select("doc_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_key"))
    kept = rows.join(one_each, "doc_key", "left_semi")
    has_words = F.col("row.text").rlike(r"[^\x20\x09-\x0D]")
    first_copies = kept.where(has_words).dropDuplicates(["doc_key"])
    return first_copies.union(kept.where(~F.coalesce(has_words, F.lit(False)))).select("row.*")
