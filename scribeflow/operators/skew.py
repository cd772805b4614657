"""Joins of a large per-event log to a per-key table that stay balanced when a
few keys hold a large share of the events, and left joins on keys that are
often NULL.

A job that is polled forever can hold a third of all poll rows. A plain
sort-merge join sends all of that key's rows to one task. Instead the hot keys
are found first (a heavy-hitter sketch, reading the key column only) and each is split into as many pieces as it holds average
partitions' worth of rows: its events get a piece number from a hash of the
whole row, and its per-key row is repeated once per piece. One sort-merge join
on (key, piece) then spreads the hot key over many tasks while every other key
joins as usual with piece 0.

"Hot" is relative to the partition size, not to the whole table: with P
shuffle partitions a key is hot when it holds more than ``min_pieces`` average
partitions' worth of rows (total / P each). That bounds everything that is
broadcast or repeated by the configuration, never by the data: there are fewer
than P / ``min_pieces`` hot keys, and their pieces add up to less than
P * (1 + 1 / ``min_pieces``). The piece number is a hash of the row's values,
not a random draw, so a recomputed task after an executor loss sends every row
to the same place again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this many average partitions' worth of rows.
HOT_MIN_PIECES = 2


def _shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, or its default parallelism when the
    setting is not a number."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    if value.isdigit():
        return max(int(value), 1)
    return max(df.sparkSession.sparkContext.defaultParallelism, 1)


def hot_keys(events: DataFrame, key: str, min_pieces: float = HOT_MIN_PIECES) -> dict[str, int]:
    """Keys holding more than ``min_pieces`` average shuffle partitions' worth of
    the rows of ``events``, with how many such partitions' worth each holds, rounded
    up (fewer than P / ``min_pieces`` keys for P partitions).

    Runs one job that reads the key column once: a heavy-hitter sketch of bounded
    size. Its counts are near enough, since they only steer how rows are spread.
    """
    parts = _shuffle_partitions(events)
    tracked = min(max(64 * parts, 1024), 1_000_000)
    top = F.expr(f"approx_top_k(`{key}`, {min(parts, 10_000)}, {tracked})")
    found = events.agg(top.alias("top"), F.count(F.lit(1)).alias("rows")).first()
    per_piece = max(found.rows / parts, 1)
    counts = dict(tuple(r) for r in found.top or () if r[0] is not None)
    return {k: math.ceil(n / per_piece) for k, n in counts.items() if n > per_piece * min_pieces}


def join_per_key(
    events: DataFrame,
    per_key: DataFrame,
    key: str,
    how: str = "inner",
    hot: dict[str, int] | None = None,
) -> DataFrame:
    """``events`` joined to ``per_key`` (one row per key) on ``key``, ``how`` being
    'inner' or 'left' (keep every event), with hot keys split into pieces.

    ``hot`` is :func:`hot_keys` of the events (or of a superset of them); find it
    once and pass it on where a query joins a log several times.
    """
    if hot is None:
        hot = hot_keys(events, key)
    if not hot:
        return events.join(per_key, key, how)
    pieces = F.coalesce(F.create_map(*(F.lit(x) for item in hot.items() for x in item))[F.col(key)], F.lit(1))
    piece = F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), pieces).cast("int")
    ev = events.select(*events.columns, piece.alias("_piece"))
    pk = per_key.select(*per_key.columns, F.explode(F.sequence(F.lit(0), pieces - 1)).alias("_piece"))
    return ev.join(pk, [key, "_piece"], how).drop("_piece")


def left_join_skipping_nulls(left: DataFrame, rights: list[DataFrame], key: str) -> DataFrame:
    """``left`` left-joined to each of ``rights`` (one row per key each) on ``key``;
    rows whose key is NULL bypass the joins and get NULL right-side columns.

    A NULL key matches nothing, yet a shuffle join hashes every NULL key to the
    same partition: when many rows lack the key (a vendor outage failing a third
    of all submits) one task would receive them all. The two halves read the
    same upstream shuffle output, which Spark reuses, and the keyed half joins
    every right side on one partitioning by ``key``. Pass all right sides at
    once: splitting the result of an earlier split again would plan its keyed
    half twice.
    """
    keyed = left.where(F.col(key).isNotNull())
    unkeyed = left.where(F.col(key).isNull())
    for right in rights:
        keyed = keyed.join(right, key, "left")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
        unkeyed = unkeyed.select("*", *missing)
    return keyed.unionByName(unkeyed)
