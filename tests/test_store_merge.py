"""The transcript store after merging fetch batches in any order, with replays,
equals the store computed from the whole fetch log in one pass."""

import pytest
from pyspark.sql import functions as F

from scribeflow.operators import transcripts as T
from scribeflow.plans import upserts
from scribeflow.tables import Tables


def _one_pass(responses):
    objects = T.parse_bodies(responses).where(F.col("parsed"))
    newest = F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "body"))
    return objects.groupBy("transcript_id").agg(
        newest.alias("l"), F.count_distinct("fetched_at", "body").alias("fetches")
    ).select("transcript_id", "l.fetched_at", "l.body", "fetches")


def _batches(responses):
    week = F.date_trunc("week", F.col("fetched_at"))
    starts = [r[0] for r in responses.select(week.alias("w")).distinct().orderBy("w").collect()]
    return [(str(i), responses.where(week == F.lit(w))) for i, w in enumerate(starts)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_store_merge_order_and_replay(spark, scratch, which, request):
    responses = Tables(spark, request.getfixturevalue(which)).responses
    batches = _batches(responses)
    assert len(batches) >= 2
    want = _one_pass(responses)

    in_order = f"{scratch}/in_order"
    for key, batch in batches:
        upserts.merge_fetch_batch(spark, in_order, batch, key)
    assert _same(upserts.read_transcript_store(spark, in_order), want)

    # Replaying the first and the last batch changes nothing.
    for key, batch in (batches[0], batches[-1]):
        upserts.merge_fetch_batch(spark, in_order, batch, key)
    assert _same(upserts.read_transcript_store(spark, in_order), want)

    reversed_order = f"{scratch}/reversed"
    for key, batch in reversed(batches):
        upserts.merge_fetch_batch(spark, reversed_order, batch, key)
    assert _same(upserts.read_transcript_store(spark, reversed_order), want)


def test_repeated_rows_across_batches_are_counted_once(spark, scratch, sf001):
    responses = Tables(spark, sf001).responses
    batches = _batches(responses)
    key, first = batches[0]
    store = f"{scratch}/store"
    upserts.merge_fetch_batch(spark, store, first, key)
    # The same fetches delivered again inside a later batch.
    upserts.merge_fetch_batch(spark, store, first.unionByName(batches[1][1]), batches[1][0])
    want = _one_pass(first.unionByName(batches[1][1]))
    assert _same(upserts.read_transcript_store(spark, store), want)
