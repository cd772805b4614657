"""The job state after merging batches of both logs in any order, with replays,
equals the outcomes decided from the whole logs in one pass."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scribeflow.operators import jobs as J
from scribeflow.plans import upserts
from scribeflow.tables import POLLS, SUBMISSIONS, Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _parts(df, n):
    return [df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == k) for k in range(n)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_any_interleaving_gives_the_same_outcomes(spark, scratch, which, request):
    t = Tables(spark, request.getfixturevalue(which))
    want = J.job_outcome(t.submissions, t.polls).select("transcript_id", "outcome", "decided_at", "error")
    subs, polls = _parts(t.submissions, 2), _parts(t.polls, 2)
    no_subs, no_polls = t.submissions.limit(0), t.polls.limit(0)
    # Polls run ahead of all submissions; one batch comes twice.
    for batch in [(no_subs, polls[1]), (subs[0], polls[0]), (subs[0], polls[0]), (subs[1], no_polls)]:
        upserts.merge_poll_batch(spark, scratch, *batch)
    assert _same(upserts.read_job_state(spark, scratch), want)
    upserts.compact_job_state(spark, scratch)
    assert _same(upserts.read_job_state(spark, scratch), want)


def test_a_later_submission_moves_the_start(spark, scratch):
    at = dt.datetime(2026, 3, 2, 12)
    first, second = ([(k, 1, at + dt.timedelta(seconds=s), "job", None)] for k, s in ((1, 0), (2, 600)))
    polls = [("job", at + dt.timedelta(seconds=s), status, None, None, at) for s, status in ((10, "completed"), (610, "error"))]
    polls = spark.createDataFrame(polls, POLLS)
    upserts.merge_poll_batch(spark, scratch, spark.createDataFrame(first, SUBMISSIONS), polls)
    assert [r.outcome for r in upserts.read_job_state(spark, scratch).collect()] == ["completed"]
    upserts.compact_job_state(spark, scratch)
    upserts.merge_poll_batch(spark, scratch, spark.createDataFrame(second, SUBMISSIONS), polls.limit(0))
    assert [r.outcome for r in upserts.read_job_state(spark, scratch).collect()] == ["error"]


def test_no_batches_and_empty_batches(spark, scratch):
    assert upserts.read_job_state(spark, scratch).isEmpty()
    upserts.merge_poll_batch(spark, scratch, spark.createDataFrame([], SUBMISSIONS), spark.createDataFrame([], POLLS))
    assert upserts.read_job_state(spark, scratch).isEmpty()
