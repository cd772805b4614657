"""Skew-safe joins equal the plain joins they replace, on small made-up rows with a hot key."""

import math

import pytest
from pyspark.sql import functions as F

from scribeflow.operators.skew import hot_keys, join_per_key, left_join_skipping_nulls


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for i in range(1200):  # one key holds 40% of all rows
        rows.append(("hot", i % 300, f"e{i % 7}"))
    for i in range(1700):
        rows.append((f"k{i % 50}", i, None if i % 11 == 0 else f"e{i}"))
    rows += [(None, 1, "no key")] * 60  # NULL keys, repeated
    rows += [("k3", 5, "dup")] * 40  # exact repeats of one row
    return spark.createDataFrame(rows, "key string, n int, note string")


@pytest.fixture(scope="module")
def per_key(spark):
    keys = ["hot"] + [f"k{i}" for i in range(0, 50, 2)] + ["never_seen"]
    return spark.createDataFrame([(k, len(k)) for k in keys], "key string, size int")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_keys_pieces(spark, events):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    got = hot_keys(events, "key")
    total = events.count()
    assert got == {"hot": math.ceil(1200 / (total / parts))}
    assert got["hot"] > 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_per_key_equals_plain_join(events, per_key, how):
    hot = hot_keys(events, "key")
    got = join_per_key(events, per_key, "key", how, hot=hot)
    _same(got.select("key", "n", "note", "size"), events.join(per_key, "key", how).select("key", "n", "note", "size"))


def test_join_per_key_default_hot(events, per_key):
    _same(join_per_key(events, per_key, "key", "left"), events.join(per_key, "key", "left"))


def test_left_join_skipping_nulls(spark, events, per_key):
    other = spark.createDataFrame([("hot", "x"), ("k1", "y"), ("k2", None)], "key string, tag string")
    got = left_join_skipping_nulls(events, [per_key, other], "key")
    want = events.join(per_key, "key", "left").join(other, "key", "left")
    cols = ["key", "n", "note", "size", "tag"]
    _same(got.select(*cols), want.select(*cols))
    assert got.where(F.col("key").isNull()).count() == 60


def scans_of(df, table):
    """How often the plan of a job reads a table."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return len([line for line in plan.splitlines() if "Relation [" in line and all(c in line for c in table)])


def test_poll_log_is_read_twice_at_most(spark, sf001):
    from scribeflow.plans import jobs, outcomes

    polls = ("polled_at", "poll_error")
    # One more read, of the key column alone, finds the hot jobs before.
    assert scans_of(jobs.job_outcome(spark, sf001), polls) == 1
    assert scans_of(outcomes.finalize_jobs(spark, sf001), polls) <= 2
    assert scans_of(jobs.ignored_polls(spark, sf001), polls) == 2
    assert scans_of(jobs.stuck_jobs(spark, sf001), polls) == 2
