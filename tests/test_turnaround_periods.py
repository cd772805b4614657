"""Turnaround per period from stored summaries, on made-up jobs."""

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from scribeflow.plans import jobs, turnaround

MONDAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def check(got, rows):
    """``rows`` are (decided_at, total_s)."""
    want = {}
    for at, total in rows:
        day = at.replace(hour=0, minute=0, second=0, microsecond=0)
        for key in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("all", None)):
            want.setdefault(key, []).append(total)
    first = min(at for at, _ in rows).replace(minute=0, second=0, microsecond=0)
    found = {(r.period, None if r.period == "all" else r.starts_at.astimezone(dt.timezone.utc)): r for r in got.collect()}
    assert found.keys() == want.keys() and found["all", None].starts_at.astimezone(dt.timezone.utc) == first
    for key, totals in want.items():
        r, totals = found[key], sorted(totals)
        assert (r.jobs, r.max_s) == (len(totals), totals[-1])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = bisect.bisect_left(totals, value) + 1, bisect.bisect_right(totals, value)
            assert high >= low, "a turnaround that occurs"
            assert low - max(1, len(totals) / 100) <= q * len(totals) <= high + max(1, len(totals) / 100)


def test_periods_are_near_exact_and_summaries_replaced(spark, scratch):
    dice = random.Random(8)
    rows = [(MONDAY + dt.timedelta(seconds=dice.randrange(12 * 86400)), round(dice.expovariate(0.01), dice.choice((0, 3)))) for _ in range(30_000)]
    schema = "decided_at timestamp, total_s double"
    turnaround.store_summaries(spark.createDataFrame(rows, schema), f"{scratch}/store")
    check(turnaround.read_periods(spark, f"{scratch}/store"), rows)
    since, until = MONDAY + dt.timedelta(hours=30), MONDAY + dt.timedelta(days=8)
    check(turnaround.read_periods(spark, f"{scratch}/store", since, until), [r for r in rows if since <= r[0] < until])
    # Late polls moved jobs: the last day has none left, the day before has more.
    edge = MONDAY + dt.timedelta(days=11)
    moved = [(at - dt.timedelta(days=1) if at >= edge else at, total) for at, total in rows]
    turnaround.store_summaries(spark.createDataFrame(moved, schema), f"{scratch}/store", since=(edge - dt.timedelta(days=1)).date())
    check(turnaround.read_periods(spark, f"{scratch}/store"), moved)


def test_periods_of_the_logs(spark, odd):
    rows = [(r.decided_at.astimezone(dt.timezone.utc), r.total_s) for r in jobs.timed_jobs(spark, odd).select("decided_at", F.col("total_s")).collect()]
    check(turnaround.turnaround_periods(spark, odd), rows)
