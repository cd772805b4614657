"""How many requests the gateway holds open at once, for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.attempts import latest_submission
from ..operators.jobs import POLL_BOUND_SECONDS, job_outcome
from ..tables import Tables
from .jobs import JOB_OUTCOME_CTE

#: Requests that one gateway instance serves at a time.
REQUESTS_PER_INSTANCE = 80

_SECOND = 1_000_000
_HOUR = 3600 * _SECOND


def open_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each accepted request was open: from ``opened`` to before ``closed``, in microseconds."""
    t = Tables(spark, data_dir)
    accepted = latest_submission(t.submissions).where("submit_error IS NULL AND transcript_id IS NOT NULL")
    jobs = job_outcome(t.submissions, t.polls).select("transcript_id", "start", "decided_at")
    held = accepted.select("request_id", "transcript_id").join(jobs, "transcript_id").join(t.requests.select("request_id", "received_at"), "request_id")
    closed = F.coalesce(F.unix_micros("decided_at"), F.unix_micros("start") + POLL_BOUND_SECONDS * _SECOND)
    return held.select(F.unix_micros("received_at").alias("opened"), closed.alias("closed")).where("closed > opened")


def open_per_hour(intervals: DataFrame) -> DataFrame:
    """Per UTC hour the requests open at some instant of it, and the most at one instant.

    A sweep over time adds 1 where a request opens and takes 1 where it closes. The
    running sum is built in steps, instants of a second, seconds of an hour, hours
    of a day, each with what the steps before it add up to. So no window holds more
    rows than its span of the calendar has instants, however many requests there are,
    and a request costs two rows however long it stays open.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("opened").alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
            F.struct(F.col("closed").alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes")),
        )
    )
    instants = intervals.select(ends.alias("e")).groupBy("e.at").agg(F.sum("e.opens").alias("opens"), F.sum("e.closes").alias("closes"))
    change = F.col("opens") - F.col("closes")

    second = F.expr(f"`at` div {_SECOND}")
    running = F.sum(change).over(Window.partitionBy("second").orderBy("at"))
    seconds = instants.withColumn("second", second).withColumn("running", running).groupBy("second").agg(
        F.sum("opens").alias("opens"),
        F.sum(change).alias("change"),
        F.max("running").alias("top"),
        F.sum(F.when(F.col("at") % _HOUR == 0, F.col("closes"))).alias("closes_first"),
    )

    before = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    since_hour = F.coalesce(F.sum("change").over(before), F.lit(0))
    hours = seconds.withColumn("hour", F.expr("second div 3600")).withColumn("top", since_hour + F.col("top")).groupBy("hour").agg(
        F.sum("opens").alias("opens"),
        F.sum("change").alias("change"),
        F.max("top").alias("top"),
        F.coalesce(F.sum("closes_first"), F.lit(0)).alias("closes_first"),
    )

    # Hours without any event still have the requests that stay open through them.
    span = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("hour")).join(hours, "hour", "left").withColumn("day", F.expr("hour div 24"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = calendar.groupBy("day").agg(F.coalesce(F.sum("change"), F.lit(0)).alias("change"))
    days = days.select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("days_before"))
    before = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    held = calendar.join(days, "day").withColumn("held", F.col("days_before") + F.coalesce(F.sum("change").over(before), F.lit(0)))
    still_open = F.col("held") - F.coalesce("closes_first", F.lit(0))
    return held.select(
        F.timestamp_micros(F.col("hour") * _HOUR).alias("hour"),
        (still_open + F.coalesce("opens", F.lit(0))).alias("requests"),
        F.greatest(still_open, F.col("held") + F.col("top")).alias("peak"),
    ).where("requests > 0")


def open_requests_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests held open per UTC hour, their peak, and the gateway instances that takes."""
    instances = F.ceil(F.col("peak") / REQUESTS_PER_INSTANCE).cast("int")
    return open_per_hour(open_intervals(spark, data_dir)).withColumn("instances", instances)


OPEN_REQUESTS_HOURLY_SQL = "WITH " + JOB_OUTCOME_CTE + """,
latest AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY submitted_at DESC, submission_id DESC) AS rn
  FROM job_submissions),
held AS (
  SELECT r.received_at AS opened, COALESCE(o.decided_at, o.start + INTERVAL 300 SECOND) AS closed
  FROM latest l JOIN outcomes o USING (transcript_id) JOIN transcription_requests r USING (request_id)
  WHERE l.rn = 1 AND l.submit_error IS NULL AND closed > opened),
hours AS (
  SELECT opened, closed, unnest(generate_series(time_bucket(INTERVAL 1 HOUR, opened), closed - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
  FROM held),
instants AS (SELECT DISTINCT hour, greatest(opened, hour) AS t FROM hours),
counted AS (SELECT i.hour, i.t, count(*) AS n FROM instants i JOIN held h ON h.opened <= i.t AND h.closed > i.t GROUP BY ALL)
SELECT hour, (SELECT count(*) FROM hours h WHERE h.hour = c.hour) AS requests, max(n) AS peak, CAST(ceil(max(n) / 80) AS INTEGER) AS instances
FROM counted c GROUP BY hour
"""
