"""Turnaround of finished jobs for any period, answered from stored hourly summaries.

An hour's summary holds the number of its jobs, the longest turnaround and a
quantile sketch (KLL). Sketches of many hours merge into one of the same size and
error, so a year costs a few thousand small rows and the logs aren't read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date, utc_hour
from ..storage import fresh_dir
from ..tables import columns
from .jobs import timed_jobs

#: Size of a sketch: ranks are off by about 0.1 %, and up to so many jobs by nothing.
SKETCH_SIZE = 2000
_DAY = 86_400_000_000


def hourly_summaries(jobs: DataFrame) -> DataFrame:
    """One summary for each UTC hour in which jobs (``decided_at``, ``total_s``) were decided."""
    sketch = F.expr(f"kll_sketch_agg_double(total_s, {SKETCH_SIZE})")
    hours = jobs.groupBy(utc_hour(F.col("decided_at")).alias("hour")).agg(F.count("*").alias("jobs"), F.max("total_s").alias("max_s"), sketch.alias("sketch"))
    return hours.withColumn("day", utc_date(F.col("hour")))


def store_summaries(jobs: DataFrame, store: str, since: dt.date | None = None) -> None:
    """Replace the stored summaries of all days, or of those from ``since`` on, by those of ``jobs``.

    Run it again from the earliest day that late polls may have changed; a day that
    lost all its jobs is emptied.
    """
    spark = jobs.sparkSession
    fresh = hourly_summaries(jobs)
    if since is None:
        fresh.write.mode("overwrite").partitionBy("day").parquet(store)
        return
    fresh = fresh.where(F.col("day") >= F.lit(since))
    # One small value for each stored day.
    days = [r.day for r in spark.read.parquet(store).where(F.col("day") >= F.lit(since)).select("day").distinct().collect()]
    nothing = spark.createDataFrame([(d,) for d in days], "day date").select(
        *(F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in ("hour", "jobs", "max_s", "sketch")), "day"
    )
    fresh.unionByName(nothing).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def read_periods(spark: SparkSession, store: str, since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Turnaround per UTC day, per week from Monday on and in all, of jobs decided in whole
    hours from ``since`` to before ``until``; only stored summaries are read."""
    schema = columns("hour timestamp, jobs long")
    hours = spark.read.schema(schema.add("max_s", "double").add("sketch", "binary")).parquet(store).where("jobs > 0")
    if since is not None:
        hours = hours.where(F.col("hour") >= F.lit(since))
    if until is not None:
        hours = hours.where(F.col("hour") < F.lit(until))
    day = F.expr(f"unix_micros(hour) div {_DAY}")
    periods = F.array(
        F.struct(F.lit("day").alias("period"), F.timestamp_micros(day * _DAY).alias("starts_at")),
        # The first day of the epoch was a Thursday.
        F.struct(F.lit("week").alias("period"), F.timestamp_micros((day - F.pmod(day + 3, F.lit(7))) * _DAY).alias("starts_at")),
        F.struct(F.lit("all").alias("period"), F.lit(None).cast("timestamp").alias("starts_at")),
    )
    each = hours.select("*", F.inline(periods))
    merged = each.groupBy("period", "starts_at").agg(
        F.min("hour").alias("first"), F.sum("jobs").alias("jobs"), F.max("max_s").alias("max_s"), F.expr("kll_merge_agg_double(sketch)").alias("sketch")
    )
    at = F.expr("kll_sketch_get_quantile_double(sketch, array(0.5D, 0.9D, 0.99D))")
    found = merged.withColumn("at", at)
    return found.select("period", F.coalesce("starts_at", "first").alias("starts_at"), "jobs", "max_s", *(F.col("at")[i].alias(p) for i, p in enumerate(("p50", "p90", "p99"))))


def turnaround_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_dir(spark, "turnaround-summaries")
    store_summaries(timed_jobs(spark, data_dir), store)
    return read_periods(spark, store)
