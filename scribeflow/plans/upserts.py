"""Keyed state tables kept current by merging batches of the logs.

The job state is kept as the changes each batch brings: starts of jobs and
terminal polls. A merge appends its batch's changes and reads nothing; readers
decide each job from all of them, and compaction folds them into one version.
The transcript store reads its newest committed version, folds one batch in with
an idempotent rule (max / set union), and writes the next version; its set of
seen fetches only grows, so it is kept as one folder per batch, partitioned by
fetch day, and a merge touches only the days in its batch.
Applying a batch twice, or rerunning after a stop, gives the same table; a
late row only ever replaces a stored row when it wins under the same rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from ..functions.timefmt import utc_date
from ..operators import transcripts as T
from ..operators.attempts import job_starts
from ..operators.jobs import decide, is_terminal_poll
from ..storage import balanced_for_write, fresh_dir
from ..streaming.common import committed_versions, current_version, path_exists, read_current, write_batch, write_next
from ..tables import Tables

#: A change is the start of a job, or a terminal poll, which has no start.
JOB_CHANGES = StructType(
    [
        StructField("transcript_id", StringType()),
        StructField("start", TimestampType()),
        StructField("polled_at", TimestampType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
    ]
)


def merge_poll_batch(spark: SparkSession, state_dir: str, submissions: DataFrame, polls_batch: DataFrame) -> int:
    """Add one batch of submissions and polls to the job state; returns its version.

    Either log may run ahead of the other: a terminal poll of a job not yet
    submitted is kept, and a later submission that moves a job's start changes
    which polls count. So the state holds what decides a job, not the decision.
    """
    starts = job_starts(submissions).select("transcript_id", "start")
    terminal = polls_batch.where(is_terminal_poll()).select("transcript_id", "polled_at", "status", "error").distinct()
    changes = starts.unionByName(terminal, allowMissingColumns=True)
    version = current_version(spark, f"{state_dir}/changes")
    new_version = 0 if version is None else version + 1
    write_next(changes, f"{state_dir}/changes", new_version)
    return new_version


def _job_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest compacted version and all changes after it."""
    compacted = current_version(spark, f"{state_dir}/compacted")
    after = -1 if compacted is None else compacted
    paths = [f"{state_dir}/changes/v={v}" for v in committed_versions(spark, f"{state_dir}/changes") if v > after]
    if compacted is not None:
        paths.append(f"{state_dir}/compacted/v={compacted}")
    return spark.read.schema(JOB_CHANGES).parquet(*paths) if paths else spark.createDataFrame([], JOB_CHANGES)


def _latest_starts(changes: DataFrame) -> DataFrame:
    return changes.where("start is not null").groupBy("transcript_id").agg(F.max("start").alias("start"))


def compact_job_state(spark: SparkSession, state_dir: str) -> None:
    """Fold all changes so far into one version, so that readers open fewer files."""
    version = current_version(spark, f"{state_dir}/changes")
    if version is None or version == current_version(spark, f"{state_dir}/compacted"):
        return
    changes = _job_changes(spark, state_dir)
    polls = changes.where("start is null").distinct()
    write_next(_latest_starts(changes).unionByName(polls, allowMissingColumns=True), f"{state_dir}/compacted", version)


def read_job_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The outcome of every submitted job, by all batches merged so far."""
    changes = _job_changes(spark, state_dir)
    starts = _latest_starts(changes).withColumn("request_id", F.lit(None).cast("bigint"))
    polls = changes.where("start is null").withColumn("poll_error", F.lit(None).cast("string"))
    return decide(starts, polls).select("transcript_id", "outcome", "decided_at", "error")


def _weeks(df: DataFrame, ts: str) -> list:
    """The Mondays (UTC) of the weeks that ``ts`` falls in: a handful of dates; None stands for rows without a time."""
    monday = F.date_trunc("week", utc_date(F.col(ts))).cast("date")
    return [r[0] for r in df.select(monday.alias("w")).distinct().orderBy("w").collect()]


def _of_week(df: DataFrame, ts: str, monday) -> DataFrame:
    """The rows of one week, by a time range that file statistics can prune."""
    if monday is None:
        return df.where(F.col(ts).isNull())
    first, end = (F.lit(f"{day} 00:00:00+00:00").cast("timestamp") for day in (monday, monday + timedelta(days=7)))
    return df.where((F.col(ts) >= first) & (F.col(ts) < end))


def _weekly_slices(df: DataFrame, ts: str) -> Iterator[DataFrame]:
    """Arrival batches: the rows of each week of ``ts``."""
    for monday in _weeks(df, ts):
        yield _of_week(df, ts, monday)


def job_state_upsert_to(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Merge both logs week by week into the job state: polls by arrival, submissions by their time."""
    t = Tables(spark, data_dir)
    for monday in sorted({*_weeks(t.polls, "received_at"), *_weeks(t.submissions, "submitted_at")}, key=str):
        merge_poll_batch(spark, state_dir, _of_week(t.submissions, "submitted_at", monday), _of_week(t.polls, "received_at", monday))
    return read_job_state(spark, state_dir)


def job_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_state_upsert_to(spark, data_dir, fresh_dir(spark, "job_state"))


# --------------------------------------------------------------------------------------
# Transcript store
# --------------------------------------------------------------------------------------

STORE = StructType(
    [
        StructField("transcript_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

SEEN = StructType(
    [
        StructField("transcript_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("body_hash", StringType()),
        StructField("batch", StringType()),
        StructField("fetch_date", DateType()),
    ]
)
SEEN_KEY = ["transcript_id", "fetched_at", "body_hash", "fetch_date"]


def merge_fetch_batch(spark: SparkSession, store_dir: str, fetches: DataFrame, batch_key: str) -> int:
    """Fold one batch of fetches into the transcript store; returns the new version.

    Unusable bodies go to the quarantine (one folder per batch, replaced on a
    rerun). The store keeps the newest JSON-object body per transcript; the set
    of distinct fetch rows seen (by body hash) is kept beside it for counting.
    The batch is parsed once and kept for the three writes that read it.

    The seen set only ever grows, so each batch appends its own folder (replaced
    on a rerun) holding the rows no other batch holds. A repeated row has the
    same fetched_at, hence the same UTC fetch day, so the check against earlier
    batches reads only the fetch-day partitions the batch touches: a merge
    costs the size of its batch, not of the set.
    """
    parsed = T.parse_bodies(fetches).persist()
    try:
        return _merge_parsed_fetches(spark, store_dir, parsed, batch_key)
    finally:
        parsed.unpersist()


def _merge_parsed_fetches(spark: SparkSession, store_dir: str, parsed: DataFrame, batch_key: str) -> int:
    bad = parsed.select("transcript_id", "fetched_at", "body", T.body_problem(parsed).alias("reason"))
    write_batch(bad.where(F.col("reason").isNotNull()), f"{store_dir}/quarantine", batch_key)

    version = current_version(spark, f"{store_dir}/latest")
    old_latest = read_current(spark, f"{store_dir}/latest", STORE)
    objects = parsed.where(F.col("parsed")).select("transcript_id", "fetched_at", "body")
    _append_seen(spark, f"{store_dir}/seen", objects, batch_key)
    newest = F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "body"))
    latest = (
        old_latest.unionByName(objects)
        .groupBy("transcript_id")
        .agg(newest.alias("n"))
        .select("transcript_id", F.col("n.fetched_at").alias("fetched_at"), F.col("n.body").alias("body"))
    )
    new_version = 0 if version is None else version + 1
    write_next(latest, f"{store_dir}/latest", new_version)
    return new_version


def _read_seen(spark: SparkSession, seen_dir: str) -> DataFrame:
    if not path_exists(spark, seen_dir):
        return spark.createDataFrame([], SEEN)
    return spark.read.schema(SEEN).option("basePath", seen_dir).parquet(seen_dir)


def _append_seen(spark: SparkSession, seen_dir: str, objects: DataFrame, batch_key: str) -> None:
    rows = (
        objects.select("transcript_id", "fetched_at", F.sha2("body", 256).alias("body_hash"))
        .withColumn("fetch_date", utc_date(F.col("fetched_at")))
        .distinct()
    )
    # The batch's fetch days: a handful of dates, bounded by the time the batch spans.
    days = [r[0] for r in rows.select("fetch_date").distinct().collect()]
    earlier = _read_seen(spark, seen_dir).where(F.col("fetch_date").isin(days) & (F.col("batch") != F.lit(batch_key)))
    fresh = rows.join(earlier.select(*SEEN_KEY), SEEN_KEY, "left_anti")
    balanced_for_write(fresh, "fetch_date").write.mode("overwrite").partitionBy("fetch_date").parquet(
        f"{seen_dir}/batch={batch_key}"
    )


def read_transcript_store(spark: SparkSession, store_dir: str) -> DataFrame:
    latest = read_current(spark, f"{store_dir}/latest", STORE)
    counts = _read_seen(spark, f"{store_dir}/seen").groupBy("transcript_id").agg(
        F.count_distinct("fetched_at", "body_hash").alias("fetches")
    )
    return latest.join(counts, "transcript_id").select("transcript_id", "fetched_at", "body", "fetches")


def transcript_store_upsert_to(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Merge the fetch log week by week of fetched_at into the transcript store."""
    responses = Tables(spark, data_dir).responses
    for i, batch in enumerate(_weekly_slices(responses, "fetched_at")):
        merge_fetch_batch(spark, store_dir, batch, str(i))
    return read_transcript_store(spark, store_dir)


def transcript_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcript_store_upsert_to(spark, data_dir, fresh_dir(spark, "transcript_store"))
