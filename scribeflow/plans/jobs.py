"""Job-side jobs: submissions, status polls and the terminal state of each job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import errors as E
from ..functions.text import nullif_empty
from ..functions.timefmt import seconds_between, utc_date, utc_hour
from ..operators import jobs as J
from ..operators.skew import hot_keys, join_per_key
from ..operators.attempts import job_starts, latest_submission as latest_submission_op
from ..tables import Tables


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """job_outcome with start and the request of the latest submission."""
    t = Tables(spark, data_dir)
    return J.job_outcome(t.submissions, t.polls)


def job_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal state of every submitted job under the 300-second polling bound."""
    return outcomes(spark, data_dir).select("transcript_id", "outcome", "decided_at", "error")


def status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = Tables(spark, data_dir).polls
    return polls.select(
        "transcript_id",
        "polled_at",
        "status",
        J.status_class(F.col("status"), F.col("poll_error")).alias("class"),
    )


def poll_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.poll_stats(Tables(spark, data_dir).polls)


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct poll rows with the job's latest submission time and offsets."""
    t = Tables(spark, data_dir)
    starts = job_starts(t.submissions).select("transcript_id", F.col("start").alias("submitted_at"))
    df = join_per_key(J.distinct_polls(t.polls), starts, "transcript_id", "left", hot=hot_keys(t.polls, "transcript_id"))
    return df.select(
        "transcript_id",
        "polled_at",
        "status",
        "error",
        "poll_error",
        "received_at",
        "submitted_at",
        seconds_between(F.col("polled_at"), F.col("submitted_at")).alias("offset_s"),
        seconds_between(F.col("received_at"), F.col("polled_at")).alias("lag_s"),
    )


def failure_message(spark: SparkSession, data_dir: str) -> DataFrame:
    df = outcomes(spark, data_dir).where(F.col("outcome").isin("error", "timeout"))
    msg = F.when(F.col("outcome") == "timeout", F.lit(E.MSG_TIMEOUT)).otherwise(
        E.job_failure_message(F.col("error"))
    )
    return df.select("transcript_id", "outcome", msg.alias("message"))


def timed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue time and run time of every decided job whose request is known, and when it was decided."""
    t = Tables(spark, data_dir)
    done = outcomes(spark, data_dir).where(F.col("outcome").isin(J.TERMINAL_STATUSES))
    req = t.requests.select("request_id", "received_at")
    df = done.join(req, "request_id")
    queue = seconds_between(F.col("start"), F.col("received_at"))
    run = seconds_between(F.col("decided_at"), F.col("start"))
    return df.select(
        "transcript_id",
        "request_id",
        "outcome",
        queue.alias("queue_s"),
        run.alias("run_s"),
        (queue + run).alias("total_s"),
        "decided_at",
    )


def job_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_jobs(spark, data_dir).drop("decided_at")


def turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate run-time percentiles per outcome and UTC day of decision.

    ``percentile_approx`` keeps a bounded sketch per group (rank error below
    1/10000 of the group size) and returns values of the group.
    """
    done = outcomes(spark, data_dir).where(F.col("outcome").isin(J.TERMINAL_STATUSES))
    run = seconds_between(F.col("decided_at"), F.col("start"))
    q = F.percentile_approx(run, [0.5, 0.9, 0.99], 10000)
    agg = done.groupBy(utc_date(F.col("decided_at")).alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("jobs"), q.alias("q")
    )
    return agg.select(
        "day", "outcome", "jobs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def ignored_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    hot = hot_keys(t.polls, "transcript_id")
    return J.ignored_polls(J.job_outcome(t.submissions, t.polls, hot), t.polls, hot)


def stuck_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    hot = hot_keys(t.polls, "transcript_id")
    return J.stuck_jobs(J.job_outcome(t.submissions, t.polls, hot), t.polls, hot)


def active_jobs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls and distinct jobs per UTC hour.

    The distinct count is exact: polls are first reduced to one row per
    (hour, job) with partial aggregation, then counted per hour. That is two
    small shuffles and no per-hour set of ids in memory.
    """
    polls = Tables(spark, data_dir).polls
    per_job = polls.groupBy(utc_hour(F.col("polled_at")).alias("hour"), "transcript_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_job.groupBy("hour").agg(F.sum("n").alias("polls"), F.count(F.lit(1)).alias("jobs"))


def poll_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = Tables(spark, data_dir).polls
    lag = seconds_between(F.col("received_at"), F.col("polled_at"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10000)
    agg = polls.groupBy(utc_hour(F.col("polled_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"), F.max(lag).alias("max_lag_s"), q.alias("q")
    )
    return agg.select(
        "hour", "polls", "max_lag_s", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def latest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_submission_op(Tables(spark, data_dir).submissions)


def latest_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.attempts import latest_upload as op

    return op(Tables(spark, data_dir).uploads).select(
        "request_id", "upload_id", "attempts", "upload_url", "upload_error", "ok"
    )


def submit_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = Tables(spark, data_dir).submissions
    tid = nullif_empty(F.col("transcript_id"))
    outcome = (
        F.when(F.col("submit_error").isNotNull(), F.lit("failed"))
        .when(tid.isNull(), F.lit("no_id"))
        .otherwise(F.lit("accepted"))
    )
    message = F.when(outcome == "failed", F.col("submit_error")).when(outcome == "no_id", F.lit(E.MSG_NO_ID))
    return subs.select("submission_id", "request_id", outcome.alias("outcome"), message.alias("message"))


def classify_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failure message from submissions and job polls, classified."""
    t = Tables(spark, data_dir)
    submit = t.submissions.where(F.col("submit_error").isNotNull()).select(
        F.lit("submit").alias("origin"), F.col("submit_error").alias("message")
    )
    job = (
        J.distinct_polls(t.polls.where(F.col("status") == "error"))
        .select(F.lit("job").alias("origin"), E.job_failure_message(F.col("error")).alias("message"))
    )
    counted = submit.unionByName(job).groupBy("origin", "message").agg(F.count(F.lit(1)).alias("rows"))
    cls = E.classify_error(F.col("message"))
    return counted.select(
        "origin",
        "message",
        "rows",
        cls["http_status"].alias("http_status"),
        cls["error_type"].alias("error_type"),
        cls["error_code"].alias("error_code"),
    )


# --------------------------------------------------------------------------------------
# The same rules written as plain SQL over the raw tables (DuckDB dialect), used
# to check the jobs above on real data.
# --------------------------------------------------------------------------------------

JOB_OUTCOME_CTE = """
starts AS (
  SELECT transcript_id, max(submitted_at) AS start
  FROM job_submissions WHERE transcript_id IS NOT NULL AND transcript_id <> ''
  GROUP BY transcript_id),
candidates AS (
  SELECT s.transcript_id, p.polled_at, p.status, p.error,
         row_number() OVER (PARTITION BY s.transcript_id
                            ORDER BY p.polled_at, CASE WHEN p.status = 'error' THEN 0 ELSE 1 END,
                                     p.error NULLS FIRST) AS rn
  FROM starts s JOIN status_polls p
    ON p.transcript_id = s.transcript_id AND p.poll_error IS NULL
   AND p.status IN ('completed', 'error')
   AND p.polled_at >= s.start AND p.polled_at < s.start + INTERVAL 300 SECOND),
outcomes AS (
  SELECT s.transcript_id, s.start, COALESCE(c.status, 'timeout') AS outcome, c.polled_at AS decided_at,
         CASE WHEN c.status = 'error' THEN c.error END AS error
  FROM starts s LEFT JOIN candidates c ON c.transcript_id = s.transcript_id AND c.rn = 1)
"""

JOB_OUTCOME_SQL = "WITH " + JOB_OUTCOME_CTE + """
SELECT transcript_id, outcome, decided_at, error FROM outcomes
"""

FAILURE_MESSAGE_SQL = "WITH " + JOB_OUTCOME_CTE + """
SELECT transcript_id, outcome,
       CASE WHEN outcome = 'timeout' THEN 'Transcription timeout after 300 seconds'
            ELSE 'Transcription failed: ' || COALESCE(error, 'Unknown error occurred') END AS message
FROM outcomes WHERE outcome IN ('error', 'timeout')
"""

STATUS_CLASS_SQL = """
SELECT transcript_id, polled_at, status,
       CASE WHEN poll_error IS NOT NULL THEN 'poll_failed'
            WHEN status IN ('completed', 'error') THEN 'terminal'
            WHEN status IN ('queued', 'processing') THEN 'continue'
            ELSE 'unknown' END AS class
FROM status_polls
"""

POLL_STATS_SQL = """
SELECT transcript_id,
       count(*) AS polls,
       count(*) FILTER (WHERE poll_error IS NULL
                          AND (status IS NULL OR status NOT IN ('queued', 'processing', 'completed', 'error'))) AS unknown,
       count(*) FILTER (WHERE poll_error IS NOT NULL) AS failed,
       count(*) FILTER (WHERE status IN ('completed', 'error')) AS terminal,
       min(polled_at) AS first_poll, max(polled_at) AS last_poll,
       count(*) FILTER (WHERE received_at > polled_at + INTERVAL 5 MINUTE) AS late
FROM (SELECT DISTINCT * FROM status_polls) p
GROUP BY transcript_id
"""

READ_POLLS_SQL = """
WITH starts AS (
  SELECT transcript_id, max(submitted_at) AS submitted_at
  FROM job_submissions WHERE transcript_id IS NOT NULL AND transcript_id <> ''
  GROUP BY transcript_id)
SELECT p.transcript_id, p.polled_at, p.status, p.error, p.poll_error, p.received_at, s.submitted_at,
       (epoch_us(p.polled_at) - epoch_us(s.submitted_at)) / 1e6 AS offset_s,
       (epoch_us(p.received_at) - epoch_us(p.polled_at)) / 1e6 AS lag_s
FROM (SELECT DISTINCT * FROM status_polls) p LEFT JOIN starts s USING (transcript_id)
"""

LATEST_UPLOAD_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY finished_at DESC, upload_id DESC) AS rn,
         count(*) OVER (PARTITION BY request_id) AS attempts
  FROM audio_uploads)
SELECT request_id, upload_id, attempts, upload_url, upload_error,
       COALESCE(upload_url <> '', false) AS ok
FROM r WHERE rn = 1
"""

LATEST_SUBMISSION_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY submitted_at DESC, submission_id DESC) AS rn,
         count(*) OVER (PARTITION BY request_id) AS attempts
  FROM job_submissions)
SELECT request_id, submission_id, attempts, submitted_at, NULLIF(transcript_id, '') AS transcript_id, submit_error
FROM r WHERE rn = 1
"""

SUBMIT_OUTCOME_SQL = """
SELECT submission_id, request_id,
       CASE WHEN submit_error IS NOT NULL THEN 'failed'
            WHEN transcript_id IS NULL OR transcript_id = '' THEN 'no_id'
            ELSE 'accepted' END AS outcome,
       CASE WHEN submit_error IS NOT NULL THEN submit_error
            WHEN transcript_id IS NULL OR transcript_id = '' THEN 'No transcript ID returned from AssemblyAI'
       END AS message
FROM job_submissions
"""

_CLASSIFY = """
       CASE WHEN contains(lower({m}), 'timeout') THEN {a}
            WHEN contains(lower({m}), 'invalid') OR contains(lower({m}), 'bad request') THEN {b}
            WHEN contains(lower({m}), 'unauthorized') THEN {c}
            WHEN contains(lower({m}), 'not found') THEN {d}
            ELSE {e} END"""


def _classified(m: str) -> str:
    cols = []
    for i, name in enumerate(["http_status", "error_type", "error_code"]):
        values = [
            ("408", "'timeout_error'", "'transcription_timeout'"),
            ("400", "'invalid_request_error'", "'invalid_audio'"),
            ("401", "'authentication_error'", "'invalid_api_key'"),
            ("404", "'not_found_error'", "'audio_not_found'"),
            ("500", "'api_error'", "'transcription_failed'"),
        ]
        a, b, c, d, e = (v[i] for v in values)
        cols.append(_CLASSIFY.format(m=m, a=a, b=b, c=c, d=d, e=e) + f" AS {name}")
    return ",".join(cols)


CLASSIFY_ERROR_SQL = """
WITH messages AS (
  SELECT 'submit' AS origin, submit_error AS message FROM job_submissions WHERE submit_error IS NOT NULL
  UNION ALL
  SELECT 'job', 'Transcription failed: ' || COALESCE(error, 'Unknown error occurred')
  FROM (SELECT DISTINCT * FROM status_polls) p WHERE status = 'error'),
counted AS (SELECT origin, message, count(*) AS rows FROM messages GROUP BY origin, message)
SELECT origin, message, rows, """ + _classified("message") + """
FROM counted
"""

JOB_TURNAROUND_SQL = "WITH " + JOB_OUTCOME_CTE + """,
latest AS (
  SELECT transcript_id, request_id,
         row_number() OVER (PARTITION BY transcript_id ORDER BY submitted_at DESC, submission_id DESC) AS rn
  FROM job_submissions WHERE transcript_id IS NOT NULL AND transcript_id <> '')
SELECT o.transcript_id, l.request_id, o.outcome,
       (epoch_us(o.start) - epoch_us(r.received_at)) / 1e6 AS queue_s,
       (epoch_us(o.decided_at) - epoch_us(o.start)) / 1e6 AS run_s,
       (epoch_us(o.decided_at) - epoch_us(r.received_at)) / 1e6 AS total_s
FROM outcomes o JOIN latest l ON l.transcript_id = o.transcript_id AND l.rn = 1
JOIN transcription_requests r ON r.request_id = l.request_id
WHERE o.outcome IN ('completed', 'error')
"""

IGNORED_POLLS_SQL = "WITH " + JOB_OUTCOME_CTE + """,
counted AS (
  SELECT o.transcript_id, o.outcome,
         count(*) FILTER (WHERE p.polled_at >= o.start + INTERVAL 300 SECOND) AS after_bound,
         count(*) FILTER (WHERE o.decided_at IS NOT NULL AND p.polled_at > o.decided_at
                            AND p.polled_at < o.start + INTERVAL 300 SECOND) AS after_decision,
         count(*) FILTER (WHERE p.polled_at < o.start) AS before_start,
         count(*) FILTER (WHERE o.decided_at IS NOT NULL AND p.polled_at > o.decided_at
                            AND p.status IN ('completed', 'error') AND p.status <> o.outcome) AS conflicting
  FROM outcomes o JOIN (SELECT DISTINCT * FROM status_polls) p USING (transcript_id)
  GROUP BY o.transcript_id, o.outcome)
SELECT * FROM counted WHERE after_bound + after_decision + before_start + conflicting > 0
"""

ACTIVE_JOBS_HOURLY_SQL = """
SELECT to_timestamp(floor(epoch(polled_at) / 3600) * 3600) AS hour,
       count(*) AS polls, count(DISTINCT transcript_id) AS jobs
FROM status_polls GROUP BY 1
"""

STUCK_JOBS_SQL = "WITH " + JOB_OUTCOME_CTE + """,
counted AS (
  SELECT p.transcript_id, o.transcript_id IS NOT NULL AS submitted, p.polled_at, p.status
  FROM (SELECT DISTINCT * FROM status_polls) p LEFT JOIN outcomes o ON o.transcript_id = p.transcript_id
  WHERE o.transcript_id IS NULL OR (o.outcome = 'timeout' AND p.polled_at >= o.start + INTERVAL 300 SECOND)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transcript_id ORDER BY polled_at DESC, status DESC NULLS LAST) AS rn
  FROM counted)
SELECT transcript_id, bool_or(submitted) AS submitted, count(*) AS polls_after,
       max(CASE WHEN rn = 1 THEN status END) AS last_status,
       (epoch_us(max(polled_at)) - epoch_us(min(polled_at))) / 1e6 AS span_s
FROM ranked GROUP BY transcript_id
"""
