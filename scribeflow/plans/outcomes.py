"""Outcome jobs: what each request finally gets, and the reports built on it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import errors as E
from ..functions import requests as R
from ..functions.text import code_points
from ..functions.timefmt import utc_date
from ..operators import requests as ops
from ..operators import transcripts as T
from ..operators.finalize import finalize
from ..operators.records import write_records
from ..storage import balanced_for_write, fresh_dir
from ..tables import Tables
from . import jobs as _jobs_sql
from .transcripts import envelopes


def finalized(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return finalize(t.requests, t.submissions, t.polls)


def finalize_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request with a submission: success, or the classified job failure."""
    return finalized(spark, data_dir).select(
        "request_id", "transcript_id", "ok", "http_status", "error_type", "error_code", "error_message"
    )


def job_error_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    df = finalized(spark, data_dir).where(~F.col("ok"))
    body = E.error_body(F.col("error_message"), F.col("error_type"), F.col("error_code"))
    return df.select("request_id", "http_status", body.alias("body"))


def rendered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful requests whose transcript has a usable envelope, with the client body."""
    fin = finalized(spark, data_dir).where(F.col("ok"))
    env = envelopes(spark, data_dir).where(~F.col("failed"))
    df = fin.join(env.drop("fetched_at", "body"), "transcript_id")
    fmt = R.output_format(F.col("response_format"))
    return df.select("*", fmt.alias("format"), T.response_body(fmt).alias("rendered"))


def render_results_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write JSON bodies and text bodies to separate folders, one line per request.

    The bodies are computed once into ``out_dir/table`` (partitioned by format);
    the plain body lines in ``out_dir/bodies`` are written from that table.
    """
    df = rendered_results(spark, data_dir).select("request_id", "format", F.col("rendered").alias("body"))
    balanced_for_write(df, "format").write.mode("overwrite").partitionBy("format").parquet(out_dir + "/table")
    table = spark.read.schema(df.schema).parquet(out_dir + "/table")
    table.select("format", "body").write.mode("overwrite").partitionBy("format").text(out_dir + "/bodies")
    return table.select("request_id", "format", "body")


def render_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return render_results_to(spark, data_dir, fresh_dir(spark, "render_results"))


def text_export_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """One text record per finished request, for downstream search.

    The export is computed once into ``out_dir/table`` (Parquet); the text
    records (one JSON line per request) in ``out_dir/records`` are written from
    that table, and the result is read back from it, so the transcript pipeline
    never runs twice.
    """
    df = rendered_results(spark, data_dir).where(F.col("text").isNotNull()).select(
        "request_id", "transcript_id", "text", code_points(F.col("text")).alias("chars")
    )
    df.write.mode("overwrite").parquet(out_dir + "/table")
    table = spark.read.parquet(out_dir + "/table")
    records = table.select(F.to_json(F.struct("request_id", "transcript_id", "text")))
    records.write.mode("overwrite").text(out_dir + "/records")
    return table.select("request_id", "transcript_id", "text", "chars")


def text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_export_to(spark, data_dir, fresh_dir(spark, "text_export"))


def language_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    fin = finalized(spark, data_dir).where(F.col("ok"))
    env = envelopes(spark, data_dir).select("transcript_id", F.col("language").alias("detected"))
    df = fin.select("request_id", "transcript_id", R.language_code(F.col("request_language")).alias("requested")).join(
        env, "transcript_id"
    )
    return df.where(
        F.col("requested").isNotNull()
        & F.col("detected").isNotNull()
        & (F.lower(F.col("detected")) != F.col("requested"))
    ).select("request_id", "transcript_id", "requested", "detected")


def _request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request: stage, status, error and client body (before writing).

    The job side is finished first: each submitted request's job result meets
    its transcript envelope on transcript_id (requests without a job id skip
    that join), and the client body is rendered there, so only the final body
    text travels in the shuffle on request_id that meets the validation result.
    """
    t = Tables(spark, data_dir)
    prep = ops.prepare(t.requests, t.uploads)
    rejected_msg = (
        F.when(F.col("http_status").isNotNull(), ops.validation_message())
        .when(F.col("final_code").isNull(), F.lit(E.MSG_INTERNAL))
        .otherwise(F.lit(E.MSG_NONFINITE_PAYLOAD))
    )
    prep = prep.select(
        "request_id",
        "received_at",
        F.col("final_status").alias("p_status"),
        F.col("final_type").alias("p_type"),
        F.col("final_code").alias("p_code"),
        F.when(F.col("final_status").isNotNull(), E.error_body(rejected_msg, F.col("final_type"), F.col("final_code"))).alias(
            "p_body"
        ),
        R.output_format(F.col("response_format")).alias("format"),
    )
    env = envelopes(spark, data_dir).select(
        "transcript_id", "failed", "text", "task", "language", "duration", "source", "items"
    )
    job = finalize(t.requests, t.submissions, t.polls, env).select(
        "request_id", "ok", "response_format", F.col("http_status").alias("f_status"),
        F.col("error_type").alias("f_type"), F.col("error_code").alias("f_code"), F.col("error_message").alias("f_msg"),
        "failed", "text", "task", "language", "duration", "source", "items",
    )
    j_stage = (
        F.when(~F.col("ok"), F.lit("failed"))
        .when(F.col("failed").isNull(), F.lit("pending"))
        .when(F.col("failed"), F.lit("broken"))
        .otherwise(F.lit("done"))
    )
    job = job.select("*", j_stage.alias("j_stage"))
    s = F.col("j_stage")
    broken_body = E.error_body(F.lit(E.MSG_INTERNAL), F.lit(E.INTERNAL_ERROR_TYPE), F.lit(None).cast("string"))
    job = job.select(
        "request_id",
        "j_stage",
        F.when(s == "failed", F.col("f_status")).when(s == "broken", F.lit(500)).when(s == "done", F.lit(200))
        .alias("j_status"),
        F.when(s == "failed", F.col("f_type")).when(s == "broken", F.lit(E.INTERNAL_ERROR_TYPE)).alias("j_type"),
        F.when(s == "failed", F.col("f_code")).alias("j_code"),
        F.when(s == "failed", E.error_body(F.col("f_msg"), F.col("f_type"), F.col("f_code")))
        .when(s == "broken", broken_body)
        .when(s == "done", T.response_body(R.output_format(F.col("response_format"))))
        .alias("j_body"),
    )
    df = prep.join(job, "request_id", "left")
    rejected = F.col("p_status").isNotNull()
    stage = F.when(rejected, F.lit("rejected")).otherwise(F.coalesce(F.col("j_stage"), F.lit("pending")))
    return df.select(
        "request_id",
        "received_at",
        "format",
        stage.alias("stage"),
        F.when(rejected, F.col("p_status")).otherwise(F.col("j_status")).alias("http_status"),
        F.when(rejected, F.col("p_type")).otherwise(F.col("j_type")).alias("error_type"),
        F.when(rejected, F.col("p_code")).otherwise(F.col("j_code")).cast("string").alias("error_code"),
        F.when(rejected, F.col("p_body")).otherwise(F.col("j_body")).alias("body"),
    )


def request_outcomes_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Final answer per request, written to ``out_dir/answers`` (errors in their own
    folder, ``dest=quarantine``), and the finished ones as the client gets them, JSON
    objects or bare text, to ``out_dir/results``."""
    df = _request_outcomes(spark, data_dir)
    dest = (
        F.when(F.col("stage") == "done", F.concat(F.lit("result_"), F.col("format")))
        .when(F.col("stage").isin("rejected", "failed", "broken"), F.lit("quarantine"))
        .otherwise(F.lit("pending"))
    )
    routed = balanced_for_write(df.select("*", dest.alias("dest")), "dest")
    routed.write.mode("overwrite").partitionBy("dest").parquet(f"{out_dir}/answers")
    answers = spark.read.schema(routed.schema).parquet(f"{out_dir}/answers")
    bare = F.coalesce(F.try_variant_get(F.try_parse_json("body"), "$", "string"), F.lit(""))
    content = F.when(F.col("format") == "text", bare).otherwise(F.col("body"))
    write_records(answers.where("stage = 'done'").select("request_id", "format", content.alias("content")), f"{out_dir}/results")
    return answers.select("request_id", "stage", "http_status", "error_type", "error_code", "body")


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_outcomes_to(spark, data_dir, fresh_dir(spark, "request_outcomes"))


def internal_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests ending in the catch-all 500, with the failing stage."""
    t = Tables(spark, data_dir)
    prep = ops.prepare(t.requests, t.uploads).select(
        "request_id",
        F.when(F.col("http_status") == 500, F.lit("prompt"))
        .when(
            F.col("http_status").isNull() & (F.col("final_status") == 500) & F.col("final_code").isNull(),
            F.lit("payload"),
        )
        .alias("p_stage"),
    )
    fin = finalize(t.requests, t.submissions, t.polls).where(F.col("ok")).select("request_id", "transcript_id")
    env = envelopes(spark, data_dir).where(F.col("failed")).select("transcript_id")
    broken = fin.join(env, "transcript_id").select("request_id", F.lit("response").alias("r_stage"))
    df = prep.join(broken, "request_id", "left")
    stage = F.coalesce(F.col("p_stage"), F.col("r_stage"))
    return df.where(stage.isNotNull()).select(
        "request_id",
        stage.alias("stage"),
        F.lit(500).alias("http_status"),
        F.lit(E.INTERNAL_ERROR_TYPE).alias("error_type"),
        F.lit(E.MSG_INTERNAL).alias("message"),
    )


def daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: requests, rejections and job outcomes."""
    t = Tables(spark, data_dir)
    ann = ops.annotate_requests(t.requests, t.uploads).select(
        "request_id", utc_date(F.col("received_at")).alias("day"), F.col("http_status").isNotNull().alias("rejected")
    )
    fin = finalize(t.requests, t.submissions, t.polls).select("request_id", "ok", "error_message")
    df = ann.join(fin, "request_id", "left")
    timed_out = (~F.col("ok")) & (F.col("error_message") == E.MSG_TIMEOUT)
    failed = (~F.col("ok")) & ~F.coalesce(F.col("error_message") == E.MSG_TIMEOUT, F.lit(False))
    return df.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("rejected").alias("rejected"),
        F.count_if(F.coalesce(F.col("ok"), F.lit(False))).alias("completed"),
        F.count_if(F.coalesce(failed, F.lit(False))).alias("failed"),
        F.count_if(F.coalesce(timed_out, F.lit(False))).alias("timed_out"),
    )


def client_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day and client: requests by outcome and seconds of audio transcribed.

    Clients are told by a digest of their key; requests without a valid key count
    under a NULL client.
    """
    t = Tables(spark, data_dir)
    who = t.requests.select(
        "request_id", utc_date(F.col("received_at")).alias("day"), R.client_digest(F.col("authorization")).alias("client")
    )
    stages = _request_outcomes(spark, data_dir).select("request_id", "stage")
    jobs = finalize(t.requests, t.submissions, t.polls).where("ok").select("request_id", "transcript_id")
    audio = jobs.join(envelopes(spark, data_dir).select("transcript_id", "duration"), "transcript_id")
    df = who.join(stages, "request_id").join(audio.select("request_id", "duration"), "request_id", "left")
    done = F.col("stage") == "done"
    return df.groupBy("day", "client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(done).alias("done"),
        F.count_if(F.col("stage").isin("failed", "broken")).alias("failed"),
        F.count_if(F.col("stage") == "rejected").alias("rejected"),
        F.count_if(F.col("stage") == "pending").alias("pending"),
        F.sum(F.when(done, F.coalesce(F.col("duration").cast("double"), F.lit(0.0))).otherwise(0.0)).alias("audio_s"),
    )


def error_codes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _request_outcomes(spark, data_dir)
    grouped = df.groupBy(
        utc_date(F.col("received_at")).alias("day"), "stage", "http_status", "error_code"
    ).agg(F.count(F.lit(1)).alias("requests"))
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return grouped.select("*", (F.col("requests") / day_total).alias("share_of_day"))


def reconcile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken links between the logs. Large logs are reduced per id (partial
    aggregation) before the anti-joins, so a hot id costs one row."""
    t = Tables(spark, data_dir)
    req_ids = t.requests.select("request_id")
    subs = t.submissions
    sub_ids = subs.where(F.col("transcript_id").isNotNull() & (F.col("transcript_id") != "")).select(
        "transcript_id"
    ).distinct()
    orphan_subs = (
        subs.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows"))
        .join(req_ids, "request_id", "left_anti")
        .select(F.lit("submission_without_request").alias("kind"), F.col("request_id").cast("string").alias("ref"), "rows")
    )

    def orphan_ids(df: DataFrame, kind: str) -> DataFrame:
        return (
            df.groupBy("transcript_id").agg(F.count(F.lit(1)).alias("rows"))
            .join(sub_ids, "transcript_id", "left_anti")
            .select(F.lit(kind).alias("kind"), F.col("transcript_id").alias("ref"), "rows")
        )

    ann = ops.annotate_requests(t.requests, t.uploads).where(F.col("http_status").isNull()).select("request_id")
    not_submitted = ann.join(subs.select("request_id").distinct(), "request_id", "left_anti").select(
        F.lit("accepted_not_submitted").alias("kind"),
        F.col("request_id").cast("string").alias("ref"),
        F.lit(1).cast("bigint").alias("rows"),
    )
    return (
        orphan_subs.unionByName(orphan_ids(t.polls, "poll_without_submission"))
        .unionByName(orphan_ids(t.responses, "response_without_submission"))
        .unionByName(not_submitted)
    )


def first_request_day(spark: SparkSession, data_dir: str) -> _dt.date:
    """UTC day of the earliest request (one scalar from a min aggregation)."""
    return Tables(spark, data_dir).requests.select(F.min(utc_date(F.col("received_at")))).first()[0]


def backfill_day_to(spark: SparkSession, data_dir: str, day: _dt.date, out_dir: str) -> DataFrame:
    """Reprocess one UTC day of requests end to end and replace that day's partition.

    Only requests received on ``day`` are read, validated and finalized, with
    the submissions and polls of their jobs alone; those count even when they
    fall after it. The write replaces just the ``day=...`` folder, also when the
    day has no requests left, so rerunning gives the same rows and leaves other
    days untouched.
    """
    t = Tables(spark, data_dir)
    midnight = int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp()) * 1_000_000
    start, end = (F.timestamp_micros(F.lit(midnight + k * 86_400_000_000)) for k in (0, 1))
    requests = t.requests.where((F.col("received_at") >= start) & (F.col("received_at") < end))
    own = t.submissions.join(requests.select("request_id"), "request_id", "left_semi")
    jobs = own.where(F.col("transcript_id") != "").select("transcript_id").distinct()
    # A job's start may lie in another request's submission of it.
    shared = t.submissions.join(jobs, "transcript_id", "left_semi").select(*own.columns)
    submissions = own.where(F.coalesce(F.col("transcript_id"), F.lit("")) == "").union(shared)
    polls = t.polls.join(jobs, "transcript_id", "left_semi")
    ann = ops.annotate_requests(requests, t.uploads).select(
        "request_id", "http_status", "error_type", "error_code"
    )
    fin = finalize(requests, submissions, polls).select(
        "request_id",
        F.col("http_status").alias("f_status"),
        F.col("error_type").alias("f_type"),
        F.col("error_code").alias("f_code"),
        F.lit(True).alias("submitted"),
    )
    df = ann.join(fin, "request_id", "left")
    rejected = F.col("http_status").isNotNull()
    stage = F.when(rejected, F.lit("rejected")).when(F.col("submitted"), F.lit("finished")).otherwise(
        F.lit("not_submitted")
    )
    result = df.select(
        "request_id",
        stage.alias("stage"),
        F.when(rejected, F.col("http_status")).otherwise(F.col("f_status")).alias("http_status"),
        F.when(rejected, F.col("error_type")).otherwise(F.col("f_type")).alias("error_type"),
        F.when(rejected, F.col("error_code")).otherwise(F.col("f_code")).alias("error_code"),
    )
    day_dir = f"{out_dir}/day={day.isoformat()}"
    result.write.mode("overwrite").parquet(day_dir)
    return spark.read.schema(result.schema).parquet(day_dir)


def backfill_day(spark: SparkSession, data_dir: str, day: _dt.date | None = None) -> DataFrame:
    if day is None:
        day = first_request_day(spark, data_dir)
    return backfill_day_to(spark, data_dir, day, fresh_dir(spark, "backfill"))


# The per-request job result as plain SQL over the raw tables (DuckDB dialect).
FINALIZE_JOBS_SQL = "WITH " + _jobs_sql.JOB_OUTCOME_CTE + """,
latest AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY submitted_at DESC, submission_id DESC) AS rn
  FROM job_submissions),
msg AS (
  SELECT l.request_id, NULLIF(l.transcript_id, '') AS transcript_id,
         CASE WHEN l.submit_error IS NOT NULL THEN l.submit_error
              WHEN l.transcript_id IS NULL OR l.transcript_id = '' THEN 'No transcript ID returned from AssemblyAI'
              WHEN o.outcome = 'error' THEN 'Transcription failed: ' || COALESCE(o.error, 'Unknown error occurred')
              WHEN o.outcome = 'timeout' THEN 'Transcription timeout after 300 seconds' END AS error_message
  FROM latest l JOIN transcription_requests r USING (request_id)
  LEFT JOIN outcomes o ON o.transcript_id = NULLIF(l.transcript_id, '')
  WHERE l.rn = 1)
SELECT request_id, transcript_id, error_message IS NULL AS ok,
       CASE WHEN error_message IS NULL THEN 200 ELSE c.http_status END AS http_status,
       CASE WHEN error_message IS NOT NULL THEN c.error_type END AS error_type,
       CASE WHEN error_message IS NOT NULL THEN c.error_code END AS error_code,
       error_message
FROM msg, LATERAL (SELECT """ + _jobs_sql._classified("error_message") + """) c
"""


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether retrying an upload or a submit changed what a request got.

    One row per request and kind ('upload' or 'submit') with more than one
    attempt of that kind: the number of attempts, whether the first attempt
    (earliest time, then lowest id) and the deciding last attempt (latest time,
    then highest id) succeeded, and ``changed`` when they differ. An upload
    succeeds when it returned a non-empty vendor URL; a submit when it raised no
    error and returned a non-empty job id. Each log is reduced per request with
    partial aggregation (``min_by`` / ``max_by`` are algebraic), so a request
    retried without end still costs one row per map task.
    """
    t = Tables(spark, data_dir)
    upload_ok = F.coalesce(F.col("upload_url") != F.lit(""), F.lit(False))
    submit_ok = F.col("submit_error").isNull() & F.coalesce(F.col("transcript_id") != F.lit(""), F.lit(False))

    def attempts(df: DataFrame, kind: str, ok, at: str, ident: str) -> DataFrame:
        order = F.struct(F.col(at), F.col(ident))
        return (
            df.groupBy("request_id")
            .agg(
                F.count(F.lit(1)).alias("attempts"),
                F.min_by(ok, order).alias("first_ok"),
                F.max_by(ok, order).alias("last_ok"),
            )
            .where(F.col("attempts") > 1)
            .select(
                "request_id",
                F.lit(kind).alias("kind"),
                "attempts",
                "first_ok",
                "last_ok",
                (F.col("first_ok") != F.col("last_ok")).alias("changed"),
            )
        )

    return attempts(t.uploads, "upload", upload_ok, "finished_at", "upload_id").unionByName(
        attempts(t.submissions, "submit", submit_ok, "submitted_at", "submission_id")
    )


# Retried uploads and submits as plain SQL over the raw tables (DuckDB dialect).
RETRY_OUTCOMES_SQL = """
WITH tries AS (
  SELECT request_id, 'upload' AS kind, COALESCE(upload_url <> '', false) AS ok,
         row_number() OVER (PARTITION BY request_id ORDER BY finished_at, upload_id) AS first_rn,
         row_number() OVER (PARTITION BY request_id ORDER BY finished_at DESC, upload_id DESC) AS last_rn,
         count(*) OVER (PARTITION BY request_id) AS attempts
  FROM audio_uploads
  UNION ALL
  SELECT request_id, 'submit', submit_error IS NULL AND COALESCE(transcript_id <> '', false),
         row_number() OVER (PARTITION BY request_id ORDER BY submitted_at, submission_id),
         row_number() OVER (PARTITION BY request_id ORDER BY submitted_at DESC, submission_id DESC),
         count(*) OVER (PARTITION BY request_id)
  FROM job_submissions),
ends AS (
  SELECT request_id, kind, attempts,
         bool_or(ok) FILTER (WHERE first_rn = 1) AS first_ok,
         bool_or(ok) FILTER (WHERE last_rn = 1) AS last_ok
  FROM tries WHERE attempts > 1 GROUP BY request_id, kind, attempts)
SELECT request_id, kind, attempts, first_ok, last_ok, first_ok <> last_ok AS changed FROM ends
"""


def model_language_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each vendor speech model and language fares, among requests that pass
    validation.

    One row per (speech_model, language_code): requests, how many were
    submitted (have a job result), completed, failed and timed out (as in the
    daily report), and the approximate median run time in seconds (decision
    minus the job's latest submission, from a bounded sketch) of the completed
    ones. Shows which model and language combinations fail or run slow.
    Everything is reduced per request before one partial aggregation per group.
    """
    from ..functions.timefmt import seconds_between
    from ..operators.jobs import job_outcome

    t = Tables(spark, data_dir)
    ann = ops.annotate_requests(t.requests, t.uploads).where(F.col("http_status").isNull()).select(
        "request_id", "speech_model", "language_code"
    )
    run_time = job_outcome(t.submissions, t.polls).select(
        "transcript_id", seconds_between(F.col("decided_at"), F.col("start")).alias("run_s")
    )
    fin = finalize(t.requests, t.submissions, t.polls, run_time).select("request_id", "ok", "error_message", "run_s")
    df = ann.join(fin, "request_id", "left")
    timeout = F.col("error_message") == E.MSG_TIMEOUT
    return df.groupBy("speech_model", "language_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("ok").alias("submitted"),
        F.count_if(F.coalesce(F.col("ok"), F.lit(False))).alias("completed"),
        F.count_if(F.coalesce(~F.col("ok") & ~timeout, F.lit(False))).alias("failed"),
        F.count_if(F.coalesce(~F.col("ok") & timeout, F.lit(False))).alias("timed_out"),
        F.percentile_approx(F.when(F.col("ok"), F.col("run_s")), 0.5, 10000).alias("p50_run_s"),
    )
