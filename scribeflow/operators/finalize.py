"""Request outcomes across the logs: job result per request and the final answer.

Joins are equi-joins on request_id or transcript_id between per-key tables
(one row per key after the upstream aggregations), so none of them multiplies
rows; Catalyst sees them as plain sort-merge joins that AQE may turn into
broadcast joins when one side turns out small at run time. Submissions without
a job id skip the join on transcript_id instead of piling up in the one
partition that NULL keys hash to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import errors as E
from .attempts import latest_submission
from .skew import left_join_skipping_nulls
from .jobs import job_outcome


def finalize(
    requests: DataFrame, submissions: DataFrame, polls: DataFrame, per_transcript: DataFrame | None = None
) -> DataFrame:
    """Per request with a submission: the job outcome or the classified failure.

    Columns: request_id, transcript_id, ok, http_status, error_type, error_code,
    error_message, outcome, response_format, request_language, received_at, then
    the columns of ``per_transcript`` (one row per transcript_id, NULL where the
    request has no job id or the table no row), joined in the same pass.
    """
    req = requests.select(
        "request_id", "response_format", F.col("language").alias("request_language"), "received_at"
    )
    subs = latest_submission(submissions).select("request_id", "transcript_id", "submit_error")
    jobs = job_outcome(submissions, polls).select("transcript_id", "outcome", F.col("error").alias("job_error"))
    rights = [jobs] if per_transcript is None else [jobs, per_transcript]
    df = left_join_skipping_nulls(subs.join(req, "request_id"), rights, "transcript_id")
    message = (
        F.when(F.col("submit_error").isNotNull(), F.col("submit_error"))
        .when(F.col("transcript_id").isNull(), F.lit(E.MSG_NO_ID))
        .when(F.col("outcome") == "error", E.job_failure_message(F.col("job_error")))
        .when(F.col("outcome") == "timeout", F.lit(E.MSG_TIMEOUT))
    )
    ok = F.coalesce(message.isNull() & (F.col("outcome") == "completed"), F.lit(False))
    df = df.select("*", message.alias("error_message"), ok.alias("ok"))
    cls = E.classify_error(F.col("error_message"))

    def err(c: Column) -> Column:
        return F.when(~F.col("ok"), c)

    return df.select(
        "request_id",
        "transcript_id",
        "ok",
        F.when(F.col("ok"), F.lit(200)).otherwise(cls["http_status"]).alias("http_status"),
        err(cls["error_type"]).alias("error_type"),
        err(cls["error_code"]).alias("error_code"),
        err(F.col("error_message")).alias("error_message"),
        "outcome",
        "response_format",
        "request_language",
        "received_at",
        *([] if per_transcript is None else [c for c in per_transcript.columns if c != "transcript_id"]),
    )
