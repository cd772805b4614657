"""Which upload or submit attempt decides a request, and when each job started.

All three are one hash aggregation with map-side partial aggregation
(``count``, ``max``, ``max_by`` are algebraic), so a request or job with many
attempts never gathers its rows in one task before reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import nullif_empty


def latest_upload(uploads: DataFrame) -> DataFrame:
    """One row per request_id: the attempt with max finished_at, then max upload_id.

    Columns: request_id, upload_id, attempts, upload_url, upload_error, finished_at, ok.
    """
    chosen = F.max_by(
        F.struct("upload_id", "upload_url", "upload_error", "finished_at"),
        F.struct("finished_at", "upload_id"),
    )
    return (
        uploads.groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("attempts"), chosen.alias("c"))
        .select(
            "request_id",
            F.col("c.upload_id").alias("upload_id"),
            "attempts",
            F.col("c.upload_url").alias("upload_url"),
            F.col("c.upload_error").alias("upload_error"),
            F.col("c.finished_at").alias("finished_at"),
            F.coalesce(F.col("c.upload_url") != F.lit(""), F.lit(False)).alias("ok"),
        )
    )


def latest_submission(submissions: DataFrame) -> DataFrame:
    """One row per request_id: the attempt with max submitted_at, then max submission_id.

    Columns: request_id, submission_id, attempts, submitted_at, transcript_id ('' as
    NULL), submit_error.
    """
    chosen = F.max_by(
        F.struct("submission_id", "submitted_at", "transcript_id", "submit_error"),
        F.struct("submitted_at", "submission_id"),
    )
    return (
        submissions.groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("attempts"), chosen.alias("c"))
        .select(
            "request_id",
            F.col("c.submission_id").alias("submission_id"),
            "attempts",
            F.col("c.submitted_at").alias("submitted_at"),
            nullif_empty(F.col("c.transcript_id")).alias("transcript_id"),
            F.col("c.submit_error").alias("submit_error"),
        )
    )


def job_starts(submissions: DataFrame) -> DataFrame:
    """One row per non-empty transcript_id: start = its latest submitted_at, plus the
    request of that latest submission (ties by submission_id).

    Columns: transcript_id, start, request_id.
    """
    chosen = F.max_by(F.col("request_id"), F.struct("submitted_at", "submission_id"))
    return (
        submissions.where(F.col("transcript_id").isNotNull() & (F.col("transcript_id") != ""))
        .groupBy("transcript_id")
        .agg(F.max("submitted_at").alias("start"), chosen.alias("request_id"))
    )
