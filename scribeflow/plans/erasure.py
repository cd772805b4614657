"""Removes everything sent or received under one API key from all logs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.requests import api_key, auth_status, client_digest
from ..operators.skew import join_per_key
from ..storage import fresh_dir
from ..tables import Tables, read_table, table_path

ERASED_TABLES = ["transcription_requests", "audio_uploads", "job_submissions", "status_polls", "transcript_responses"]


def busiest_client(requests: DataFrame) -> str | None:
    """Digest of the key with the most requests (of equals the least key), None without any key."""
    keys = requests.where(auth_status(F.col("authorization")) == "ok").groupBy(api_key(F.col("authorization")).alias("key")).agg(F.count("*").alias("n"))
    return keys.agg(F.sha2(F.min_by("key", F.struct(-F.col("n"), "key")), 256)).first()[0]


def erase_client_to(spark: SparkSession, data_dir: str, out_dir: str, key: str | None = None) -> DataFrame:
    """Write copies of all logs without the rows of ``key`` (default: the busiest one) to ``out_dir``.

    Its requests go with their uploads and submissions, and with all polls and
    transcripts of the jobs submitted for them. The given tables stay as they
    are. Only the key's digest enters the plans, so no log or plan shows the key.

    Returns per table how many rows were erased and kept, counted in the written copies.
    """
    t = Tables(spark, data_dir)
    client = hashlib.sha256(key.encode()).hexdigest() if key is not None else busiest_client(t.requests)
    theirs = F.coalesce(client_digest(F.col("authorization")) == F.lit(client), F.lit(False))
    requests = t.requests.where(theirs).select("request_id").distinct()
    jobs = t.submissions.join(requests, "request_id", "left_semi").where("transcript_id != ''").select("transcript_id").distinct()
    marked = jobs.withColumn("_erased", F.lit(True))

    def without_jobs(log: DataFrame) -> DataFrame:
        # One job may hold a large share of its log.
        return join_per_key(log, marked, "transcript_id", "left").where("_erased IS NULL").select(*log.columns)

    kept = {
        "transcription_requests": t.requests.where(~theirs),
        "audio_uploads": t.uploads.join(requests, "request_id", "left_anti"),
        "job_submissions": t.submissions.join(requests, "request_id", "left_anti"),
        "status_polls": without_jobs(t.polls),
        "transcript_responses": without_jobs(t.responses),
    }
    report = None
    for name in ERASED_TABLES:
        columns = read_table(spark, data_dir, name).columns
        kept[name].select(*columns).write.mode("overwrite").parquet(table_path(out_dir, name))
        left = read_table(spark, out_dir, name).agg(F.count("*").alias("kept"))
        given = read_table(spark, data_dir, name).agg(F.count("*").alias("given"))
        row = left.join(given).select(F.lit(name).alias("table_name"), (F.col("given") - F.col("kept")).alias("erased"), "kept")
        report = row if report is None else report.union(row)
    return report


def erase_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return erase_client_to(spark, data_dir, fresh_dir(spark, "erase-client"))


ERASE_CLIENT_SQL = """
WITH keyed AS (
  SELECT request_id, CASE WHEN starts_with("authorization", 'Bearer ') THEN substr("authorization", 8) ELSE "authorization" END AS key
  FROM transcription_requests),
busiest AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key ORDER BY count(*) DESC, key LIMIT 1),
requests AS (SELECT request_id FROM keyed WHERE key IN (SELECT key FROM busiest)),
jobs AS (SELECT transcript_id FROM job_submissions WHERE request_id IN (SELECT request_id FROM requests) AND transcript_id <> ''),
marked AS (
  SELECT 'transcription_requests' AS table_name, request_id IN (SELECT request_id FROM requests) AS gone FROM transcription_requests
  UNION ALL SELECT 'audio_uploads', request_id IN (SELECT request_id FROM requests) FROM audio_uploads
  UNION ALL SELECT 'job_submissions', request_id IN (SELECT request_id FROM requests) FROM job_submissions
  UNION ALL SELECT 'status_polls', transcript_id IN (SELECT transcript_id FROM jobs) FROM status_polls
  UNION ALL SELECT 'transcript_responses', transcript_id IN (SELECT transcript_id FROM jobs) FROM transcript_responses)
SELECT table_name, count(*) FILTER (WHERE gone) AS erased, count(*) FILTER (WHERE NOT gone) AS kept FROM marked GROUP BY table_name
"""
