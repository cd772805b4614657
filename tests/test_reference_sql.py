"""Each job with a plain-SQL statement of its rule is checked against DuckDB
running that SQL over the same tables (real data and the odd-rows copy)."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from scribeflow.plans import capacity, erasure
from scribeflow.plans import jobs as J
from scribeflow.plans import outcomes as O
from scribeflow.plans import requests as R
from scribeflow.plans import sources as S
from scribeflow.tables import SCHEMAS

CASES = {
    "read_requests": (R.read_requests, R.READ_REQUESTS_SQL),
    "auth_status": (R.auth_status, R.AUTH_STATUS_SQL),
    "audio_url_check": (R.audio_url_check, R.AUDIO_URL_CHECK_SQL),
    "model_check": (R.model_check, R.MODEL_CHECK_SQL),
    "language_code": (R.language_code, R.LANGUAGE_CODE_SQL),
    "ignored_params": (R.ignored_params, R.IGNORED_PARAMS_SQL),
    "iso_utc": (R.iso_utc, R.ISO_UTC_SQL),
    "upload_summary": (R.upload_summary, R.UPLOAD_SUMMARY_SQL),
    "audio_manifest": (S.audio_manifest, S.AUDIO_MANIFEST_SQL),
    "job_outcome": (J.job_outcome, J.JOB_OUTCOME_SQL),
    "failure_message": (J.failure_message, J.FAILURE_MESSAGE_SQL),
    "status_class": (J.status_class, J.STATUS_CLASS_SQL),
    "poll_stats": (J.poll_stats, J.POLL_STATS_SQL),
    "read_polls": (J.read_polls, J.READ_POLLS_SQL),
    "latest_upload": (J.latest_upload, J.LATEST_UPLOAD_SQL),
    "latest_submission": (J.latest_submission, J.LATEST_SUBMISSION_SQL),
    "submit_outcome": (J.submit_outcome, J.SUBMIT_OUTCOME_SQL),
    "classify_error": (J.classify_error, J.CLASSIFY_ERROR_SQL),
    "job_turnaround": (J.job_turnaround, J.JOB_TURNAROUND_SQL),
    "ignored_polls": (J.ignored_polls, J.IGNORED_POLLS_SQL),
    "stuck_jobs": (J.stuck_jobs, J.STUCK_JOBS_SQL),
    "active_jobs_hourly": (J.active_jobs_hourly, J.ACTIVE_JOBS_HOURLY_SQL),
    "finalize_jobs": (O.finalize_jobs, O.FINALIZE_JOBS_SQL),
    "open_requests_hourly": (capacity.open_requests_hourly, capacity.OPEN_REQUESTS_HOURLY_SQL),
    "erase_client": (erasure.erase_client, erasure.ERASE_CLIENT_SQL),
    "retry_outcomes": (O.retry_outcomes, O.RETRY_OUTCOMES_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    want = duck.execute(sql)
    assert [d[0] for d in want.description] == got.columns
    assert _rows(got.collect()) == _rows(want.fetchall())
