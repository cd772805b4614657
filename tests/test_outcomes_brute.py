"""The final answer per request, checked against the brute-force model of every stage."""

import json
import os

import pyarrow.parquet as pq
import pytest

import brute
from scribeflow.plans import outcomes as O

pytestmark = pytest.mark.usefixtures("rule_results")


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _latest_upload_urls(folder):
    best = {}
    for u in _rows(folder, "audio_uploads"):
        key = (u["finished_at"], u["upload_id"])
        if u["request_id"] not in best or key > best[u["request_id"]][0]:
            best[u["request_id"]] = (key, u["upload_url"])
    return {k: v[1] for k, v in best.items()}


def _error_body(message, etype, code):
    err = {"message": message, "type": etype}
    if code is not None:
        err["code"] = code
    return {"error": err}


def _expected(folder):
    reqs = _rows(folder, "transcription_requests")
    ups = _latest_upload_urls(folder)
    fin = brute.finalize(reqs, _rows(folder, "job_submissions"), _rows(folder, "status_polls"))
    bodies = brute.latest_completed(_rows(folder, "transcript_responses"))
    want = {}
    for r in reqs:
        rid = r["request_id"]
        status, etype, code, _payload = brute.prepare(r, ups.get(rid))
        if status is not None:
            want[rid] = ("rejected", status, etype, code, None)
            continue
        if rid not in fin:
            want[rid] = ("pending", None, None, None, None)
            continue
        tid, ok, f_status, f_type, f_code, msg = fin[rid]
        if not ok:
            want[rid] = ("failed", f_status, f_type, f_code, _error_body(msg, f_type, f_code))
            continue
        if tid not in bodies:
            want[rid] = ("pending", None, None, None, None)
            continue
        v = bodies[tid]
        text, lang, dur, source, failed = brute.envelope(v)
        if failed:
            want[rid] = ("broken", 500, "api_error", None, _error_body("Internal server error", "api_error", None))
        elif r["response_format"] == "text":
            want[rid] = ("done", 200, None, None, text)
        else:
            body = {"text": text, "task": "transcribe", "language": lang, "duration": dur}
            if source:
                body["segments"] = brute.SEGMENTS[brute.key(v)][1]
            want[rid] = ("done", 200, None, None, body)
    return want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_request_outcomes(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    want = _expected(folder)
    rows = O.request_outcomes(spark, folder).collect()
    assert len(rows) == len(want)
    got = {r.request_id: r for r in rows}
    assert got.keys() == want.keys()
    stages = set()
    for rid, (stage, status, etype, code, body) in want.items():
        g = got[rid]
        stages.add(stage)
        assert (g.stage, g.http_status, g.error_type, g.error_code) == (stage, status, etype, code), rid
        if stage == "pending":
            assert g.body is None
        elif stage == "rejected":
            err = json.loads(g.body)["error"]
            assert err["type"] == etype and err.get("code") == code and isinstance(err["message"], str), rid
        else:
            assert json.loads(g.body) == body, rid
    if name == "sf0.01":
        assert stages == {"rejected", "pending", "failed", "broken", "done"}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_retry_outcomes(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    want = {}
    for kind, table, at, ident, ok in (
        ("upload", "audio_uploads", "finished_at", "upload_id", lambda u: bool(u["upload_url"])),
        ("submit", "job_submissions", "submitted_at", "submission_id",
         lambda s: s["submit_error"] is None and bool(s["transcript_id"])),
    ):
        tries = {}
        for row in _rows(folder, table):
            tries.setdefault(row["request_id"], []).append(row)
        for rid, rows in tries.items():
            if len(rows) < 2:
                continue
            rows.sort(key=lambda x: (x[at], x[ident]))
            first, last = ok(rows[0]), ok(rows[-1])
            want[(rid, kind)] = (len(rows), first, last, first != last)
    got = {(r.request_id, r.kind): (r.attempts, r.first_ok, r.last_ok, r.changed)
           for r in O.retry_outcomes(spark, folder).collect()}
    assert got == want
    if name == "sf0.01":
        assert any(v[3] for v in want.values())


def _model(folder):
    reqs = _rows(folder, "transcription_requests")
    ups = _latest_upload_urls(folder)
    fin = brute.finalize(reqs, _rows(folder, "job_submissions"), _rows(folder, "status_polls"))
    bodies = brute.latest_completed(_rows(folder, "transcript_responses"))
    return reqs, ups, fin, bodies


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_daily_outcomes(spark, name):
    import datetime as dt

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    reqs, ups, fin, _bodies = _model(folder)
    want = {}
    for r in reqs:
        day = r["received_at"].astimezone(dt.timezone.utc).date()
        c = want.setdefault(day, [0, 0, 0, 0, 0])
        c[0] += 1
        c[1] += brute.validate(r, ups.get(r["request_id"]))[0] is not None
        f = fin.get(r["request_id"])
        if f is not None:
            ok, msg = f[1], f[5]
            c[2] += ok
            c[3] += (not ok) and msg != "Transcription timeout after 300 seconds"
            c[4] += (not ok) and msg == "Transcription timeout after 300 seconds"
    got = {
        r.day: [r.requests, r.rejected, r.completed, r.failed, r.timed_out]
        for r in O.daily_outcomes(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_internal_errors(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    reqs, ups, fin, bodies = _model(folder)
    want = {}
    for r in reqs:
        rid = r["request_id"]
        up = ups.get(rid)
        status = brute.validate(r, up)[0]
        prep = brute.prepare(r, up)
        f = fin.get(rid)
        if status == 500:
            want[rid] = "prompt"
        elif status is None and prep[0] == 500 and prep[2] is None:
            want[rid] = "payload"
        elif f is not None and f[1] and f[0] in bodies and brute.envelope(bodies[f[0]])[4]:
            want[rid] = "response"
    rows = O.internal_errors(spark, folder).collect()
    assert {r.request_id: r.stage for r in rows} == want
    assert all((r.http_status, r.error_type, r.message) == (500, "api_error", "Internal server error") for r in rows)
    if name == "sf0.01":
        assert {"prompt", "response"} <= set(want.values())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_error_codes_daily(spark, name):
    import datetime as dt

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    day_of = {
        r["request_id"]: r["received_at"].astimezone(dt.timezone.utc).date()
        for r in _rows(folder, "transcription_requests")
    }
    counts, per_day = {}, {}
    for rid, (stage, status, _etype, code, _body) in _expected(folder).items():
        key = (day_of[rid], stage, status, code)
        counts[key] = counts.get(key, 0) + 1
        per_day[day_of[rid]] = per_day.get(day_of[rid], 0) + 1
    got = {
        (r.day, r.stage, r.http_status, r.error_code): (r.requests, r.share_of_day)
        for r in O.error_codes_daily(spark, folder).collect()
    }
    assert got.keys() == counts.keys()
    for k, n in counts.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / per_day[k[0]]), k


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reconcile_ids(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    reqs = _rows(folder, "transcription_requests")
    subs = _rows(folder, "job_submissions")
    ups = _latest_upload_urls(folder)
    req_ids = {r["request_id"] for r in reqs}
    sub_tids = {s["transcript_id"] for s in subs if s["transcript_id"]}
    submitted = {s["request_id"] for s in subs}
    want = {}
    for s in subs:
        if s["request_id"] not in req_ids:
            key = ("submission_without_request", str(s["request_id"]))
            want[key] = want.get(key, 0) + 1
    for kind, table in (("poll_without_submission", "status_polls"), ("response_without_submission", "transcript_responses")):
        for row in _rows(folder, table):
            if row["transcript_id"] not in sub_tids:
                key = (kind, row["transcript_id"])
                want[key] = want.get(key, 0) + 1
    for r in reqs:
        if brute.validate(r, ups.get(r["request_id"]))[0] is None and r["request_id"] not in submitted:
            want[("accepted_not_submitted", str(r["request_id"]))] = 1
    got = {(r.kind, r.ref): r.rows for r in O.reconcile_ids(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_error_envelope(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    _reqs, _ups, fin, _bodies = _model(folder)
    want = {
        rid: (status, _error_body(msg, etype, code))
        for rid, (_tid, ok, status, etype, code, msg) in fin.items()
        if not ok
    }
    got = {r.request_id: (r.http_status, json.loads(r.body)) for r in O.job_error_envelope(spark, folder).collect()}
    assert got == want


def test_backfill_day_replaces_only_its_day(spark, sf001, scratch):
    import datetime as dt

    reqs, ups, fin, _bodies = _model(sf001)
    days = sorted({r["received_at"].astimezone(dt.timezone.utc).date() for r in reqs})
    first, second = days[0], days[1]

    def want(day):
        out = {}
        for r in reqs:
            if r["received_at"].astimezone(dt.timezone.utc).date() != day:
                continue
            status, etype, code = brute.validate(r, ups.get(r["request_id"]))
            if status is not None:
                out[r["request_id"]] = ("rejected", status, etype, code)
            elif r["request_id"] in fin:
                f = fin[r["request_id"]]
                out[r["request_id"]] = ("finished", f[2], f[3], f[4])
            else:
                out[r["request_id"]] = ("not_submitted", None, None, None)
        return out

    def rows(df):
        return {r.request_id: (r.stage, r.http_status, r.error_type, r.error_code) for r in df.collect()}

    out = os.path.join(scratch, "backfill")
    assert rows(O.backfill_day_to(spark, sf001, first, out)) == want(first)
    assert rows(O.backfill_day_to(spark, sf001, second, out)) == want(second)
    again = rows(O.backfill_day_to(spark, sf001, first, out))
    assert again == want(first)
    stored = spark.read.parquet(out)
    assert stored.count() == len(want(first)) + len(want(second))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_language_mismatch_and_text_export(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    reqs, _ups, fin, bodies = _model(folder)
    lang = {r["request_id"]: (r["language"].lower() if r["language"] else None) for r in reqs}
    mismatch, texts = {}, {}
    for rid, (tid, ok, *_rest) in fin.items():
        if not ok or tid not in bodies:
            continue
        text, detected, _dur, _source, failed = brute.envelope(bodies[tid])
        if lang[rid] is not None and detected is not None and detected.lower() != lang[rid]:
            mismatch[rid] = (tid, lang[rid], detected)
        if not failed and text is not None:
            texts[rid] = (tid, text, len(text))
    got = {r.request_id: (r.transcript_id, r.requested, r.detected) for r in O.language_mismatch(spark, folder).collect()}
    assert got == mismatch
    got = {r.request_id: (r.transcript_id, r.text, r.chars) for r in O.text_export(spark, folder).collect()}
    assert got == texts


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_model_language_outcomes(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    reqs, ups, fin, _bodies = _model(folder)
    subs, polls = _rows(folder, "job_submissions"), _rows(folder, "status_polls")
    starts, jobs = brute.starts(subs), brute.job_outcomes(subs, polls)
    want = {}
    for r in reqs:
        if brute.validate(r, ups.get(r["request_id"]))[0] is not None:
            continue
        key = ((r["model"] or "whisper-1").lower(), r["language"].lower() if r["language"] else None)
        c = want.setdefault(key, [0, 0, 0, 0, 0, []])
        c[0] += 1
        f = fin.get(r["request_id"])
        if f is None:
            continue
        tid, ok, msg = f[0], f[1], f[5]
        c[1] += 1
        c[2] += ok
        c[3] += (not ok) and msg != "Transcription timeout after 300 seconds"
        c[4] += (not ok) and msg == "Transcription timeout after 300 seconds"
        if ok:
            c[5].append((brute._us(jobs[tid][1]) - brute._us(starts[tid][0])) / 1e6)
    got = {(g.speech_model, g.language_code): g for g in O.model_language_outcomes(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (n, submitted, completed, failed, timed_out, runs) in want.items():
        g = got[k]
        assert (g.requests, g.submitted, g.completed, g.failed, g.timed_out) == (n, submitted, completed, failed, timed_out), k
        if not runs:
            assert g.p50_run_s is None
            continue
        runs.sort()
        ranks = [i + 1 for i, x in enumerate(runs) if x == pytest.approx(g.p50_run_s)]
        assert any(abs(rank - 0.5 * len(runs)) <= 0.01 * len(runs) + 1 for rank in ranks), k
