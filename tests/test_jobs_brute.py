"""Job and transcript jobs on the real tables, checked against the brute-force model."""

import json
import os

import pyarrow.parquet as pq
import pytest

import brute
from scribeflow.plans import jobs as J
from scribeflow.plans import outcomes as O
from scribeflow.plans import transcripts as T

pytestmark = pytest.mark.usefixtures("rule_results")


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, {n: _rows(folder, n) for n in ("transcription_requests", "job_submissions", "status_polls", "transcript_responses")}


def test_job_outcome(spark, case):
    folder, t = case
    want = brute.job_outcomes(t["job_submissions"], t["status_polls"])
    got = {r.transcript_id: (r.outcome, r.decided_at, r.error) for r in J.job_outcome(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (o, d, e) in want.items():
        assert got[k][0] == o and got[k][2] == e, k
        assert (got[k][1] is None) == (d is None)
        if d is not None:
            assert brute._us(got[k][1]) == brute._us(d)


def test_poll_stats(spark, case):
    folder, t = case
    polls = brute.distinct(t["status_polls"])
    want = {}
    for p in polls:
        s = want.setdefault(p["transcript_id"], [0, 0, 0, 0, 0])
        s[0] += 1
        s[1] += p["poll_error"] is None and p["status"] not in ("queued", "processing", "completed", "error")
        s[2] += p["poll_error"] is not None
        s[3] += p["status"] in ("completed", "error")
        s[4] += brute._us(p["received_at"]) - brute._us(p["polled_at"]) > 300_000_000
    got = {r.transcript_id: [r.polls, r.unknown, r.failed, r.terminal, r.late] for r in J.poll_stats(spark, folder).collect()}
    assert got == want


def test_finalize_jobs(spark, case):
    folder, t = case
    want = brute.finalize(t["transcription_requests"], t["job_submissions"], t["status_polls"])
    got = {
        r.request_id: (r.transcript_id, r.ok, r.http_status, r.error_type, r.error_code, r.error_message)
        for r in O.finalize_jobs(spark, folder).collect()
    }
    assert got == want


def test_envelope_and_segments(spark, case):
    folder, t = case
    bodies = brute.latest_completed(t["transcript_responses"])
    env = {r.transcript_id: r for r in T.transcript_envelope(spark, folder).collect()}
    assert env.keys() == bodies.keys()
    segs = {}
    for r in T.transcript_segments(spark, folder).collect():
        segs.setdefault(r.transcript_id, []).append(r)
    for tid, v in bodies.items():
        text, lang, dur, source, failed = brute.envelope(v)
        e = env[tid]
        assert (e.text, e.language, e.source, e.failed) == (text, lang, source, failed), tid
        assert (e.duration is None and dur is None) or e.duration == pytest.approx(dur)
        have = sorted(segs.get(tid, []), key=lambda s: s.segment_id)
        items = v[source] if source and not failed else []
        assert [s.segment_id for s in have] == list(range(len(items)))
        for s, item in zip(have, items):
            assert s.source == source and s.seek == pytest.approx(1000 * s.start_s)
            assert all(seen == item[k] for k, seen in (("text", s.text), ("start", s.seek)) if k in item)
            assert 1000 * s.end_s == pytest.approx(item.get("end", 0))


def test_render_results(spark, case):
    folder, t = case
    bodies = brute.latest_completed(t["transcript_responses"])
    fin = brute.finalize(t["transcription_requests"], t["job_submissions"], t["status_polls"])
    fmt = {r["request_id"]: r["response_format"] for r in t["transcription_requests"]}
    got = {r.request_id: (r.format, r.body) for r in O.render_results(spark, folder).collect()}
    want = {}
    for rid, (tid, ok, *_rest) in fin.items():
        if not ok or tid not in bodies:
            continue
        v = bodies[tid]
        text, lang, dur, source, failed = brute.envelope(v)
        if failed:
            continue
        if fmt[rid] == "text":
            want[rid] = ("text", text)
        else:
            body = {"text": text, "task": "transcribe", "language": lang, "duration": dur}
            if source:
                body["segments"] = brute.SEGMENTS[brute.key(v)][1]
            want[rid] = ("json", body)
    assert got.keys() == want.keys()
    for rid, (f, body) in want.items():
        assert got[rid][0] == f
        assert json.loads(got[rid][1]) == body, rid


def _within_rank(sorted_values, value, q):
    """``value`` is a member of the group whose rank lies within 1% of n from q*n."""
    n = len(sorted_values)
    ranks = [i + 1 for i, x in enumerate(sorted_values) if x == pytest.approx(value, abs=1e-6)]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_turnaround_quantiles(spark, case):
    import datetime as dt

    folder, t = case
    st = brute.starts(t["job_submissions"])
    groups = {}
    for tid, (outcome, decided_at, _err) in brute.job_outcomes(t["job_submissions"], t["status_polls"]).items():
        if outcome not in ("completed", "error"):
            continue
        run = (brute._us(decided_at) - brute._us(st[tid][0])) / 1e6
        day = decided_at.astimezone(dt.timezone.utc).date()
        groups.setdefault((day, outcome), []).append(run)
    got = {(r.day, r.outcome): r for r in J.turnaround_quantiles(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for k, runs in groups.items():
        runs.sort()
        g = got[k]
        assert g.jobs == len(runs)
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert _within_rank(runs, v, q), (k, q, v)


def test_poll_lag_quantiles(spark, case):
    folder, t = case
    hour_us = 3600 * 1_000_000
    groups = {}
    for p in t["status_polls"]:
        lag = (brute._us(p["received_at"]) - brute._us(p["polled_at"])) / 1e6
        groups.setdefault(brute._us(p["polled_at"]) // hour_us * hour_us, []).append(lag)
    got = {brute._us(r.hour): r for r in J.poll_lag_quantiles(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for k, lags in groups.items():
        lags.sort()
        g = got[k]
        assert g.polls == len(lags) and g.max_lag_s == pytest.approx(lags[-1])
        for q, v in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            assert _within_rank(lags, v, q), (k, q, v)


@pytest.mark.parametrize("source", ["utterances", "words"])
def test_segments_by_source(spark, case, source):
    folder, t = case
    bodies = brute.latest_completed(t["transcript_responses"])
    want = {}
    for tid, v in bodies.items():
        src, segs = brute.SEGMENTS[brute.key(v)]
        if src != source:
            continue
        for s in segs:
            want[(tid, s["id"])] = (s["seek"], s["start"], s["end"], s["text"], s.get("speaker"))
    job = T.utterance_segments if source == "utterances" else T.word_segments
    df = job(spark, folder)
    assert ("speaker" in df.columns) == (source == "utterances")
    got = {}
    for r in df.collect():
        got[(r.transcript_id, r.segment_id)] = (r.seek, r.start_s, r.end_s, r.text, r.speaker if source == "utterances" else None)
        assert (r.temperature, r.avg_logprob, r.compression_ratio, r.no_speech_prob) == (0.0, 0.0, 1.0, 0.0)
    assert got == want
