"""Transcript analytics on the real tables, checked against the brute-force model of
the chosen body and its client segments."""

import os

import pyarrow.parquet as pq
import pytest

import brute
from scribeflow.plans import transcripts as T

pytestmark = pytest.mark.usefixtures("rule_results")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    responses = pq.read_table(os.path.join(folder, "transcript_responses.parquet")).to_pylist()
    return folder, brute.latest_completed(responses)


def test_speaker_talk_time(spark, case):
    folder, bodies = case
    want = {}
    for tid, v in bodies.items():
        source, segs = brute.SEGMENTS[brute.key(v)]
        if source != "utterances":
            continue
        per = {}
        for s in segs:
            p = per.setdefault(s["speaker"], [0, 0.0, None])
            p[0] += 1
            p[1] += s["end"] - s["start"]
            p[2] = s["start"] if p[2] is None else min(p[2], s["start"])
        total = sum(p[1] for p in per.values())
        for speaker, (n, secs, first) in per.items():
            want[(tid, speaker)] = (n, secs, first, None if total == 0 else secs / total)
    got = {(r.transcript_id, r.speaker): r for r in T.speaker_talk_time(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (n, secs, first, share) in want.items():
        g = got[k]
        assert g.segments == n and g.first_s == first, k
        assert g.seconds == pytest.approx(secs, abs=1e-9), k
        assert (g.share is None and share is None) or g.share == pytest.approx(share, abs=1e-9), k


def test_transcript_stats(spark, case):
    folder, bodies = case
    got = {r.transcript_id: r for r in T.transcript_stats(spark, folder).collect()}
    assert got.keys() == bodies.keys()
    for tid, v in bodies.items():
        words, utts = v.get("words"), v.get("utterances")
        words = words if isinstance(words, list) else []
        utts = utts if isinstance(utts, list) else []
        speakers = {u["speaker"] for u in utts if isinstance(u, dict) and isinstance(u.get("speaker"), str)}
        conf = [
            w["confidence"] for w in words if isinstance(w, dict) and brute._num(w.get("confidence"))
        ]
        text, _lang, dur, _source, _failed = brute.envelope(v)
        g = got[tid]
        assert (g.n_words, g.n_utterances, g.speakers) == (len(words), len(utts), len(speakers)), tid
        assert g.text_chars == (len(text) if isinstance(text, str) else 0), tid
        assert (g.audio_s is None and dur is None) or g.audio_s == pytest.approx(dur), tid
        if conf:
            assert g.mean_confidence == pytest.approx(sum(conf) / len(conf)), tid
        else:
            assert g.mean_confidence is None, tid


def test_segment_time_check(spark, case):
    folder, bodies = case
    want = {}
    for tid, v in bodies.items():
        _source, segs = brute.SEGMENTS[brute.key(v)]
        dur = v.get("audio_duration")
        for i, s in enumerate(segs):
            flags = (
                s["end"] < s["start"],
                i > 0 and s["start"] < segs[i - 1]["end"],
                dur is not None and s["end"] > dur,
            )
            if any(flags):
                want[(tid, s["id"])] = flags
    got = {
        (r.transcript_id, r.segment_id): (r.backwards, r.overlap, r.beyond)
        for r in T.segment_time_check(spark, folder).collect()
    }
    assert got == want
    assert want, "the tables hold segments with timing problems"


def _raw_rows(folder):
    return pq.read_table(os.path.join(folder, "transcript_responses.parquet")).to_pylist()


def _string(x):
    return x if isinstance(x, str) else None


def test_read_responses(spark, case):
    from collections import Counter

    folder, _ = case
    want = Counter()
    for r in _raw_rows(folder):
        kind, v = brute.strict_json(r["body"]) if r["body"] is not None else (None, None)
        if kind != "object":
            want[(r["transcript_id"], brute._us(r["fetched_at"]), False, None, False, None, None, None, None, None, None)] += 1
            continue

        def number(key):
            return float(v[key]) if brute._num(v.get(key)) else None

        def length(key):
            return len(v[key]) if isinstance(v.get(key), list) else None

        want[(
            r["transcript_id"], brute._us(r["fetched_at"]), True, _string(v.get("status")), "text" in v,
            _string(v.get("text")), number("audio_duration"), _string(v.get("language_code")),
            number("confidence"), length("words"), length("utterances"),
        )] += 1
    got = Counter(
        (g.transcript_id, brute._us(g.fetched_at), g.parsed, g.status, g.has_text, g.text, g.audio_duration,
         g.language_code, g.confidence, g.n_words, g.n_utterances)
        for g in T.read_responses(spark, folder).collect()
    )
    assert got == want


def test_response_body_check(spark, case):
    from collections import Counter

    folder, _ = case
    want = Counter()
    for r in _raw_rows(folder):
        kind, v = brute.strict_json(r["body"]) if r["body"] is not None else (None, None)
        if r["body"] is None:
            reason = "null_body"
        elif kind is None:
            reason = "not_json"
        elif kind != "object":
            reason = "not_object"
        elif _string(v.get("id")) != r["transcript_id"]:
            reason = "id_mismatch"
        elif _string(v.get("status")) is None:
            reason = "no_status"
        else:
            continue
        want[(r["transcript_id"], brute._us(r["fetched_at"]), reason)] += 1
    got = Counter((g.transcript_id, brute._us(g.fetched_at), g.reason) for g in T.response_body_check(spark, folder).collect())
    assert got == want
