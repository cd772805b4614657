"""Request rules on the real tables, checked row by row against the brute-force model."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

import brute
from scribeflow.plans import requests as Q

pytestmark = pytest.mark.usefixtures("rule_results")


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _uploads(folder):
    best = {}
    for u in _rows(folder, "audio_uploads"):
        k = u["request_id"]
        key = (u["finished_at"], u["upload_id"])
        if k not in best or key > best[k][0]:
            best[k] = (key, u["upload_url"])
    return {k: v[1] for k, v in best.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    reqs = _rows(folder, "transcription_requests")
    return folder, reqs, _uploads(folder)


def _by_id(df):
    return {r["request_id"]: r for r in (row.asDict() for row in df.collect())}


def test_validate_requests(spark, case):
    folder, reqs, ups = case
    got = _by_id(Q.validate_requests(spark, folder))
    assert len(got) == len(reqs)
    for r in reqs:
        g = got[r["request_id"]]
        assert (g["http_status"], g["error_type"], g["error_code"]) == brute.validate(
            r, ups.get(r["request_id"])
        ), r


def test_prompt_kind_and_cleaning(spark, case):
    folder, reqs, _ = case
    kinds = _by_id(Q.prompt_kind(spark, folder))
    flags = _by_id(Q.diarization_flags(spark, folder))
    cleaned = _by_id(Q.clean_prompt(spark, folder))
    words = _by_id(Q.word_boost(spark, folder))
    for r in reqs:
        p, rid = r["prompt"], r["request_id"]
        k = brute.kind(p)
        assert kinds[rid]["kind"] == k, p
        if k == "text":
            pat, pos = brute.match(p)
            assert (flags[rid]["pattern"], flags[rid]["position"]) == (pat, pos), p
            # Only the flag and blanks at the ends may go, and nothing else.
            rest = p if pat is None else p[: pos - 1] + p[pos - 1 + len(pat) :]
            assert (cleaned[rid]["cleaned"] or "").strip() == rest.strip(), p
            assert words[rid]["words"] == brute.words(cleaned[rid]["cleaned"]), p
        else:
            assert rid not in flags and rid not in cleaned and rid not in words


def test_prompt_config(spark, case):
    folder, reqs, _ = case
    got = _by_id(Q.prompt_config(spark, folder))
    for r in reqs:
        k = brute.kind(r["prompt"])
        if k in ("empty", "non_object"):
            assert r["request_id"] not in got
            continue
        cfg, bad = brute.config_of(r["prompt"])
        g = got[r["request_id"]]
        assert g["unparsable"] == bad
        assert (json.loads(g["config"]) if g["config"] is not None else None) == cfg, r["prompt"]


def test_merge_and_payload(spark, case):
    folder, reqs, ups = case
    merged = _by_id(Q.merged_params(spark, folder))
    prepared = _by_id(Q.prepare_requests(spark, folder))
    assert len(prepared) == len(reqs)
    for r in reqs:
        rid = r["request_id"]
        up = ups.get(rid)
        status, etype, code, payload = brute.prepare(r, up)
        g = prepared[rid]
        assert (g["http_status"], g["error_type"], g["error_code"]) == (status, etype, code), r
        assert (json.loads(g["payload"]) if g["payload"] else None) == payload, r
        if brute.validate(r, up)[0] is None and not brute.config_of(r["prompt"])[1]:
            params, defaults, config = json.loads(merged[rid]["params"]), brute.base(r, up), brute.config_of(r["prompt"])[0]
            assert None not in params.values() and params.keys() <= defaults.keys() | config.keys(), r
            assert all(params.get(k) == v for k, v in config.items()), r
            assert all(params.get(k) == v for k, v in defaults.items() if k not in config), r
            assert set(merged[rid]["overrides"]) <= defaults.keys() & config.keys(), r
        else:
            assert rid not in merged


def test_payload_size_audit(spark, case):
    folder, reqs, ups = case
    prepared = _by_id(Q.prepare_requests(spark, folder))
    per_day = {}
    for r in reqs:
        payload = brute.prepare(r, ups.get(r["request_id"]))[3]
        if payload is None:
            continue
        day = r["received_at"].astimezone(dt.timezone.utc).date()
        size = len(prepared[r["request_id"]]["payload"].encode("utf-8"))
        boost = payload.get("word_boost")
        per_day.setdefault(day, []).append((size, None if boost is None else len(boost)))
    got = {row.day: row for row in Q.payload_size_audit(spark, folder).collect()}
    assert got.keys() == per_day.keys()
    for day, items in per_day.items():
        g = got[day]
        sizes = sorted(s for s, _ in items)
        boosts = [b for _, b in items if b is not None]
        assert g.payloads == len(items)
        assert g.max_bytes == sizes[-1] and g.mean_bytes == pytest.approx(sum(sizes) / len(sizes))
        assert g.with_boost == len(boosts) and g.max_boost_words == max(boosts, default=0)
        for p, q in ((0.5, g.p50_bytes), (0.99, g.p99_bytes)):
            assert q in sizes
            assert sum(s < q for s in sizes) <= p * len(sizes) <= sum(s <= q for s in sizes)


def test_top_boost_words(spark, case):
    folder, reqs, _ = case
    occurrences, requests = {}, {}
    for r in reqs:
        if brute.kind(r["prompt"]) != "text":
            continue
        for w in brute.words(brute.CLEANED[r["prompt"]]) or []:
            occurrences[w] = occurrences.get(w, 0) + 1
            requests.setdefault(w, set()).add(r["request_id"])
    # code-point order of words equals Python's default string order
    top = sorted(occurrences, key=lambda w: (-occurrences[w], w))[:100]
    want = [(i + 1, w, occurrences[w], len(requests[w])) for i, w in enumerate(top)]
    got = sorted((r.rank, r.word, r.occurrences, r.requests) for r in Q.top_boost_words(spark, folder).collect())
    assert got == want


def test_audio_source(spark, case):
    folder, reqs, ups = case
    got = _by_id(Q.audio_source(spark, folder))
    assert len(got) == len(reqs)
    for r in reqs:
        rid = r["request_id"]
        if r["file_name"] is not None:
            url = ups.get(rid) or None
            want = ("file", url, None if url else "file_upload_failed")
        elif r["audio_url"]:
            ok = brute.url_ok(r["audio_url"])
            want = ("url", r["audio_url"] if ok else None, None if ok else "invalid_audio_url")
        else:
            want = (None, None, "missing_audio_input")
        g = got[rid]
        assert (g["source"], g["audio_url"], g["error_code"]) == want, r
        assert g["http_status"] == (400 if want[2] else None), r


def test_parse_diarization(spark, case):
    folder, reqs, _ = case
    got = _by_id(Q.parse_diarization(spark, folder))
    assert len(got) == len(reqs)
    for r in reqs:
        p = r["prompt"]
        if not p:
            want = (False, None)
        else:
            pat, _pos = brute.match(p)
            want = (pat is not None, brute.CLEANED[p] if pat else (p.strip() or None))
        g = got[r["request_id"]]
        assert (g["enabled"], g["cleaned"]) == want, p


AUTH_MESSAGES = {
    "missing_authorization": "No authorization header provided",
    "invalid_authorization": "Invalid authorization header format",
}


def test_error_envelope(spark, case):
    folder, reqs, ups = case
    got = _by_id(Q.error_envelope(spark, folder))
    want = {}
    for r in reqs:
        status, etype, code = brute.validate(r, ups.get(r["request_id"]))
        if status is not None:
            want[r["request_id"]] = (status, etype, code)
    assert got.keys() == want.keys()
    for rid, (status, etype, code) in want.items():
        body = json.loads(got[rid]["body"])
        err = body["error"]
        assert got[rid]["http_status"] == status and set(body) == {"error"}
        assert err["type"] == etype and err.get("code") == (code or None)
        assert ("code" in err) == bool(code)
        if status == 500:
            assert err["message"] == "Internal server error"
        elif code in AUTH_MESSAGES:
            assert err["message"] == AUTH_MESSAGES[code]
        else:
            assert isinstance(err["message"], str) and err["message"]


def test_upload_format_audit(spark, case):
    folder, reqs, ups = case
    want = {}
    for r in reqs:
        name = r["file_name"]
        if name is None:
            continue
        ext = name.rsplit(".", 1)[1].lower() if "." in name else None
        if ext in {"wav", "mp3", "m4a", "flac", "ogg", "aac", "wma"}:
            continue
        passed = brute.validate(r, ups.get(r["request_id"]))[0] is None
        want[r["request_id"]] = (name, ext, bool(ups.get(r["request_id"])), passed)
    got = {
        rid: (g["file_name"], g["extension"], g["uploaded"], g["passed"])
        for rid, g in _by_id(Q.upload_format_audit(spark, folder)).items()
    }
    assert got == want


def test_config_overrides(spark, case):
    folder, reqs, ups = case
    want = {}
    for r in reqs:
        up = ups.get(r["request_id"])
        if brute.validate(r, up)[0] is not None or brute.kind(r["prompt"]) != "object":
            continue
        cfg = json.loads(r["prompt"])
        b = brute.base(r, up)
        for field in ("audio_url", "speech_model"):
            if field not in cfg:
                continue
            value = cfg[field]
            if field == "audio_url":
                valid = isinstance(value, str) and brute.url_ok(value)
            else:
                valid = isinstance(value, str) and value in brute.MODELS
            want[(r["request_id"], field)] = (b[field], value, value is None, valid)
    got = {}
    for g in Q.config_overrides(spark, folder).collect():
        got[(g.request_id, g.field)] = (g.before, json.loads(g.after), g.removed, g.valid_after)
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k] == w, k


def test_split_outcomes(spark, case):
    folder, reqs, ups = case
    got = {r.request_id: r.sink for r in Q.split_outcomes(spark, folder).collect()}
    want = {
        r["request_id"]: ("error" if brute.validate(r, ups.get(r["request_id"]))[0] is not None else "payload")
        for r in reqs
    }
    assert got == want


def test_outcome_summary(spark, case):
    folder, reqs, ups = case
    counts = {}
    for r in reqs:
        k = brute.validate(r, ups.get(r["request_id"]))
        counts[k] = counts.get(k, 0) + 1
    got = {(g.http_status, g.error_type, g.error_code): (g.requests, g.share) for g in Q.outcome_summary(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for k, n in counts.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / len(reqs))


def test_request_mix(spark, case):
    folder, reqs, ups = case
    want = {}
    for r in reqs:
        if brute.validate(r, ups.get(r["request_id"]))[0] is not None:
            continue
        p = r["prompt"]
        k = brute.kind(p)
        if k == "text":
            diarized = brute.match(p)[0] is not None
        elif k == "object":
            diarized = json.loads(p).get("speaker_labels", None) is True
        else:
            diarized = False
        key = (
            (r["model"] or "whisper-1").lower(),
            r["language"].lower() if r["language"] else None,
            "text" if r["response_format"] == "text" else "json",
        )
        c = want.setdefault(key, [0, 0])
        c[0] += 1
        c[1] += diarized
    got = {(g.speech_model, g.language_code, g.response_format): [g.requests, g.diarized] for g in Q.request_mix(spark, folder).collect()}
    assert got == want


def test_base_params(spark, case):
    folder, reqs, ups = case
    got = _by_id(Q.base_params(spark, folder))
    passing = [r for r in reqs if brute.validate(r, ups.get(r["request_id"]))[0] is None]
    assert got.keys() == {r["request_id"] for r in passing}
    for r in passing:
        b = brute.base(r, ups.get(r["request_id"]))
        g = got[r["request_id"]]
        assert (g["audio_url"], g["language_code"], g["speech_model"], g["word_boost"]) == (
            b["audio_url"], b["language_code"], b["speech_model"], b["word_boost"]
        ), r
        assert json.loads(g["speaker_labels"]) == b["speaker_labels"], r
        assert g["punctuate"] is True and g["format_text"] is True


def test_config_key_usage(spark, case):
    folder, reqs, ups = case
    want = {}
    for r in reqs:
        if brute.validate(r, ups.get(r["request_id"]))[0] is not None or brute.kind(r["prompt"]) != "object":
            continue
        for key, value in json.loads(r["prompt"]).items():
            c = want.setdefault(key, [key in brute.TYPED, 0, 0])
            c[1] += 1
            c[2] += value is None
    got = {g.key: [g.typed, g.requests, g.set_to_null] for g in Q.config_key_usage(spark, folder).collect()}
    assert got == want
