"""Plain-Python brute-force versions of the row rules, used as test oracles.

Each function works on one request / job / body at a time, straight from the
rule's wording, so that Spark's set-based plans can be checked row by row.
"""

from __future__ import annotations

import json
import math

PATTERNS = [
    "speaker_labels=true",
    "speaker_labels:true",
    "speaker_labels true",
    "enable_speaker_labels",
    "speaker_diarization=true",
    "speaker_diarization:true",
    "speaker_diarization true",
    "enable_speaker_diarization",
    "diarization=true",
    "diarization:true",
    "diarization true",
]
AUDIO_HINTS = [".wav", ".mp3", ".m4a", ".flac", ".ogg", ".aac", ".wma", "audio"]
MODELS = {"best", "slam-1", "universal"}
TYPED = ["audio_url", "language_code", "speech_model", "word_boost", "speaker_labels", "punctuate", "format_text"]
FALSE_WORDS = {"0", "off", "f", "false", "n", "no"}
TRUE_WORDS = {"1", "on", "t", "true", "y", "yes"}


def auth(h):
    if h is None or h == "":
        return "missing_authorization"
    key = h[7:] if h.startswith("Bearer ") else h
    return "invalid_authorization" if key == "" else "ok"


def url_ok(u):
    if not u or not u.startswith(("http://", "https://")):
        return False
    low = u.lower()
    return any(x in low for x in AUDIO_HINTS)


def strict_json(p):
    """(kind, value) with kind None when not JSON."""
    try:
        v = json.loads(p)
    except (ValueError, RecursionError):
        return None, None
    return ("object" if isinstance(v, dict) else "non_object"), v


def kind(p):
    if p is None or p == "":
        return "empty"
    k, _ = strict_json(p)
    return k or "text"


def match(p):
    low = p.lower()
    for pat in PATTERNS:
        i = low.find(pat)
        if i >= 0:
            return pat, i + 1
    return None, None


#: Results of single rules, filled by the ``rule_results`` fixture. Those rules are
#: checked on hand-worked rows in test_rules_by_hand.py; the models below build on them.
CLEANED, MERGED, SEGMENTS = {}, {}, {}


def key(row):
    return json.dumps(row, sort_keys=True, default=str)


def words(c):
    if c is None:
        return None
    w = c.replace(",", " ").split()
    return w or None


def has_nonfinite(v):
    if isinstance(v, float):
        return not math.isfinite(v)
    if isinstance(v, dict):
        return any(has_nonfinite(x) for x in v.values())
    if isinstance(v, list):
        return any(has_nonfinite(x) for x in v)
    return False


def validate(r, upload):
    """(status, type, code) or (None, None, None). upload: latest upload_url or None."""
    a = auth(r["authorization"])
    if a != "ok":
        return 401, "invalid_request_error", a
    if r["file_name"] is not None:
        if not upload:
            return 400, "invalid_request_error", "file_upload_failed"
    elif r["audio_url"]:
        if not url_ok(r["audio_url"]):
            return 400, "invalid_request_error", "invalid_audio_url"
    else:
        return 400, "invalid_request_error", "missing_audio_input"
    if kind(r["prompt"]) == "non_object":
        return 500, "api_error", None
    model = r["model"] or "whisper-1"
    if model.lower() not in MODELS:
        return 400, "invalid_request_error", "invalid_model"
    return None, None, None


def config_of(p):
    """(config dict or None, unparsable)."""
    k = kind(p)
    if k == "empty":
        return {}, False
    if k == "object":
        v = json.loads(p)
        return (None, True) if has_nonfinite(v) else (v, False)
    if k == "text":
        return ({"speaker_labels": True} if match(p)[0] else {}), False
    return None, False


def base(r, upload):
    k = kind(r["prompt"])
    audio = upload if r["file_name"] is not None else r["audio_url"]
    lang = r["language"].lower() if r["language"] else None
    model = (r["model"] or "whisper-1").lower()
    wb = words(CLEANED[r["prompt"]]) if k == "text" else None
    if k == "object":
        sl = json.loads(r["prompt"]).get("speaker_labels", False)
    else:
        sl = k == "text" and match(r["prompt"])[0] is not None
    return {
        "audio_url": audio,
        "language_code": lang,
        "speech_model": model if model in MODELS else None,
        "word_boost": wb,
        "speaker_labels": sl,
        "punctuate": True,
        "format_text": True,
    }


def _bool_like(v):
    if isinstance(v, bool):
        return True, v
    if isinstance(v, (int, float)) and v in (0, 1):
        return True, v == 1
    if isinstance(v, str) and v.lower() in FALSE_WORDS | TRUE_WORDS:
        return True, v.lower() in TRUE_WORDS
    return False, None


def typed(m):
    """(valid, payload dict or None)."""
    if not isinstance(m.get("audio_url"), str):
        return False, None
    for k in ("language_code", "speech_model"):
        if k in m and not isinstance(m[k], str):
            return False, None
    if "word_boost" in m:
        wb = m["word_boost"]
        if not isinstance(wb, list) or not all(isinstance(x, str) for x in wb):
            return False, None
    out = dict(m)
    for k in ("speaker_labels", "punctuate", "format_text"):
        if k in m:
            ok, val = _bool_like(m[k])
            if not ok:
                return False, None
            out[k] = val
    out.setdefault("punctuate", True)
    out.setdefault("format_text", True)
    return True, out


def prepare(r, upload):
    """(status, type, code, payload dict or None)."""
    s, t, c = validate(r, upload)
    if s is not None:
        return s, t, c, None
    p = r["prompt"]
    if kind(p) == "object":
        v = json.loads(p)
        if has_nonfinite(v):
            typed_hit = any(
                k in v and isinstance(v[k], float) and not math.isfinite(v[k])
                for k in TYPED
                if k != "word_boost"
            ) or ("word_boost" in v and has_nonfinite(v["word_boost"]))
            return 500, "api_error", (None if typed_hit else "transcription_failed"), None
    m = MERGED[key(r)]
    ok, payload = typed(m)
    if not ok:
        return 500, "api_error", None, None
    return None, None, None, payload


# ----------------------------------------------------------------------------------
# Jobs
# ----------------------------------------------------------------------------------

BOUND_US = 300_000_000


def starts(subs):
    """transcript_id -> (latest submitted_at, request of the latest submission)."""
    out = {}
    for s in subs:
        t = s["transcript_id"]
        if not t:
            continue
        key = (s["submitted_at"], s["submission_id"])
        if t not in out or key > out[t][0]:
            out[t] = (key, s["request_id"])
    return {t: (k[0], r) for t, (k, r) in out.items()}


def _us(ts):
    import datetime as dt

    return int((ts - dt.datetime(1970, 1, 1, tzinfo=ts.tzinfo)) / dt.timedelta(microseconds=1))


def job_outcomes(subs, polls):
    """transcript_id -> (outcome, decided_at, error)."""
    st = starts(subs)
    best = {}
    for p in polls:
        t = p["transcript_id"]
        if t not in st or p["poll_error"] is not None or p["status"] not in ("completed", "error"):
            continue
        start = st[t][0]
        d = _us(p["polled_at"]) - _us(start)
        if not (0 <= d < BOUND_US):
            continue
        key = (p["polled_at"], 0 if p["status"] == "error" else 1)
        if t not in best or key < best[t][0]:
            best[t] = (key, p)
    out = {}
    for t in st:
        if t in best:
            p = best[t][1]
            out[t] = (p["status"], p["polled_at"], p["error"] if p["status"] == "error" else None)
        else:
            out[t] = ("timeout", None, None)
    return out


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        k = tuple(sorted(r.items()))
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


TIMEOUT = (408, "timeout_error", "transcription_timeout")
INVALID = (400, "invalid_request_error", "invalid_audio")
UNAUTHORIZED = (401, "authentication_error", "invalid_api_key")
NOT_FOUND = (404, "not_found_error", "audio_not_found")
FAILED = (500, "api_error", "transcription_failed")
_SUBMIT = "Failed to submit transcription job: "
_URL = " for url: https://api.vendor.example/v2/transcript"
#: Every failure message of the test tables with the error it must become, worked out by hand.
CLASSES = {
    _SUBMIT + "400 Client Error: Bad Request" + _URL: INVALID,
    _SUBMIT + "401 Client Error: Unauthorized" + _URL: UNAUTHORIZED,
    _SUBMIT + "404 Client Error: Not Found" + _URL: NOT_FOUND,
    _SUBMIT + "429 Client Error: Too Many Requests" + _URL: FAILED,
    _SUBMIT + "500 Server Error: Internal Server Error" + _URL: FAILED,
    _SUBMIT + "HTTPSConnectionPool(host='api.vendor.example', port=443): Read timed out. (read timeout=30)": TIMEOUT,
    "Invalid JSON payload: Out of range float values are not JSON compliant": INVALID,
    "No transcript ID returned from AssemblyAI": FAILED,
    "Transcription timeout after 300 seconds": TIMEOUT,
    "Transcription failed: ": FAILED,
    "Transcription failed: Audio file could not be decoded": FAILED,
    "Transcription failed: Download error: 404 Not Found": NOT_FOUND,
    "Transcription failed: File does not appear to contain audio. File type is text/html.": FAILED,
    "Transcription failed: Invalid audio duration: audio is shorter than 160ms": INVALID,
    "Transcription failed: The language_code is not supported by the selected speech_model. Please see the docs for details.": FAILED,
    "Transcription failed: Transcoding timeout while processing audio": TIMEOUT,
    "Transcription failed: Unauthorized access to audio URL": UNAUTHORIZED,
    "Transcription failed: Unknown error occurred": FAILED,
}


def finalize(reqs, subs, polls):
    """request_id -> (transcript_id, ok, status, type, code, message)."""
    ids = {r["request_id"] for r in reqs}
    latest = {}
    for s in subs:
        k = (s["submitted_at"], s["submission_id"])
        if s["request_id"] not in latest or k > latest[s["request_id"]][0]:
            latest[s["request_id"]] = (k, s)
    outcomes = job_outcomes(subs, polls)
    out = {}
    for rid, (_, s) in latest.items():
        if rid not in ids:
            continue
        tid = s["transcript_id"] or None
        if s["submit_error"] is not None:
            msg = s["submit_error"]
        elif tid is None:
            msg = "No transcript ID returned from AssemblyAI"
        else:
            o, _, err = outcomes[tid]
            if o == "error":
                msg = "Transcription failed: " + (err if err is not None else "Unknown error occurred")
            elif o == "timeout":
                msg = "Transcription timeout after 300 seconds"
            else:
                msg = None
        if msg is None:
            out[rid] = (tid, True, 200, None, None, None)
        else:
            out[rid] = (tid, False, *CLASSES[msg], msg)
    return out


# ----------------------------------------------------------------------------------
# Transcripts
# ----------------------------------------------------------------------------------


def latest_completed(responses):
    """transcript_id -> parsed body of the latest completed object fetch."""
    best = {}
    for r in responses:
        if r["body"] is None:
            continue
        k, v = strict_json(r["body"])
        if k != "object" or v.get("status") != "completed":
            continue
        key = (r["fetched_at"], r["body"])
        if r["transcript_id"] not in best or key > best[r["transcript_id"]][0]:
            best[r["transcript_id"]] = (key, v)
    return {t: v for t, (_, v) in best.items()}


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def envelope(v):
    """(text, language, duration, source, failed)."""
    text = v.get("text", "")
    lang = v.get("language_code")
    dur = v.get("audio_duration")
    u, w = v.get("utterances"), v.get("words")
    source = "utterances" if isinstance(u, list) and u else ("words" if isinstance(w, list) and w else None)
    failed = False
    if source:
        for item in v[source]:
            if not isinstance(item, dict):
                failed = True
            else:
                for k in ("start", "end"):
                    if k in item and not _num(item[k]):
                        failed = True
    return text, lang, dur, source, failed
