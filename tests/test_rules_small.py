"""Column rules on small hand-built rows, odd cases included, against Python's
own json / str semantics."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import brute
from scribeflow.functions import errors as E
from scribeflow.functions import requests as R
from scribeflow.functions.json import strict_json
from scribeflow.functions.prompt import cut_flag, diarization_match, word_boost
from scribeflow.functions.text import split_words, unicode_strip
from scribeflow.functions.timefmt import iso_utc, utc_date, utc_hour

# Edge texts for the strict JSON rule (made up for the test).
JSON_TEXTS = [
    '{"a":1}', "{'a':1}", '{"a":1} x', "{} {}", "1],[2", '1},{"k":2', "NaN", " -Infinity ",
    '{"a":NaN}', '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', "01", "null", "true", "[1]", '"x"', "", " ",
    '"a\tb"', "\ufeff{}", "\n{}\r\n", "{\"a\":1,}", "-0", "1e400", "1" * 40, '{"x": [1, NaN]}',
    " {}", "[1, 2", "nullable words", "tru", "{}\x1c",
]


def _python_kind(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return "object" if isinstance(v, dict) else "non_object"


def test_strict_json_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in JSON_TEXTS], "t string")
    rows = df.select("t", strict_json(F.col("t")).alias("j")).collect()
    for r in rows:
        assert r.j.kind == _python_kind(r.t), repr(r.t)


def test_strict_json_last_key_wins_and_nonfinite(spark):
    df = spark.createDataFrame([('{"a":1,"a":2,"n":{"b":1,"b":3}}',), ('{"x":NaN,"wb":[Infinity]}',)], "t string")
    a, b = df.select(strict_json(F.col("t")).alias("j")).collect()
    assert json.loads(a.j.value.toJson()) == {"a": 2, "n": {"b": 3}}
    assert b.j.value is None and b.j.nonfinite
    assert b.j.nonfinite_direct == ["x"] and sorted(b.j.nonfinite_within) == ["wb", "x"]


PROMPTS = [
    "Speaker_Labels=TRUE acme", "acme, enable_speaker_diarization", "diarization:true",
    "speaker_labels=false acme", "enable_speaker_labels=true acme,corp", " , , ",
    "x speaker_labels true y speaker_labels true", "\u0130 speaker_labels=true tail",
    "words　and more\x1cend", "speaker_labels=true", "diarization true ",
]


def test_diarization_and_cleaning_match_python(spark):
    df = spark.createDataFrame([(p,) for p in PROMPTS], "p string")
    m = diarization_match(F.col("p"))
    rows = df.select("p", m.alias("m"), cut_flag(F.col("p"), m).alias("c")).collect()
    for r in rows:
        pat, pos = brute.match(r.p)
        assert (r.m.pattern if r.m else None, r.m.position if r.m else None) == (pat, pos), repr(r.p)
        rest = r.p if pat is None else r.p[: pos - 1] + r.p[pos - 1 + len(pat) :]
        assert (r.c or "").strip() == rest.strip(), repr(r.p)


def test_word_boost_and_strip_use_python_whitespace(spark):
    texts = ["a,b  c", "　x y\x1cz ", ", ,", "keep-punct. here!"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    rows = df.select("t", word_boost(F.col("t")).alias("w"), unicode_strip(F.col("t")).alias("s")).collect()
    for r in rows:
        assert r.w == brute.words(r.t)
        assert r.s == (r.t.strip() if r.t is not None else None)
    assert spark.range(1).select(split_words(F.lit(" a  b "))).first()[0] == ["a", "b"]


def test_request_field_rules(spark):
    rows = [
        (None, None, None), ("", "", ""), ("Bearer ", "BEST", "EN"), ("bearer k", " best", "pt-BR"),
        ("Bearer  k", "slam_1", " en"), ("Basic x", "Universal", "xx"),
    ]
    df = spark.createDataFrame(rows, "a string, m string, l string")
    out = df.select(
        R.auth_status(F.col("a")).alias("auth"),
        R.speech_model(F.col("m")).alias("sm"),
        R.language_code(F.col("l")).alias("lc"),
    ).collect()
    assert [r.auth for r in out] == [
        "missing_authorization", "missing_authorization", "invalid_authorization", "ok", "ok", "ok"
    ]
    assert [r.sm for r in out] == [None, None, "best", None, None, "universal"]
    assert [r.lc for r in out] == [None, None, "en", "pt-br", " en", "xx"]


def test_audio_url_rule(spark):
    urls = ["https://h/a.mp3.html", "HTTPS://h/a.mp3", " https://h/a.mp3", "https://h/Audio/1", "ftp://h/a.wav",
            "https://h/x?f=A.WAV", "https://h/page", "", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r.v for r in df.select(R.is_audio_url(F.col("u")).alias("v")).collect()]
    assert got == [brute.url_ok(u) for u in urls]


def test_file_extension_rule(spark):
    names = ["a.MP3", "noext", "x.tar.gz", "dir.v2/file", ".wav", "a."]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.e for r in df.select(R.extension_of(R.file_name_of(F.col("n"))).alias("e")).collect()]
    assert got == ["mp3", None, "gz", None, "wav", ""]


def test_error_classifier_order_and_envelope(spark):
    msgs = ["TIMEOUT: invalid", "400 Bad Request", "Unauthorized", "Audio Not Found", "", "timed out", "x"]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = df.select(E.classify_error(F.col("m")).alias("c")).collect()
    want = [brute.TIMEOUT, brute.INVALID, brute.UNAUTHORIZED, brute.NOT_FOUND, brute.FAILED, brute.FAILED, brute.FAILED]
    assert [tuple(r.c) for r in got] == want
    body = spark.range(1).select(E.error_body(F.lit("m"), F.lit("t"), F.lit(""))).first()[0]
    assert json.loads(body) == {"error": {"message": "m", "type": "t"}}


def test_utc_calendar_ignores_session_zone(spark):
    ts = [dt.datetime(2026, 3, 2, 23, 59, 59, 0, tzinfo=dt.timezone.utc),
          dt.datetime(2026, 3, 3, 0, 0, 0, 5, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(iso_utc(F.col("t")).alias("i"), utc_date(F.col("t")).alias("d"),
                         F.unix_seconds(utc_hour(F.col("t"))).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.i for r in rows] == ["2026-03-02T23:59:59Z", "2026-03-03T00:00:00.000005Z"]
    assert [r.d for r in rows] == [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    assert [r.h % 3600 for r in rows] == [0, 0]


@pytest.mark.parametrize("rows", [[("t1", 0, "completed"), ("t1", 0, "error")]])
def test_same_instant_terminal_polls_resolve_to_error(spark, rows):
    from scribeflow.operators.jobs import decide

    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    starts = spark.createDataFrame([("t1", start, 1)], "transcript_id string, start timestamp, request_id long")
    polls = spark.createDataFrame(
        [(t, start + dt.timedelta(seconds=s), st, "boom" if st == "error" else None, None) for t, s, st in rows]
        + [("t1", start + dt.timedelta(seconds=300), "completed", None, None)],
        "transcript_id string, polled_at timestamp, status string, error string, poll_error string",
    )
    out = decide(starts, polls).collect()
    assert [(r.outcome, r.error) for r in out] == [("error", "boom")]


def test_poll_bound_is_exclusive(spark):
    from scribeflow.operators.jobs import decide

    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    starts = spark.createDataFrame(
        [("a", start, 1), ("b", start, 2), ("c", start, 3)], "transcript_id string, start timestamp, request_id long"
    )
    polls = spark.createDataFrame(
        [
            ("a", start + dt.timedelta(seconds=299, microseconds=999999), "completed", None, None),
            ("b", start + dt.timedelta(seconds=300), "completed", None, None),
            ("c", start - dt.timedelta(microseconds=1), "error", "early", None),
            ("c", start + dt.timedelta(seconds=10), "completed", None, "poll failed"),
        ],
        "transcript_id string, polled_at timestamp, status string, error string, poll_error string",
    )
    got = {r.transcript_id: r.outcome for r in decide(starts, polls).collect()}
    assert got == {"a": "completed", "b": "timeout", "c": "timeout"}
