"""Vendor job bodies: strict parsing, the client envelope and flat segments.

Bodies are parsed once into a VARIANT. Fields are read with ``try_variant_get``
so that an absent key (SQL NULL) stays apart from a JSON null (a VARIANT null).
Segments are built with higher-order functions over the body's arrays, inside
one row, so expanding a transcript never shuffles; only the final flat table
is exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import computed_once
from ..functions.json import array_or_null, field, string_or_null, variant_type, with_strict_json

# Constant per-segment fields of the client format.
SEGMENT_TEMPERATURE = 0.0
SEGMENT_AVG_LOGPROB = 0.0
SEGMENT_COMPRESSION_RATIO = 1.0
SEGMENT_NO_SPEECH_PROB = 0.0
TASK = "transcribe"
UNKNOWN_SPEAKER = "Unknown"


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``v`` (VARIANT of a body that is one strict JSON object, else NULL) and
    ``parsed``; keeps every input row."""
    df = with_strict_json(responses, F.col("body"), "_j")
    is_object = F.coalesce(F.col("_j.kind") == "object", F.lit(False))
    return df.select(
        *[c for c in responses.columns],
        F.when(is_object, F.col("_j.sanitized")).alias("v"),
        is_object.alias("parsed"),
        F.col("_j.kind").alias("json_kind"),
    )


def read_responses(parsed: DataFrame) -> DataFrame:
    v = F.col("v")

    def arr_len(key):
        return F.size(array_or_null(field(v, key))).cast("int")

    def when_parsed(c):
        return F.when(F.col("parsed"), c)

    return parsed.select(
        "transcript_id",
        "fetched_at",
        "parsed",
        when_parsed(string_or_null(field(v, "status"))).alias("status"),
        F.coalesce(when_parsed(field(v, "text").isNotNull()), F.lit(False)).alias("has_text"),
        when_parsed(string_or_null(field(v, "text"))).alias("text"),
        when_parsed(_number(field(v, "audio_duration"))).alias("audio_duration"),
        when_parsed(string_or_null(field(v, "language_code"))).alias("language_code"),
        when_parsed(_number(field(v, "confidence"))).alias("confidence"),
        when_parsed(F.when(array_or_null(field(v, "words")).isNotNull(), arr_len("words"))).alias("n_words"),
        when_parsed(F.when(array_or_null(field(v, "utterances")).isNotNull(), arr_len("utterances"))).alias(
            "n_utterances"
        ),
    )


def _number(x: Column) -> Column:
    return F.when(variant_type(x) == "NUMBER", F.try_variant_get(x, "$", "double"))


def body_problem(parsed: DataFrame) -> Column:
    """First reason a body is unusable, NULL when usable."""
    v = F.col("v")
    id_ok = string_or_null(field(v, "id")) == F.col("transcript_id")
    status_ok = string_or_null(field(v, "status")).isNotNull()
    return (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("json_kind").isNull(), F.lit("not_json"))
        .when(F.col("json_kind") != "object", F.lit("not_object"))
        .when(~F.coalesce(id_ok, F.lit(False)), F.lit("id_mismatch"))
        .when(~status_ok, F.lit("no_status"))
    )


def latest_object_bodies(parsed: DataFrame, completed_only: bool) -> DataFrame:
    """Per transcript_id the latest fetch whose body is a JSON object (max
    fetched_at, ties: greatest body text), optionally only status 'completed'.

    The parsed VARIANT travels with the text through the (partially
    aggregated) shuffle: parsing is the costlier step per byte, so shipping it
    beats parsing the winning body a second time after the shuffle.

    Columns: transcript_id, fetched_at, body, v, fetches (distinct such rows).
    """
    df = parsed.where(F.col("parsed"))
    if completed_only:
        df = df.where(string_or_null(field(F.col("v"), "status")) == "completed")
    latest = F.max_by(F.struct("fetched_at", "body", "v"), F.struct("fetched_at", "body"))
    agg = df.groupBy("transcript_id").agg(
        latest.alias("l"), F.count_distinct("fetched_at", "body").alias("fetches")
    )
    return agg.select(
        "transcript_id",
        F.col("l.fetched_at").alias("fetched_at"),
        F.col("l.body").alias("body"),
        F.col("l.v").alias("v"),
        "fetches",
    )


def _non_empty_array(v: Column, key: str) -> Column:
    items = array_or_null(field(v, key))
    return F.coalesce(F.size(items) > 0, F.lit(False))


def _bad_item(u: Column) -> Column:
    """An item the client transform cannot use: not an object, or start/end present
    but JSON null or not a number."""
    def bad_time(key):
        x = field(u, key)
        return x.isNotNull() & (variant_type(x) != "NUMBER")

    return (variant_type(u) != "OBJECT") | bad_time("start") | bad_time("end")


def envelope(latest: DataFrame) -> DataFrame:
    """Client envelope per transcript from its chosen body ``v``.

    Adds: text, task, language, duration, source, failed, items (the chosen
    segment array as ARRAY<VARIANT>).
    """
    v = F.col("v")
    text_v = field(v, "text")
    text = F.when(text_v.isNull(), F.lit("")).when(F.is_variant_null(text_v), F.lit(None)).otherwise(
        F.try_variant_get(text_v, "$", "string")
    )
    source = (
        F.when(_non_empty_array(v, "utterances"), F.lit("utterances"))
        .when(_non_empty_array(v, "words"), F.lit("words"))
    )
    df = latest.select(
        "*",
        text.alias("text"),
        F.lit(TASK).alias("task"),
        F.try_variant_get(field(v, "language_code"), "$", "string").alias("language"),
        F.try_variant_get(field(v, "audio_duration"), "$", "double").alias("duration"),
        source.alias("source"),
    )
    items = (
        F.when(F.col("source") == "utterances", array_or_null(field(v, "utterances")))
        .when(F.col("source") == "words", array_or_null(field(v, "words")))
    )
    df = df.select("*", computed_once(items).alias("items"))
    failed = F.coalesce(F.exists(F.col("items"), _bad_item), F.lit(False))
    return df.select("*", failed.alias("failed"))


def _ms(u: Column, key: str, dtype: str) -> Column:
    return F.coalesce(F.try_variant_get(u, "$." + key, dtype), F.lit(0).cast(dtype))


def segment_array(items: Column, with_speaker: bool) -> Column:
    """ARRAY<STRUCT> of client segments from the chosen items, in array order."""
    def one(u: Column, i: Column) -> Column:
        text_v = field(u, "text")
        text = F.when(text_v.isNull(), F.lit("")).when(F.is_variant_null(text_v), F.lit(None)).otherwise(
            F.try_variant_get(text_v, "$", "string")
        )
        cols = [
            i.alias("id"),
            _ms(u, "start", "bigint").alias("seek"),
            (_ms(u, "start", "double") / F.lit(1000.0)).alias("start"),
            (_ms(u, "end", "double") / F.lit(1000.0)).alias("end"),
            text.alias("text"),
        ]
        if with_speaker:
            sp = field(u, "speaker")
            speaker = F.when(sp.isNull(), F.lit(UNKNOWN_SPEAKER)).when(F.is_variant_null(sp), F.lit(None)).otherwise(
                F.try_variant_get(sp, "$", "string")
            )
            cols.append(speaker.alias("speaker"))
        cols += [
            F.array().cast("array<int>").alias("tokens"),
            F.lit(SEGMENT_TEMPERATURE).alias("temperature"),
            F.lit(SEGMENT_AVG_LOGPROB).alias("avg_logprob"),
            F.lit(SEGMENT_COMPRESSION_RATIO).alias("compression_ratio"),
            F.lit(SEGMENT_NO_SPEECH_PROB).alias("no_speech_prob"),
        ]
        return F.struct(*cols)

    return F.transform(items, one)


_JSON_OPTS = {"ignoreNullFields": "false"}


def response_body(fmt: Column) -> Column:
    """The exact client body: JSON text of the envelope (with segments when a source
    applies), or for format 'text' the JSON encoding of the text."""
    head = [F.col("text"), F.col("task"), F.col("language"), F.col("duration")]
    plain = F.to_json(F.struct(*head), _JSON_OPTS)
    utt = F.to_json(F.struct(*head, segment_array(F.col("items"), True).alias("segments")), _JSON_OPTS)
    words = F.to_json(F.struct(*head, segment_array(F.col("items"), False).alias("segments")), _JSON_OPTS)
    as_json = (
        F.when(F.col("source") == "utterances", utt).when(F.col("source") == "words", words).otherwise(plain)
    )
    as_text = F.coalesce(F.to_json(F.col("text").cast("variant")), F.lit("null"))
    return F.when(fmt == "text", as_text).otherwise(as_json)


def flat_segments(env: DataFrame) -> DataFrame:
    """One row per segment of every usable transcript (not failed, with a source).

    Columns: transcript_id, fetched_at, segment_id, seek, start_s, end_s, text,
    speaker, source, prev_end_s, duration.
    """
    usable = env.where(~F.col("failed") & F.col("source").isNotNull())
    segs = F.when(
        F.col("source") == "utterances", segment_array(F.col("items"), True)
    ).otherwise(
        F.transform(
            segment_array(F.col("items"), False),
            lambda s: F.struct(
                s["id"].alias("id"),
                s["seek"].alias("seek"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                s["text"].alias("text"),
                F.lit(None).cast("string").alias("speaker"),
                s["tokens"].alias("tokens"),
                s["temperature"].alias("temperature"),
                s["avg_logprob"].alias("avg_logprob"),
                s["compression_ratio"].alias("compression_ratio"),
                s["no_speech_prob"].alias("no_speech_prob"),
            ),
        )
    )
    with_prev = F.transform(
        segs,
        lambda s, i: F.struct(
            s["id"].alias("id"),
            s["seek"].alias("seek"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["text"].alias("text"),
            s["speaker"].alias("speaker"),
            F.when(i > 0, _ms(F.element_at(F.col("items"), i), "end", "double") / F.lit(1000.0)).alias(
                "prev_end"
            ),
        ),
    )
    df = usable.select("transcript_id", "fetched_at", "source", "duration", F.inline(with_prev))
    return df.select(
        "transcript_id",
        "fetched_at",
        F.col("id").alias("segment_id"),
        "seek",
        F.col("start").alias("start_s"),
        F.col("end").alias("end_s"),
        "text",
        "speaker",
        "source",
        F.col("prev_end").alias("prev_end_s"),
        "duration",
    )


def _size0(arr: Column) -> Column:
    """Array length, 0 for NULL."""
    return F.coalesce(F.when(arr.isNotNull(), F.size(arr)), F.lit(0)).cast("int")


def transcript_stats(env: DataFrame) -> DataFrame:
    v = F.col("v")
    words = array_or_null(field(v, "words"))
    utts = array_or_null(field(v, "utterances"))
    speakers = F.filter(
        F.transform(utts, lambda u: string_or_null(field(u, "speaker"))), lambda s: s.isNotNull()
    )
    conf = F.filter(
        F.transform(words, lambda w: _number(field(w, "confidence"))), lambda c: c.isNotNull()
    )
    total = F.aggregate(conf, F.lit(0.0), lambda acc, c: acc + c)
    return env.select(
        "transcript_id",
        _size0(words).alias("n_words"),
        _size0(utts).alias("n_utterances"),
        _size0(F.array_distinct(speakers)).alias("speakers"),
        F.col("duration").alias("audio_s"),
        F.coalesce(F.char_length("text"), F.lit(0)).cast("int").alias("text_chars"),
        F.when(F.size(conf) > 0, total / F.size(conf)).alias("mean_confidence"),
    )
