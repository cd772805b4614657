"""Request-side jobs: reading, validating and preparing transcription requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import errors as E
from ..functions import requests as R
from ..functions.json import variant_type
from ..functions.prompt import DIARIZATION_PATTERNS, cut_flag, diarization_match
from ..functions.text import nullif_empty, unicode_strip
from ..functions.timefmt import iso_utc as iso_utc_col
from ..operators import requests as ops
from ..operators.attempts import latest_upload
from ..storage import balanced_for_write, fresh_dir
from ..tables import Tables


def _annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.annotate_requests(t.requests, t.uploads)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ops.prepare(t.requests, t.uploads)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw requests with a fixed schema and the form defaults filled in."""
    return ops.with_defaults(Tables(spark, data_dir).requests)


def auth_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential status per request; no column carries any part of the header."""
    status = R.auth_status(F.col("authorization"))
    return Tables(spark, data_dir).requests.select(
        "request_id",
        status.alias("status"),
        F.when(status != "ok", F.lit(401)).alias("http_status"),
    )


def audio_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved audio per request: uploaded file wins over URL."""
    return _annotated(spark, data_dir).select(
        "request_id",
        "source",
        F.col("resolved_url").alias("audio_url"),
        F.col("audio_error").alias("error_code"),
        F.when(F.col("audio_error").isNotNull(), F.lit(400)).alias("http_status"),
    )


def audio_url_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each non-NULL request URL is an acceptable audio URL."""
    req = Tables(spark, data_dir).requests
    return req.where(F.col("audio_url").isNotNull()).select(
        "request_id", "audio_url", R.is_audio_url(F.col("audio_url")).alias("valid")
    )


def model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested model mapped to the vendor speech model, or flagged invalid."""
    sm = R.speech_model(F.col("model"))
    return Tables(spark, data_dir).requests.select(
        "request_id",
        R.model_used(F.col("model")).alias("model_used"),
        sm.alias("speech_model"),
        sm.isNull().alias("invalid"),
    )


def language_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).requests.select(
        "request_id", R.language_code(F.col("language")).alias("language_code")
    )


def ignored_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests setting parameters the gateway ignores (temperature, unknown formats)."""
    fmt = F.col("response_format")
    return Tables(spark, data_dir).requests.select(
        "request_id",
        (R.temperature_used(F.col("temperature")) != F.lit(0.0)).alias("temperature_ignored"),
        F.coalesce(fmt.isNotNull() & (fmt != "") & ~fmt.isin("text", "json"), F.lit(False)).alias(
            "format_passthrough"
        ),
    )


def iso_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).requests.select(
        "request_id", iso_utc_col(F.col("received_at")).alias("iso")
    )


def prompt_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt class: empty, object, non_object (answered with a 500) or text."""
    df = _annotated(spark, data_dir)
    return df.select(
        "request_id",
        "kind",
        F.when(F.col("kind") == "non_object", F.lit(500)).alias("http_status"),
    )


def prompt_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration carried by a JSON-object prompt or implied by a diarization flag."""
    df = _annotated(spark, data_dir).where(F.col("kind").isin("object", "text"))
    return df.select(
        "request_id",
        ops.config_json().alias("config"),
        F.col("judged.nonfinite").alias("unparsable"),
    )


def diarization_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _annotated(spark, data_dir).where(F.col("kind") == "text")
    return df.select(
        "request_id",
        F.col("match.pattern").alias("pattern"),
        F.col("match.position").alias("position"),
        F.col("match").isNotNull().alias("speaker_labels"),
    )


def clean_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _annotated(spark, data_dir).where(F.col("kind") == "text")
    return df.select("request_id", "cleaned")


def parse_diarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag parse of every prompt as plain text, without the JSON step."""
    req = Tables(spark, data_dir).requests
    prompt = nullif_empty(F.col("prompt"))
    match = diarization_match(prompt)
    cleaned = F.when(match.isNull(), nullif_empty(unicode_strip(prompt))).otherwise(
        cut_flag(prompt, match)
    )
    return req.select(
        "request_id",
        F.coalesce(match.isNotNull(), F.lit(False)).alias("enabled"),
        F.when(prompt.isNotNull(), cleaned).alias("cleaned"),
    )


def word_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _annotated(spark, data_dir).where(F.col("kind") == "text")
    return df.select("request_id", "words")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failing check per request, all NULL when every check passes."""
    return _annotated(spark, data_dir).select("request_id", "http_status", "error_type", "error_code")


def error_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client error body of every request rejected by validation."""
    df = _annotated(spark, data_dir).where(F.col("http_status").isNotNull())
    body = E.error_body(ops.validation_message(), F.col("error_type"), F.col("error_code"))
    return df.select("request_id", "http_status", body.alias("body"))


def _passing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir).where(F.col("http_status").isNull())


def base_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gateway's own parameters per valid request, before the prompt config merge."""
    return _passing(spark, data_dir).select(
        "request_id",
        F.col("resolved_url").alias("audio_url"),
        "language_code",
        "speech_model",
        F.col("words").alias("word_boost"),
        F.to_json(ops.base_speaker_labels()).alias("speaker_labels"),
        F.lit(True).alias("punctuate"),
        F.lit(True).alias("format_text"),
    )


def merged_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base parameters merged with the prompt config (config wins), NULLs dropped."""
    df = _passing(spark, data_dir).where(~F.col("judged.nonfinite"))
    return df.select("request_id", F.to_json(F.col("merged")).alias("params"), "overrides")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _passing(spark, data_dir).where(~F.col("judged.nonfinite"))


def typed_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged parameters checked against the vendor request types, or a 500."""
    return _typed(spark, data_dir).select(
        "request_id",
        "valid",
        F.when(~F.col("valid"), F.lit(500)).alias("http_status"),
        F.col("p_audio_url").alias("audio_url"),
        F.col("p_language_code").alias("language_code"),
        F.col("p_speech_model").alias("speech_model"),
        F.col("p_word_boost").alias("word_boost"),
        F.col("p_speaker_labels").alias("speaker_labels"),
        F.col("p_punctuate").alias("punctuate"),
        F.col("p_format_text").alias("format_text"),
        F.to_json(F.col("extras_map")).alias("extras"),
    )


def payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _typed(spark, data_dir).where(F.col("valid"))
    return df.select("request_id", F.col("payload_raw").alias("payload"))


def config_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security audit: JSON prompt configs that replace a validated audio URL or model."""
    df = _passing(spark, data_dir).where(F.col("kind") == "object")
    cfg = F.col("cfg")
    rows = F.array(
        F.struct(
            F.lit("audio_url").alias("field"),
            F.col("resolved_url").alias("before"),
            F.element_at(cfg, F.lit("audio_url")).alias("v"),
        ),
        F.struct(
            F.lit("speech_model").alias("field"),
            F.col("speech_model").alias("before"),
            F.element_at(cfg, F.lit("speech_model")).alias("v"),
        ),
    )
    exploded = df.select("request_id", F.explode(rows).alias("r")).where(F.col("r.v").isNotNull())
    v = F.col("r.v")
    as_string = F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))
    valid_after = (
        F.when(F.col("r.field") == "audio_url", F.coalesce(R.is_audio_url(as_string), F.lit(False)))
        .otherwise(F.coalesce(as_string.isin(R.VALID_SPEECH_MODELS), F.lit(False)))
    )
    return exploded.select(
        "request_id",
        F.col("r.field").alias("field"),
        F.col("r.before").alias("before"),
        F.to_json(v).alias("after"),
        F.is_variant_null(v).alias("removed"),
        valid_after.alias("valid_after"),
    )


def prepared_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request: its error (status, type, code) or its vendor payload."""
    return _prepared(spark, data_dir).select(
        "request_id",
        F.col("final_status").alias("http_status"),
        F.col("final_type").alias("error_type"),
        F.col("final_code").alias("error_code"),
        "payload",
    )


def write_prepared(prepared: DataFrame, out_dir: str) -> DataFrame:
    """Write payload rows and error rows as two tables in one pass.

    One write, partitioned by sink, so the request plan runs once; the two
    partition folders are the payload table and the error table. Overwrite
    mode makes a rerun replace, not append. Returns all rows as written with
    their ``sink``; either table may be empty and then has no folder.
    """
    sink = F.when(F.col("http_status").isNull(), F.lit("payload")).otherwise(F.lit("error"))
    routed = balanced_for_write(prepared.select("*", sink.alias("sink")), "sink")
    routed.write.mode("overwrite").partitionBy("sink").parquet(out_dir)
    return prepared.sparkSession.read.schema(routed.schema).parquet(out_dir)


def prepare_requests_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Turn every request into one payload or one classified error and write both tables."""
    written = write_prepared(prepared_outcomes(spark, data_dir), out_dir)
    return written.select("request_id", "http_status", "error_type", "error_code", "payload")


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_requests_to(spark, data_dir, fresh_dir(spark, "prepare_requests"))


def split_outcomes_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Route each validated request to the payload table or the error table."""
    df = _annotated(spark, data_dir).select("request_id", "http_status", "error_type", "error_code")
    return write_prepared(df, out_dir).select("request_id", "sink")


def split_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_outcomes_to(spark, data_dir, fresh_dir(spark, "split_outcomes"))


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per validation outcome and their share of all requests."""
    grouped = _annotated(spark, data_dir).groupBy("http_status", "error_type", "error_code").agg(
        F.count(F.lit(1)).alias("requests")
    )
    total = F.sum("requests").over(_whole())
    return grouped.select("*", (F.col("requests") / total).alias("share"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def request_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model, language, format and diarization mix among requests that pass validation."""
    df = _annotated(spark, data_dir).where(F.col("http_status").isNull())
    low = F.lower(F.col("prompt"))
    text_flag = F.lit(False)
    for pattern in DIARIZATION_PATTERNS:
        text_flag = text_flag | low.contains(pattern)
    config_flag = F.to_json(F.try_variant_get(F.col("judged.sanitized"), "$.speaker_labels", "variant"))
    diarized = F.coalesce(
        F.when(F.col("kind") == "text", text_flag).when(F.col("kind") == "object", config_flag == "true"),
        F.lit(False),
    )
    return (
        df.select(
            F.lower(R.model_used(F.col("model"))).alias("speech_model"),
            "language_code",
            R.output_format(F.col("response_format")).alias("response_format"),
            diarized.alias("diarized"),
        )
        .groupBy("speech_model", "language_code", "response_format")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("diarized")).alias("diarized"))
    )


def top_boost_words(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The most requested boost words over all free-text prompts (a top-k report)."""
    df = _annotated(spark, data_dir).where(F.col("words").isNotNull())
    words = df.select("request_id", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("request_id").alias("requests")
    )
    from pyspark.sql import Window

    ranked = counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(top)
    order = Window.orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return ranked.select(F.row_number().over(order).alias("rank"), "word", "occurrences", "requests")


def upload_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with an uploaded file whose name shows no supported audio format."""
    t = Tables(spark, data_dir)
    ann = ops.annotate_requests(t.requests, t.uploads).where(F.col("file_name").isNotNull())
    ext = R.extension_of(F.col("file_name"))
    flagged = ann.select(
        "request_id", "file_name", ext.alias("extension"), F.col("http_status").isNull().alias("passed")
    ).where(~R.is_supported_extension(F.col("extension")))
    ups = latest_upload(t.uploads).select("request_id", F.col("ok").alias("uploaded"))
    return flagged.join(ups, "request_id", "left").select(
        "request_id",
        "file_name",
        "extension",
        F.coalesce(F.col("uploaded"), F.lit(False)).alias("uploaded"),
        "passed",
    )


def upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily upload health: attempts, failures, retried requests and bytes sent.

    Attempts are first reduced per (request, day) with partial aggregation; the
    per-request window then sees one row per day a request was active, never
    all of a busy request's attempts.
    """
    from ..functions.timefmt import utc_date
    from pyspark.sql import Window

    ups = Tables(spark, data_dir).uploads
    failed = F.col("upload_url").isNull() | (F.col("upload_url") == "")
    empty_error = failed & (F.col("upload_error").isNull() | (F.col("upload_error") == ""))
    per_day = ups.groupBy("request_id", utc_date(F.col("finished_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(failed).alias("failed"),
        F.sum("size_bytes").alias("bytes"),
        F.count_if(empty_error).alias("empty_error"),
    )
    retried = F.sum("n").over(Window.partitionBy("request_id")) > 1
    return (
        per_day.select("*", retried.alias("retried"))
        .groupBy("day")
        .agg(
            F.sum("n").alias("attempts"),
            F.sum("failed").alias("failed"),
            F.count_if("retried").alias("retried_requests"),
            F.sum("bytes").alias("bytes"),
            F.sum("empty_error").alias("empty_error"),
        )
    )


# --------------------------------------------------------------------------------------
# The same rules written as plain SQL over the raw tables (DuckDB dialect), used
# to check the jobs above on real data.
# --------------------------------------------------------------------------------------

READ_REQUESTS_SQL = """
SELECT request_id, received_at,
       COALESCE(NULLIF(model, ''), 'whisper-1') AS model,
       NULLIF(language, '') AS language,
       NULLIF(prompt, '') AS prompt,
       COALESCE(NULLIF(response_format, ''), 'json') AS response_format,
       COALESCE(temperature, 0.0) AS temperature
FROM transcription_requests
"""

AUTH_STATUS_SQL = """
SELECT request_id,
       CASE WHEN "authorization" IS NULL OR "authorization" = '' THEN 'missing_authorization'
            WHEN "authorization" = 'Bearer ' THEN 'invalid_authorization'
            ELSE 'ok' END AS status,
       CASE WHEN "authorization" IS NULL OR "authorization" IN ('', 'Bearer ') THEN 401 END AS http_status
FROM transcription_requests
"""

AUDIO_URL_CHECK_SQL = """
SELECT request_id, audio_url,
       (starts_with(audio_url, 'http://') OR starts_with(audio_url, 'https://'))
       AND (contains(lower(audio_url), '.wav') OR contains(lower(audio_url), '.mp3')
            OR contains(lower(audio_url), '.m4a') OR contains(lower(audio_url), '.flac')
            OR contains(lower(audio_url), '.ogg') OR contains(lower(audio_url), '.aac')
            OR contains(lower(audio_url), '.wma') OR contains(lower(audio_url), 'audio')) AS valid
FROM transcription_requests
WHERE audio_url IS NOT NULL
"""

MODEL_CHECK_SQL = """
WITH m AS (SELECT request_id, COALESCE(NULLIF(model, ''), 'whisper-1') AS model_used
           FROM transcription_requests)
SELECT request_id, model_used,
       CASE WHEN lower(model_used) IN ('best', 'slam-1', 'universal') THEN lower(model_used) END AS speech_model,
       lower(model_used) NOT IN ('best', 'slam-1', 'universal') AS invalid
FROM m
"""

LANGUAGE_CODE_SQL = """
SELECT request_id, lower(NULLIF(language, '')) AS language_code FROM transcription_requests
"""

IGNORED_PARAMS_SQL = """
SELECT request_id,
       COALESCE(temperature, 0.0) <> 0.0 AS temperature_ignored,
       COALESCE(response_format <> '' AND response_format NOT IN ('text', 'json'), false) AS format_passthrough
FROM transcription_requests
"""

ISO_UTC_SQL = """
SELECT request_id,
       strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(received_at) % 1000000 = 0 THEN ''
               ELSE '.' || lpad(CAST(epoch_us(received_at) % 1000000 AS VARCHAR), 6, '0') END
       || 'Z' AS iso
FROM transcription_requests
"""

UPLOAD_SUMMARY_SQL = """
WITH u AS (
  SELECT *, CAST(timezone('UTC', finished_at) AS DATE) AS day,
         count(*) OVER (PARTITION BY request_id) AS request_attempts
  FROM audio_uploads)
SELECT day,
       count(*) AS attempts,
       count(*) FILTER (WHERE upload_url IS NULL OR upload_url = '') AS failed,
       count(DISTINCT request_id) FILTER (WHERE request_attempts > 1) AS retried_requests,
       sum(size_bytes) AS bytes,
       count(*) FILTER (WHERE (upload_url IS NULL OR upload_url = '')
                          AND (upload_error IS NULL OR upload_error = '')) AS empty_error
FROM u GROUP BY day
"""


def config_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vendor options clients set through JSON-object prompts.

    Per configuration key: how many valid requests set it, how many of those
    set it to JSON null (which deletes a gateway default), and whether the key
    is one the vendor request types (the others pass through as extras).
    """
    df = _passing(spark, data_dir).where(F.col("kind") == "object")
    entries = df.select("request_id", F.explode(F.col("cfg")).alias("key", "value"))
    return entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.is_variant_null(F.col("value"))).alias("set_to_null"),
    ).select("key", F.col("key").isin(ops.TYPED_KEYS).alias("typed"), "requests", "set_to_null")


def payload_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large the vendor payloads grow, per UTC day of request arrival.

    Over requests that end with a payload: how many there are, the payload's
    UTF-8 size in bytes (exact mean and maximum, approximate median and 99th
    percentile from a bounded sketch per day), and the length of the word-boost
    list (maximum, and how many payloads carry one at all). Large prompts turn
    into long boost lists, so this shows clients drifting toward the vendor's
    request limits before calls start failing. One partial aggregation per day.
    """
    from ..functions.timefmt import utc_date

    df = _prepared(spark, data_dir).where(F.col("payload").isNotNull())
    size = F.octet_length(F.col("payload"))
    boost = F.size(F.col("p_word_boost"))
    return df.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.avg(size).alias("mean_bytes"),
        F.percentile_approx(size, 0.5, 10000).alias("p50_bytes"),
        F.percentile_approx(size, 0.99, 10000).alias("p99_bytes"),
        F.max(size).alias("max_bytes"),
        F.count_if(F.col("p_word_boost").isNotNull()).alias("with_boost"),
        F.coalesce(F.max(F.when(F.col("p_word_boost").isNotNull(), boost)), F.lit(0)).alias("max_boost_words"),
    )
