"""Error classification and client-facing error bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the speech vendor, as it appears in the "no job id" failure text.
VENDOR_NAME = "AssemblyAI"

# Client messages of the gateway's fixed errors.
MSG_MISSING_AUTH = "No authorization header provided"
MSG_INVALID_AUTH = "Invalid authorization header format"
MSG_INVALID_URL = "audio_url is no link to audio in a supported format"
MSG_MISSING_AUDIO = "The request has no audio: send a file or an audio_url"
MSG_UPLOAD_FAILED_PREFIX = "The audio file could not be passed on: "
# Refusal of a payload that holds a non-finite number.
MSG_NONFINITE_PAYLOAD = "The prompt configuration holds a number that JSON cannot express"
MSG_INTERNAL = "Internal server error"
MSG_NO_ID = "No transcript ID returned from " + VENDOR_NAME
MSG_TIMEOUT = "Transcription timeout after 300 seconds"
MSG_FAILED_PREFIX = "Transcription failed: "
MSG_UNKNOWN_ERROR = "Unknown error occurred"

# Ordered failure classes: (substrings of the lower-cased message, status, type, code).
# The first class with a matching substring wins; the last row is the fallback.
ERROR_CLASSES = [
    (["timeout"], 408, "timeout_error", "transcription_timeout"),
    (["invalid", "bad request"], 400, "invalid_request_error", "invalid_audio"),
    (["unauthorized"], 401, "authentication_error", "invalid_api_key"),
    (["not found"], 404, "not_found_error", "audio_not_found"),
]
FALLBACK_CLASS = (500, "api_error", "transcription_failed")

REQUEST_ERROR_TYPE = "invalid_request_error"
INTERNAL_ERROR_TYPE = "api_error"


def classify_error(message: Column) -> Column:
    """Struct(http_status, error_type, error_code) for a failure message."""
    low = F.lower(message)
    chain = None
    for needles, status, etype, code in ERROR_CLASSES:
        cond = F.lit(False)
        for needle in needles:
            cond = cond | low.contains(needle)
        value = F.struct(
            F.lit(status).alias("http_status"),
            F.lit(etype).alias("error_type"),
            F.lit(code).alias("error_code"),
        )
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    status, etype, code = FALLBACK_CLASS
    return chain.otherwise(
        F.struct(
            F.lit(status).alias("http_status"),
            F.lit(etype).alias("error_type"),
            F.lit(code).alias("error_code"),
        )
    )


def job_failure_message(job_error: Column) -> Column:
    """'Transcription failed: <error>' with the unknown-error default for NULL."""
    return F.concat(F.lit(MSG_FAILED_PREFIX), F.coalesce(job_error, F.lit(MSG_UNKNOWN_ERROR)))


def error_body(message: Column, error_type: Column, code: Column) -> Column:
    """JSON text {"error": {"message", "type", "code"}}; code omitted when NULL or ''."""
    inner = F.struct(
        message.alias("message"),
        error_type.alias("type"),
        F.when(code != F.lit(""), code).alias("code"),
    )
    return F.to_json(F.struct(inner.alias("error")))
