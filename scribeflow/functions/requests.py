"""Per-request field rules of the transcription gateway.

All rules are case- and blank-exact: nothing is trimmed unless a rule says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import nullif_empty

# Form defaults applied when a field is absent or sent empty.
DEFAULT_MODEL = "whisper-1"
DEFAULT_RESPONSE_FORMAT = "json"
DEFAULT_TEMPERATURE = 0.0

# Speech models the vendor accepts (compared after lower-casing).
VALID_SPEECH_MODELS = ["best", "slam-1", "universal"]

# Audio file extensions accepted in URLs and file names.
AUDIO_EXTENSIONS = ["wav", "mp3", "m4a", "flac", "ogg", "aac", "wma"]

# Credential prefix stripped from the header (exact case, one space).
BEARER_PREFIX = "Bearer "


def model_used(model: Column) -> Column:
    """The requested model, or the form default when NULL or ''."""
    return F.coalesce(nullif_empty(model), F.lit(DEFAULT_MODEL))


def response_format_used(fmt: Column) -> Column:
    return F.coalesce(nullif_empty(fmt), F.lit(DEFAULT_RESPONSE_FORMAT))


def temperature_used(temperature: Column) -> Column:
    return F.coalesce(temperature, F.lit(DEFAULT_TEMPERATURE))


def speech_model(model: Column) -> Column:
    """Lower-cased model when it is a vendor speech model, else NULL (no trimming)."""
    low = F.lower(model_used(model))
    return F.when(low.isin(VALID_SPEECH_MODELS), low)


def language_code(language: Column) -> Column:
    """NULL for NULL or '', else the language lower-cased (no list, no trimming)."""
    return F.lower(nullif_empty(language))


def output_format(fmt: Column) -> Column:
    """'text' only for exactly 'text'; every other value is answered as JSON."""
    return F.when(fmt == F.lit("text"), F.lit("text")).otherwise(F.lit("json"))


def api_key(authorization: Column) -> Column:
    """The key in a credentials header; never write it anywhere."""
    return F.when(
        authorization.startswith(BEARER_PREFIX),
        F.substring(authorization, len(BEARER_PREFIX) + 1, 1 << 30),
    ).otherwise(authorization)


def auth_status(authorization: Column) -> Column:
    """'missing_authorization', 'invalid_authorization' or 'ok'; never exposes the key."""
    return (
        F.when(authorization.isNull() | (authorization == F.lit("")), F.lit("missing_authorization"))
        .when(api_key(authorization) == F.lit(""), F.lit("invalid_authorization"))
        .otherwise(F.lit("ok"))
    )


def client_digest(authorization: Column) -> Column:
    """SHA-256 of the API key in hexadecimal, to tell clients apart; NULL without a valid key."""
    return F.when(auth_status(authorization) == "ok", F.sha2(api_key(authorization), 256))


def is_audio_url(url: Column) -> Column:
    """http(s) scheme (case-sensitive) and an audio extension or 'audio' anywhere, any case."""
    low = F.lower(url)
    has_audio_hint = F.lit(False)
    for ext in AUDIO_EXTENSIONS:
        has_audio_hint = has_audio_hint | low.contains("." + ext)
    has_audio_hint = has_audio_hint | low.contains("audio")
    scheme_ok = url.startswith("http://") | url.startswith("https://")
    return F.coalesce(scheme_ok & has_audio_hint, F.lit(False))


def file_name_of(path: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def extension_of(file_name: Column) -> Column:
    """Lower-cased text after the last '.', NULL when the name has no '.'."""
    return F.when(
        file_name.contains("."), F.lower(F.regexp_extract(file_name, r"\.([^.]*)$", 1))
    )


def is_supported_extension(ext: Column) -> Column:
    return F.coalesce(ext.isin(AUDIO_EXTENSIONS), F.lit(False))
