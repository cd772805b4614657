"""Prompt rules: JSON configuration, diarization flags, cleaning and word boost.

A prompt is either empty, one JSON object (a configuration), another JSON
value (rejected later with a 500), or free text. Free text may carry a
diarization flag, which turns speaker labels on and is cut out; what remains is
split into words to boost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyspark.sql import DataFrame

from .json import strict_json, with_strict_json
from .text import nullif_empty, split_words, unicode_strip

# Diarization flags, searched in this order (list order wins, not text position),
# case-insensitively as substrings.
DIARIZATION_PATTERNS = [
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


def prompt_json(prompt: Column) -> Column:
    """Strict-JSON judgement of the prompt (see :func:`strict_json`); NULL kind for '' too."""
    return strict_json(nullif_empty(prompt))


def with_prompt_json(df: DataFrame, prompt: str, out: str) -> DataFrame:
    """``df`` plus column ``out``, :func:`prompt_json` of column ``prompt``, with
    the native parse run once per row (:func:`with_strict_json`)."""
    return with_strict_json(df, nullif_empty(F.col(prompt)), out)


def prompt_kind(prompt: Column, judged: Column) -> Column:
    """'empty', 'object', 'non_object' or 'text'."""
    return (
        F.when(prompt.isNull() | (prompt == F.lit("")), F.lit("empty"))
        .when(judged["kind"].isNotNull(), judged["kind"])
        .otherwise(F.lit("text"))
    )


def diarization_match(prompt: Column) -> Column:
    """Struct(pattern, position): first pattern in list order found in the lower-cased
    prompt and the 1-based index of its first occurrence there; NULL when none."""
    low = F.lower(prompt)
    chain = None
    for pattern in DIARIZATION_PATTERNS:
        pos = F.instr(low, pattern)
        hit = F.struct(F.lit(pattern).alias("pattern"), pos.alias("position"))
        chain = F.when(pos > 0, hit) if chain is None else chain.when(pos > 0, hit)
    return chain


def cut_flag(prompt: Column, match: Column) -> Column:
    """Remove the matched flag (positions from the lower-cased text, cut from the
    original), strip Unicode blanks, '' as NULL. Unmatched prompts stay unchanged."""
    pos = match["position"]
    plen = F.char_length(match["pattern"])
    head = prompt.substr(F.lit(1), pos - F.lit(1))
    tail = prompt.substr(pos + plen, F.lit(1 << 30))
    cut = nullif_empty(unicode_strip(F.concat(head, tail)))
    return F.when(match.isNull(), prompt).otherwise(cut)


def word_boost(cleaned: Column) -> Column:
    """Commas become spaces, split on Unicode whitespace, drop empties; NULL when none."""
    words = split_words(F.regexp_replace(cleaned, ",", " "))
    return F.when(cleaned.isNotNull() & (F.size(words) > 0), words)
