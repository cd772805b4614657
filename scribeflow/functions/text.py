"""Unicode-aware text helpers matching Python's ``str.strip`` and ``str.split``.

Spark's ``trim`` only removes spaces and ``(?U)\\s`` misses U+001C-U+001F, so
the whitespace class is spelled out: Java's ``\\s`` (space, tab, LF, VT, FF,
CR) plus every other code point that Python's ``str.isspace`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points Python treats as whitespace, beyond Java's \s.
WHITESPACE_CLASS = (
    r"[\s\u001c-\u001f\u0085\u00a0\u1680\u2000-\u200a"
    r"\u2028\u2029\u202f\u205f\u3000]"
)


def nullif_empty(c: Column) -> Column:
    """NULL for NULL or '', the value otherwise."""
    return F.when(c != F.lit(""), c)


def unicode_strip(c: Column) -> Column:
    """Strip Unicode whitespace at both ends, like Python's ``str.strip()``."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(c, f"^{ws}+|{ws}+$", "")


def split_words(c: Column) -> Column:
    """Split on runs of Unicode whitespace, dropping empty pieces (``str.split()``)."""
    return F.filter(F.split(c, WHITESPACE_CLASS + "+"), lambda w: w != F.lit(""))


def code_points(c: Column) -> Column:
    """Length in Unicode code points (Spark strings count code points)."""
    return F.char_length(c)
