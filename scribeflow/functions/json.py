"""Strict JSON detection with Python ``json.loads`` semantics, Spark-first.

The rule to reproduce: a text is JSON only when the *whole* text is one JSON
value, surrounded by nothing but space, tab, CR or LF; NaN, Infinity and
-Infinity count as numbers; repeated keys are allowed (last one wins); raw
control characters in strings, single quotes, trailing commas, leading zeros,
a byte-order mark and trailing data are rejected.

Spark's ``try_parse_json`` ignores trailing data, so a text is checked twice,
wrapped as ``[t]`` (must be an array of exactly one value) and as
``{"k":t}`` (must parse). The two wrappers together reject trailing data in
every form: ``1],[2`` passes the first and fails the second, ``1},{"k":2`` the
reverse. The value itself is the array's only element, so a text is parsed
twice, not three times. That native test agrees with ``json.loads`` except on
non-finite numbers, repeated keys, numbers too large for a VARIANT decimal and
numbers beyond a double's range, which count as infinite.
Only texts that fail the native test *and* could be one of those cases go to a
small Arrow-batched pandas UDF around ``json.loads``; every other row gets a
NULL input there, so the Python side does no work for it.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from . import computed_once

# Texts that may start a JSON value once the JSON blanks are skipped.
_JSON_START = r'^[ \t\r\n]*([\[{"0-9-]|true|false|null|NaN|Infinity)'
# Texts Spark's parser may reject although Python accepts them.
# Numbers that may exceed a double: Spark reads them as infinite without a word.
_MAY_OVERFLOW = r"[0-9]\.?[eE]\+?[0-9]{3,}|[0-9]{200,}"
_NEEDS_PYTHON = r"NaN|Infinity|\{|[0-9]{30,}|[eE][+-]?[0-9]{3,}"

_PY_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("canonical", StringType()),
        StructField("nonfinite", BooleanType()),
        StructField("nonfinite_direct", ArrayType(StringType())),
        StructField("nonfinite_within", ArrayType(StringType())),
    ]
)


def _has_nonfinite(value) -> bool:
    if isinstance(value, float):
        return not math.isfinite(value)
    if isinstance(value, dict):
        return any(_has_nonfinite(v) for v in value.values())
    if isinstance(value, list):
        return any(_has_nonfinite(v) for v in value)
    return False


def _sanitize(value):
    """Replace non-finite numbers by their JSON token as a string."""
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    if isinstance(value, dict):
        return {k: _sanitize(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_sanitize(v) for v in value]
    return value


def _judge(text):
    if text is None:
        return (None, None, None, None, None)
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        return (None, None, False, None, None)
    kind = "object" if isinstance(value, dict) else "non_object"
    if not _has_nonfinite(value):
        return (kind, json.dumps(value, ensure_ascii=False), False, [], [])
    direct, within = [], []
    if isinstance(value, dict):
        for key, item in value.items():
            if isinstance(item, float) and not math.isfinite(item):
                direct.append(key)
            if _has_nonfinite(item):
                within.append(key)
    return (kind, json.dumps(_sanitize(value), ensure_ascii=False), True, direct, within)


@F.pandas_udf(_PY_SCHEMA)
def _python_json(texts: pd.Series) -> pd.DataFrame:
    rows = [_judge(t) for t in texts]
    return pd.DataFrame(rows, columns=[f.name for f in _PY_SCHEMA.fields])


def native_strict_variant(text: Column) -> Column:
    """VARIANT of ``text`` when Spark alone proves it is one strict JSON value."""
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.try_variant_get(as_array, "$[0]", "variant")
    one_value = first.isNotNull() & F.try_variant_get(as_array, "$[1]", "variant").isNull()
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.when(~text.rlike(_MAY_OVERFLOW) & one_value & as_member.isNotNull(), first)


def strict_json(text: Column, native: Column | None = None) -> Column:
    """Judge ``text`` as strict JSON.

    ``native`` is a column already holding :func:`native_strict_variant` of
    ``text`` (see :func:`with_strict_json`). Without it the native parse is
    inlined, and Spark evaluates it again in each branch that reads it.

    Returns a struct:
      kind              'object', 'non_object', or NULL when not JSON (or NULL text)
      value             the parsed VARIANT (repeated keys resolved last-wins);
                        NULL when not JSON or when it holds a non-finite number
      sanitized         like value, but also for non-finite JSON, with each
                        non-finite number replaced by its token as a string
      nonfinite         true when the JSON holds NaN or +-Infinity anywhere
      nonfinite_direct  top-level keys whose value is itself non-finite
      nonfinite_within  top-level keys whose value holds a non-finite number
    """
    if native is None:
        native = native_strict_variant(text)
    needs_python = (
        native.isNull()
        & text.rlike(_JSON_START)
        & text.rlike(_NEEDS_PYTHON)
    )
    py = _python_json(F.when(needs_python, text))
    from_python = F.try_parse_json(py["canonical"])
    nonfinite = F.coalesce(py["nonfinite"], F.lit(False))
    value = F.coalesce(native, F.when(~nonfinite, from_python))
    sanitized = F.coalesce(native, from_python)
    native_kind = F.when(
        native.isNotNull(),
        F.when(F.schema_of_variant(native).startswith("OBJECT"), F.lit("object")).otherwise(
            F.lit("non_object")
        ),
    )
    empty = F.array().cast("array<string>")
    return F.struct(
        F.coalesce(native_kind, py["kind"]).alias("kind"),
        value.alias("value"),
        sanitized.alias("sanitized"),
        nonfinite.alias("nonfinite"),
        F.coalesce(py["nonfinite_direct"], empty).alias("nonfinite_direct"),
        F.coalesce(py["nonfinite_within"], empty).alias("nonfinite_within"),
    )


def with_strict_json(df: DataFrame, text: Column, out: str) -> DataFrame:
    """``df`` plus column ``out``: the :func:`strict_json` struct of ``text``.

    The native parse runs once per row in its own projection, and both the
    Python fallback's input and the struct's fields read that column; inlined,
    it would run once for the fallback's input and again for each field.
    """
    native = f"_{out}_native"
    df = df.select("*", computed_once(native_strict_variant(text)).alias(native))
    judged = strict_json(text, F.col(native))
    return df.select("*", computed_once(judged).alias(out)).drop(native)


def variant_type(v: Column) -> Column:
    """Top-level JSON type of a VARIANT: OBJECT, ARRAY, STRING, BOOLEAN, NUMBER or NULL."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("NULL"))
        .when(schema.startswith("OBJECT"), F.lit("OBJECT"))
        .when(schema.startswith("ARRAY"), F.lit("ARRAY"))
        .when(schema == F.lit("STRING"), F.lit("STRING"))
        .when(schema == F.lit("BOOLEAN"), F.lit("BOOLEAN"))
        .otherwise(F.lit("NUMBER"))
    )


def field(v: Column, key: str) -> Column:
    """Member ``key`` of a VARIANT object: SQL NULL when absent, VARIANT null when JSON null."""
    return F.try_variant_get(v, "$." + _quote_path(key), "variant")


def _quote_path(key: str) -> str:
    if key.replace("_", "").isalnum():
        return key
    return "['" + key.replace("'", "\\'") + "']"


def string_or_null(v: Column) -> Column:
    """The string value of a VARIANT when it is a JSON string, else NULL."""
    return F.when(variant_type(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def number_or_null(v: Column) -> Column:
    """The numeric value of a VARIANT as double when it is a JSON number, else NULL."""
    return F.when(variant_type(v) == F.lit("NUMBER"), F.try_variant_get(v, "$", "double"))


def array_or_null(v: Column) -> Column:
    """The elements of a VARIANT as ARRAY<VARIANT> when it is a JSON array, else NULL."""
    return F.when(variant_type(v) == F.lit("ARRAY"), v.try_cast("array<variant>"))


def object_or_null(v: Column) -> Column:
    """The members of a VARIANT as MAP<STRING,VARIANT> when it is a JSON object, else NULL."""
    return F.when(variant_type(v) == F.lit("OBJECT"), v.try_cast("map<string,variant>"))
