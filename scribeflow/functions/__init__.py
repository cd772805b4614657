"""Column-level rules: each function takes Columns and returns a Column.

They are plain Spark expressions (no Python per row) except the strict-JSON
fallback in :mod:`scribeflow.functions.json`, which only sees the rare texts
Spark's own parser cannot judge.
"""

from pyspark.sql import Column as _Column
from pyspark.sql import functions as _F


def computed_once(c: _Column) -> _Column:
    """Keep an expensive per-row expression (a JSON parse, a merged map) as one
    computed column.

    Catalyst substitutes a column's defining expression into every filter and
    projection that reads it; for a parse read by ten consumers that means ten
    parses per row. Guarding it with ``spark_partition_id() >= 0`` (always true)
    marks it non-deterministic, so the optimizer computes it once in its own
    projection and later operators read the result.
    """
    return _F.when(_F.spark_partition_id() >= 0, c)
