"""UTC calendar helpers that do not depend on the session time zone.

``to_date``, ``date_trunc`` and ``date_format`` use the session zone; these
work on the epoch-microsecond value instead, so a job gives the same days and
hours on any cluster configuration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_DAY_US))) / F.lit(_DAY_US)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_US)))


def iso_utc(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffffZ', without the fraction when it is zero."""
    micros = F.unix_micros(ts)
    rem = F.pmod(micros, F.lit(_DAY_US))
    hh = F.floor(rem / F.lit(_HOUR_US))
    mm = F.pmod(F.floor(rem / F.lit(60_000_000)), F.lit(60))
    ss = F.pmod(F.floor(rem / F.lit(1_000_000)), F.lit(60))
    us = F.pmod(micros, F.lit(1_000_000))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    fraction = F.when(us != 0, F.concat(F.lit("."), F.lpad(us.cast("string"), 6, "0"))).otherwise(
        F.lit("")
    )
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit("T"),
        two(hh),
        F.lit(":"),
        two(mm),
        F.lit(":"),
        two(ss),
        fraction,
        F.lit("Z"),
    )
