"""Time conversions and named look-back ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def epoch() -> Column:
    """The start of epoch time, without a zone; a datetime would become a literal of the session's zone."""
    return F.lit(EPOCH).cast("timestamp_ntz")


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a zone-less UTC timestamp, independent of session zone."""
    return F.timestamp_add("SECOND", seconds, epoch())


def ntz_to_epoch_seconds(ts: Column) -> Column:
    return F.timestamp_diff("SECOND", epoch(), ts)


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with a fraction only when it is not zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(ts.isNull(), F.lit(None)).when(
        frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


# Named look-back ranges of the history reports: (unit, amount).
TIME_RANGES = {
    "24h": ("hours", 24),
    "7d": ("days", 7),
    "1m": ("months", 1),
    "6m": ("months", 6),
    "1y": ("months", 12),
}


def range_start(as_of: dt.datetime, range_key: str) -> Column | None:
    """``as_of`` minus the named range, or None for 'all' and unknown keys.

    Calendar months clamp to the month end (2024-03-31 minus 1m is
    2024-02-29), which Spark's ``add_months`` does.
    """
    spec = TIME_RANGES.get(range_key)
    if spec is None:
        return None
    unit, amount = spec
    start = F.lit(as_of).cast("timestamp_ntz")
    if unit == "hours":
        return F.timestamp_add("HOUR", F.lit(-amount), start)
    if unit == "days":
        return F.timestamp_add("DAY", F.lit(-amount), start)
    return F.timestamp_add("MONTH", F.lit(-amount), start)
