"""Column functions over closed time intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def overlaps(a_start, a_end, b_start, b_end) -> Column:
    """True when closed intervals ``[a_start, a_end]`` and ``[b_start, b_end]`` share an instant.

    Touching, nested and equal intervals overlap.  This single test is what the
    guard's long list of cases (equal starts, containment, equal ends, ...) reduces to.
    """
    return (_col(a_start) <= _col(b_end)) & (_col(b_start) <= _col(a_end))


def day_bucket(ts: Column | str, bucket_days: int = 1) -> Column:
    """Index of the calendar bucket of ``bucket_days`` days that holds a TIMESTAMP_NTZ.

    Computed on the wall clock, so it does not depend on the session time zone.
    """
    days = F.unix_date(F.to_date(_col(ts)))
    if bucket_days == 1:
        return days
    return F.floor(days / F.lit(bucket_days)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def add_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """``ts`` plus a number of seconds on the zone-less calendar."""
    return F.timestamp_add("SECOND", _col(seconds), _col(ts))


def local_micros(ts: Column | str) -> Column:
    """Wall-clock microseconds since 1970-01-01, whatever the session's time zone; any year fits."""
    c = _col(ts)
    seconds = F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c)
    return F.unix_date(F.to_date(c)).cast("bigint") * 86_400_000_000 + (seconds * 1_000_000).cast("bigint")
