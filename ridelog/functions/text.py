"""Column functions that read the raw export's text fields.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit rewrites applied to a raw duration, in this order and case-sensitive:
# seconds, then minutes, then hours.
UNIT_REWRITES = (("SEG", "s"), ("MIN", "m"), ("H", "h"))

# A duration, raw or normalized: three digit runs, each possibly empty, with units h, m, s.
# \A and \z anchor the whole text, so a trailing line break does not match.
DURATION_PATTERN = r"\A[0-9]*[hH] [0-9]*(?:m|MIN) [0-9]*(?:s|SEG)\z"

# A day-first start: day, month and hour with one or two digits, a four-digit
# year, two-digit minutes and optional two-digit seconds.  Any other text takes
# the last branch, which leaves all groups empty.
START_PATTERN = r"\A(?:([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?\z|(?s:.*)\z)"
ISO_START = "$3-$2-$1 $4:$5$6"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_duration(c: Column | str) -> Column:
    """Rewrite the unit words of a raw duration (``SEG``, ``MIN``, ``H``) to ``s``, ``m``, ``h``."""
    out = _col(c)
    for old, new in UNIT_REWRITES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def is_wellformed_duration(c: Column | str) -> Column:
    """True when a duration, raw or normalized, is exactly ``<digits>h <digits>m <digits>s`` once normalized."""
    return _col(c).rlike(DURATION_PATTERN)


def duration_seconds(c: Column | str) -> Column:
    """Seconds of a well-formed duration, raw or normalized; NULL when it is not well formed.

    Fields are unbounded (``90m`` is valid) and an empty digit run counts as 0.
    Once the shape is checked, the runs are cut out with plain string functions,
    which are much cheaper than further regular-expression passes.
    """
    text = _col(c)

    def run(field: Column, unit: str) -> Column:
        digits = F.substring_index(F.substring_index(field, unit.upper(), 1), unit, 1)
        return F.concat(F.lit("0"), digits).cast("bigint")

    hours = run(text, "h")
    minutes = run(F.substring_index(F.substring_index(text, " ", 2), " ", -1), "m")
    seconds = run(F.substring_index(text, " ", -1), "s")
    return F.when(is_wellformed_duration(text), hours * 3600 + minutes * 60 + seconds)


def try_parse_start(c: Column | str) -> Column:
    """Day-first ``d/M/yyyy H:mm[:ss]`` text as TIMESTAMP_NTZ; NULL if misshapen or not a real time.

    One pass of a regular expression checks the shape and puts the fields in the
    order of a cast, which is much cheaper than cutting them out one by one.
    """
    return F.regexp_replace(_col(c), START_PATTERN, ISO_START).try_cast("timestamp_ntz")


def try_parse_id(c: Column | str) -> Column:
    """Integer text as a 32-bit INT; NULL when the text is not a 32-bit integer."""
    return _col(c).try_cast("int")
