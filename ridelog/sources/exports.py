"""Raw ``;``-separated export files held as one row per CSV record.

A record splits at ``;`` into fields.  A field that starts with a double quote
runs to the next lone quote, which must be followed by ``;`` or the record end;
inside it ``""`` stands for one quote and ``;`` and line breaks are literal.
Other fields are taken literally.  An empty unquoted field is NULL and ``""``
is the empty string.  Record 1 of each file is its header and is skipped.

A record with other than nine fields, or a quoted field that does not close as
described, is malformed, and a file holding one contributes nothing.  Most
records contain no quote at all and are split with a plain string split; only
the others go through the full record pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import RAW_COLUMNS

# One field: quoted (with "" for a quote inside), unquoted (not starting with a
# quote), or empty.  Nine of them, separated by ';', make a record.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
UNQUOTED_FIELD = r'[^";][^;]*'
FIELD = rf"({QUOTED_FIELD}|{UNQUOTED_FIELD}|)"
RECORD_PATTERN = r"\A" + ";".join([FIELD] * len(RAW_COLUMNS)) + r"\z"


def record_text(line: Column | str = "line") -> Column:
    """The record without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field == "", F.lit(None).cast("string"))
        .when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Data records with ``wellformed`` and, when well formed, the nine fields by position."""
    text = record_text("line")
    data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", text.alias("__text"))
    plain = ~F.col("__text").contains('"')
    split = F.split(F.col("__text"), ";", -1)
    wellformed = F.when(plain, F.size(split) == len(RAW_COLUMNS)).otherwise(F.col("__text").rlike(RECORD_PATTERN))
    fields = F.when(plain, split).otherwise(
        F.array(*[F.regexp_extract(F.col("__text"), RECORD_PATTERN, i + 1) for i in range(len(RAW_COLUMNS))])
    )
    parsed = data.select("file_name", "line_no", wellformed.alias("wellformed"), fields.alias("__fields"))
    return parsed.select(
        "file_name",
        "line_no",
        "wellformed",
        *[
            F.when(F.col("wellformed"), _unquote(F.col("__fields")[i])).alias(name)
            for i, name in enumerate(RAW_COLUMNS)
        ],
    )


def refused_files(parsed: DataFrame) -> DataFrame:
    """Files holding a malformed record, with the line number of the first one."""
    return (
        parsed.groupBy("file_name")
        .agg(F.min(F.when(~F.col("wellformed"), F.col("line_no"))).alias("first_bad_line"))
        .where(F.col("first_bad_line").isNotNull())
    )


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, refused)``: the records of accepted files, and the refused files.

    Records carry ``file_name, line_no`` and the nine raw text columns.  The
    refused list has one row per file, so it is small next to the records; the
    anti join lets adaptive execution pick a broadcast when it fits.
    """
    parsed = parse_records(lines)
    refused = refused_files(parsed)
    records = parsed.join(refused.select("file_name"), "file_name", "left_anti").select(
        "file_name", "line_no", *RAW_COLUMNS
    )
    return records, refused
