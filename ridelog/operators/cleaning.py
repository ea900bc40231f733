"""Cleaning of the raw trip log: drop incomplete and misshapen rows, type the rest.

Dropped rows vanish silently.  A row that survives the drop rules but carries
an id that is not a 32-bit integer, an unreadable start or a start not after
1900-01-01 00:00 aborts the whole job: the check sits in a filter, so Catalyst
cannot prune it even when the caller reads only some columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    duration_seconds,
    is_wellformed_duration,
    normalize_duration,
    try_parse_id,
    try_parse_start,
)
from ..schemas import RAW_COLUMNS, REQUIRED_RAW

# Starts must be strictly after this instant.
START_FLOOR = dt.datetime(1900, 1, 1, 0, 0, 0)

ID_COLUMNS = ("user_id", "origin_id", "dest_id")


def has_required(required=REQUIRED_RAW) -> Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_negative(duration: str = "duration") -> Column:
    return F.col(duration).contains("-")


def is_wellformed(duration: str = "duration") -> Column:
    return is_wellformed_duration(duration)


def kept_condition(duration: str = "duration", required=REQUIRED_RAW) -> Column:
    """True for the raw rows that cleaning keeps (NULL-safe: never NULL)."""
    return F.coalesce(
        has_required(required) & ~is_negative(duration) & is_wellformed(duration), F.lit(False)
    )


def drop_incomplete(raw: DataFrame, required=REQUIRED_RAW) -> DataFrame:
    """Rows whose required fields are all present; an empty string counts as present."""
    return raw.where(has_required(required))


def drop_negative(raw: DataFrame, duration: str = "duration") -> DataFrame:
    """Rows whose duration is present and has no ``-`` anywhere."""
    return raw.where(F.col(duration).isNotNull() & ~is_negative(duration))


def keep_wellformed(raw: DataFrame, duration: str = "duration") -> DataFrame:
    """Rows whose normalized duration is exactly ``<digits>h <digits>m <digits>s``."""
    return raw.where(F.coalesce(is_wellformed(duration), F.lit(False)))


def drop_reason(duration: str = "duration", required=REQUIRED_RAW) -> Column:
    """The first drop rule a raw row breaks: incomplete, negative or malformed; NULL if kept."""
    return (
        F.when(~has_required(required), F.lit("incomplete"))
        .when(is_negative(duration), F.lit("negative"))
        .when(~is_wellformed(duration), F.lit("malformed"))
    )


def _keep_or_abort(raw: DataFrame) -> DataFrame:
    """The rows that pass the drop rules; fails on one that cannot be typed."""
    bad_id = F.lit(False)
    for c in ID_COLUMNS:
        bad_id = bad_id | try_parse_id(c).isNull()
    bad_start = ~F.coalesce(try_parse_start("start_ts") > F.lit(START_FLOOR), F.lit(False))
    bad = bad_id | bad_start
    message = F.concat(
        F.lit("trip row cannot be migrated (bad id or start): user_id="),
        F.coalesce(F.col("user_id"), F.lit("NULL")),
        F.lit(" start_ts="),
        F.coalesce(F.col("start_ts"), F.lit("NULL")),
        F.lit(" origin_id="),
        F.coalesce(F.col("origin_id"), F.lit("NULL")),
        F.lit(" dest_id="),
        F.coalesce(F.col("dest_id"), F.lit("NULL")),
    )
    # One condition, so that dropped rows are never checked, in whatever order
    # Spark evaluates a filter's conjuncts, and each text is read only once.
    return raw.where(F.when(~kept_condition(), F.lit(False)).when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def type_trips(kept: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project kept raw rows to typed trips, plus the columns in ``keep``; station names and sign-up date are dropped."""
    return kept.select(
        F.col("period"),
        try_parse_id("user_id").alias("user_id"),
        try_parse_start("start_ts").alias("start_ts"),
        try_parse_id("origin_id").alias("origin_id"),
        try_parse_id("dest_id").alias("dest_id"),
        duration_seconds("duration").alias("duration_s"),
        *keep,
    )


def clean_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete or misshapen rows, type the rest, and fail on invalid kept rows.

    Output: ``period, user_id, start_ts, origin_id, dest_id, duration_s`` and the
    columns in ``keep``; one row per kept input row, repeats included.  Map-only:
    no shuffle.
    """
    return type_trips(_keep_or_abort(raw), keep)


def dropped_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, unchanged, with the first rule it breaks as ``reason``."""
    return raw.select(*RAW_COLUMNS, drop_reason().alias("reason")).where(F.col("reason").isNotNull())


def start_bound_violations(raw: DataFrame) -> DataFrame:
    """Raw rows that pass the drop rules but start on or before 1900-01-01; never fails."""
    return (
        raw.where(kept_condition())
        .select(*RAW_COLUMNS, try_parse_start("start_ts").alias("parsed_start"))
        .where(F.col("parsed_start") <= F.lit(START_FLOOR))
    )


def cleaning_counts_by_period(raw: DataFrame) -> DataFrame:
    """Per exact period text: rows in, rows dropped for each reason, rows kept."""
    reason = drop_reason()

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return raw.groupBy("period").agg(
        F.count(F.lit(1)).alias("row_count"),
        count_if(reason == "incomplete").alias("incomplete"),
        count_if(reason == "negative").alias("negative"),
        count_if(reason == "malformed").alias("malformed"),
        count_if(reason.isNull()).alias("kept"),
    )


def duration_text_catalog(raw: DataFrame) -> DataFrame:
    """One row per distinct non-NULL duration text: normal form, shape check, seconds, frequency."""
    counted = raw.where(F.col("duration").isNotNull()).groupBy(F.col("duration").alias("raw_duration")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    normalized = normalize_duration("raw_duration")
    return counted.select(
        "raw_duration",
        normalized.alias("normalized"),
        is_wellformed_duration(normalized).alias("wellformed"),
        duration_seconds(normalized).alias("seconds"),
        "row_count",
    )


def start_text_catalog(raw: DataFrame) -> DataFrame:
    """One row per distinct non-NULL start text: the time it denotes, the 1900 floor test, frequency."""
    counted = raw.where(F.col("start_ts").isNotNull()).groupBy(F.col("start_ts").alias("start_text")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    parsed = try_parse_start("start_text")
    return counted.select(
        "start_text",
        parsed.alias("start_ts"),
        (parsed <= F.lit(START_FLOOR)).alias("before_floor"),
        "row_count",
    )
