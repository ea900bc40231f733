"""Integrity rules of the stored trip table, as queries that return the rows breaking them.

Parquet enforces no constraint, so writers run these before writing and
refuse to write when any returns a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import KEY, TRIP_REQUIRED
from .dedupe import duplicate_keys
from .interval_join import intervals, overlap_counts


class ConstraintViolation(ValueError):
    """Raised when a table about to be written breaks one of its rules."""


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def null_violations(df: DataFrame, cols: Sequence[str] = TRIP_REQUIRED) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    return df.where(any_null(cols))


def order_violations(df: DataFrame, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Rows that end before they start (zero length is legal)."""
    return df.where(F.col(end) < F.col(start))


def key_violations(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Rows whose non-NULL key occurs on another row too."""
    non_null = df.where(~any_null(key))
    return non_null.join(duplicate_keys(non_null, key).select(*key), list(key), "left_semi")


def overlap_violations(df: DataFrame, by: str = "user_id", start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """Rows that clash with another row of the same user that has a different start."""
    spans = intervals(df, by, start, end).select(by, start, end).distinct()
    # Spans with one start always clash with each other, so only a further clash counts.
    same_start = spans.groupBy(by, start).agg(F.count(F.lit(1)).alias("__same"))
    clashing = overlap_counts(spans, spans, by, start, end, "__all").join(same_start, [by, start]).where("__all > __same")
    return df.join(clashing, [by, start, end], "left_semi")


def audit(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Every (row, broken rule) of a trip table: rules ``null``, ``order``, ``key``, ``overlap``."""
    cols = list(cols or df.columns)
    parts = [
        null_violations(df).select(*cols, F.lit("null").alias("rule")),
        order_violations(df).select(*cols, F.lit("order").alias("rule")),
        key_violations(df).select(*cols, F.lit("key").alias("rule")),
        overlap_violations(df).select(*cols, F.lit("overlap").alias("rule")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violation_counts(df: DataFrame, key: Sequence[str] = KEY, required: Sequence[str] = TRIP_REQUIRED) -> dict[str, int]:
    """Counts of rows breaking NOT NULL, end >= start and key uniqueness, in one pass.

    Rows are grouped by key with partial aggregation; the per-key counts then
    fold into three totals, so the check costs one shuffle of at most one row
    per key and map task.
    """

    def flag(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0))

    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("__n"),
        flag(any_null(required)).alias("__null"),
        flag(F.col("end_ts") < F.col("start_ts")).alias("__order"),
    )
    repeated = (F.col("__n") > 1) & ~any_null(key)
    row = per_key.agg(
        F.sum("__null").alias("null"),
        F.sum("__order").alias("order"),
        F.sum(F.when(repeated, F.col("__n")).otherwise(0)).alias("key"),
    ).first()
    return {name: int(row[name] or 0) for name in ("null", "order", "key")}


def assert_valid(df: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if ``df`` breaks NOT NULL, ordering or key uniqueness."""
    counts = violation_counts(df)
    if any(counts.values()):
        raise ConstraintViolation(f"trip table breaks its constraints: {counts}")
