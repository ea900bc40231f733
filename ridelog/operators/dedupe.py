"""Duplicate keys: find them, count them, and keep one row per key by rank.

A repeated key keeps its *second* row by ascending order (rows, not distinct
values, are counted), and a lone row is kept as it is.  All row-picking
operators share one ranked window with a ``rank <= 2`` filter; Spark turns that
filter into a partial per-key limit that runs before the shuffle, so a key
holding a large share of the rows sends at most two rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import KEY

_RANK = "__rank"
_SIZE = "__capped_size"


def key_counts(df: DataFrame, key: Sequence[str] = KEY, name: str = "row_count") -> DataFrame:
    """Rows per key; partial aggregation combines map-side before the shuffle."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(name))


def unique_keys(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Keys that occur on exactly one row."""
    return key_counts(df, key).where(F.col("row_count") == 1).drop("row_count")


def duplicate_keys(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Keys that occur on more than one row, with ``row_count``."""
    return key_counts(df, key).where(F.col("row_count") > 1)


def key_size_histogram(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """How many keys have each row count: ``rows_per_key, keys``."""
    return (
        key_counts(df, key, "rows_per_key")
        .groupBy("rows_per_key")
        .agg(F.count(F.lit(1)).alias("keys"))
    )


def _order(order_by: Sequence[str | Column], tie_break: Sequence[str | Column]) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in [*order_by, *tie_break]]
    return [c.asc_nulls_first() for c in cols]


def _default_tie_break(df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]) -> list[str]:
    used = set(key) | {c for c in order_by if isinstance(c, str)}
    return [c for c in df.columns if c not in used]


def first_two_per_key(
    df: DataFrame,
    key: Sequence[str] = KEY,
    order_by: Sequence[str | Column] = ("duration_s",),
    tie_break: Sequence[str | Column] | None = None,
) -> DataFrame:
    """The first two rows of each key in order, with ``__rank`` (1 or 2) and ``__capped_size``
    (the key's row count, capped at 2).  One exchange on the key, with a partial limit before it.
    """
    if tie_break is None:
        tie_break = _default_tie_break(df, key, order_by)
    ranked = df.withColumn(
        _RANK, F.row_number().over(Window.partitionBy(*key).orderBy(*_order(order_by, tie_break)))
    ).where(F.col(_RANK) <= 2)
    return ranked.withColumn(_SIZE, F.max(_RANK).over(Window.partitionBy(*key)))


def rows_with_unique_key(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Rows whose key occurs exactly once; identical repeated rows share a key, so neither is kept."""
    order = [c for c in df.columns if c not in key][:1] or list(key)
    picked = first_two_per_key(df, key, order, tie_break=())
    return picked.where(F.col(_SIZE) == 1).drop(_RANK, _SIZE)


def nth_per_key(
    df: DataFrame,
    key: Sequence[str] = KEY,
    order_by: Sequence[str | Column] = ("duration_s",),
    n: int = 2,
    tie_break: Sequence[str | Column] | None = None,
) -> DataFrame:
    """For each key with at least ``n`` rows, the row at position ``n`` in order."""
    if tie_break is None:
        tie_break = _default_tie_break(df, key, order_by)
    ranked = df.withColumn(
        _RANK, F.row_number().over(Window.partitionBy(*key).orderBy(*_order(order_by, tie_break)))
    )
    return ranked.where(F.col(_RANK) == n).drop(_RANK)


def resolve_duplicates(
    df: DataFrame,
    key: Sequence[str] = KEY,
    order_by: Sequence[str | Column] = ("duration_s",),
    tie_break: Sequence[str | Column] | None = None,
) -> DataFrame:
    """One row per key: the only row, or else the second in order (the second shortest).

    Rows tied in ``order_by`` are ranked by ``tie_break`` (default: every other
    column), so the choice is deterministic.
    """
    picked = first_two_per_key(df, key, order_by, tie_break)
    return picked.where(F.col(_RANK) == F.col(_SIZE)).drop(_RANK, _SIZE)
