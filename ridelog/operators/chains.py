"""Per-user chains of overlapping or touching trips, and their collapse into one trip.

A trip joins the current chain when it starts at or before the end of the
*immediately preceding* trip of its user (by start), not the chain's furthest
end; so a nested short trip pulls the chain's end back and can split it.

Scale: a window partitioned by user alone would put a heavy user's whole
history in one task.  Instead each user's trips are cut into calendar buckets
(``bucket_days``, one day by default).  The predecessor and the running chain
count are computed inside each (user, bucket), and only one summary row per
(user, bucket) crosses bucket borders, where a small window carries the last
end and the number of chains started so far.  With unique second-precision
starts a user-day holds at most 86,400 trips, so no task sees more than that
per group however skewed the users are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.intervals import add_seconds, day_bucket
from ..schemas import TRIP_COLUMNS

_B = "__bucket"


def with_end(df: DataFrame, start: str = "start_ts", duration: str = "duration_s", end: str = "end_ts") -> DataFrame:
    """Add ``end = start + duration seconds`` and drop the duration."""
    cols = [c for c in df.columns if c != duration]
    out = df.withColumn(end, add_seconds(start, duration))
    ordered = [c for c in TRIP_COLUMNS if c in cols or c == end]
    rest = [c for c in cols if c not in ordered]
    return out.select(*ordered, *rest)


def _bucketed(df: DataFrame, by: str, start: str, bucket_days: int) -> DataFrame:
    # Trips without a user or a start belong to no chain.  Filtering them here,
    # rather than leaving it to the join, keeps the two branches of the
    # self-join identical so that Spark reuses one shuffle for both.
    d = df.withColumn(_B, day_bucket(start, bucket_days))
    return d.where(F.col(by).isNotNull() & F.col(_B).isNotNull())


def label_chains(
    df: DataFrame,
    by: str = "user_id",
    start: str = "start_ts",
    end: str = "end_ts",
    label: str = "chain_no",
    bucket_days: int = 1,
) -> DataFrame:
    """Number each user's chains from 1, in start order (``label``, BIGINT).

    Requires unique starts per user, as after duplicate resolution.
    """
    d = _bucketed(df, by, start, bucket_days)
    w_in = Window.partitionBy(by, _B).orderBy(F.col(start).asc(), F.col(end).asc())
    d = d.withColumn("__pos", F.row_number().over(w_in)).withColumn("__prev_end", F.lag(end).over(w_in))
    inner_break = (F.col("__pos") > 1) & (F.col(start) > F.col("__prev_end"))

    # The summary takes the whole last row, not just its end: both branches of
    # the self-join then read the same columns, and Spark reuses one shuffle
    # for them instead of computing the upstream plan twice.
    summary = d.groupBy(by, _B).agg(
        F.max_by(F.struct(*[F.col(c) for c in d.columns]), F.struct(F.col(start), F.col(end))).alias("__last"),
        F.min(start).alias("__first_start"),
        F.sum(F.when(inner_break, 1).otherwise(0)).alias("__inner_breaks"),
    ).withColumn("__last_end", F.col(f"__last.{end}"))
    w_b = Window.partitionBy(by).orderBy(_B)
    summary = summary.withColumn("__carry_end", F.lag("__last_end").over(w_b))
    first_break = F.when(
        F.col("__carry_end").isNull() | (F.col("__first_start") > F.col("__carry_end")), 1
    ).otherwise(0)
    summary = summary.withColumn("__first_break", first_break).withColumn(
        "__breaks_before",
        F.coalesce(
            F.sum(F.col("__first_break") + F.col("__inner_breaks")).over(
                w_b.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    # A sort-merge join keeps the trips in their (user, bucket, start) order, so
    # the running count after it needs neither a new shuffle nor a new sort.
    joined = d.join(summary.select(by, _B, "__first_break", "__breaks_before").hint("merge"), [by, _B])
    flag = F.when(F.col("__pos") == 1, F.col("__first_break")).otherwise(F.when(inner_break, 1).otherwise(0))
    chain = F.col("__breaks_before") + F.sum(flag).over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    return joined.withColumn(label, chain.cast("bigint")).select(*df.columns, label)


def collapse_chains(labeled: DataFrame, by: str = "user_id", label: str = "chain_no", start: str = "start_ts") -> DataFrame:
    """One trip per chain: period, start and origin of its first trip; destination and end of its last.

    A NULL period on the first trip stays NULL.  Partial aggregation collapses
    each chain piece map-side, so only about one row per chain is shuffled.
    """
    order = F.struct(F.col(start), F.col("end_ts"))
    agg = labeled.groupBy(by, label).agg(
        F.min_by(F.struct("period", start, "origin_id"), order).alias("__first"),
        F.max_by(F.struct("dest_id", "end_ts"), order).alias("__last"),
    )
    return agg.select(
        F.col("__first.period").alias("period"),
        F.col(by),
        F.col(f"__first.{start}").alias(start),
        F.col("__first.origin_id").alias("origin_id"),
        F.col("__last.dest_id").alias("dest_id"),
        F.col("__last.end_ts").alias("end_ts"),
    )


def merge_chains(df: DataFrame, by: str = "user_id", bucket_days: int = 1) -> DataFrame:
    """Label chains and collapse each into one trip; chains of one user never overlap or touch."""
    return collapse_chains(label_chains(df, by=by, bucket_days=bucket_days), by=by)


def chain_extents(labeled: DataFrame, by: str = "user_id", label: str = "chain_no") -> DataFrame:
    """Per chain: first start, merged end (last trip's end), latest member end, trip count."""
    order = F.struct(F.col("start_ts"), F.col("end_ts"))
    return labeled.groupBy(by, label).agg(
        F.min("start_ts").alias("start_ts"),
        F.max_by(F.col("end_ts"), order).alias("end_ts"),
        F.max("end_ts").alias("latest_member_end"),
        F.count(F.lit(1)).alias("trips"),
    )


def chain_size_histogram(labeled: DataFrame, by: str = "user_id", label: str = "chain_no") -> DataFrame:
    """How many merged trips were built from 1, 2, 3, ... resolved trips: ``chain_trips, merged_trips``.

    Shows how much the merge compacts the log.  Two partial aggregates: trips
    per chain, then chains per size.
    """
    sizes = labeled.groupBy(by, label).agg(F.count(F.lit(1)).alias("chain_trips"))
    return sizes.groupBy("chain_trips").agg(F.count(F.lit(1)).alias("merged_trips"))


def chains_shortened_by_nesting(labeled: DataFrame, by: str = "user_id") -> DataFrame:
    """Merged trips whose end was pulled back by a nested trip."""
    ext = chain_extents(labeled, by)
    return ext.where(F.col("latest_member_end") > F.col("end_ts")).select(
        by, "start_ts", "end_ts", "latest_member_end", "trips"
    )


def with_predecessor(
    df: DataFrame,
    by: str = "user_id",
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_days: int = 1,
) -> DataFrame:
    """Add ``prev_start_ts`` and ``prev_end_ts``: the user's previous trip by start, across buckets."""
    d = _bucketed(df, by, start, bucket_days)
    w_in = Window.partitionBy(by, _B).orderBy(F.col(start).asc(), F.col(end).asc())
    d = d.withColumn("__pos", F.row_number().over(w_in))
    d = d.withColumn("__lag_start", F.lag(start).over(w_in)).withColumn("__lag_end", F.lag(end).over(w_in))
    summary = d.groupBy(by, _B).agg(
        F.max_by(F.struct(*[F.col(c) for c in d.columns]), F.struct(F.col(start), F.col(end))).alias("__last")
    )
    w_b = Window.partitionBy(by).orderBy(_B)
    summary = summary.withColumn("__carry", F.lag("__last").over(w_b)).select(by, _B, "__carry")
    joined = d.join(summary.hint("merge"), [by, _B])
    first = F.col("__pos") == 1
    return joined.select(
        *df.columns,
        F.when(first, F.col(f"__carry.{start}")).otherwise(F.col("__lag_start")).alias("prev_start_ts"),
        F.when(first, F.col(f"__carry.{end}")).otherwise(F.col("__lag_end")).alias("prev_end_ts"),
    )


def touching_pairs(trips: DataFrame, by: str = "user_id", bucket_days: int = 1) -> DataFrame:
    """Consecutive trips of a user where the next pick-up is exactly the previous return."""
    p = with_predecessor(trips, by=by, bucket_days=bucket_days)
    return p.where(F.col("start_ts") == F.col("prev_end_ts")).select(by, "prev_start_ts", "start_ts")
