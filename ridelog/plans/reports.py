"""Reports over the migrated trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.intervals import seconds_between
from ..functions.text import try_parse_id


def merged_trips_per_period(merged: DataFrame) -> DataFrame:
    """Merged trips and distinct riders per exact period text (NULL is its own group)."""
    return merged.groupBy("period").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("user_id").alias("users")
    )


def station_flow_counts(merged: DataFrame) -> DataFrame:
    """Merged trips per (origin, destination) pair."""
    return merged.groupBy("origin_id", "dest_id").agg(F.count(F.lit(1)).alias("trips"))


def top_origin_stations(merged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` origin stations with the most merged trips, ties by station number.

    Ordering then limiting plans as a distributed top-k (each task keeps its
    best ``k``, then the ``k`` per task are merged), so no task sees every
    station; the rank is numbered over the ``k`` survivors only.
    """
    counts = merged.groupBy("origin_id").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("origin_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("station_rank"), "origin_id", "trips")


def daily_usage(merged: DataFrame) -> DataFrame:
    """Per calendar day of pick-up: merged trips, distinct riders and ridden seconds."""
    return merged.groupBy(F.to_date("start_ts").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("user_id").alias("users"),
        F.sum(seconds_between("start_ts", "end_ts")).cast("bigint").alias("ride_seconds"),
    )


def approx_distinct_users(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct riders (relative standard deviation ``rsd``)."""
    return clean.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_duration_quantiles(resolved: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``duration_s`` (relative rank error about ``1/accuracy``)."""
    row = resolved.agg(F.percentile_approx("duration_s", list(qs), accuracy).alias("v"))
    return row.select(
        F.posexplode(F.col("v")).alias("i", "seconds")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), F.col("seconds").cast("bigint"))


def station_balance_by_day(merged: DataFrame) -> DataFrame:
    """Per station and day: merged trips leaving, arriving, and the net outflow.

    A trip leaves its origin on the day of pick-up and reaches its destination
    on the day of return, so a bike returned after midnight counts for the day
    it is there.
    """
    left = F.struct(F.to_date("start_ts").alias("trip_date"), F.col("origin_id").alias("station_id"), F.lit(1).alias("out"))
    came = F.struct(F.to_date("end_ts").alias("trip_date"), F.col("dest_id").alias("station_id"), F.lit(0).alias("out"))
    ends = merged.select(F.explode(F.array(left, came)).alias("e")).select("e.*")
    departures, arrivals = F.sum("out").cast("bigint"), F.sum(1 - F.col("out")).cast("bigint")
    return ends.groupBy("station_id", "trip_date").agg(
        departures.alias("departures"), arrivals.alias("arrivals"), (departures - arrivals).alias("net_outflow")
    )


def station_names(raw: DataFrame) -> DataFrame:
    """Per station number: its most frequent name, how many names it goes by, and how often it is named.

    Names are compared in upper case without outer spaces; of equally frequent
    ones the first by code point is taken.  Mentions without a 32-bit station
    number in plain digits, or without a name, do not count.  Names are counted
    per station first, so a busy station comes down to one row for each of its
    names before they are compared.
    """
    mentions = F.array(
        F.struct(F.col("origin_id").alias("id"), F.col("origin_name").alias("name")),
        F.struct(F.col("dest_id").alias("id"), F.col("dest_name").alias("name")),
    )
    named = raw.select(F.explode(mentions).alias("m")).where(F.col("m.id").rlike(r"\A[0-9]+\z")).select(
        try_parse_id("m.id").alias("station_id"), F.upper(F.trim("m.name")).alias("name")
    )
    counts = named.where("station_id is not null and name <> ''").groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("station_id").agg(
        F.min_by("name", F.struct(-F.col("n"), "name")).alias("station_name"),
        F.count(F.lit(1)).alias("name_count"),
        F.sum("n").alias("mentions"),
    )
