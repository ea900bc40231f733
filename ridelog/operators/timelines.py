"""What merged trips add up to over time: trips under way at once, and stations left idle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.intervals import day_bucket, seconds_between
from .sweeps import running_totals, with_previous


def peak_trips_by_day(trips: DataFrame) -> DataFrame:
    """Per date on which a trip starts: ``peak_trips``, the most trips under way at one instant, and ``peak_at``, the first such.

    Trips include both their ends, and those begun on earlier dates count.  Starts
    and ends are first summed for each instant, so a day takes no more rows than
    it has distinct times, however many trips there are.
    """
    midnight = F.to_date("start_ts").cast("timestamp_ntz")
    marks = F.array(
        F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("end_ts").alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
        # The number at midnight counts too, on every date with a start.
        F.struct(midnight.alias("at"), F.lit(0).alias("started"), F.lit(0).alias("ended")),
    )
    instants = (
        trips.select(F.explode(marks).alias("m")).select("m.*").groupBy("at")
        .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
        .select("*", F.col("started").alias("starting"), F.col("ended").alias("ending"), day_bucket("at").alias("day"))
    )
    totals = running_totals(instants, [], "day", ["at"], ["started", "ended"])
    # A trip that ends at this instant is still under way.
    under_way = F.col("started") - F.col("ended") + F.col("ending")
    by_day = totals.select("at", F.to_date("at").alias("trip_date"), "starting", under_way.alias("n")).groupBy("trip_date")
    peaks = by_day.agg(F.max("n").alias("peak_trips"), F.min_by("at", F.struct(-F.col("n"), "at")).alias("peak_at"), F.sum("starting").alias("starts"))
    return peaks.where("starts > 0").drop("starts")


def idle_gaps(trips: DataFrame) -> DataFrame:
    """Per station, every stretch from an arrival to the next departure with nothing in between.

    Returns ``station_id, idle_from, idle_until, idle_seconds, idle_rank``; the
    longest stretch of a station has rank 1, and the earlier of two equal ones
    comes first.  A busy station is cut by day to find its stretches and by
    length to rank them.
    """
    ends = F.array(
        F.struct(F.col("origin_id").alias("station_id"), F.col("start_ts").alias("at"), F.lit(False).alias("arrives")),
        F.struct(F.col("dest_id").alias("station_id"), F.col("end_ts").alias("at"), F.lit(True).alias("arrives")),
    )
    instants = (
        trips.select(F.explode(ends).alias("e")).select("e.*").groupBy("station_id", "at")
        .agg(F.bool_or("arrives").alias("arrives"), F.bool_or(~F.col("arrives")).alias("leaves"))
        .withColumn("day", day_bucket("at"))
    )
    idle = with_previous(instants, ["station_id"], "day", ["at"]).where("leaves and previous.arrives")
    gaps = idle.select("station_id", F.col("previous.at").alias("idle_from"), F.col("at").alias("idle_until")).select(
        "*", seconds_between("idle_from", "idle_until").alias("idle_seconds"), F.lit(1).alias("idle_rank")
    )
    shorter = gaps.withColumn("__shorter", -F.col("idle_seconds"))
    return running_totals(shorter, ["station_id"], "__shorter", ["idle_from"], ["idle_rank"]).drop("__shorter")
