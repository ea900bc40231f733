"""Connected groups of mutually overlapping intervals per user (the interval union).

Two intervals are linked when they clash; a group is a connected set of linked
intervals.  In start order, a row opens a new group when its start is after the
furthest end of every earlier row of its user.  Groups are the units within
which arrival order matters for admission: trips in different groups can never
block each other.

As with chains, the running maximum is computed inside (user, calendar day)
partitions and carried across days through one summary row per day, so a heavy
user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.intervals import day_bucket


def overlap_groups(df: DataFrame, by: str = "user_id", start: str = "start_ts", end: str = "end_ts", label: str = "group_start") -> DataFrame:
    """Add ``label``: the start of the row's overlap group, which tells the groups of a user apart.

    Rows need non-NULL ``by``, ``start`` and ``end`` with ``start <= end``; others are dropped.
    """
    day = "__day"
    rows = df.where(F.col(by).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()).withColumn(day, day_bucket(start))
    rows = rows.where(F.col(day).isNotNull())
    within = Window.partitionBy(by, day).orderBy(start, end)
    upto, before = within.rowsBetween(Window.unboundedPreceding, 0), within.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(end).over(before)
    rows = rows.withColumn("__opener", F.when(reached.isNull() | (F.col(start) > reached), F.col(start)))
    rows = rows.withColumns({"__reach": F.max(end).over(upto), "__opener": F.max("__opener").over(upto)})

    # The last row is taken whole, so that Spark shuffles the rows once for both branches.
    last = rows.groupBy(by, day).agg(F.max_by(F.struct(*rows.columns), F.struct("__reach", "__opener", start)).alias("last"))
    earlier = Window.partitionBy(by).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = last.select(by, day, "last.__opener", F.max("last.__reach").over(earlier).alias("__carried"))
    # If the last opener of a day lies within an earlier trip, so do all openers before it.
    opened = F.when(F.col("__carried").isNull() | (F.col("__opener") > F.col("__carried")), F.col("__opener"))
    days = days.select(by, day, "__carried", F.max(opened).over(earlier).alias("__open"))
    here = F.when(F.col("__carried").isNull() | (F.col("__opener") > F.col("__carried")), F.col("__opener"))
    return rows.join(days, [by, day]).select(*df.columns, F.coalesce(here, "__open").alias(label))
