"""The stored trip table that successive jobs add to, each checked against all that it holds by then.

The table starts from existing trips that stay where they are; every insert
adds one part.  Refused trips go to a second table beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.admission import accepted_rows, admit_in_order
from ..operators.constraints import assert_valid
from ..operators.interval_join import overlap_counts
from ..schemas import TRIP_COLUMNS, TRIP_SCHEMA
from ..session import fresh_path, materialize
from ..sources.readers import table_path
from ..sources.tables import append_part, committed_parts, link_part, read_table

STORED = "stored"
REFUSED_SCHEMA = "period STRING, user_id INT, start_ts TIMESTAMP_NTZ, origin_id INT, dest_id INT, end_ts TIMESTAMP_NTZ, reason STRING"


def open_store(spark: SparkSession, tables_dir: str) -> str:
    """A new table under the work folder that holds the recorded trips, without copying them."""
    root = fresh_path(spark, "trip_store")
    link_part(spark, root, STORED, table_path(tables_dir, "recorded_trips"))
    return root


def _refused_root(root: str) -> str:
    return f"{root.rstrip('/')}_refused"


def insert_trips(spark: SparkSession, root: str, candidates: DataFrame, part: str) -> DataFrame:
    """Offers trips to the table one at a time in arrival order, adds the accepted ones as ``part``, and returns the labels.

    Run again for a part that was written, it returns the same labels and writes nothing.
    """
    labels = admit_in_order(candidates, read_table(spark, root, exclude=[part])).transform(materialize)
    refused = candidates.join(labels.where("not accepted"), "row_id").select(*TRIP_COLUMNS, "reason")
    append_part(refused, _refused_root(root), part)
    append_part(accepted_rows(candidates, labels), root, part)
    return labels


def _within(others: DataFrame) -> Column:
    """Whether a trip lies at least partly between the first start and the last end of ``others``; never NULL."""
    first, last = others.agg(F.min("start_ts")).scalar(), others.agg(F.max("end_ts")).scalar()
    return F.coalesce((F.col("end_ts") >= first) & (F.col("start_ts") <= last), F.lit(False))


def insert_clean_trips(spark: SparkSession, root: str, trips: DataFrame, part: str) -> None:
    """Adds the trips that clash with no trip in the table; ``trips`` must not clash with each other.

    Raises before anything is written if a trip breaks a constraint of the table.
    """
    trips = trips.transform(materialize)
    assert_valid(trips)
    stored = read_table(spark, root, exclude=[part])
    # A new log mostly follows the stored trips, and then few trips of either side lie in the time that both cover.
    near, zero = _within(stored), F.lit(0).cast("bigint")
    counted = overlap_counts(trips.where(near), stored.where(_within(trips)))
    counted = counted.unionByName(trips.where(~near).withColumn("clashes", zero)).transform(materialize)
    refused = counted.where("clashes > 0").select(*TRIP_COLUMNS, F.lit("clash_stored").alias("reason"))
    append_part(refused, _refused_root(root), part)
    append_part(counted.where("clashes = 0").select(*TRIP_COLUMNS), root, part)


def stored_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every trip in the table with ``source``, the name of the part that brought it."""
    parts = [
        spark.read.schema(TRIP_SCHEMA).parquet(path).withColumn("source", F.lit(part))
        for part, path in committed_parts(spark, root).items()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def refused_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every trip that an insert refused, with the ``reason``."""
    return read_table(spark, _refused_root(root), schema=REFUSED_SCHEMA)
