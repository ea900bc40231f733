"""Streaming guard: admit offered trips as they arrive, divert refused ones, survive restarts.

Each micro-batch is checked with the same ordered admission as the batch job,
against everything in the stored trip table, and its admitted trips join that
table.  The table itself is the stream's state, rather than a state store,
because a trip of any age may arrive and must be checked against the user's
whole history (no watermark can expire it).

Every micro-batch writes its admitted trips, refused trips and labels as parts
named after the batch id.  A batch replayed after a restart skips the parts it
already committed and reads the table without its own part, so it never clashes
with its earlier write; the streaming checkpoint records which batches are
done, so no offered trip is lost or admitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.admission import admit_in_order
from ..schemas import CANDIDATE_SCHEMA, TRIP_COLUMNS
from ..session import materialize
from ..sources.tables import append_part, committed_parts, compact_parts, read_table

LABEL_SCHEMA = "row_id BIGINT, accepted BOOLEAN, reason STRING"

# Parts that the stream adds to the trip table start with this.
STREAM_PART = "stream_"

# Most distinct users of one micro-batch that are broadcast to filter the
# stored and admitted trips (a few tens of MB at most).
BROADCAST_USER_LIMIT = 1_000_000


def candidate_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Offered trips read as a stream of Parquet files, oldest file first."""
    return (
        spark.readStream.schema(CANDIDATE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(path)
    )


def _part(batch_id: int) -> str:
    return f"{STREAM_PART}{batch_id:012d}"


def guard_batch(batch: DataFrame, batch_id: int, root: str, rejects_root: str, labels_root: str) -> None:
    """Offer one micro-batch to the trip table at ``root``."""
    spark = batch.sparkSession
    part = _part(batch_id)
    streamed = [p for p in committed_parts(spark, root) if p.startswith(STREAM_PART)]
    stored = read_table(spark, root, exclude=streamed)
    earlier = read_table(spark, root, only=[p for p in streamed if p != part])
    candidates = batch.transform(materialize)
    # Only the batch's own users can clash.  When they are few enough, a
    # broadcast semi join drops every other user's trips map-side, so the
    # clash counts shuffle a slice of the stored table, not all of it.
    users = candidates.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    if users.count() <= BROADCAST_USER_LIMIT:
        stored = stored.join(F.broadcast(users), "user_id", "left_semi")
        earlier = earlier.join(F.broadcast(users), "user_id", "left_semi")
    labels = admit_in_order(candidates, stored, admitted=earlier).transform(materialize)
    joined = candidates.join(labels, "row_id")
    append_part(joined.where(F.col("accepted")).select(*TRIP_COLUMNS), root, part)
    append_part(
        joined.where(~F.col("accepted")).select(*[c.name for c in CANDIDATE_SCHEMA.fields], "reason"),
        rejects_root,
        part,
    )
    append_part(labels, labels_root, part)


def guard_stream(
    stream: DataFrame, root: str, rejects_root: str, labels_root: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the guard over a stream of offered trips; admitted ones join the trip table at ``root``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        guard_batch(batch, batch_id, root, rejects_root, labels_root)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def compact_streamed(spark: SparkSession, root: str, name: str) -> bool:
    """Rewrite what finished micro-batches added to the table as one part.  Run it while the stream is stopped."""
    streamed = [p for p in committed_parts(spark, root) if p.startswith(STREAM_PART)]
    return compact_parts(spark, root, streamed, f"{STREAM_PART}{name}")


def read_labels(spark: SparkSession, labels_root: str) -> DataFrame:
    """The labels written by every committed micro-batch."""
    return read_table(spark, labels_root, schema=LABEL_SCHEMA)
