"""The streaming guard as a job: offered trips arrive in a folder span by span, and the stream catches up after each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.intervals import local_micros
from ..session import fresh_path, materialize
from ..sources.readers import read_candidates
from ..streaming.guard import candidate_stream, compact_streamed, guard_stream, read_labels
from .trip_store import open_store

FILES_PER_SPAN = 1_000_000


def guard_candidate_stream(spark: SparkSession, tables_dir: str, spans: int = 4) -> DataFrame:
    """Labels of all offered trips, admitted to the stored table as a stream in ``spans`` equal spans of arrival time.

    Each span is one micro-batch and the same checkpoint continues from span to
    span, so the job also shows that a restarted stream goes on where it ended.
    """
    root, store = fresh_path(spark, "guard_stream"), open_store(spark, tables_dir)
    arrived = local_micros("arrived_at")
    candidates = read_candidates(spark, tables_dir)
    first, last = candidates.agg(F.min(arrived), F.max(arrived)).first()
    if first is None:
        return read_labels(spark, f"{root}/labels")
    width = (last - first) // spans + 1
    spanned = candidates.withColumn("__span", F.floor((arrived - first) / width)).transform(materialize)
    for span in range(spans):
        spanned.where(F.col("__span") == span).drop("__span").write.parquet(f"{root}/source/span-{span:04d}")
        guard_stream(
            candidate_stream(spark, f"{root}/source/*/*.parquet", FILES_PER_SPAN),
            store,
            f"{root}/rejects",
            f"{root}/labels",
            f"{root}/checkpoint",
        ).awaitTermination()
    compact_streamed(spark, store, "admitted")
    return read_labels(spark, f"{root}/labels")
