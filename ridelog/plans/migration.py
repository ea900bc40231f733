"""The migration: raw trip log in, one merged trip per chain out.

Stages, each a lazy DataFrame:

1. clean   drop incomplete and misshapen rows, type the rest (map-only)
2. resolve one row per (user, start): the only one or the second shortest
           (one exchange on the key, with a partial top-2 before it)
3. end     end = start + duration (map-only)
4. merge   chain trips per user and collapse each chain (exchange on
           (user, day), then one small exchange per chain piece)

``migrate_to`` checkpoints the result, checks the table rules on it and only
then writes, so a failed check or a crash leaves no committed table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.intervals import seconds_between
from ..operators.chains import label_chains, merge_chains, with_end
from ..operators.cleaning import clean_trips
from ..operators.constraints import assert_valid
from ..operators.dedupe import key_counts, resolve_duplicates
from ..session import materialize
from ..sources.tables import append_part, committed_parts, read_table

MIGRATION_PART = "migration"


def resolved_trips(raw: DataFrame) -> DataFrame:
    """Cleaned trips with one row per (user_id, start_ts)."""
    return resolve_duplicates(clean_trips(raw))


def trip_end_times(raw: DataFrame) -> DataFrame:
    """Resolved trips with ``end_ts`` in place of the duration."""
    return with_end(resolved_trips(raw))


def labeled_chains(raw: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Resolved trips with their per-user ``chain_no``."""
    return label_chains(trip_end_times(raw), bucket_days=bucket_days)


def migrate(raw: DataFrame, bucket_days: int = 1) -> DataFrame:
    """The whole migration as one lazy plan: clean, resolve, add ends, merge chains."""
    return merge_chains(trip_end_times(raw), bucket_days=bucket_days)


def migrate_to(raw: DataFrame, root: str, bucket_days: int = 1) -> DataFrame:
    """Run the migration, check the table rules and write the table at ``root`` all or nothing.

    The result is checkpointed first (cutting its lineage), checked, and only
    then written.  Rerunning with the same ``root`` returns the committed table
    without writing again; the input is never changed.
    """
    spark = raw.sparkSession
    if MIGRATION_PART not in committed_parts(spark, root):
        # Files sorted by (user, start) compress better and let readers skip
        # row groups by user and time from the Parquet min/max statistics.
        merged = migrate(raw, bucket_days).sortWithinPartitions("user_id", "start_ts").transform(materialize)
        assert_valid(merged)
        append_part(merged, root, MIGRATION_PART)
    return read_table(spark, root)


def stage_counts(raw: DataFrame, bucket_days: int = 1) -> DataFrame:
    """One row of counts after each stage, for monitoring a run."""
    clean = clean_trips(raw).transform(materialize)
    per_key = key_counts(clean).agg(
        F.count(F.lit(1)).alias("resolved_rows"),
        F.count_if(F.col("row_count") >= 2).alias("repeated_keys"),
    )
    totals = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.countDistinct("user_id").alias("users"),
    )
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    merged_rows = merge_chains(with_end(resolve_duplicates(clean)), bucket_days=bucket_days).agg(
        F.count(F.lit(1)).alias("merged_rows")
    )
    # Each part is a single aggregate row; a constant key lines them up.
    one = [F.lit(1).alias("__one")]
    parts = [p.select("*", *one) for p in (raw_rows, totals, per_key, merged_rows)]
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.join(p, "__one")
    return (
        joined
        .select(
            F.col("raw_rows").cast("bigint"),
            F.col("clean_rows").cast("bigint"),
            F.col("repeated_keys").cast("bigint"),
            F.col("resolved_rows").cast("bigint"),
            F.col("merged_rows").cast("bigint"),
            F.col("users").cast("bigint"),
        )
    )


def user_summary(raw: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Per user: clean rows, resolved trips, merged trips and ridden seconds after merging."""
    # Three aggregates read the cleaned rows; materialise them once instead
    # of scanning and parsing the raw log three times.
    clean = clean_trips(raw).transform(materialize)
    clean_per_user = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    resolved = resolve_duplicates(clean)
    resolved_per_user = resolved.groupBy("user_id").agg(F.count(F.lit(1)).alias("resolved_trips"))
    merged = merge_chains(with_end(resolved), bucket_days=bucket_days)
    merged_per_user = merged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("merged_trips"),
        F.sum(seconds_between("start_ts", "end_ts")).alias("ride_seconds"),
    )
    return (
        clean_per_user.join(resolved_per_user, "user_id", "left")
        .join(merged_per_user, "user_id", "left")
        .select(
            "user_id",
            F.col("clean_rows").cast("bigint"),
            F.coalesce("resolved_trips", F.lit(0)).cast("bigint").alias("resolved_trips"),
            F.coalesce("merged_trips", F.lit(0)).cast("bigint").alias("merged_trips"),
            F.coalesce("ride_seconds", F.lit(0)).cast("bigint").alias("ride_seconds"),
        )
    )
