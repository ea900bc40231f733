"""Guarded inserts into the stored trip table.

Offered trips (candidates) are checked in arrival order.  A candidate is
refused when it has a NULL required field (``null_field``), ends before it
starts (``inverted``), clashes with a stored trip of its user
(``clash_stored``), or clashes with an earlier *accepted* candidate of its
user (``clash_accepted``).  Refused candidates block nothing.

The first three rules are one pass of clash counts.  Only the last depends on
order; :mod:`.turns` decides it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import TRIP_COLUMNS, TRIP_REQUIRED
from ..session import materialize
from .constraints import any_null
from .groups import overlap_groups
from .interval_join import overlap_counts
from .turns import accept_in_turns

REASONS = ("null_field", "inverted", "clash_stored", "clash_accepted")


def invalid_reason(required=TRIP_REQUIRED, start: str = "start_ts", end: str = "end_ts") -> Column:
    """``null_field`` or ``inverted`` for a candidate that can never be stored; NULL otherwise."""
    return F.when(any_null(required), F.lit("null_field")).when(F.col(end) < F.col(start), F.lit("inverted"))


def valid_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates with every required field and ``end >= start``."""
    return candidates.where(invalid_reason().isNull())


def _checked(candidates: DataFrame, stored: DataFrame, by: str) -> DataFrame:
    """Each candidate's id, arrival and interval with the ``reason`` that any order of arrival leaves it."""
    reason = F.coalesce(invalid_reason(), F.when(F.col("__stored") > 0, F.lit("clash_stored")))
    offers = candidates.select("row_id", "arrived_at", *TRIP_REQUIRED)
    counted = overlap_counts(offers, stored, by, name="__stored")
    return counted.select("row_id", "arrived_at", by, "start_ts", "end_ts", reason.alias("reason"))


def admit_in_order(candidates: DataFrame, stored: DataFrame, by: str = "user_id", admitted: DataFrame | None = None) -> DataFrame:
    """Label every candidate: ``row_id, accepted, reason`` (reason NULL when accepted).

    ``admitted`` holds candidates accepted earlier (by an earlier micro-batch);
    a clash with one of them counts as ``clash_accepted``.
    """
    checked = _checked(candidates, stored, by)
    if admitted is not None:
        late = F.when(F.col("__late") > 0, F.lit("clash_accepted"))
        checked = overlap_counts(checked, admitted, by, name="__late").withColumn("reason", F.coalesce("reason", late)).drop("__late")
    checked = checked.transform(materialize)
    # Of several open offers with the same user and interval only the first to
    # arrive can be accepted: a later copy clashes with it, or with whatever
    # accepted trip refused it.  A partial aggregate leaves the others out, so
    # a hot group of resubmissions is never tried one by one.
    first = (
        checked.where("reason is null").groupBy(by, "start_ts", "end_ts")
        .agg(F.min(F.struct("arrived_at", "row_id")).alias("first"))
        .select(by, "start_ts", "end_ts", "first.*")
        .transform(materialize)
    )
    accepted = accept_in_turns(first, by=by).withColumn("accepted", F.lit(True))
    refused = F.when(F.col("accepted").isNull(), F.lit("clash_accepted"))
    labelled = checked.join(accepted, "row_id", "left").withColumn("reason", F.coalesce("reason", refused))
    return labelled.select("row_id", F.col("reason").isNull().alias("accepted"), "reason")


def accepted_rows(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """The trip columns of the accepted candidates."""
    return candidates.join(labels.where(F.col("accepted")).select("row_id"), "row_id", "left_semi").select(*TRIP_COLUMNS)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _outcome_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("offered"),
        _count_if(F.col("accepted")).alias("accepted"),
        *[_count_if(F.col("reason") == r).alias(r) for r in REASONS],
    ]


def summary_by_day(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Per calendar date of arrival: offered, accepted and refused per reason."""
    joined = candidates.select("row_id", F.to_date("arrived_at").alias("arrival_date")).join(labels, "row_id")
    return joined.groupBy("arrival_date").agg(*_outcome_counts())


def refusals_by_user(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Per user with at least one refused offer: offered, accepted, refused, and refused per reason.

    Points at clients that keep offering trips that cannot be stored.  Offers
    without a user form one NULL group.  The counts are partial aggregates, so
    a user with a huge share of the offers is summed map-side.
    """
    joined = candidates.select("row_id", "user_id").join(labels, "row_id")
    counts = joined.groupBy("user_id").agg(*_outcome_counts())
    refused = (F.col("offered") - F.col("accepted")).alias("refused")
    return counts.where(F.col("offered") > F.col("accepted")).select(
        "user_id", "offered", "accepted", refused, *REASONS
    )


def batch_check(candidates: DataFrame, stored: DataFrame, by: str = "user_id") -> DataFrame:
    """One multi-row insert of all candidates: row count, invalid rows, rows clashing with
    the stored table, rows clashing with another row of the batch, and whether it is accepted."""
    checked = _checked(candidates, stored, by).transform(materialize)
    # A row clashes with another row of the batch exactly when its overlap
    # group holds two or more rows, so no pairs are needed.
    valid = checked.where("reason is null or reason = 'clash_stored'")
    sizes = overlap_groups(valid, by=by).groupBy(by, "group_start").agg(F.count(F.lit(1)).alias("size"))
    rows = checked.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("reason").isin("null_field", "inverted")).alias("invalid_rows"),
        F.count_if(F.col("reason") == "clash_stored").alias("stored_clash_rows"),
    )
    inside = sizes.where("size > 1").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("batch_clash_rows"))
    clean = F.col("invalid_rows") + F.col("stored_clash_rows") + F.col("batch_clash_rows") == 0
    return rows.withColumn("batch_clash_rows", inside.scalar()).withColumn("accepted", clean)


def apply_batches(candidates: DataFrame, stored: DataFrame, by: str = "user_id") -> DataFrame:
    """Apply the candidates as the multi-row inserts they arrived in (one per ``arrived_at``).

    A batch is refused whole if a row is invalid, clashes with a stored trip,
    clashes with another row of the batch, or clashes with a row of an earlier
    accepted batch.  Output: ``arrived_at, row_count, accepted``.
    """
    checked = _checked(candidates, stored, by).transform(materialize)
    # Rows that clash within their batch share an overlap group of that batch.
    groups = overlap_groups(checked.where("reason is null").withColumn("__of", F.struct(by, "arrived_at")), by="__of")
    inside = groups.groupBy("__of", "group_start").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    refused = checked.where("reason is not null").select("arrived_at").unionByName(inside.select("__of.arrived_at"))
    open_rows = checked.join(refused.distinct(), "arrived_at", "left_anti").drop("reason").transform(materialize)
    accepted = open_rows.join(accept_in_turns(open_rows, ("arrived_at",), by), "row_id", "left_semi")
    batches = checked.groupBy("arrived_at").agg(F.count(F.lit(1)).alias("row_count"))
    marked = batches.join(accepted.select("arrived_at", F.lit(True).alias("accepted")).distinct(), "arrived_at", "left")
    return marked.select("arrived_at", "row_count", F.coalesce("accepted", F.lit(False)).alias("accepted"))
