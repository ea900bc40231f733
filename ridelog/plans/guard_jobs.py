"""Jobs over the stored trip table and the trips offered to it, as ``(spark, tables_dir)`` functions.

``recorded_trips`` is the stored table being guarded and ``trip_candidates``
the trips offered for insertion.  Jobs that append open the stored table under
the session's work folder and add only the new rows to it; the stored rows are
neither copied nor changed.  The ``*_SQL`` constants state the same results in
DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import admission, constraints, interval_join
from ..operators.chains import merge_chains
from ..schemas import TRIP_COLUMNS
from ..session import fresh_path, materialize
from ..sources.readers import read_candidates, read_recorded_trips, read_trip_log
from ..sources.tables import append_part, read_table
from .log_jobs import MIGRATION_STAGES_SQL
from .migration import migrate
from .trip_store import insert_clean_trips, insert_trips, open_store, stored_trips

_VALID_CTE = """valid AS (
  SELECT * FROM trip_candidates
  WHERE user_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
    AND origin_id IS NOT NULL AND dest_id IS NOT NULL AND end_ts >= start_ts)"""

_CLASH = "v.user_id = r.user_id AND v.start_ts <= r.end_ts AND r.start_ts <= v.end_ts"

CANDIDATE_CONSTRAINT_REPORT_SQL = """
SELECT row_id, 'null' AS rule FROM trip_candidates
WHERE user_id IS NULL OR start_ts IS NULL OR origin_id IS NULL OR dest_id IS NULL OR end_ts IS NULL
UNION ALL
SELECT row_id, 'order' AS rule FROM trip_candidates WHERE end_ts < start_ts
UNION ALL
SELECT row_id, 'key' AS rule FROM trip_candidates
WHERE user_id IS NOT NULL AND start_ts IS NOT NULL
  AND (user_id, start_ts) IN (SELECT (user_id, start_ts) FROM trip_candidates
                              WHERE user_id IS NOT NULL AND start_ts IS NOT NULL
                              GROUP BY user_id, start_ts HAVING count(*) > 1)
"""

CANDIDATE_OVERLAP_PAIRS_SQL = f"""
WITH {_VALID_CTE}
SELECT v.row_id, v.user_id, r.start_ts AS stored_start_ts, r.end_ts AS stored_end_ts
FROM valid v JOIN recorded_trips r ON {_CLASH}
"""

CANDIDATE_OVERLAP_COUNTS_SQL = f"""
WITH {_VALID_CTE}
SELECT v.row_id, count(r.start_ts) AS clashes FROM valid v LEFT JOIN recorded_trips r ON {_CLASH} GROUP BY v.row_id
"""

CLASH_FREE_CANDIDATES_SQL = f"""
WITH {_VALID_CTE}
SELECT * FROM valid v WHERE NOT EXISTS (SELECT 1 FROM recorded_trips r WHERE {_CLASH})
"""

IN_BATCH_CLASH_PAIRS_SQL = f"""
WITH {_VALID_CTE}
SELECT a.user_id, a.row_id AS row_id_a, b.row_id AS row_id_b
FROM valid a JOIN valid b
  ON a.user_id = b.user_id AND a.row_id < b.row_id AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
"""

STORED_OVERLAP_PAIRS_SQL = """
SELECT a.user_id, a.start_ts AS first_start_ts, a.end_ts AS first_end_ts,
       b.start_ts AS second_start_ts, b.end_ts AS second_end_ts
FROM recorded_trips a JOIN recorded_trips b
  ON a.user_id = b.user_id AND a.start_ts < b.start_ts AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
"""

AUDIT_RECORDED_TRIPS_SQL = """
SELECT *, 'null' AS rule FROM recorded_trips
WHERE user_id IS NULL OR start_ts IS NULL OR origin_id IS NULL OR dest_id IS NULL OR end_ts IS NULL
UNION ALL
SELECT *, 'order' AS rule FROM recorded_trips WHERE end_ts < start_ts
UNION ALL
SELECT *, 'key' AS rule FROM recorded_trips
WHERE user_id IS NOT NULL AND start_ts IS NOT NULL
  AND (user_id, start_ts) IN (SELECT (user_id, start_ts) FROM recorded_trips
                              WHERE user_id IS NOT NULL AND start_ts IS NOT NULL
                              GROUP BY user_id, start_ts HAVING count(*) > 1)
UNION ALL
SELECT a.*, 'overlap' AS rule FROM recorded_trips a
WHERE a.user_id IS NOT NULL AND a.start_ts IS NOT NULL AND a.end_ts IS NOT NULL
  AND EXISTS (SELECT 1 FROM recorded_trips b
              WHERE b.user_id = a.user_id AND b.start_ts <> a.start_ts
                AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts)
"""

REMERGE_RECORDED_TRIPS_SQL = """
WITH labeled AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY start_ts, end_ts ROWS UNBOUNDED PRECEDING) AS chain_no
  FROM (SELECT *, CASE WHEN prev_end IS NULL OR start_ts > prev_end THEN 1 ELSE 0 END AS brk
        FROM (SELECT *, lag(end_ts) OVER (PARTITION BY user_id ORDER BY start_ts, end_ts) AS prev_end
              FROM recorded_trips WHERE user_id IS NOT NULL AND start_ts IS NOT NULL)))
SELECT first(period ORDER BY start_ts, end_ts) AS period, user_id, min(start_ts) AS start_ts,
       first(origin_id ORDER BY start_ts, end_ts) AS origin_id, last(dest_id ORDER BY start_ts, end_ts) AS dest_id,
       last(end_ts ORDER BY start_ts, end_ts) AS end_ts
FROM labeled GROUP BY user_id, chain_no
"""


APPEND_CANDIDATES_CHECKED_SQL = f"""
WITH {_VALID_CTE},
stored_hits AS (SELECT DISTINCT v.row_id FROM valid v JOIN recorded_trips r ON {_CLASH}),
batch_hits AS (SELECT DISTINCT a.row_id FROM valid a JOIN valid b
               ON a.user_id = b.user_id AND a.row_id <> b.row_id AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts)
SELECT (SELECT count(*) FROM trip_candidates) AS row_count,
       (SELECT count(*) FROM trip_candidates) - (SELECT count(*) FROM valid) AS invalid_rows,
       (SELECT count(*) FROM stored_hits) AS stored_clash_rows,
       (SELECT count(*) FROM batch_hits) AS batch_clash_rows,
       (SELECT count(*) FROM trip_candidates) - (SELECT count(*) FROM valid) + (SELECT count(*) FROM stored_hits)
         + (SELECT count(*) FROM batch_hits) = 0 AS accepted
"""


APPEND_MIGRATED_TRIPS_SQL = f"""
WITH {MIGRATION_STAGES_SQL},
hits AS (SELECT m.* FROM merged m WHERE EXISTS (
  SELECT 1 FROM recorded_trips r WHERE r.user_id = m.user_id AND m.start_ts <= r.end_ts AND r.start_ts <= m.end_ts))
SELECT (SELECT count(*) FROM merged) AS migrated_rows, (SELECT count(*) FROM hits) AS clashing_rows,
       (SELECT count(*) FROM hits) = 0 AS appended
"""


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return admission.valid_candidates(read_candidates(spark, tables_dir))


def candidate_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_id, rule) for every offered trip and stored-table rule it breaks: null, order, key."""
    c = read_candidates(spark, tables_dir)
    return (
        constraints.null_violations(c).select("row_id", F.lit("null").alias("rule"))
        .unionByName(constraints.order_violations(c).select("row_id", F.lit("order").alias("rule")))
        .unionByName(constraints.key_violations(c).select("row_id", F.lit("key").alias("rule")))
    )


def candidate_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid offered trip with every stored trip of its user it clashes with."""
    pairs = interval_join.overlap_pairs(
        _valid(spark, tables_dir).select("row_id", "user_id", "start_ts", "end_ts"),
        read_recorded_trips(spark, tables_dir).select("user_id", "start_ts", "end_ts"),
    )
    return pairs.select(
        F.col("l_row_id").alias("row_id"),
        F.col("l_user_id").alias("user_id"),
        F.col("r_start_ts").alias("stored_start_ts"),
        F.col("r_end_ts").alias("stored_end_ts"),
    )


def candidate_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid offered trip, how many stored trips it clashes with."""
    valid = _valid(spark, tables_dir).select("row_id", "user_id", "start_ts", "end_ts")
    counts = interval_join.overlap_counts(valid, read_recorded_trips(spark, tables_dir))
    return counts.select("row_id", "clashes")


def clash_free_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid offered trips that clash with no stored trip (interval anti join)."""
    return interval_join.without_overlap(_valid(spark, tables_dir), read_recorded_trips(spark, tables_dir))


def in_batch_clash_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of valid offered trips of one user that clash with each other."""
    valid = _valid(spark, tables_dir).select("row_id", "user_id", "start_ts", "end_ts")
    pairs = interval_join.self_overlap_pairs(valid, "row_id")
    return pairs.select("user_id", F.col("a_row_id").alias("row_id_a"), F.col("b_row_id").alias("row_id_b"))


def stored_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored trips of one user that clash, earlier start first."""
    stored = read_recorded_trips(spark, tables_dir).select("user_id", "start_ts", "end_ts")
    pairs = interval_join.overlap_pairs(stored, stored, left_prefix="a_", right_prefix="b_")
    return pairs.where(F.col("a_start_ts") < F.col("b_start_ts")).select(
        F.col("a_user_id").alias("user_id"),
        F.col("a_start_ts").alias("first_start_ts"),
        F.col("a_end_ts").alias("first_end_ts"),
        F.col("b_start_ts").alias("second_start_ts"),
        F.col("b_end_ts").alias("second_end_ts"),
    )


def audit_recorded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row breaking null, order, key or no-overlap, once per rule."""
    return constraints.audit(read_recorded_trips(spark, tables_dir), TRIP_COLUMNS)


def remerge_recorded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table with each user's chained trips merged again, written as a new version."""
    merged = merge_chains(read_recorded_trips(spark, tables_dir))
    root = fresh_path(spark, "remerged_trips")
    append_part(merged.transform(materialize), root, "remerge")
    return read_table(spark, root)


def _labels(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    candidates = read_candidates(spark, tables_dir)
    return candidates, admission.admit_in_order(candidates, read_recorded_trips(spark, tables_dir))


def admit_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each offered trip labelled accepted or refused, in arrival order; accepted ones join the stored table."""
    return insert_trips(spark, open_store(spark, tables_dir), read_candidates(spark, tables_dir), "admitted")


def admission_summary_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: offered, accepted and refused per reason."""
    return admission.summary_by_day(*_labels(spark, tables_dir))


def guard_rejects_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with refused offers: offered, accepted, refused, and refused per reason."""
    return admission.refusals_by_user(*_labels(spark, tables_dir))


def guarded_table_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after every offered trip has passed the guard, each trip with its source."""
    root = open_store(spark, tables_dir)
    insert_trips(spark, root, read_candidates(spark, tables_dir), "admitted")
    return stored_trips(spark, root)


def update_trip_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after two runs: the newly migrated log, then the offered trips, each guarded against all before it."""
    root = open_store(spark, tables_dir)
    insert_clean_trips(spark, root, migrate(read_trip_log(spark, tables_dir)), "migrated")
    insert_trips(spark, root, read_candidates(spark, tables_dir), "admitted")
    return stored_trips(spark, root)


def append_candidates_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All offered trips as one insert: why it would fail; appended only when nothing clashes."""
    candidates = read_candidates(spark, tables_dir)
    check = admission.batch_check(candidates, read_recorded_trips(spark, tables_dir)).transform(materialize)
    if check.first()["accepted"]:
        append_part(candidates.select(*TRIP_COLUMNS), open_store(spark, tables_dir), "batch")
    return check


def append_arrival_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival batch accepted or refused whole, in arrival order; accepted rows join the stored table."""
    candidates = read_candidates(spark, tables_dir)
    verdicts = admission.apply_batches(candidates, read_recorded_trips(spark, tables_dir)).transform(materialize)
    accepted = candidates.join(verdicts.where("accepted"), "arrived_at", "left_semi")
    append_part(accepted.select(*TRIP_COLUMNS), open_store(spark, tables_dir), "batches")
    return verdicts


def append_migrated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the raw log and append it to the stored table as one insert, refused whole on any clash."""
    migrated = migrate(read_trip_log(spark, tables_dir)).transform(materialize)
    constraints.assert_valid(migrated)
    counted = interval_join.overlap_counts(migrated, read_recorded_trips(spark, tables_dir))
    clashing = F.count_if(F.col("clashes") > 0)
    result = counted.agg(
        F.count(F.lit(1)).alias("migrated_rows"), clashing.alias("clashing_rows"), (clashing == 0).alias("appended")
    ).transform(materialize)
    if result.first()["appended"]:
        append_part(migrated, open_store(spark, tables_dir), "migration")
    return result
