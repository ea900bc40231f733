"""Jobs over the raw trip log, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the Parquet tables (``trip_log.parquet``
and friends).  Each job returns a lazy DataFrame; jobs that write a table write
it under the session's work folder and return what they wrote.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import chains, cleaning, dedupe, timelines, tracing
from ..session import fresh_path
from ..sources.readers import read_trip_log
from ..sources.tables import append_part, read_table
from . import migration, reports

# -- DuckDB statements of the same results -----------------------------------

_NORM = "replace(replace(replace(duration, 'SEG', 's'), 'MIN', 'm'), 'H', 'h')"
_DUR_RE = "^([0-9]*)h ([0-9]*)m ([0-9]*)s$"
_START_RE = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"


def _start_sql(col: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({col}, '{_START_RE}', {i})"

    return (
        f"CASE WHEN regexp_full_match({col}, '{_START_RE}') THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', "
        f"CAST({g(3)} AS INT), CAST({g(2)} AS INT), CAST({g(1)} AS INT), CAST({g(4)} AS INT), CAST({g(5)} AS INT), "
        f"CAST(coalesce(nullif({g(7)}, ''), '0') AS INT)), '%Y-%m-%d %H:%M:%S') END"
    )


def _secs_sql(norm: str) -> str:
    def part(i: int) -> str:
        return f"coalesce(CAST(nullif(regexp_extract({norm}, '{_DUR_RE}', {i}), '') AS BIGINT), 0)"

    return f"(3600 * {part(1)} + 60 * {part(2)} + {part(3)})"


_KEPT_SQL = (
    "user_id IS NOT NULL AND start_ts IS NOT NULL AND origin_id IS NOT NULL AND dest_id IS NOT NULL "
    f"AND duration IS NOT NULL AND NOT contains(duration, '-') AND regexp_full_match({_NORM}, '{_DUR_RE}')"
)

def clean_sql(source: str) -> str:
    """DuckDB statement of the cleaning over the raw rows in relation ``source``."""
    return f"""
SELECT period, CAST(user_id AS INTEGER) AS user_id, CAST({_start_sql('start_ts')} AS TIMESTAMP) AS start_ts,
       CAST(origin_id AS INTEGER) AS origin_id, CAST(dest_id AS INTEGER) AS dest_id,
       CAST({_secs_sql(_NORM)} AS BIGINT) AS duration_s
FROM {source} WHERE {_KEPT_SQL}
"""


CLEAN_TRIPS_SQL = clean_sql("trip_log")

def migration_ctes(source: str) -> str:
    """DuckDB common table expressions for every migration stage over raw rows in ``source``."""
    return f"""
clean AS ({clean_sql(source)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, start_ts
                               ORDER BY duration_s, period NULLS FIRST, origin_id, dest_id) AS rn,
         count(*) OVER (PARTITION BY user_id, start_ts) AS n
  FROM clean),
resolved AS (SELECT period, user_id, start_ts, origin_id, dest_id, duration_s FROM ranked WHERE rn = least(n, 2)),
ends AS (SELECT period, user_id, start_ts, origin_id, dest_id, start_ts + to_seconds(duration_s) AS end_ts FROM resolved),
labeled AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY start_ts ROWS UNBOUNDED PRECEDING) AS chain_no
  FROM (SELECT *, CASE WHEN prev_end IS NULL OR start_ts > prev_end THEN 1 ELSE 0 END AS brk
        FROM (SELECT *, lag(end_ts) OVER (PARTITION BY user_id ORDER BY start_ts) AS prev_end FROM ends))),
merged AS (
  SELECT first(period ORDER BY start_ts) AS period, user_id, min(start_ts) AS start_ts,
         first(origin_id ORDER BY start_ts) AS origin_id, last(dest_id ORDER BY start_ts) AS dest_id,
         last(end_ts ORDER BY start_ts) AS end_ts
  FROM labeled GROUP BY user_id, chain_no)
"""


MIGRATION_STAGES_SQL = migration_ctes("trip_log")

DROP_INCOMPLETE_TRIPS_SQL = """
SELECT * FROM trip_log
WHERE user_id IS NOT NULL AND start_ts IS NOT NULL AND origin_id IS NOT NULL AND dest_id IS NOT NULL
  AND duration IS NOT NULL
"""

DROP_NEGATIVE_DURATIONS_SQL = "SELECT * FROM trip_log WHERE duration IS NOT NULL AND NOT contains(duration, '-')"

DURATION_TEXT_CATALOG_SQL = f"""
SELECT raw_duration, norm AS normalized, regexp_full_match(norm, '{_DUR_RE}') AS wellformed,
       CASE WHEN regexp_full_match(norm, '{_DUR_RE}') THEN CAST({_secs_sql('norm')} AS BIGINT) END AS seconds,
       row_count
FROM (SELECT duration AS raw_duration, {_NORM} AS norm, count(*) AS row_count
      FROM trip_log WHERE duration IS NOT NULL GROUP BY duration)
"""

START_TEXT_CATALOG_SQL = f"""
SELECT start_text, CAST(ts AS TIMESTAMP) AS start_ts, ts <= TIMESTAMP '1900-01-01 00:00:00' AS before_floor, row_count
FROM (SELECT start_ts AS start_text, {_start_sql('start_ts')} AS ts, count(*) AS row_count
      FROM trip_log WHERE start_ts IS NOT NULL GROUP BY start_ts)
"""

_REASON_SQL = f"""CASE
  WHEN user_id IS NULL OR start_ts IS NULL OR origin_id IS NULL OR dest_id IS NULL OR duration IS NULL THEN 'incomplete'
  WHEN contains(duration, '-') THEN 'negative'
  WHEN NOT regexp_full_match({_NORM}, '{_DUR_RE}') THEN 'malformed' END"""

DROPPED_TRIP_ROWS_SQL = f"SELECT * FROM (SELECT *, {_REASON_SQL} AS reason FROM trip_log) WHERE reason IS NOT NULL"

CLEANING_COUNTS_BY_PERIOD_SQL = f"""
SELECT period, count(*) AS row_count,
       count(*) FILTER (WHERE reason = 'incomplete') AS incomplete,
       count(*) FILTER (WHERE reason = 'negative') AS negative,
       count(*) FILTER (WHERE reason = 'malformed') AS malformed,
       count(*) FILTER (WHERE reason IS NULL) AS kept
FROM (SELECT period, {_REASON_SQL} AS reason FROM trip_log) GROUP BY period
"""

START_BOUND_VIOLATIONS_SQL = f"""
SELECT * FROM (SELECT *, CAST({_start_sql('start_ts')} AS TIMESTAMP) AS parsed_start FROM trip_log WHERE {_KEPT_SQL})
WHERE parsed_start <= TIMESTAMP '1900-01-01 00:00:00'
"""

UNIQUE_KEY_TRIPS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT * FROM clean WHERE (user_id, start_ts) IN (
  SELECT (user_id, start_ts) FROM clean GROUP BY user_id, start_ts HAVING count(*) = 1)
"""

DUPLICATE_TRIP_KEYS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT user_id, start_ts, count(*) AS row_count FROM clean GROUP BY user_id, start_ts HAVING count(*) > 1
"""

DUPLICATE_KEY_SIZES_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT rows_per_key, count(*) AS keys
FROM (SELECT count(*) AS rows_per_key FROM clean GROUP BY user_id, start_ts) GROUP BY rows_per_key
"""

SECOND_SHORTEST_TRIPS_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT period, user_id, start_ts, origin_id, dest_id, duration_s FROM ranked WHERE rn = 2
"""

RESOLVE_DUPLICATE_KEYS_SQL = f"WITH {MIGRATION_STAGES_SQL} SELECT * FROM resolved"

TRIP_END_TIMES_SQL = f"WITH {MIGRATION_STAGES_SQL} SELECT * FROM ends"

DISTINCT_TRIP_USERS_SQL = f"WITH {MIGRATION_STAGES_SQL} SELECT DISTINCT user_id FROM ends"

LABEL_TRIP_CHAINS_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT period, user_id, start_ts, origin_id, dest_id, end_ts, CAST(chain_no AS BIGINT) AS chain_no FROM labeled
"""

CHAINS_SHORTENED_BY_NESTING_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT user_id, start_ts, end_ts, latest_member_end, trips FROM (
  SELECT user_id, min(start_ts) AS start_ts, last(end_ts ORDER BY start_ts) AS end_ts,
         max(end_ts) AS latest_member_end, count(*) AS trips
  FROM labeled GROUP BY user_id, chain_no)
WHERE latest_member_end > end_ts
"""

TOUCHING_TRIP_PAIRS_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT user_id, prev_start_ts, start_ts FROM (
  SELECT user_id, start_ts, lag(start_ts) OVER w AS prev_start_ts, lag(end_ts) OVER w AS prev_end_ts
  FROM ends WINDOW w AS (PARTITION BY user_id ORDER BY start_ts))
WHERE start_ts = prev_end_ts
"""

MIGRATE_TRIP_LOG_SQL = f"WITH {MIGRATION_STAGES_SQL} SELECT * FROM merged"

MIGRATION_STAGE_COUNTS_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT (SELECT count(*) FROM trip_log) AS raw_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM (SELECT 1 FROM clean GROUP BY user_id, start_ts HAVING count(*) >= 2)) AS repeated_keys,
       (SELECT count(*) FROM resolved) AS resolved_rows,
       (SELECT count(*) FROM merged) AS merged_rows,
       (SELECT count(DISTINCT user_id) FROM clean) AS users
"""

USER_TRIP_SUMMARY_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT c.user_id, c.clean_rows, r.resolved_trips, m.merged_trips, m.ride_seconds
FROM (SELECT user_id, count(*) AS clean_rows FROM clean GROUP BY user_id) c
JOIN (SELECT user_id, count(*) AS resolved_trips FROM resolved GROUP BY user_id) r USING (user_id)
JOIN (SELECT user_id, count(*) AS merged_trips,
             CAST(sum(epoch(end_ts) - epoch(start_ts)) AS BIGINT) AS ride_seconds
      FROM merged GROUP BY user_id) m USING (user_id)
"""

MERGED_TRIPS_PER_PERIOD_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT period, count(*) AS trips, count(DISTINCT user_id) AS users FROM merged GROUP BY period
"""

STATION_FLOW_COUNTS_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT origin_id, dest_id, count(*) AS trips FROM merged GROUP BY origin_id, dest_id
"""

TOP_ORIGIN_STATIONS_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT CAST(row_number() OVER (ORDER BY trips DESC, origin_id) AS INTEGER) AS station_rank, origin_id, trips
FROM (SELECT origin_id, count(*) AS trips FROM merged GROUP BY origin_id)
QUALIFY station_rank <= 10
"""

DAILY_MERGED_USAGE_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT CAST(start_ts AS DATE) AS trip_date, count(*) AS trips, count(DISTINCT user_id) AS users,
       CAST(sum(epoch(end_ts) - epoch(start_ts)) AS BIGINT) AS ride_seconds
FROM merged GROUP BY CAST(start_ts AS DATE)
"""

STATION_BALANCE_BY_DAY_SQL = f"""
WITH {MIGRATION_STAGES_SQL},
trip_ends AS (SELECT CAST(start_ts AS DATE) AS trip_date, origin_id AS station_id, 1 AS o, 0 AS i FROM merged
         UNION ALL
         SELECT CAST(end_ts AS DATE) AS trip_date, dest_id AS station_id, 0 AS o, 1 AS i FROM merged)
SELECT station_id, trip_date, sum(o) AS departures, sum(i) AS arrivals, sum(o) - sum(i) AS net_outflow
FROM trip_ends GROUP BY station_id, trip_date
"""

CHAIN_LENGTH_HISTOGRAM_SQL = f"""
WITH {MIGRATION_STAGES_SQL}
SELECT chain_trips, count(*) AS merged_trips
FROM (SELECT count(*) AS chain_trips FROM labeled GROUP BY user_id, chain_no) GROUP BY chain_trips
"""

TRACE_TRIP_ROWS_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS id FROM trip_log),
typed AS (SELECT id, {_REASON_SQL} AS reason,
                 CASE WHEN {_KEPT_SQL} THEN CAST(user_id AS INTEGER) END AS u,
                 CASE WHEN {_KEPT_SQL} THEN CAST({_start_sql('start_ts')} AS TIMESTAMP) END AS s,
                 CASE WHEN {_KEPT_SQL} THEN {_secs_sql(_NORM)} END AS d, period AS p, origin_id AS o, dest_id AS t
          FROM numbered),
kept AS (SELECT * FROM typed WHERE reason IS NULL
         QUALIFY row_number() OVER (PARTITION BY u, s ORDER BY d, p NULLS FIRST, CAST(o AS INT), CAST(t AS INT), id)
                 = least(count(*) OVER (PARTITION BY u, s), 2)),
chained AS (SELECT *, sum(brk) OVER (PARTITION BY u ORDER BY s) AS chain_no
            FROM (SELECT *, CASE WHEN s <= lag(s + to_seconds(d)) OVER (PARTITION BY u ORDER BY s) THEN 0 ELSE 1 END AS brk
                  FROM kept)),
trips AS (SELECT id AS kept_id, u, s, min(s) OVER (PARTITION BY u, chain_no) AS trip_start FROM chained)
SELECT n.* EXCLUDE (id),
       CASE WHEN y.reason IS NOT NULL THEN y.reason WHEN y.id <> r.kept_id THEN 'duplicate'
            WHEN r.trip_start = r.s THEN 'first' ELSE 'joined' END AS outcome,
       r.u AS trip_user_id, r.trip_start AS trip_start_ts
FROM numbered n JOIN typed y USING (id) LEFT JOIN trips r ON y.reason IS NULL AND r.u = y.u AND r.s = y.s
"""

PEAK_RIDES_BY_DAY_SQL = f"""
WITH {MIGRATION_STAGES_SQL},
steps AS (SELECT start_ts AS t, 1 AS up, 0 AS down FROM merged
          UNION ALL SELECT end_ts, 0, 1 FROM merged
          UNION ALL SELECT DISTINCT CAST(CAST(start_ts AS DATE) AS TIMESTAMP), 0, 0 FROM merged),
instants AS (SELECT t, sum(up) AS up, sum(down) AS down FROM steps GROUP BY t),
under_way AS (SELECT t, sum(up) OVER (ORDER BY t) - sum(down) OVER (ORDER BY t) + down AS n FROM instants)
SELECT CAST(t AS DATE) AS trip_date, CAST(max(n) AS BIGINT) AS peak_trips, arg_min(t, (-n, t)) AS peak_at
FROM under_way WHERE CAST(t AS DATE) IN (SELECT CAST(start_ts AS DATE) FROM merged) GROUP BY CAST(t AS DATE)
"""

STATION_IDLE_GAPS_SQL = f"""
WITH {MIGRATION_STAGES_SQL},
instants AS (SELECT station_id, t, bool_or(arrives) AS arrives, bool_or(NOT arrives) AS leaves
             FROM (SELECT origin_id AS station_id, start_ts AS t, false AS arrives FROM merged
                   UNION ALL SELECT dest_id, end_ts, true FROM merged) GROUP BY station_id, t),
gaps AS (SELECT station_id, lag(t) OVER w AS idle_from, t AS idle_until, lag(arrives) OVER w AND leaves AS idle
         FROM instants WINDOW w AS (PARTITION BY station_id ORDER BY t)),
lengths AS (SELECT station_id, idle_from, idle_until, date_diff('second', idle_from, idle_until) AS idle_seconds
            FROM gaps WHERE idle)
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY idle_seconds DESC, idle_from) AS idle_rank FROM lengths
"""

STATION_NAMES_SQL = """
WITH mentions AS (SELECT origin_id AS id, origin_name AS name FROM trip_log UNION ALL SELECT dest_id, dest_name FROM trip_log),
named AS (SELECT CAST(CAST(id AS HUGEINT) AS INTEGER) AS station_id, upper(trim(name, ' ')) AS name
          FROM mentions WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL AND trim(name, ' ') <> ''),
counts AS (SELECT station_id, name, count(*) AS n FROM named GROUP BY station_id, name)
SELECT station_id, first(name ORDER BY n DESC, name) AS station_name, count(*) AS name_count, CAST(sum(n) AS BIGINT) AS mentions
FROM counts GROUP BY station_id
"""


# -- Jobs ----------------------------------------------------------------------


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips that survive cleaning; fails on a kept row with a bad id or start."""
    return cleaning.clean_trips(read_trip_log(spark, tables_dir))


def drop_incomplete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a user, a start, both stations and a duration."""
    return cleaning.drop_incomplete(read_trip_log(spark, tables_dir))


def drop_negative_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose duration is present and carries no minus sign."""
    return cleaning.drop_negative(read_trip_log(spark, tables_dir))


def duration_text_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw duration text with its normal form, shape, seconds and frequency."""
    return cleaning.duration_text_catalog(read_trip_log(spark, tables_dir))


def start_text_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw start text with the time it denotes, the 1900 test and frequency."""
    return cleaning.start_text_catalog(read_trip_log(spark, tables_dir))


def dropped_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every dropped raw row with its reason, also written to a quarantine table."""
    dropped = cleaning.dropped_rows(read_trip_log(spark, tables_dir))
    root = fresh_path(spark, "quarantine")
    append_part(dropped, root, "dropped")
    return read_table(spark, root, schema=dropped.schema)


def cleaning_counts_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export period: rows in, dropped per reason, kept."""
    return cleaning.cleaning_counts_by_period(read_trip_log(spark, tables_dir))


def start_bound_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that survive the drop rules but start on or before 1900-01-01."""
    return cleaning.start_bound_violations(read_trip_log(spark, tables_dir))


def migration_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after each stage of the migration."""
    return migration.stage_counts(read_trip_log(spark, tables_dir))


def unique_key_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips whose (user, start) occurs exactly once."""
    return dedupe.rows_with_unique_key(cleaning.clean_trips(read_trip_log(spark, tables_dir)))


def duplicate_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, start) pairs on more than one clean row, with their row count."""
    return dedupe.duplicate_keys(cleaning.clean_trips(read_trip_log(spark, tables_dir)))


def duplicate_key_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many (user, start) pairs have each number of clean rows."""
    return dedupe.key_size_histogram(cleaning.clean_trips(read_trip_log(spark, tables_dir)))


def second_shortest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each repeated (user, start), the clean row second by duration."""
    return dedupe.nth_per_key(cleaning.clean_trips(read_trip_log(spark, tables_dir)), n=2)


def resolve_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean trip per (user, start): the only one or the second shortest."""
    return migration.resolved_trips(read_trip_log(spark, tables_dir))


def trip_end_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved trips with their return time."""
    return migration.trip_end_times(read_trip_log(spark, tables_dir))


def distinct_trip_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users owning at least one resolved trip."""
    return migration.trip_end_times(read_trip_log(spark, tables_dir)).select("user_id").distinct()


def label_trip_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved trips numbered by chain within each user."""
    return migration.labeled_chains(read_trip_log(spark, tables_dir))


def chains_shortened_by_nesting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged trips whose end a nested trip pulled back."""
    return chains.chains_shortened_by_nesting(migration.labeled_chains(read_trip_log(spark, tables_dir)))


def touching_trip_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive trips where the next pick-up is exactly the previous return."""
    return chains.touching_pairs(migration.trip_end_times(read_trip_log(spark, tables_dir)))


def migrate_trip_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole migration, checked and written all or nothing; returns the written table."""
    return migration.migrate_to(read_trip_log(spark, tables_dir), fresh_path(spark, "migrated_trips"))


def user_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: clean rows, resolved trips, merged trips, ridden seconds."""
    return migration.user_summary(read_trip_log(spark, tables_dir))


def merged_trips_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged trips and riders per export period."""
    return reports.merged_trips_per_period(migration.migrate(read_trip_log(spark, tables_dir)))


def station_flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix of merged trips."""
    return reports.station_flow_counts(migration.migrate(read_trip_log(spark, tables_dir)))


def top_origin_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest origin stations by merged trips."""
    return reports.top_origin_stations(migration.migrate(read_trip_log(spark, tables_dir)))


def daily_merged_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pick-up day: merged trips, riders, ridden seconds."""
    return reports.daily_usage(migration.migrate(read_trip_log(spark, tables_dir)))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct riders among clean trips."""
    return reports.approx_distinct_users(cleaning.clean_trips(read_trip_log(spark, tables_dir)))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of resolved trip durations."""
    return reports.approx_duration_quantiles(migration.resolved_trips(read_trip_log(spark, tables_dir)))



def station_balance_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: merged trips leaving and arriving, and the net outflow."""
    return reports.station_balance_by_day(migration.migrate(read_trip_log(spark, tables_dir)))


def chain_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many merged trips were built from one, two, three or more resolved trips."""
    return chains.chain_size_histogram(migration.labeled_chains(read_trip_log(spark, tables_dir)))


def trace_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with what became of it: dropped and why, passed over as a duplicate, or part of which merged trip."""
    return tracing.trace_rows(read_trip_log(spark, tables_dir))


def peak_rides_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: the most merged trips under way at once and when that was first reached, to size the fleet."""
    return timelines.peak_trips_by_day(migration.migrate(read_trip_log(spark, tables_dir)))


def station_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: the stretches between an arrival and the next departure, ranked from the longest."""
    return timelines.idle_gaps(migration.migrate(read_trip_log(spark, tables_dir)))


def station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name that each station number mostly goes by, since the migrated table keeps only numbers."""
    return reports.station_names(read_trip_log(spark, tables_dir))
