"""Every job whose result SQL can state, compared with DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, tables_dir
from ridelog.plans import log_jobs

# The tables with nulls, repeated rows and repeated keys, for the core of the migration.
ODD_CASES = ["clean_trips", "dropped_trip_rows", "resolve_duplicate_keys", "label_trip_chains", "chain_length_histogram",
             "migrate_trip_log", "peak_rides_by_day", "station_idle_gaps", "station_names"]


@pytest.fixture(scope="module")
def small():
    return duck("sf0.001")


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_duckdb_on_odd_tables(spark, name):
    df = getattr(log_jobs, name)(spark, tables_dir("odd"))
    assert_same_rows(df, duck("odd"), getattr(log_jobs, f"{name.upper()}_SQL"))


def test_migration_at_larger_scale(spark):
    df = log_jobs.migrate_trip_log(spark, tables_dir("sf0.01"))
    assert_same_rows(df, duck("sf0.01"), log_jobs.MIGRATE_TRIP_LOG_SQL)


def test_trace_of_tied_rows(spark):
    # Any of several tied rows may be the kept one, so only the outcomes of each merged trip are compared.
    keys = "outcome, trip_user_id, trip_start_ts"
    df = log_jobs.trace_trip_rows(spark, tables_dir("odd")).groupBy(*keys.split(", ")).count()
    assert_same_rows(df, duck("odd"), f"SELECT {keys}, count(*) FROM ({log_jobs.TRACE_TRIP_ROWS_SQL}) GROUP BY ALL")
