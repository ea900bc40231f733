"""Approximate reports, checked against exact answers within their stated error."""

from __future__ import annotations

from conftest import duck, tables_dir
from ridelog.plans import log_jobs


def test_distinct_users_within_five_percent(spark):
    est = log_jobs.approx_distinct_users(spark, tables_dir("sf0.01")).first()["users_estimate"]
    exact = duck("sf0.01").execute(f"SELECT count(DISTINCT user_id) FROM ({log_jobs.CLEAN_TRIPS_SQL})").fetchone()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_duration_quantiles_within_rank_error(spark):
    con = duck("sf0.01")
    durations = sorted(
        r[0] for r in con.execute(f"WITH {log_jobs.MIGRATION_STAGES_SQL} SELECT duration_s FROM resolved").fetchall()
    )
    n = len(durations)
    rows = log_jobs.approx_duration_quantiles(spark, tables_dir("sf0.01")).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        smaller = sum(1 for d in durations if d < r.seconds)
        no_larger = sum(1 for d in durations if d <= r.seconds)
        assert smaller <= (r.q + 0.01) * n
        assert no_larger >= (r.q - 0.01) * n
        assert r.seconds in set(durations)
