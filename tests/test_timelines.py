"""Clash counts, bounded interval joins, ordered admission in rounds, peaks, gaps and the trip store, by brute force."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from helpers import at, minutes, raw_df, raw_row
from ridelog.operators import admission, components, timelines, turns
from ridelog.plans import log_jobs, migration
from ridelog.schemas import CANDIDATE_SCHEMA, TRIP_SCHEMA
from ridelog.sources.readers import read_trip_csv, read_trip_log, write_trip_csv

DAY = 24 * 60


def random_trips(seed: int, n: int, users: int = 3) -> list[tuple[int, int, int]]:
    """Made-up (user, start minute, end minute): mostly short, some over days or months, many at equal times."""
    rng = random.Random(seed)
    lengths = [0, 0, 5, 30, 90, 3 * DAY, 70 * DAY]
    return [(rng.randint(1, users), s := rng.randint(0, 40) * 360, s + rng.choice(lengths)) for _ in range(n)]


def as_trips(spark, trips):
    return spark.createDataFrame([("p", u, at(s), u, 2, at(e)) for u, s, e in trips], TRIP_SCHEMA)


def as_offers(spark, trips, arrivals=None):
    arrivals = arrivals or range(len(trips))
    rows = [(i, dt.datetime(2021, 1, 1) + dt.timedelta(seconds=a), "p", u, at(s), 1, 2, at(e))
            for i, (a, (u, s, e)) in enumerate(zip(arrivals, trips))]
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def clash(a, b) -> bool:
    return a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]


def replay(trips, arrivals, stored=()):
    """Which offers, or whole arrivals when several offers share one, a one-by-one replay accepts."""
    taken, accepted = list(stored), set()
    for a in sorted(set(arrivals)):
        rows = [(i, t) for i, t in enumerate(trips) if arrivals[i] == a]
        inside = any(clash(t, o) for i, t in rows for j, o in rows if i < j)
        if not inside and not any(clash(t, o) for _, t in rows for o in taken):
            taken += [t for _, t in rows]
            accepted |= {i for i, _ in rows}
    return accepted


def test_large_groups_are_tried_in_rounds(spark, monkeypatch):
    rng = random.Random(5)
    trips = [(1, s := rng.randint(0, 3000), s + rng.randint(0, 60)) for _ in range(700)]
    arrivals = rng.sample(range(700), 700)
    monkeypatch.setattr(turns, "SHARE", 5)
    tried = []
    monkeypatch.setattr(turns, "_first_arrivals", lambda *a, f=turns._first_arrivals: tried.append(f(*a)) or tried[-1])
    accepted = turns.accept_in_turns(as_offers(spark, trips, arrivals), at_once=60)
    assert {r.row_id for r in accepted.collect()} == replay(trips, arrivals)
    assert tried and tried[0].groupBy("component").count().where(F.col("count") > 8 * 5).isEmpty()


@pytest.mark.parametrize("at_once", [15, 10_000])
def test_batches_of_several_users_match_a_replay(spark, monkeypatch, at_once):
    rng = random.Random(at_once)
    trips = [(rng.randint(1, 4), s := rng.randint(0, 400) * 10, s + rng.randint(0, 25)) for _ in range(150)]
    arrivals = [rng.randint(0, 70) for _ in trips]
    stored = [(1, 500, 700), (2, 0, 100)]
    monkeypatch.setattr(turns, "SHARE", 4)
    monkeypatch.setattr(admission, "accept_in_turns", lambda *a, f=turns.accept_in_turns: f(*a, at_once=at_once))
    verdicts = admission.apply_batches(as_offers(spark, trips, arrivals), as_trips(spark, stored)).collect()
    accepted = replay(trips, arrivals, stored)
    assert {r.arrived_at.second + 60 * r.arrived_at.minute: r.accepted for r in verdicts} == {
        a: any(arrivals[i] == a for i in accepted) for a in set(arrivals)}


def test_peaks_by_brute_force(spark):
    rng = random.Random(3)
    trips = [(u, s := rng.randint(0, 5 * DAY), s + rng.choice([0, 10, 60, 300, 2 * DAY])) for u in range(150)]
    trips += [(900, DAY, DAY), (901, 2, 10 * DAY), (902, 9 * DAY, 9 * DAY)]
    midnight = minutes(dt.datetime(2020, 4, 1))
    trips += [(903, midnight - 9, midnight), (904, midnight - 5, midnight + 5), (905, midnight + 60, midnight + 70)]

    def under_way(m):
        return sum(s <= m <= e for _, s, e in trips)

    by_hand = {}
    for day in {at(s).date() for _, s, _ in trips}:
        times = [minutes(dt.datetime.combine(day, dt.time())), *[s for _, s, _ in trips if at(s).date() == day]]
        by_hand[day] = max((under_way(m), -m) for m in times)
    found = timelines.peak_trips_by_day(as_trips(spark, trips)).collect()
    assert {r.trip_date: (r.peak_trips, -minutes(r.peak_at)) for r in found} == by_hand
    assert by_hand[dt.date(2020, 4, 1)] == (2, -midnight)  # of trips begun the day before


def test_idle_gaps_by_brute_force(spark):
    rng = random.Random(4)
    rows = [("p", i, at(s := rng.randint(0, 90) * 45), rng.randint(1, 4), rng.randint(1, 4), at(s + rng.randint(0, 4) * 45))
            for i in range(60)]
    events = {}
    for _, _, start, origin, dest, end in rows:
        events.setdefault(origin, {}).setdefault(start, set()).add("leaves")
        events.setdefault(dest, {}).setdefault(end, set()).add("arrives")
    by_hand = set()
    for station, times in events.items():
        order = sorted(times)
        gaps = [(a, b) for a, b in zip(order, order[1:]) if "arrives" in times[a] and "leaves" in times[b]]
        for rank, (a, b) in enumerate(sorted(gaps, key=lambda g: (g[0] - g[1], g[0])), 1):
            by_hand.add((station, a, b, int((b - a).total_seconds()), rank))
    assert {tuple(r) for r in timelines.idle_gaps(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()} == by_hand


def test_each_merged_trip_has_one_first_row(spark):
    traced = log_jobs.trace_trip_rows(spark, tables_dir("odd")).groupBy("trip_user_id", "trip_start_ts").agg(
        F.count_if(F.col("outcome") == "first").alias("first")).where("trip_user_id is not null")
    assert traced.where("first <> 1").isEmpty()
    assert traced.count() == migration.migrate(read_trip_log(spark, tables_dir("odd"))).count()


def test_station_names(spark):
    # made-up names: case, outer spaces, a tie, numbers that do not count
    names = [("7", "Plaza"), ("007", " PLAZA "), ("7", "Arco"), ("7", "arco"), ("x", "Lost"), ("99999999999", "Far"), ("7", "  "), ("8", None)]
    raw = raw_df(spark, [raw_row(origin_id=i, origin_name=n, dest_id=None) for i, n in names])
    assert [tuple(r) for r in log_jobs.reports.station_names(raw).collect()] == [(7, "ARCO", 2, 4)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_files_give_back_every_text(spark, tmp_path, scale):
    raw, path = read_trip_log(spark, tables_dir(scale)), str(tmp_path / "export")
    write_trip_csv(raw, path, records_per_file=1000)
    back = read_trip_csv(spark, path)
    assert back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    found = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_tracing_sends_no_table_through_the_driver(spark):
    traced = log_jobs.trace_trip_rows(spark, tables_dir("sf0.001"))
    assert "Broadcast" not in traced._jdf.queryExecution().executedPlan().toString()
