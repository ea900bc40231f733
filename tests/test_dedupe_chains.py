"""Duplicate resolution by rank and the predecessor-following chain merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import minutes, trips_df
from ridelog.operators import chains, dedupe


def _dupes(spark, durations):
    rows = [("p", 7, dt.datetime(2020, 1, 1, 8), i, 1, d) for i, d in enumerate(durations)]
    return spark.createDataFrame(rows, "period string, user_id int, start_ts timestamp_ntz, origin_id int, dest_id int, duration_s bigint")


@pytest.mark.parametrize(
    "durations,kept", [([7], 7), ([9, 5], 9), ([30, 4, 12], 12), ([5, 5, 9], 5), ([3, 3, 3, 3, 3], 3)]
)
def test_second_shortest_counts_rows(spark, durations, kept):
    out = dedupe.resolve_duplicates(_dupes(spark, durations)).collect()
    assert [r.duration_s for r in out] == [kept]


def test_unique_and_duplicate_keys(spark):
    df = _dupes(spark, [5, 5, 9]).unionByName(_dupes(spark, [1]).withColumn("user_id", F.lit(8)))
    assert dedupe.rows_with_unique_key(df).count() == 1
    dup = dedupe.duplicate_keys(df).collect()
    assert len(dup) == 1 and dup[0].row_count == 3
    sizes = {r.rows_per_key: r.keys for r in dedupe.key_size_histogram(df).collect()}
    assert sizes == {1: 1, 3: 1}
    assert dedupe.nth_per_key(df).count() == 1


def _merge(spark, intervals, user=7):
    out = chains.merge_chains(trips_df(spark, intervals, user=user)).orderBy("start_ts").collect()
    return [(minutes(r.start_ts), minutes(r.end_ts)) for r in out]


@pytest.mark.parametrize(
    "intervals,expected",
    [
        ([(0, 10), (11, 20)], [(0, 10), (11, 20)]),
        ([(0, 10), (10, 20)], [(0, 20)]),
        ([(0, 10), (8, 20), (18, 30)], [(0, 30)]),
        ([(0, 60), (10, 15)], [(0, 15)]),
        ([(0, 60), (10, 15), (30, 35)], [(0, 15), (30, 35)]),
        ([(5, 5)], [(5, 5)]),
        ([(0, 2000), (1500, 1600), (2880, 2890)], [(0, 1600), (2880, 2890)]),
        ([(1430, 1450), (1450, 1460), (3000, 3010)], [(1430, 1460), (3000, 3010)]),
    ],
)
def test_merge_cases(spark, intervals, expected):
    assert _merge(spark, intervals) == expected


def test_chains_cross_midnight_and_empty_days(spark):
    # a trip ending past midnight, an empty day, then a trip that touches nothing
    intervals = [(1420, 1445), (1440, 1500), (4400, 4410)]
    assert _merge(spark, intervals) == [(1420, 1500), (4400, 4410)]
    labeled = chains.label_chains(trips_df(spark, intervals)).orderBy("start_ts").collect()
    assert [r.chain_no for r in labeled] == [1, 1, 2]


def test_users_stay_apart_and_period_comes_from_first_trip(spark):
    a = trips_df(spark, [(0, 10)], user=1, period=None)
    b = trips_df(spark, [(5, 20)], user=1, period="x")
    c = trips_df(spark, [(0, 10)], user=2)
    out = chains.merge_chains(a.unionByName(b).unionByName(c)).orderBy("user_id").collect()
    assert len(out) == 2
    assert out[0].period is None and minutes(out[0].end_ts) == 20
    assert out[1].user_id == 2


def test_empty_input(spark):
    assert chains.merge_chains(trips_df(spark, [])).count() == 0


def test_shortened_and_touching(spark):
    trips = trips_df(spark, [(0, 60), (10, 15), (15, 20), (30, 35)])
    short = chains.chains_shortened_by_nesting(chains.label_chains(trips)).collect()
    assert [(minutes(r.start_ts), minutes(r.end_ts), minutes(r.latest_member_end), r.trips) for r in short] == [(0, 20, 60, 3)]
    touch = chains.touching_pairs(trips).collect()
    assert [(minutes(r.prev_start_ts), minutes(r.start_ts)) for r in touch] == [(10, 15)]
