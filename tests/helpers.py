"""Builders of small hand-made trip tables for the unit tests."""

from __future__ import annotations

import datetime as dt

from ridelog.schemas import CANDIDATE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, TRIP_SCHEMA

T0 = dt.datetime(2020, 3, 1, 8, 0, 0)


def at(minutes: float) -> dt.datetime:
    """A wall-clock time ``minutes`` after a fixed origin."""
    return T0 + dt.timedelta(minutes=minutes)


def raw_row(**kw) -> tuple:
    base = {
        "period": "202003",
        "user_id": "7",
        "start_ts": "01/03/2020 08:00",
        "origin_id": "1",
        "origin_name": "A",
        "dest_id": "2",
        "dest_name": "B",
        "duration": "0H 10MIN 0SEG",
        "created_on": "01/01/2019",
    }
    base.update(kw)
    return tuple(base[c] for c in RAW_COLUMNS)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def trips_df(spark, intervals, user=7, period="202003"):
    """Trips from (start_minute, end_minute) pairs for one user."""
    rows = [(period, user, at(s), 1, 2, at(e)) for s, e in intervals]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def candidates_df(spark, intervals, user=7, first_row=1):
    """Candidates in arrival order from (start_minute, end_minute) pairs; None keeps a field empty."""
    rows = []
    for i, (s, e) in enumerate(intervals):
        rows.append(
            (
                first_row + i,
                dt.datetime(2021, 1, 1) + dt.timedelta(seconds=i),
                "202003",
                user,
                None if s is None else at(s),
                1,
                2,
                None if e is None else at(e),
            )
        )
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def minutes(ts: dt.datetime) -> float:
    return (ts - T0).total_seconds() / 60
