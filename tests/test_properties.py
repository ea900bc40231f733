"""Randomised properties: one row per key, merged chains never touch, merging is idempotent,
the result does not depend on row order or partitioning, and admitted trips form a clean batch."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import at, minutes
from ridelog.operators import admission, chains, dedupe
from ridelog.schemas import CANDIDATE_SCHEMA, TRIP_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

trip = st.tuples(st.integers(1, 3), st.integers(0, 4000), st.integers(0, 200))


def _trips(spark, rows):
    # start minutes are made unique per user, as after duplicate resolution
    seen, out = set(), []
    for user, start, length in rows:
        if (user, start) in seen:
            continue
        seen.add((user, start))
        out.append(("p", user, at(start), start % 5, length % 7, at(start + length)))
    return spark.createDataFrame(out, TRIP_SCHEMA)


def _merge_by_hand(rows):
    """Chains by hand: follow each trip's predecessor, as the migration does."""
    seen, by_user = set(), {}
    for user, start, length in rows:
        if (user, start) in seen:
            continue
        seen.add((user, start))
        by_user.setdefault(user, []).append((start, start + length))
    out = []
    for user, trips in by_user.items():
        trips.sort()
        cur = None
        for s, e in trips:
            if cur is not None and s <= cur[2]:
                cur[2] = e
            else:
                if cur is not None:
                    out.append(tuple(cur))
                cur = [user, s, e]
        out.append(tuple(cur))
    return sorted(out)


@SETTINGS
@given(st.lists(trip, max_size=40))
def test_merge_matches_hand_merge_and_is_stable(spark, rows):
    df = _trips(spark, rows)
    merged = chains.merge_chains(df)
    got = sorted((r.user_id, minutes(r.start_ts), minutes(r.end_ts)) for r in merged.collect())
    assert got == _merge_by_hand(rows)
    again = chains.merge_chains(merged)
    assert sorted((r.user_id, minutes(r.start_ts), minutes(r.end_ts)) for r in again.collect()) == got
    shuffled = chains.merge_chains(df.repartition(5).orderBy("dest_id"))
    assert sorted((r.user_id, minutes(r.start_ts), minutes(r.end_ts)) for r in shuffled.collect()) == got
    by_user = {}
    for u, s, e in got:
        by_user.setdefault(u, []).append((s, e))
    for spans in by_user.values():
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 < s2


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=30))
def test_one_row_per_key(spark, rows):
    data = [("p", u, dt.datetime(2020, 1, 1, 8, k), i, 1, d) for i, (u, k, d) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "period string, user_id int, start_ts timestamp_ntz, origin_id int, dest_id int, duration_s bigint"
    )
    out = dedupe.resolve_duplicates(df).collect()
    keys = [(r.user_id, r.start_ts) for r in out]
    assert len(keys) == len(set(keys)) == len({(u, k) for u, k, _ in rows})
    for r in out:
        group = sorted(d for u, k, d in rows if (u, dt.datetime(2020, 1, 1, 8, k)) == (r.user_id, r.start_ts))
        assert r.duration_s == group[min(1, len(group) - 1)]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 3000), st.integers(0, 90)), max_size=30))
def test_admitted_trips_form_a_clean_batch(spark, rows):
    cands = spark.createDataFrame(
        [(i, dt.datetime(2021, 1, 1) + dt.timedelta(seconds=(i * 7) % 11), "p", u, at(s), 1, 2, at(s + n))
         for i, (u, s, n) in enumerate(rows)],
        CANDIDATE_SCHEMA,
    )
    stored = spark.createDataFrame([("p", 1, at(1000), 1, 1, at(1100))], TRIP_SCHEMA)
    labels = admission.admit_in_order(cands, stored)
    admitted = cands.join(labels.where("accepted"), "row_id", "left_semi")
    check = admission.batch_check(admitted, stored).first()
    assert check["accepted"]


def _replay_by_hand(cands, stored):
    """Sequential admission in (arrival, row_id) order, straight from the rules."""
    accepted, out = [], {}
    for i, arrived, u, s, e in sorted(cands, key=lambda r: (r[1], r[0])):
        if any(u == su and s <= se and ss <= e for su, ss, se in stored):
            out[i] = "clash_stored"
        elif any(u == au and s <= ae and as_ <= e for au, as_, ae in accepted):
            out[i] = "clash_accepted"
        else:
            out[i] = None
            accepted.append((u, s, e))
    return out


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 6), st.integers(0, 3), st.integers(0, 3)), max_size=30))
def test_admission_matches_sequential_replay(spark, rows):
    # few distinct intervals and arrival times, so copies and arrival ties are common
    stored = [(1, 20, 22)]
    cands = [(i, (i * 5) % 4, u, s * 4, s * 4 + n) for i, (u, s, n, _) in enumerate(rows)]
    df = spark.createDataFrame(
        [(i, dt.datetime(2021, 1, 1, 0, a), "p", u, at(s), 1, 2, at(e)) for i, a, u, s, e in cands],
        CANDIDATE_SCHEMA,
    )
    stored_df = spark.createDataFrame([("p", u, at(s), 1, 1, at(e)) for u, s, e in stored], TRIP_SCHEMA)
    got = {r.row_id: r.reason for r in admission.admit_in_order(df, stored_df).collect()}
    assert got == _replay_by_hand(cands, stored)
