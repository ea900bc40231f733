"""Interval joins, constraint checks and guarded appends on hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import at, candidates_df, trips_df
from ridelog.operators import admission, constraints
from ridelog.schemas import CANDIDATE_SCHEMA


@pytest.fixture()
def stored(spark):
    return trips_df(spark, [(10, 20)])


def _labels(spark, stored, intervals, user=7):
    cands = candidates_df(spark, intervals, user=user)
    out = admission.admit_in_order(cands, stored).orderBy("row_id").collect()
    return [(r.accepted, r.reason) for r in out]


def _batch(spark, stored, intervals, user=7):
    return admission.batch_check(candidates_df(spark, intervals, user=user), stored).first()["accepted"]


def test_gap_trips_accepted(spark, stored):
    assert _labels(spark, stored, [(0, 9), (21, 30)]) == [(True, None), (True, None)]
    assert _batch(spark, stored, [(0, 9), (21, 30)])


@pytest.mark.parametrize("interval", [(0, 10), (20, 30), (12, 15), (5, 25), (10, 20), (15, 15)])
def test_any_touch_or_overlap_is_refused(spark, stored, interval):
    assert _labels(spark, stored, [interval]) == [(False, "clash_stored")]
    assert not _batch(spark, stored, [interval])


def test_other_user_is_free(spark, stored):
    assert _labels(spark, stored, [(10, 20)], user=8) == [(True, None)]
    assert _batch(spark, stored, [(10, 20)], user=8)


def test_only_accepted_rows_block(spark, stored):
    assert _labels(spark, stored, [(30, 40), (35, 50), (45, 60)]) == [
        (True, None), (False, "clash_accepted"), (True, None)]
    assert _labels(spark, stored, [(35, 50), (30, 40), (45, 60)]) == [
        (True, None), (False, "clash_accepted"), (False, "clash_accepted")]
    assert _labels(spark, stored, [(15, 35), (30, 40)]) == [(False, "clash_stored"), (True, None)]
    assert not _batch(spark, stored, [(30, 40), (35, 50), (45, 60)])


def test_invalid_candidates(spark, stored):
    assert _labels(spark, stored, [(40, 30), (None, 50)]) == [(False, "inverted"), (False, "null_field")]
    assert not _batch(spark, stored, [(40, 30)])


def test_audit_rules(spark):
    stored = trips_df(spark, [(0, 10), (10, 20), (30, 25), (40, 50), (40, 45)])
    rules = sorted((r.rule, r.start_ts.minute) for r in constraints.audit(stored).collect())
    assert [r for r, _ in rules].count("key") == 2
    assert [r for r, _ in rules].count("order") == 1
    assert [r for r, _ in rules].count("overlap") == 2
    with pytest.raises(constraints.ConstraintViolation):
        constraints.assert_valid(stored)


def test_batches_applied_whole_in_order(spark):
    stored = trips_df(spark, [(10, 20)])

    def row(i, batch, s, e):
        return (i, dt.datetime(2021, 1, 1, 0, batch), "p", 7, at(s), 1, 2, at(e))

    rows = [
        row(1, 0, 30, 40), row(2, 0, 50, 60),   # accepted
        row(3, 1, 55, 70),                      # clashes with batch 0
        row(4, 2, 65, 80),                      # free, since batch 1 was refused
        row(5, 3, 90, 95), row(6, 3, 94, 99),   # clashes inside the batch
        row(7, 4, 15, 16),                      # clashes with the stored table
    ]
    out = {r.arrived_at.minute: r.accepted for r in admission.apply_batches(spark.createDataFrame(rows, CANDIDATE_SCHEMA), stored).collect()}
    assert out == {0: True, 1: False, 2: True, 3: False, 4: False}


def test_repeated_offers_only_first_copy_can_win(spark, stored):
    # A copy is refused whether its first copy was accepted or refused by an
    # accepted trip; a copy of a stored clash stays a stored clash.
    assert _labels(spark, stored, [(30, 40), (30, 40), (35, 45), (35, 45), (50, 55), (15, 16), (15, 16), (50, 55)]) == [
        (True, None), (False, "clash_accepted"), (False, "clash_accepted"), (False, "clash_accepted"),
        (True, None), (False, "clash_stored"), (False, "clash_stored"), (False, "clash_accepted")]


def test_refusals_by_user(spark, stored):
    cands = candidates_df(spark, [(30, 40), (35, 45), (15, 16), (40, 30)], user=7).unionByName(
        candidates_df(spark, [(10, 20), (50, 60)], user=8, first_row=10)
    )
    labels = admission.admit_in_order(cands, stored)
    out = {r.user_id: r.asDict() for r in admission.refusals_by_user(cands, labels).collect()}
    assert list(out) == [7]
    assert out[7] == {"user_id": 7, "offered": 4, "accepted": 1, "refused": 3, "null_field": 0,
                      "inverted": 1, "clash_stored": 1, "clash_accepted": 1}


def test_batch_clash_rows_counted_per_row(spark, stored):
    intervals = [(30, 40), (35, 50), (45, 60), (70, 80), (90, 95), (95, 99), (2000, 2000), (2000, 2000)]
    by_hand = sum(
        any(i != j and s <= e2 and s2 <= e for j, (s2, e2) in enumerate(intervals)) for i, (s, e) in enumerate(intervals)
    )
    row = admission.batch_check(candidates_df(spark, intervals), stored).first()
    assert row["batch_clash_rows"] == by_hand == 7
    assert row["stored_clash_rows"] == 0 and not row["accepted"]


def test_offers_in_distant_years_are_labelled(spark):
    far = candidates_df(spark, [(0, 10), (5, 20)]).withColumn("start_ts", F.expr("start_ts + interval 7900 years")).withColumn(
        "end_ts", F.expr("end_ts + interval 7900 years")
    )
    labels = {r["row_id"]: r["reason"] for r in admission.admit_in_order(far, trips_df(spark, [(0, 1)])).collect()}
    assert labels == {1: None, 2: "clash_accepted"}
