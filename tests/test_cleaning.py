"""Cleaning: drop rules, duration and start parsing, and the failures of kept rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

JOB_FAILED = (PySparkException, Py4JJavaError)

from helpers import raw_df, raw_row
from ridelog.functions.text import duration_seconds, normalize_duration, try_parse_start
from ridelog.operators import cleaning


def _seconds(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    return [r[0] for r in df.select(duration_seconds(normalize_duration("d"))).collect()]


def test_duration_forms(spark):
    got = _seconds(spark, ["1H 2MIN 3SEG", "1h 2m 3s", "30H 90MIN 75SEG", "0H 0MIN 0SEG", "H 5MIN 0SEG", "0H 90MIN 75SEG"])
    assert got == [3723, 3723, 113475, 0, 300, 5475]


def test_misshapen_durations_are_not_wellformed(spark):
    bad = ["45SEG", "1H 2min 3seg", "0H  5MIN 0SEG", "0H 5MIN 0SEG ", "0H 5MIN 0SEG\n", "", "5MIN 0SEG"]
    assert _seconds(spark, bad) == [None] * len(bad)


def test_start_parsing(spark):
    texts = ["03/02/2020 10:05", "3/2/2020 9:05", "03/02/2020 10:05:07", "31/02/2020 10:05", "2020-02-03 10:05",
             "03/02/2020 10:05:60", "03/02/20 10:05"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(try_parse_start("s")).collect()]
    assert got == [
        dt.datetime(2020, 2, 3, 10, 5),
        dt.datetime(2020, 2, 3, 9, 5),
        dt.datetime(2020, 2, 3, 10, 5, 7),
        None,
        None,
        None,
        None,
    ]


def test_drop_rules_and_reasons(spark):
    rows = [
        raw_row(),
        raw_row(user_id=None),
        raw_row(period=None, origin_name=None),
        raw_row(duration="-1H 0MIN 0SEG"),
        raw_row(duration="0H -5MIN 0SEG"),
        raw_row(duration="45SEG"),
        raw_row(duration=None),
        raw_row(user_id="abc", duration="45SEG"),
    ]
    raw = raw_df(spark, rows)
    assert cleaning.clean_trips(raw).count() == 2
    reasons = sorted(r.reason for r in cleaning.dropped_rows(raw).collect())
    assert reasons == ["incomplete", "incomplete", "malformed", "malformed", "negative", "negative"]
    assert cleaning.drop_incomplete(raw).count() == 6
    assert cleaning.drop_negative(raw).count() == 5


def test_null_period_survives(spark):
    out = cleaning.clean_trips(raw_df(spark, [raw_row(period=None)])).collect()
    assert out[0].period is None and out[0].duration_s == 600


@pytest.mark.parametrize(
    "bad",
    [dict(start_ts="31/02/2020 10:05"), dict(start_ts="01/01/1900 00:00"), dict(user_id="abc"), dict(dest_id="9999999999")],
)
def test_kept_row_with_bad_field_fails_the_job(spark, bad):
    raw = raw_df(spark, [raw_row(), raw_row(**bad)])
    with pytest.raises(JOB_FAILED):
        cleaning.clean_trips(raw).collect()


def test_failure_fires_even_when_columns_are_pruned(spark):
    raw = raw_df(spark, [raw_row(), raw_row(start_ts="31/02/2020 10:05")])
    with pytest.raises(JOB_FAILED):
        cleaning.clean_trips(raw).select("period").collect()
    with pytest.raises(JOB_FAILED):
        cleaning.clean_trips(raw).count()


def test_start_bound_listing_never_fails(spark):
    raw = raw_df(spark, [raw_row(start_ts="01/01/1900 00:00"), raw_row(user_id="abc", start_ts="01/01/1900 00:00")])
    rows = cleaning.start_bound_violations(raw).collect()
    assert len(rows) == 2
    assert rows[0].parsed_start == dt.datetime(1900, 1, 1)


def test_counts_by_period_add_up(spark):
    rows = [raw_row(), raw_row(duration="45SEG"), raw_row(period=None, user_id=None), raw_row(duration="-0H 1MIN 0SEG")]
    out = {r.period: r for r in cleaning.cleaning_counts_by_period(raw_df(spark, rows)).collect()}
    assert out["202003"].row_count == 3 and out["202003"].kept == 1
    assert out["202003"].malformed == 1 and out["202003"].negative == 1
    assert out[None].incomplete == 1


def test_catalogs(spark):
    rows = [raw_row(duration="H 5MIN 0SEG"), raw_row(duration="H 5MIN 0SEG"), raw_row(duration="1h 2m 3s")]
    cat = {r.raw_duration: r for r in cleaning.duration_text_catalog(raw_df(spark, rows)).collect()}
    assert cat["H 5MIN 0SEG"].row_count == 2 and cat["H 5MIN 0SEG"].seconds == 300
    assert cat["1h 2m 3s"].normalized == "1h 2m 3s" and cat["1h 2m 3s"].wellformed
    starts = cleaning.start_text_catalog(raw_df(spark, [raw_row(start_ts="01/01/1900 00:00")])).collect()
    assert starts[0].before_floor is True


def test_cleaning_leaves_room_in_the_compiled_code(spark, capfd):
    cleaning.clean_trips(raw_df(spark, [raw_row()])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capfd.readouterr().out)]
    # Java compiles methods of up to 8,000 bytes, and other steps share one with the cleaning.
    assert sizes and max(sizes) <= 4_000
