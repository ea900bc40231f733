"""Trip tables written all or nothing, CSV exports read by position, and plan shapes."""

from __future__ import annotations

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

JOB_FAILED = (PySparkException, Py4JJavaError)

from conftest import tables_dir
from helpers import raw_df, raw_row
from ridelog.plans import migration
from ridelog.session import materialize
from ridelog.sources import exports
from ridelog.sources.readers import SPLIT_BYTES, read_trip_csv, read_trip_log, write_trip_csv


def test_csv_round_trip_by_position(spark):
    # made-up rows with a quoted station name, an empty string and NULLs
    rows = [raw_row(), raw_row(origin_name="TORRE; ANDEN 5", dest_name="", created_on=None), raw_row(period=None)]
    df = raw_df(spark, rows)
    path = os.path.join(tempfile.mkdtemp(prefix="ridelog-csv-"), "export")
    write_trip_csv(df, path)
    back = read_trip_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_record_parser_edge_cases(spark):
    # made-up export records: quoted fields, an embedded line break, bad quoting and wrong field counts
    lines = [
        ("f1", 1, "﻿header;x;x;x;x;x;x;x;x\r"),
        ("f1", 2, '201701;5;01/01/2017 07:13;1;"A; B";2;"";"0H 1MIN\n0SEG";\r'),
        ("f1", 3, '201701;5;01/01/2017 08:13;1;say "hi";2;B;0H 1MIN 0SEG;x'),
        ("f2", 1, "header"),
        ("f2", 2, "201701;5;01/01/2017 07:13;1;A;2;B;0H 1MIN 0SEG"),
        ("f3", 1, "header"),
        ("f3", 2, '201701;5;01/01/2017 07:13;1;"A"x;2;B;0H 1MIN 0SEG;'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    records, refused = exports.ingest(df)
    got = {(r.file_name, r.line_no): r for r in records.collect()}
    assert set(got) == {("f1", 2), ("f1", 3)}
    first = got[("f1", 2)]
    assert first.origin_name == "A; B" and first.dest_name == "" and first.duration == "0H 1MIN\n0SEG"
    assert first.created_on is None
    assert got[("f1", 3)].origin_name == 'say "hi"'
    assert {(r.file_name, r.first_bad_line) for r in refused.collect()} == {("f2", 2), ("f3", 2)}


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_migration_plan_shape(spark):
    plan = _plan(migration.migrate(read_trip_log(spark, tables_dir("sf0.001"))))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan") == 1
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_interval_join_is_an_equi_join(spark):
    from ridelog.plans import guard_jobs

    plan = _plan(guard_jobs.candidate_overlap_pairs(spark, tables_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(50).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    out = df.transform(materialize)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_a_long_quoted_field_is_read(spark):
    long_name = "x" * 100_000
    line = f'201701;7;01/01/2017 08:00;1;"{long_name}";2;B;0H 1MIN 0SEG;01/01/2016'
    found = spark.createDataFrame([(line,)], "line string").where(F.col("line").rlike(exports.RECORD_PATTERN))
    assert found.count() == 1


def large_raw_table(spark):
    folder = tempfile.mkdtemp(prefix="ridelog-splits-")
    path = os.path.join(folder, "trip_log.parquet")
    # Made-up text that hardly compresses, in place of many millions of trips.
    spark.range(350_000).select(F.sha2(F.col("id").cast("string"), 512).alias("origin_name")).coalesce(1).write.parquet(path)
    size = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet"))
    assert size > 5 * SPLIT_BYTES
    return folder, size


def test_large_raw_tables_take_more_tasks_rather_than_longer_ones(spark):
    folder, size = large_raw_table(spark)
    assert read_trip_log(spark, folder).rdd.getNumPartitions() >= size / SPLIT_BYTES


def test_shuffles_of_large_raw_tables_take_more_tasks_than_the_session_asks_for(spark):
    folder, size = large_raw_table(spark)
    asked = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        grouped = read_trip_log(spark, folder).groupBy("origin_name").count()
        assert grouped.rdd.getNumPartitions() >= size // SPLIT_BYTES
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", asked)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_smaller_splits_set_by_the_user_stay(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(setting, "1m")
    try:
        read_trip_log(spark, tables_dir("sf0.001"))
        assert spark.conf.get(setting) == "1m"
    finally:
        spark.conf.unset(setting)
