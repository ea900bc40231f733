"""Schemas and column names shared by all operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export columns, bound by position, all text.
RAW_COLUMNS = (
    "period",
    "user_id",
    "start_ts",
    "origin_id",
    "origin_name",
    "dest_id",
    "dest_name",
    "duration",
    "created_on",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Raw columns that must be present for a row to survive cleaning.
REQUIRED_RAW = ("user_id", "start_ts", "origin_id", "dest_id", "duration")

# Typed, cleaned trip with its duration in whole seconds.
CLEAN_COLUMNS = ("period", "user_id", "start_ts", "origin_id", "dest_id", "duration_s")

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType(), True),
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("start_ts", T.TimestampNTZType(), True),
        T.StructField("origin_id", T.IntegerType(), True),
        T.StructField("dest_id", T.IntegerType(), True),
        T.StructField("duration_s", T.LongType(), True),
    ]
)

# A trip with its end time: the shape of the stored trip table.
TRIP_COLUMNS = ("period", "user_id", "start_ts", "origin_id", "dest_id", "end_ts")

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType(), True),
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("start_ts", T.TimestampNTZType(), True),
        T.StructField("origin_id", T.IntegerType(), True),
        T.StructField("dest_id", T.IntegerType(), True),
        T.StructField("end_ts", T.TimestampNTZType(), True),
    ]
)

# Columns that the stored table never leaves empty.
TRIP_REQUIRED = ("user_id", "start_ts", "origin_id", "dest_id", "end_ts")

# A trip offered for insertion, as it arrives.
CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
    ]
    + list(TRIP_SCHEMA.fields)
)

# The primary key of every trip table.
KEY = ("user_id", "start_ts")

# Raw export file records, one row per CSV record.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
