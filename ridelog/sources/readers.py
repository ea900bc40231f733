"""Readers for the trip tables kept as Parquet, and for raw ``;``-separated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import CANDIDATE_SCHEMA, LINE_SCHEMA, RAW_SCHEMA, TRIP_SCHEMA

# A nullValue that never occurs in the data: with it, an unquoted empty field
# reads as NULL and a quoted empty field ("") as the empty string.
_NEVER = "\u0000ridelog-null\u0000"

# Most compressed bytes that one task reads, of raw text (some 700,000 trips) or from a shuffle.
SPLIT_BYTES = 8 * 1024 * 1024
_SPLIT_SETTINGS = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
_SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Keep the tasks over a raw text table at moderate size, however small or large the table is.

    A small table stored as one file with few row groups is read by one or two
    tasks, which would then parse every row alone, so its rows are dealt out to
    all cores.  Raw text compresses so well that Spark's usual split of a large
    table holds ten million rows to parse and sort, and its usual task behind a
    shuffle holds some three million trips.  The session's limits for both are
    therefore lowered to :data:`SPLIT_BYTES`, and its shuffles start from at
    least as many partitions as the scan has, so a larger table takes more tasks
    rather than longer ones.  Finer settings made by the user stay.
    """
    spark = df.sparkSession
    for setting in _SPLIT_SETTINGS:
        if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting)) > SPLIT_BYTES:
            spark.conf.set(setting, str(SPLIT_BYTES))
    tasks = df.rdd.getNumPartitions()
    if tasks > int(spark.conf.get(_SHUFFLE_TASKS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_SHUFFLE_TASKS, str(tasks))
    cores = spark.sparkContext.defaultParallelism
    return df if tasks >= cores else df.repartition(cores)


def read_trip_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip log: nine nullable text columns."""
    return spread(spark.read.schema(RAW_SCHEMA).parquet(table_path(tables_dir, "trip_log")))


def read_recorded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored final trip table."""
    return spark.read.schema(TRIP_SCHEMA).parquet(table_path(tables_dir, "recorded_trips"))


def read_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips offered for insertion, with ``row_id`` and ``arrived_at``."""
    return spark.read.schema(CANDIDATE_SCHEMA).parquet(table_path(tables_dir, "trip_candidates"))


def read_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export files, one row per CSV record."""
    return spread(spark.read.schema(LINE_SCHEMA).parquet(table_path(tables_dir, "trip_lines")))


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """``;``-separated export files bound by position into nine text columns.

    The header record is skipped, a record with the wrong number of fields fails
    the read, an unquoted empty field is NULL and ``""`` is the empty string.
    """
    return spark.read.csv(
        path,
        schema=RAW_SCHEMA,
        sep=";",
        header=True,
        quote='"',
        escape='"',
        multiLine=True,
        mode="FAILFAST",
        nullValue=_NEVER,
        emptyValue="",
        enforceSchema=True,
    )


def write_trip_csv(df: DataFrame, path: str, records_per_file: int = 1_000_000) -> None:
    """Write raw rows as ``;``-separated text with a header, the export's own format.

    :func:`read_trip_csv` gives back every text exactly.  A file is read by one
    task, as its records can hold line breaks, so files are kept small.
    """
    (
        df.write.mode("errorifexists")
        .option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", records_per_file)
        .csv(path)
    )
