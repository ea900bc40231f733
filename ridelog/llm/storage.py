"""Intermediate tables written to the work folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelog.session import fresh_path


# Python tasks hold a batch several times over, so batches are kept smaller than Spark's own 64 MB.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the work folder and reads it back.

    The result no longer depends on the executors that computed it, and reading
    it again runs nothing twice.
    """
    spark, (setting, size) = df.sparkSession, BATCH_BYTES
    path, before = fresh_path(spark, name), spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)
