"""Spark session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that keep results exact and plans adaptive.  ANSI mode makes bad
# casts raise instead of silently producing NULL; AQE re-plans joins from
# runtime sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ridelog", **conf: str) -> SparkSession:
    """Create or fetch a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``.  When the session names none and runs
    in local mode, a fresh local folder is created and registered; on a cluster
    the setting is required, since a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ridelog-work-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under :func:`work_dir` for one run's output."""
    return f"{work_dir(spark)}/ridelog/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly into the shared work folder, cutting its lineage.

    Unlike a local checkpoint, the files survive the loss of the executor that
    wrote them.  Use with ``DataFrame.transform``.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return df.checkpoint(eager=True)
