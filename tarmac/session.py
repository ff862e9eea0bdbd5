"""Session helpers: where a job may write, and how to load the landing tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("flight_lines", "post_lines", "photo_time_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores when its files yield fewer partitions.

    A table stored as one large row group is read by one task; before a
    CPU-heavy step such as JSON parsing, a round-robin repartition puts every
    core to work.  Inputs made of many files already have enough partitions
    and pass through unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, models and checkpoints written by jobs.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder, which is then also
    registered as the checkpoint folder so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tarmac jobs")
    local = tempfile.mkdtemp(prefix="tarmac-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, where later sessions look too.

    Spark gives each session a subfolder of its own there (`work_root`). A local
    session without the setting has only that one.
    """
    root = work_root(spark)
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf.rstrip("/") if conf else root


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at `path`, or None where nothing was written yet; any other fault, such as a denied read, is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as a table of its own under the shared work root and return the table."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
