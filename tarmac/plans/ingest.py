"""Restartable loading of landing files into the current-flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.upsert import FlightTable, ingest_files
from tarmac.session import new_run_dir, read_table


def ingest(spark: SparkSession, lines: DataFrame, table_root: str, deliveries_per_commit: int = 32,
           max_commits: int | None = None) -> FlightTable:
    """Apply the files of `lines` not yet applied to the table at `table_root`.

    Run it again after a stop, or when more files have landed: it resumes
    with the files left.  `max_commits` bounds one run.
    """
    table = FlightTable(spark, table_root)
    ingest_files(lines, table, deliveries_per_commit, max_commits)
    return table


def flight_ingest_restartable(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed file of `folder` into a new current-flight table; returns the table."""
    table = ingest(spark, read_table(spark, folder, "flight_lines"), new_run_dir(spark, "ingest"))
    return table.current()
