"""Streaming jobs run to the end of what has landed (trigger `availableNow`).

Each job streams the landing table of `folder`, keeps its checkpoint and
outputs in a fresh run folder, and returns the final result.  Started with
another trigger, the same queries run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.upsert import FlightTable
from tarmac.plans.delay_study import saved_model
from tarmac.session import new_run_dir, read_table
from tarmac.streaming import flights as fs
from tarmac.streaming import posts as ps


def landed_stream(spark: SparkSession, folder: str, name: str, run: str, schema: str = fs.FLIGHT_LINES_SCHEMA) -> DataFrame:
    """Stream a landing table in micro-batches of one file per core.

    A table that landed as a few large files is first written again as four
    files per core under `run`, so that no micro-batch or task holds all of it.
    Files may arrive in any order; no job here depends on it.
    """
    cores = spark.sparkContext.defaultParallelism
    source, lines = f"{folder.rstrip('/')}/{name}.parquet*", read_table(spark, folder, name)
    if lines.rdd.getNumPartitions() < 4 * cores:
        source = f"{run}/landing-{name}"
        lines.repartition(4 * cores).write.parquet(source)
    return fs.line_stream(spark, source, schema, max_files_per_trigger=cores)


def flight_stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the flight lines, routing unreadable ones to quarantine; returns the quarantine."""
    run = new_run_dir(spark, "stream-quarantine")
    fs.start_quarantine(landed_stream(spark, folder, "flight_lines", run), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return fs.read_output(spark, f"{run}/out", "quarantine", fs.QUARANTINE_SCHEMA)


def flight_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the flight lines into a current-flight table; returns the table."""
    run = new_run_dir(spark, "stream-upsert")
    fs.start_upsert(landed_stream(spark, folder, "flight_lines", run), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return FlightTable(spark, f"{run}/table").current()


def flight_stream_carrier_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Running labelled and delayed flights per carrier over the streamed lines."""
    run = new_run_dir(spark, "stream-carrier")
    fs.start_carrier_counts(landed_stream(spark, folder, "flight_lines", run), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return fs.read_latest(spark, f"{run}/out", "counts", "carrier string, n_flights bigint, n_delayed bigint")


def flight_stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time counts per flight date and carrier over the streamed lines, late rows kept."""
    run = new_run_dir(spark, "stream-daily")
    fs.start_daily_counts(landed_stream(spark, folder, "flight_lines", run), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return fs.daily_counts_result(spark, f"{run}/out")


def flight_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score streamed test-period lines with the saved model; returns the predictions."""
    model = saved_model(spark, folder)
    run = new_run_dir(spark, "stream-scoring")
    fs.start_scoring(landed_stream(spark, folder, "flight_lines", run), model, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return fs.read_output(spark, f"{run}/out", "predictions", fs.PREDICTION_SCHEMA)


def post_stream_join(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the post lines and join them with the photo-time table; returns the joined rows."""
    run = new_run_dir(spark, "stream-posts")
    posts = landed_stream(spark, folder, "post_lines", run, ps.POST_LINES_SCHEMA)
    ps.start_post_join(posts, read_table(spark, folder, "photo_time_lines"), f"{run}/out",
                       f"{run}/checkpoint").awaitTermination()
    return fs.read_output(spark, f"{run}/out", "joined", ps.JOINED_SCHEMA)


def photo_join_both_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Stream posts and photo times alike, set malformed lines of both aside, and return the joined rows."""
    run = new_run_dir(spark, "stream-photo-join")
    posts, times = (landed_stream(spark, folder, name, run, ps.POST_LINES_SCHEMA) for name in ("post_lines", "photo_time_lines"))
    queries = [
        ps.start_two_sided_join(posts, times, f"{run}/out", f"{run}/checkpoint"),
        ps.start_line_quarantine(posts, "posts", f"{run}/bad-posts", f"{run}/bad-posts-checkpoint"),
        ps.start_line_quarantine(times, "times", f"{run}/bad-times", f"{run}/bad-times-checkpoint"),
    ]
    for query in queries:
        query.awaitTermination()
    return ps.two_sided_rows(spark, f"{run}/out")
