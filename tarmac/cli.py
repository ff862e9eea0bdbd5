"""Run one job from the command line.

    python -m tarmac JOB FOLDER [--out PATH] [--show N]
    spark-submit --py-files tarmac.zip -m tarmac ...   (or a small script calling `main`)

JOB is the name of a job function in `tarmac.plans` (for example
`flight_delay_study` or `photo_likes_join`); FOLDER holds the landing tables
as `<name>.parquet`.  With `--out`, the result is written there as Parquet
(never overwriting); otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import delay_study, flight_reports, flight_tables, ingest, model_comparison, model_service, photo_reports, refresh, streams

_MODULES = (flight_reports, flight_tables, delay_study, model_comparison, model_service, photo_reports, ingest, streams, refresh)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the plan modules whose parameters start with (spark, folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tarmac", description="Run one tarmac job over a folder of landing tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
