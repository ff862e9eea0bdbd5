"""Model refresh: retrain when a new period lands, promote only on better recent scores.

The serving model is the one trained by the delay study on the first period.
When a newer period has landed, a candidate is trained on every flight dated
before the most recent `eval_days` days, and both models are scored on the
flights of those recent days that both can score.  The candidate is marked as
serving only when its weighted F1 is higher; the decision is written beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import flight_date_from_id
from tarmac.operators import tree
from tarmac.plans.delay_study import fit_delay_model, load_delay_model, saved_model, score_flights
from tarmac.plans.flight_reports import flight_lines
from tarmac.session import new_run_dir, read_if_written, shared_root
from tarmac.sources.flight_json import flight_records

PROMOTED = "folder string, path string, since timestamp"
REPORT_SCHEMA = ("model string, model_path string, trained_before date, n_eval bigint, weighted_f1 double, "
                 "serving boolean")


def refresh_model(spark: SparkSession, lines: DataFrame, serving_path: str, out: str,
                  eval_days: int = 14) -> DataFrame:
    """Train a candidate on all but the newest flights and keep the better model; returns the report."""
    # Parsed once into a table: the cut-off, the training set and both scorings read it.
    flight_records(lines).withColumn("flight_date", flight_date_from_id("_id")) \
        .write.mode("errorifexists").parquet(f"{out}/flights")
    dated = spark.read.parquet(f"{out}/flights")
    # No flight is delivered before its day: a later date is a typing error and must not move the window.
    newest = dated.where(F.col("flight_date") <= F.to_date("received_at")).select(F.max("flight_date")).first()[0]
    if newest is None:
        raise ValueError("no dated flights landed")
    cutoff = newest - dt.timedelta(days=eval_days - 1)
    recent = dated.where(F.col("flight_date").between(F.lit(cutoff), F.lit(newest)))
    history = dated.where(F.col("flight_date") < F.lit(cutoff))
    candidate, _ = fit_delay_model(spark, history, f"{out}/candidate")
    serving = load_delay_model(spark, serving_path)
    scored = {name: score_flights(dm, recent) for name, dm in (("serving", serving), ("candidate", candidate))}
    line = ["file", "line_no"]
    common = scored["serving"].select(line).intersect(scored["candidate"].select(line))
    scores = {}
    for name, rows in scored.items():
        r = tree.f1_report(rows.join(common, line, "left_semi")).first()
        scores[name] = (int(r["n"]), r["weighted_f1"])
    promote = (scores["candidate"][1] or 0.0) > (scores["serving"][1] or 0.0)
    rows = [
        ("serving", serving_path, None, scores["serving"][0], scores["serving"][1], not promote),
        ("candidate", f"{out}/candidate", cutoff, scores["candidate"][0], scores["candidate"][1], promote),
    ]
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    report.write.mode("errorifexists").parquet(f"{out}/decision")
    return spark.read.parquet(f"{out}/decision")


def model_refresh_on_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on newly landed periods and keep whichever model scores better on recent flights.

    A promoted model is recorded in the shared folder, and the next refresh starts from it.
    """
    promoted = read_if_written(spark, f"{shared_root(spark)}/promoted-delay-models", PROMOTED)
    last = None if promoted is None else promoted.where(F.col("folder") == folder.rstrip("/")).orderBy(F.desc("since")).first()
    serving = last["path"] if last else saved_model(spark, folder)
    report = refresh_model(spark, flight_lines(spark, folder), serving, new_run_dir(spark, "model-refresh"))
    better = report.where("serving AND model = 'candidate'").select(F.lit(folder.rstrip("/")).alias("folder"), F.col("model_path").alias("path"),
                                                                    F.current_timestamp().alias("since"))
    better.coalesce(1).write.mode("append").parquet(f"{shared_root(spark)}/promoted-delay-models")
    return report
