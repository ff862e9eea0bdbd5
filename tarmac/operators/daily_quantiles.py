"""Delay percentiles for any range of dates, from small summaries stored per carrier and flight date.

A summary is a mergeable quantile sketch of bounded size. Summaries of late files are simply
added to the table: a carrier and date may have several, which merge when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import flight_date_from_id
from tarmac.operators.explore import known

SIZE = 2000  # keeps the rank error of a sketch near 0.25% of its rows; up to about this many rows are kept exactly
QUANTILES = (0.5, 0.9, 0.99)


def daily_summaries(flights: DataFrame, size: int = SIZE) -> DataFrame:
    """One summary of the known departure delays per carrier and flight date: carrier, flight_date, n, sketch."""
    dated = flights.select("carrier", flight_date_from_id("_id").alias("flight_date"), known("depdelay").alias("delay"))
    return dated.where("flight_date IS NOT NULL AND delay IS NOT NULL").groupBy("carrier", "flight_date").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("delay", size).alias("sketch"))


def _estimates() -> list:
    """Rows and percentiles of merged summaries."""
    points = F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("sketch"), F.array(*map(F.lit, QUANTILES)))
    return [F.sum("n").alias("n"), points.alias("points")]


def _named(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, "n", *(F.col("points")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(QUANTILES)))


def percentiles_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Percentiles per carrier over the flight dates from `first` to `last` (`yyyy-mm-dd`, both included)."""
    span = F.col("flight_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return _named(summaries.where(span).groupBy("carrier").agg(*_estimates()), "carrier")


def rolling_percentiles(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Percentiles per carrier and flight date over that date and the `days` - 1 before it.

    Each summary is copied to the dates whose span covers it. Dates without flights of the carrier get no row.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    covered = summaries.select("*", ahead).withColumn("flight_date", F.date_add("flight_date", F.col("ahead")))
    spans = covered.groupBy("carrier", "flight_date").agg(*_estimates(), F.min("ahead").alias("nearest"))
    return _named(spans.where("nearest = 0"), "carrier", "flight_date")
