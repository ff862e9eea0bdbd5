"""Profiling and reporting over parsed flight records.

Each report is a grouped aggregate with partial (map-side) aggregation, so
only one small row per group and partition crosses the shuffle.  Group keys
are exact text; NULL forms its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import delay_label, flight_date_from_id, percent_of

DESCRIBED = ("dist", "crselapsedtime", "depdelay", "arrdelay")
TOP_DELAY_COLUMNS = ("_id", "carrier", "origin", "dest", "depdelay", "crsdephour", "dist", "dofW")


def known(c: str) -> Column:
    """The value of a DOUBLE column when it is neither NULL nor NaN, else NULL."""
    return F.when(~F.isnan(c), F.col(c))


def describe_columns(flights: DataFrame, columns: tuple[str, ...] = DESCRIBED) -> DataFrame:
    """n, mean, sample stddev, min and max of each column over its known values.

    One pass computes every statistic of every column; the result is then
    turned into one row per column.
    """
    aggs = []
    for c in columns:
        v = known(c)
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = flights.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns
    ])
    return wide.select(F.inline(rows)).select(
        "column", F.col("n").cast("bigint").alias("n"), "mean", "stddev", "min", "max"
    )


def top_delays(flights: DataFrame, k: int = 5) -> DataFrame:
    """The k longest known departure delays, ranked 1..k with a total tie-break.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps its k best rows, so no full sort or shuffle is needed.
    """
    order = [F.desc("depdelay"), F.asc_nulls_last("_id"), F.asc("file"), F.asc("line_no")]
    top = flights.where(F.col("depdelay").isNotNull() & ~F.isnan("depdelay")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *TOP_DELAY_COLUMNS)


TOP_DELAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY depdelay DESC, _id ASC NULLS LAST, file, line_no) AS INT) AS rank,
       _id, carrier, origin, dest, depdelay, crsdephour, dist, dofW
FROM (
  SELECT * FROM {view}
  WHERE depdelay IS NOT NULL AND NOT isnan(depdelay)
  ORDER BY depdelay DESC, _id ASC NULLS LAST, file, line_no
  LIMIT {k}
)
"""


def top_delays_sql(spark: SparkSession, flights: DataFrame, k: int = 5, view: str = "train_flights") -> DataFrame:
    """`top_delays` asked through SQL over a temporary view; the same rows."""
    flights.createOrReplaceTempView(view)
    return spark.sql(TOP_DELAYS_SQL.format(view=view, k=int(k)))


def avg_delay_by_carrier(flights: DataFrame) -> DataFrame:
    """Mean known departure delay per carrier as `Avg_delay`, largest first."""
    return flights.groupBy("carrier").agg(F.avg(known("depdelay")).alias("Avg_delay")).orderBy(
        F.desc_nulls_last("Avg_delay"), F.asc_nulls_last("carrier")
    )


def delay_count_by_carrier(flights: DataFrame, minutes: float = 40.0) -> DataFrame:
    """Flights delayed strictly more than `minutes` per carrier, largest first."""
    late = flights.where((F.col("depdelay") > minutes) & ~F.isnan("depdelay"))
    return late.groupBy("carrier").agg(F.count(F.lit(1)).alias("count_depDelay")).orderBy(
        F.desc("count_depDelay"), F.asc_nulls_last("carrier")
    )


def class_counts(labelled: DataFrame, stage: str) -> DataFrame:
    """Rows per label (0.0, 1.0 or NULL) tagged with a stage name."""
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(stage).alias("stage"), F.col("label").alias("delayed"), "n"
    )


def class_balance(counts: DataFrame) -> DataFrame:
    """Each label's share of its stage in percent, rounded half-to-even to 2 places.

    `counts` holds a handful of rows (stage x label), so the per-stage window
    is tiny.
    """
    total = F.sum("n").over(Window.partitionBy("stage"))
    return counts.select("stage", "delayed", percent_of(F.col("n"), total).alias("pct"))


def column_cardinality(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct values per column, NULL counted as a value when present."""
    aggs = []
    for c in columns:
        aggs.append((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c))
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                                     .alias("n_distinct")) for c in columns]))
    )


def distinct_routes(flights: DataFrame) -> DataFrame:
    """Every (origin, dest) pair with its number of flights."""
    return flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n_flights"))


def exact_percentiles(flights: DataFrame, key: str = "carrier", qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Nearest-rank percentiles of known departure delays per group.

    The value for q is the smallest delay d with at least q*n of the group's n
    values <= d.  Distinct (group, delay) counts are aggregated first, so a
    hot group shrinks to its distinct delays before the ranking window.
    """
    values = flights.where(F.col("depdelay").isNotNull() & ~F.isnan("depdelay"))
    counts = values.groupBy(key, "depdelay").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(key).orderBy("depdelay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(key, "depdelay", F.sum("c").over(w).alias("cum"),
                           F.sum("c").over(Window.partitionBy(key)).alias("n"))
    aggs = [F.min(F.when(F.col("cum") >= F.lit(q) * F.col("n"), F.col("depdelay"))).alias(f"p{round(q * 100)}")
            for q in qs]
    return ranked.groupBy(key).agg(F.first("n").cast("bigint").alias("n"), *aggs)


def approx_percentiles(flights: DataFrame, key: str = "carrier", qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Per-group percentile estimates with a rank error of at most n / accuracy.

    `percentile_approx` keeps a mergeable quantile summary per group and
    partition, so memory does not grow with the data.
    """
    values = flights.where(F.col("depdelay").isNotNull() & ~F.isnan("depdelay"))
    est = F.percentile_approx("depdelay", list(qs), accuracy)
    out = values.groupBy(key).agg(F.count(F.lit(1)).alias("n"), est.alias("_p"))
    return out.select(key, "n", *[F.col("_p")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(qs)])


def arrival_vs_departure(flights: DataFrame) -> DataFrame:
    """Per carrier: rows with both delays known, their means, and the share that recovered."""
    both = flights.where(
        F.col("depdelay").isNotNull() & ~F.isnan("depdelay") & F.col("arrdelay").isNotNull() & ~F.isnan("arrdelay")
    )
    return both.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("depdelay").alias("mean_dep"),
        F.avg("arrdelay").alias("mean_arr"),
        F.avg((F.col("arrdelay") < F.col("depdelay")).cast("double")).alias("share_recovered"),
    )


def delay_rate_by(flights: DataFrame, *keys: str) -> DataFrame:
    """Flights with a known label, delayed flights and their ratio per group."""
    labelled = flights.select(*keys, delay_label("depdelay").alias("label")).where(F.col("label").isNotNull())
    return labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("label").cast("bigint").alias("n_delayed")
    ).withColumn("delay_rate", F.col("n_delayed") / F.col("n_flights"))


def avg_delay_by_carrier_month(flights: DataFrame) -> DataFrame:
    """Known delays and their mean per carrier and flight month (from the id's date)."""
    dated = flights.select("carrier", "depdelay", flight_date_from_id("_id").alias("d")).where(F.col("d").isNotNull())
    return dated.groupBy("carrier", F.date_format("d", "yyyy-MM").alias("flight_month")).agg(
        F.count(known("depdelay")).alias("n"), F.avg(known("depdelay")).alias("avg_delay")
    )


def daily_counts(flights: DataFrame) -> DataFrame:
    """Labelled flights and delayed flights per flight date and carrier."""
    dated = flights.select(
        flight_date_from_id("_id").alias("flight_date"), "carrier", delay_label("depdelay").alias("label")
    ).where(F.col("flight_date").isNotNull() & F.col("label").isNotNull())
    return dated.groupBy("flight_date", "carrier").agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("label").cast("bigint").alias("n_delayed")
    )


def carrier_period_rates(flights: DataFrame) -> DataFrame:
    """Per carrier and period: volume, delayed share, and share of the period's flights."""
    rates = delay_rate_by(flights, "carrier", "period").where(F.col("period").isNotNull())
    # (carrier, period) groups number in the dozens: the per-period window is small.
    return rates.withColumn("share", F.col("n_flights") / F.sum("n_flights").over(Window.partitionBy("period")))


def null_profile(flights: DataFrame, fields: tuple[tuple[str, str], ...]) -> DataFrame:
    """Per declared field: rows, NULL values, and NaN values (DOUBLE fields only)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name, kind in fields:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
        aggs.append((F.count_if(F.isnan(name)) if kind == "double" else F.lit(0)).alias(f"{name}__nan"))
    wide = flights.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col("__rows").cast("bigint").alias("n_rows"),
                 F.col(f"{name}__null").cast("bigint").alias("n_null"),
                 F.col(f"{name}__nan").cast("bigint").alias("n_nan"))
        for name, _ in fields
    ])))


def delivery_lag(flights: DataFrame) -> DataFrame:
    """Labelled flights per whole days between flight date and delivery, with their delay rate."""
    dated = flights.select(
        F.date_diff(F.to_date("received_at"), flight_date_from_id("_id")).alias("lag_days"),
        delay_label("depdelay").alias("label"),
    ).where(F.col("lag_days").isNotNull() & F.col("label").isNotNull())
    return dated.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("label").cast("bigint").alias("n_delayed")
    ).withColumn("delay_rate", F.col("n_delayed") / F.col("n_flights"))


def route_drift(flights: DataFrame, before: str = "jan_feb", after: str = "mar_apr") -> DataFrame:
    """Per route flown in both periods: labelled flights and delay rate in each, and the change.

    One grouped pass with per-period conditional counts; no join of the
    two periods.
    """
    labelled = flights.select("origin", "dest", "period", delay_label("depdelay").alias("label")) \
        .where(F.col("label").isNotNull() & F.col("period").isin(before, after))
    is_before, is_after = F.col("period") == before, F.col("period") == after
    g = labelled.groupBy("origin", "dest").agg(
        F.count_if(is_before).alias("n_before"), F.count_if(is_after).alias("n_after"),
        F.count_if(is_before & (F.col("label") == 1.0)).alias("d_before"),
        F.count_if(is_after & (F.col("label") == 1.0)).alias("d_after"),
    ).where((F.col("n_before") > 0) & (F.col("n_after") > 0))
    rate_before = F.col("d_before") / F.col("n_before")
    rate_after = F.col("d_after") / F.col("n_after")
    return g.select("origin", "dest", F.col("n_before").alias("n_train"), F.col("n_after").alias("n_test"),
                    rate_before.alias("rate_train"), rate_after.alias("rate_test"),
                    (rate_after - rate_before).alias("rate_change"))


def hub_against_others(flights: DataFrame) -> DataFrame:
    """Per scheduled hour: labelled flights, delayed flights and delay rate at the hub and at all other origins.

    The hub is the origin with the most labelled flights, ties to the first in byte order.
    """
    labelled = flights.select("crsdephour", "origin", delay_label("depdelay").alias("label")).where(
        F.col("origin").isNotNull() & F.col("label").isNotNull())
    counts = labelled.groupBy("crsdephour", "origin").agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("late"))
    hub = counts.groupBy("origin").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "origin").limit(1).select("origin").scalar()
    at_hub = F.col("origin") == hub
    sums = {f"{side}_{what}": F.coalesce(F.sum(F.when(here, F.col(column))), F.lit(0))
            for side, here in (("hub", at_hub), ("other", ~at_hub)) for what, column in (("flights", "n"), ("delayed", "late"))}
    per_hour = counts.groupBy("crsdephour").agg(*[v.alias(k) for k, v in sums.items()])
    rate = {side: F.when(F.col(f"{side}_flights") > 0, F.col(f"{side}_delayed") / F.col(f"{side}_flights")) for side in ("hub", "other")}
    return per_hour.select("crsdephour", hub.alias("hub"), "hub_flights", "hub_delayed", rate["hub"].alias("hub_rate"),
                           "other_flights", "other_delayed", rate["other"].alias("other_rate"))
