"""Flight parsing, quality and profiling jobs over the `flight_lines` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import flight_date_from_id, landing_period
from tarmac.operators import explore
from tarmac.operators.explore import known
from tarmac.operators.sampling import bernoulli_sample, with_label
from tarmac.operators.upsert import FlightTable, lines_of, newest_per_id, pending_files
from tarmac.session import new_run_dir, read_table, spread, written
from tarmac.sources.flight_json import FIELD_NAMES, FLIGHT_FIELDS, blank_line, flight_quarantine, flight_records
from tarmac.sources.sinks import write_csv

TRAIN, TEST = "jan_feb", "mar_apr"


def flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing lines, spread over the cores before JSON parsing."""
    return spread(read_table(spark, folder, "flight_lines"))


def flights(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed flight records of both periods: file, line_no, received_at, period, 12 fields."""
    return flight_records(flight_lines(spark, folder))


def train_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records from training-period files (jan_feb)."""
    return flights(spark, folder).where(F.col("period") == TRAIN)


def test_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records from test-period files (mar_apr)."""
    return flights(spark, folder).where(F.col("period") == TEST)


def flight_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank landed line read against the declared schema."""
    return flight_records(flight_lines(spark, folder), ("file", "line_no")).select("file", "line_no", *FIELD_NAMES)


def flight_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are not one JSON object, or hold a numeric field of the wrong kind, written to a table of their own."""
    return written(flight_quarantine(flight_lines(spark, folder)), "flight-quarantine")


def flight_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared field: rows, NULL values and NaN values, to watch feed quality."""
    return explore.null_profile(flights(spark, folder), FLIGHT_FIELDS)


def flight_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records per period (train jan_feb, test mar_apr), repeats and unreadable lines included."""
    fl = flights(spark, folder).where(F.col("period").isin(TRAIN, TEST))
    return fl.groupBy("period").agg(F.count(F.lit(1)).alias("n_rows"))


def first_rows(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The first k training records in delivery order (file, then line number).

    Parsing maps each non-blank line to one record, so the k lines are
    picked (a top-k on raw columns) before the JSON parse, which then runs
    on k lines only.
    """
    order = [F.asc("file"), F.asc("line_no")]
    raw = read_table(spark, folder, "flight_lines")
    train = raw.where((landing_period("file") == TRAIN) & ~blank_line(F.col("line")))
    top = flight_records(train.orderBy(*order).limit(k), ("file", "line_no"))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "file", "line_no", *FIELD_NAMES)


def flight_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose flight date belongs to the other period than their file's."""
    fl = flights(spark, folder).withColumn("flight_date", flight_date_from_id("_id"))
    flight_period = F.when(F.col("flight_date") < F.lit("2017-03-01").cast("date"), F.lit(TRAIN)).otherwise(F.lit(TEST))
    return fl.where(F.col("flight_date").isNotNull() & ~flight_period.eqNullSafe(F.col("period"))).select(
        "file", "line_no", "_id", "flight_date", "received_at")


def flight_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once, their distinct versions and delivery times.

    Versions are distinct tuples of the other 11 fields.  Spark compares a
    struct field by field with NULL equal to NULL, and normalises NaN in
    grouping keys so that NaN equals NaN.
    """
    fl = flights(spark, folder).where(F.col("_id").isNotNull())
    version = F.struct(*[c for c in FIELD_NAMES if c != "_id"])
    return fl.groupBy("_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(version).alias("n_versions"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
    ).where(F.col("n_rows") >= 2)


def flight_files_to_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Both periods appended, ids included, written as a CSV folder with a header.

    NULL is written as an empty field and an empty string as "".  Returns
    the rows written (Spark's CSV reader would read both back as NULL).
    """
    out = out or f"{new_run_dir(spark, 'flight-csv')}/flights.csv"
    fl = flights(spark, folder)
    merged = fl.where(F.col("period").isin(TRAIN, TEST)).select(*FIELD_NAMES)
    write_csv(merged, out)
    return merged


def describe_flight_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of distance, duration and both delays over training rows."""
    return explore.describe_columns(train_flights(spark, folder))


def top_delays(spark: SparkSession, folder: str) -> DataFrame:
    """The five longest training departure delays with carrier, route, hour, distance and weekday."""
    return explore.top_delays(train_flights(spark, folder))


def top_delays_sql(spark: SparkSession, folder: str) -> DataFrame:
    """`top_delays` asked through SQL over a temporary view; returns the same rows."""
    return explore.top_delays_sql(spark, train_flights(spark, folder))


def avg_delay_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Mean known departure delay per carrier over training rows, largest first."""
    return explore.avg_delay_by_carrier(train_flights(spark, folder))


def delay_count_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Training flights delayed strictly more than 40 minutes per carrier, largest first."""
    return explore.delay_count_by_carrier(train_flights(spark, folder))


def distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Every (origin, dest) pair flown in training rows, with its number of flights."""
    return explore.distinct_routes(train_flights(spark, folder))


def delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile departure delay per carrier, all periods."""
    return explore.exact_percentiles(flights(spark, folder))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded-memory estimates of the same percentiles (rank error at most 1/10,000 of n)."""
    return explore.approx_percentiles(flights(spark, folder))


def arrival_vs_departure_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: mean departure and arrival delay and the share of flights that made up time."""
    return explore.arrival_vs_departure(flights(spark, folder))


def bucketize_label(spark: SparkSession, folder: str) -> DataFrame:
    """The delay label of every record: 1.0 from 40 minutes up, 0.0 below, NULL when unknown."""
    return with_label(flights(spark, folder)).select("file", "line_no", "depdelay", "label")


def sample_bernoulli(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 1% keyed-hash sample of training flights by id, for previews."""
    sampled = bernoulli_sample(with_label(train_flights(spark, folder)))
    return sampled.select("file", "line_no", "_id", "dofW", "carrier", "origin", "dest", "depdelay", "label")


def delay_rate_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed share per origin airport over all labelled flights, exposing the hub."""
    return explore.delay_rate_by(flights(spark, folder), "origin")


def delay_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed share per scheduled departure hour over all labelled flights."""
    return explore.delay_rate_by(flights(spark, folder), "crsdephour")


def delay_rate_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed share per day of the week over all labelled flights."""
    return explore.delay_rate_by(flights(spark, folder), "dofW")


def carrier_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed share per carrier and scheduled departure hour, to see when each carrier's delays build up."""
    return explore.delay_rate_by(flights(spark, folder), "carrier", "crsdephour")


def delay_rate_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed share per (origin, dest) route over all labelled flights."""
    return explore.delay_rate_by(flights(spark, folder), "origin", "dest")


def avg_delay_by_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean known departure delay per carrier and flight month (from the id's date)."""
    return explore.avg_delay_by_carrier_month(flights(spark, folder))


def flight_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled and delayed flights per flight date and carrier, late deliveries counted on their flight date."""
    return explore.daily_counts(flights(spark, folder))


def delay_rate_train_vs_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and period: volume, delayed share and share of the period's flights, to spot drift."""
    return explore.carrier_period_rates(flights(spark, folder).where(F.col("period").isin(TRAIN, TEST)))


def flight_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Delay rate by delivery lag (days from flight date to landing), to see if late records differ."""
    return explore.delivery_lag(flights(spark, folder))


def flight_route_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per route flown in both periods: delay rate in training and test periods and its change."""
    return explore.route_drift(flights(spark, folder), TRAIN, TEST)


def approx_distinct_flights(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct ids per carrier and period."""
    fl = flights(spark, folder).where(F.col("_id").isNotNull() & F.col("period").isNotNull())
    return fl.groupBy("carrier", "period").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.approx_count_distinct("_id", rsd).alias("approx_ids"))


def sampled_mean_delay_by_origin(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Mean known delay per origin over a fixed 10% keyed-hash sample of ids.

    The sample predicate is evaluated in the scan's stage, so only a tenth
    of the rows reach the aggregation.
    """
    fl = flights(spark, folder).where(F.col("origin").isNotNull() & known("depdelay").isNotNull())
    sampled = bernoulli_sample(fl, fraction)
    return sampled.groupBy("origin").agg(F.count(F.lit(1)).alias("n_sampled"), F.avg("depdelay").alias("mean_delay"))


def flight_upsert_by_id(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge every landed line into a persistent current-flight table; returns the table.

    Applying the same input again is a no-op, since its files are logged as
    applied; and an older version never replaces a newer one.
    """
    table = FlightTable(spark, root or new_run_dir(spark, "current-flights"))
    lines = flight_lines(spark, folder)
    files = pending_files(lines, table)
    if not files.isEmpty():
        table.commit(lines_of(lines, files), files)
    return table.current()


def current_delay_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier over the one-version-per-flight table: flights, delayed, mean delay."""
    current = newest_per_id(flights(spark, folder))
    return current.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(known("depdelay") >= 40.0).alias("n_delayed"),
        F.avg(known("depdelay")).alias("avg_delay"),
    )


def origin_hub_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Delay rate per scheduled hour at the busiest origin against all other origins, to see whether hub traffic drives delays."""
    return explore.hub_against_others(flights(spark, folder))
