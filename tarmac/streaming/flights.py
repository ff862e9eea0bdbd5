"""Streaming flight jobs: quarantine, upsert, running counts and scoring."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import delay_label, flight_date_from_id
from tarmac.operators.upsert import FlightTable
from tarmac.plans.delay_study import load_delay_model, score_flights, unscorable
from tarmac.sources.flight_json import flight_records, parse_flight_lines, split_quarantine
from tarmac.streaming.sink import BatchSink, query_id

FLIGHT_LINES_SCHEMA = "file string, line_no bigint, line string, received_at timestamp_ntz"
QUARANTINE_SCHEMA = "file string, line_no bigint, reason string, line string"
PREDICTION_SCHEMA = "file string, line_no bigint, _id string, label double, prediction double"


def line_stream(spark: SparkSession, source: str, schema: str = FLIGHT_LINES_SCHEMA,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing rows streamed from Parquet files under `source` (a folder, nested or not, or a glob)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df: DataFrame, checkpoint: str, handler, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_quarantine(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Route each landed line in one pass: parsed records to `out/good`, bad lines to `out/quarantine`."""
    sink = BatchSink(lines.sparkSession, out)
    parsed = parse_flight_lines(lines, ("file", "line_no", "received_at"))

    def outputs(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        good, bad = split_quarantine(batch)
        return {"good": good, "quarantine": bad}

    return _start(parsed, checkpoint, sink.handler(outputs), trigger)


def start_upsert(lines: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Apply each micro-batch of landed lines to the current-flight table once."""
    table = FlightTable(lines.sparkSession, table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        unit = f"stream-{query_id(batch)}-{batch_id}"
        if not table.is_applied(unit):
            table.commit(batch, [unit])

    return _start(lines, checkpoint, apply, trigger)


def labelled_records(lines: DataFrame) -> DataFrame:
    """Parsed records with a known delay label."""
    rec = flight_records(lines, ("file", "line_no", "received_at"))
    return rec.withColumn("label", delay_label("depdelay")).where(F.col("label").isNotNull())


def start_carrier_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running flights and delayed flights per carrier; the aggregation state lives in the checkpoint."""
    counts = labelled_records(lines).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("label").cast("bigint").alias("n_delayed"))
    sink = BatchSink(lines.sparkSession, out)
    return _start(counts, checkpoint, sink.handler(lambda b, _: {"counts": b}), trigger, output_mode="complete")


DAILY_SCHEMA = "flight_date date, carrier string, n_flights bigint, n_delayed bigint"

def start_daily_counts(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flights and delayed flights per flight date and carrier, in event time.

    The state is one row per flight date and carrier, so it is kept for good
    and a record counts however late or out of order its file lands.  Each
    batch's updated groups are merged into the counts kept under `out`;
    `daily_counts_result` reads them. With a new checkpoint the counts start anew.
    """
    spark = lines.sparkSession
    rec = labelled_records(lines).withColumn("flight_date", flight_date_from_id("_id")) \
        .where(F.col("flight_date").isNotNull())
    counts = rec.groupBy("flight_date", "carrier").agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("label").cast("bigint").alias("n_delayed"))
    sink = BatchSink(spark, out)
    keys = ("flight_date", "carrier")

    def outputs(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        before = sink.latest("counts", DAILY_SCHEMA, query_id(batch))
        match = F.lit(True)
        for k in keys:
            match = match & before[k].eqNullSafe(batch[k])
        kept = before.join(batch.select(*keys), match, "left_anti")
        return {"counts": kept.unionByName(batch.select(*keys, "n_flights", "n_delayed"))}

    return _start(counts, checkpoint, sink.handler(outputs), trigger, output_mode="update")


def daily_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """The daily counts kept by `start_daily_counts`, one row per (flight_date, carrier)."""
    return BatchSink(spark, out).latest("counts", DAILY_SCHEMA)


def start_scoring(lines: DataFrame, model_path: str, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Score test-period flights as they land with a saved model, loaded once."""
    spark = lines.sparkSession
    dm = load_delay_model(spark, model_path)
    dictionary = dm.dictionary.persist(StorageLevel.MEMORY_AND_DISK)
    dm.dictionary = dictionary
    rec = flight_records(lines, ("file", "line_no", "received_at")).where(F.col("period") == "mar_apr")
    sink = BatchSink(spark, out)

    def outputs(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        return {
            "predictions": score_flights(dm, batch).select("file", "line_no", "_id", "label", "prediction"),
            "rejects": unscorable(batch, dictionary),
        }

    return _start(rec, checkpoint, sink.handler(outputs), trigger)


def read_output(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """All committed batches of one output of a streaming job."""
    return BatchSink(spark, out).read(name, schema)


def read_latest(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """The last committed result of a streaming job that rewrites its whole result."""
    return BatchSink(spark, out).latest(name, schema)
