"""Streaming photo joins: post lines against the table of photo times, or both feeds as streams."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.photo_reports import photo_join
from tarmac.sources.delimited import DROP, parse_posts, parse_times, post_quarantine, time_quarantine
from tarmac.streaming.sink import BatchSink

POST_LINES_SCHEMA = "file string, line_no bigint, line string"
JOINED_SCHEMA = "photo_id string, created_dt string, likes string"


def start_post_join(post_lines: DataFrame, time_lines: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Join each micro-batch of post lines with the photo-time table; quarantine malformed posts.

    The time table is parsed once and cached.  Each batch first keeps only
    the time lines of its own photo ids (a semi-join, which Spark runs as a
    broadcast of the batch's keys when they are few), so a batch moves its
    own rows rather than the whole table; then it is joined with the same
    skew-aware join as the batch job.
    """
    times = parse_times(time_lines, DROP).persist(StorageLevel.MEMORY_AND_DISK)
    sink = BatchSink(post_lines.sparkSession, out)

    def outputs(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        posts = parse_posts(batch, DROP, keep=("file", "line_no"))
        relevant = times.join(posts.select("photo_id").distinct(), "photo_id", "left_semi")
        return {"joined": photo_join(posts, relevant), "quarantine": post_quarantine(batch)}

    writer = post_lines.writeStream.foreachBatch(sink.handler(outputs)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_two_sided_join(post_lines: DataFrame, time_lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                         salts: int = 8) -> StreamingQuery:
    """Join two feeds that keep landing, however far one runs ahead of the other.

    Every well-formed line stays in the query's state, on the executors' disks and in the checkpoint, because its
    partner may land at any later time. A batch looks up only the ids of its own lines and adds only
    the pairs that they bring. The posts of one id are spread over `salts` places of the
    state, with a copy of its few time lines in each, so that a viral photo does not fill one task.

    `two_sided_rows` reads the joined rows. With a new checkpoint the query reads both feeds from their start,
    and its rows replace those of the query before it. Keep `salts` the same for a checkpoint.
    """
    spark = post_lines.sparkSession
    place = F.pmod(F.xxhash64("file", "line_no"), F.lit(salts)).cast("int").alias("place")
    posts = parse_posts(post_lines, DROP, keep=("file", "line_no")).select("photo_id", place, "likes")
    times = parse_times(time_lines, DROP).select("photo_id", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("place"), "created_dt")
    joined = posts.join(times, ["photo_id", "place"]).select("photo_id", "created_dt", "likes")
    sink = BatchSink(spark, out)
    writer = joined.writeStream.foreachBatch(sink.handler(lambda batch, _: {"joined": batch})).option("checkpointLocation", checkpoint)
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)  # a query keeps the settings that it starts with
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def two_sided_rows(spark: SparkSession, out: str) -> DataFrame:
    """The joined rows kept by `start_two_sided_join`."""
    sink = BatchSink(spark, out)
    return sink.read("joined", JOINED_SCHEMA, sink.newest_query())


def start_line_quarantine(lines: DataFrame, kind: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Set malformed lines of one photo feed aside as they land; `kind` is 'posts' or 'times'."""
    malformed = {"posts": post_quarantine, "times": time_quarantine}[kind](lines)
    sink = BatchSink(lines.sparkSession, out)
    writer = malformed.writeStream.foreachBatch(sink.handler(lambda batch, _: {"quarantine": batch})).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
