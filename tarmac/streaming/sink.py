"""Exactly-once folder outputs for `foreachBatch`.

Each micro-batch writes its outputs under a fresh attempt folder, then appends itself to a commit
log. Readers see only logged attempts, and a batch that is already logged is skipped when Spark
replays it after a restart. A batch is known by its number and by the id of its query, which Spark keeps in the
checkpoint: with a new checkpoint the numbers start again at 0, and those batches are new.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import read_if_written

_LOG_SCHEMA = "commit long, query string, batch_id long, attempt string"


def query_id(batch: DataFrame) -> str:
    """Id of the streaming query that runs a micro-batch; it lasts as long as the query's checkpoint."""
    found = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not found:
        raise RuntimeError("only a streaming query can write through this sink")
    return found


class BatchSink:
    """Named outputs of streaming jobs under `root`, each micro-batch written exactly once, by one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last: dict[str, int] = {}  # last committed batch per query, read from the log once per run
        self._number: int | None = None  # commits so far

    def _log(self) -> DataFrame:
        log = read_if_written(self.spark, f"{self.root}/_commits", _LOG_SCHEMA)
        return self.spark.createDataFrame([], _LOG_SCHEMA) if log is None else log

    def committed(self, query: str, batch_id: int) -> bool:
        """Whether a batch is in the log. A query's batches are committed in order, so its last one tells."""
        if query not in self._last:
            last = self._log().where(F.col("query") == query).agg(F.max("batch_id")).first()[0]
            self._last[query] = -1 if last is None else last
        return batch_id <= self._last[query]

    def attempts(self, query: str | None = None) -> list[str]:
        """Committed attempts in order, of one query or of all."""
        log = self._log()
        return [r["attempt"] for r in (log if query is None else log.where(F.col("query") == query)).orderBy("commit").collect()]

    def write(self, query: str, batch_id: int, outputs: dict[str, DataFrame]) -> bool:
        """Write one batch's outputs once; returns False when it was already committed."""
        if self.committed(query, batch_id):
            return False
        attempt = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        for name, df in outputs.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{attempt}")
        if self._number is None:
            self._number = self._log().agg(F.max("commit")).first()[0] or 0
        self._number += 1
        self.spark.createDataFrame([(self._number, query, batch_id, attempt)], _LOG_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(f"{self.root}/_commits")
        self._last[query] = batch_id
        return True

    def newest_query(self) -> str | None:
        """The query that committed last, or None where nothing is committed."""
        last = self._log().agg(F.max_by("query", "commit")).first()
        return last[0]

    def read(self, name: str, schema: str, query: str | None = None) -> DataFrame:
        """All committed batches of one output, of one query or of all."""
        paths = [f"{self.root}/{name}/{a}" for a in self.attempts(query)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, name: str, schema: str, query: str | None = None) -> DataFrame:
        """The output of the last committed batch, of one query or of all (for jobs that rewrite a whole result)."""
        attempts = self.attempts(query)
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{attempts[-1]}")

    def handler(self, outputs: Callable[[DataFrame, int], dict[str, DataFrame]]):
        """A `foreachBatch` function writing `outputs(batch, batch_id)` exactly once."""

        def run(batch: DataFrame, batch_id: int) -> None:
            query = query_id(batch)
            if self.committed(query, batch_id):
                return
            # Several outputs are derived from one batch: keep it for the batch's duration.
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self.write(query, batch_id, outputs(batch, batch_id))
            finally:
                batch.unpersist()

        return run
