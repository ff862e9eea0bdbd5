"""The current-flight table: one version per flight id, updated by commits.

A version replaces another only when it is newer by (received_at, file,
line_no), so applying deliveries in any order, or the same one twice, gives
the same table.  The table lives in one folder:

    log/                  append-only commit log: commit, attempt, kind, unit
    data/<attempt>/       a snapshot (every flight) or a delta (the newest
                          versions within one commit's lines)
    quarantine/<attempt>/ lines set aside by that commit

Commits are merge-on-read: a commit writes only its delta, so its cost
grows with the delivery, not with the table; reading takes the newest
version per id over the last snapshot and the deltas after it, and every
`compact_every` commits a commit writes a full snapshot instead.

A commit writes its data and quarantine under a fresh attempt id, then
appends its log rows in one small write.  Only attempts named in the log
count, so a run stopped half-way leaves nothing visible, and the units it
had started (files or stream batches) are applied again by the next run.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import read_if_written, written
from tarmac.sources.flight_json import FIELD_NAMES, flight_schema, parse_flight_lines, quarantine_reason

TABLE_COLUMNS = FIELD_NAMES + ("received_at",)
_LOG_SCHEMA = "commit long, attempt string, kind string, unit string"
SNAPSHOT, DELTA = "snapshot", "delta"


def newest_per_id(records: DataFrame) -> DataFrame:
    """One row per non-NULL `_id`: the version with the greatest (received_at, file, line_no).

    `max_by` is a plain aggregate with a partial step, so each task reduces
    its rows per id before the shuffle.
    """
    payload = F.struct(*[c for c in FIELD_NAMES if c != "_id"], "received_at", "file", "line_no")
    order = F.struct("received_at", "file", "line_no")
    return (records.where(F.col("_id").isNotNull())
            .groupBy("_id").agg(F.max_by(payload, order).alias("_v"))
            .select("_id", "_v.*"))


class FlightTable:
    """A persistent current-flight table in `root` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        # The log is read once, then kept up to date by this object's commits:
        # a table has one writer at a time.
        self._known: list[tuple[int, str, str]] | None = None
        # Stream batches applied by this object. Only the first batch after a restart can be a repeated one.
        self._units: set[str] = set()

    def _log(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.root}/log", _LOG_SCHEMA)

    def _commits(self) -> list[tuple[int, str, str]]:
        """(commit, attempt, kind) of every commit, oldest first: one row per commit."""
        if self._known is None:
            log = self._log()
            rows = [] if log is None else log.groupBy("commit", "attempt", "kind").agg(F.count(F.lit(1))).collect()
            self._known = sorted((int(r["commit"]), r["attempt"], r["kind"]) for r in rows)
        return list(self._known)

    def is_applied(self, unit: str) -> bool:
        """Whether a stream batch has been applied; for files, join with `applied_units`."""
        if unit in self._units:
            return True
        return not self._units and not self.applied_units().where(F.col("unit") == unit).isEmpty()

    def applied_units(self) -> DataFrame:
        """Units (file names or stream batch ids) already applied, one row each."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], "unit string")
        return log.select("unit").distinct()

    def _versions(self, commits: list[tuple[int, str, str]]) -> DataFrame:
        """Versions (fields, received_at, file, line_no) of the last snapshot and later deltas."""
        schema = flight_schema().add("received_at", "timestamp_ntz").add("file", "string").add("line_no", "long")
        last = max((i for i, c in enumerate(commits) if c[2] == SNAPSHOT), default=None)
        live = commits if last is None else commits[last:]
        if not live:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/data/{a}" for _, a, _ in live])

    def _merged(self) -> DataFrame:
        commits = self._commits()
        versions = self._versions(commits)
        # a snapshot read alone already holds one version per id
        if commits and commits[-1][2] == SNAPSHOT:
            return versions
        return newest_per_id(versions)

    def current(self) -> DataFrame:
        """The table: the 12 declared fields and received_at of each flight's newest version."""
        return self._merged().select(*TABLE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every line set aside by committed attempts: file, line_no, reason, line."""
        paths = [f"{self.root}/quarantine/{a}" for _, a, _ in self._commits()]
        if not paths:
            return self.spark.createDataFrame([], "file string, line_no long, reason string, line string")
        return self.spark.read.schema("file string, line_no long, reason string, line string").parquet(*paths)

    def commit(self, lines: DataFrame, units: DataFrame | list[str]) -> int:
        """Apply landing lines as one commit covering `units` (names, or a table of them in column `unit`); returns its number."""
        if not isinstance(units, DataFrame):
            self._units = set(units)
            units = self.spark.createDataFrame([(u,) for u in units], "unit string")
        commits = self._commits()
        number = commits[-1][0] + 1 if commits else 1
        attempt = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        last = max((i for i, c in enumerate(commits) if c[2] == SNAPSHOT), default=-1)
        deltas = len(commits) - 1 - last
        kind = SNAPSHOT if not commits or deltas + 1 >= self.compact_every else DELTA
        parsed = parse_flight_lines(lines, ("file", "line_no", "received_at")).persist(StorageLevel.MEMORY_AND_DISK)
        # Lines with a mistyped field are quarantined for review and still
        # loaded with that field NULL; unreadable lines have no id to load.
        rejected = parsed.where(F.col("_not_json") | F.col("_bad_type")).select(
            "file", "line_no", quarantine_reason().alias("reason"), "line")
        loaded = parsed.select(*FIELD_NAMES, "received_at", "file", "line_no")
        if kind == SNAPSHOT and commits:
            loaded = self._versions(commits).unionByName(loaded)
        newest_per_id(loaded).write.mode("errorifexists").parquet(f"{self.root}/data/{attempt}")
        rejected.write.mode("errorifexists").parquet(f"{self.root}/quarantine/{attempt}")
        log_rows = units.select(F.lit(number).cast("long").alias("commit"), F.lit(attempt).alias("attempt"),
                                F.lit(kind).alias("kind"), "unit")
        log_rows.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        parsed.unpersist()
        if self._known is not None:
            self._known.append((number, attempt, kind))
        return number


def pending_files(lines: DataFrame, table: FlightTable) -> DataFrame:
    """Names (`unit`) of the landed files not yet in `table`, written once so that a commit logs exactly what it read."""
    names = lines.select(F.col("file").alias("unit")).where("unit IS NOT NULL").distinct()
    return written(names.join(table.applied_units(), "unit", "left_anti"), "pending-files")


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the files named in `files` (column `unit`)."""
    return lines.join(files, lines["file"] == files["unit"], "left_semi")


def ingest_files(lines: DataFrame, table: FlightTable, deliveries_per_commit: int = 32,
                 max_commits: int | None = None) -> int:
    """Apply landed files not yet in `table`, up to `deliveries_per_commit` landing folders per commit.

    A file is the unit: it is applied whole, once.  The run may end after
    any commit (or be stopped); the next run resumes with the files left,
    including files that landed since.  Returns the number of commits made.
    Only the names of the landing folders reach the driver.  Each commit
    reads a range of file names, which Parquet readers use to skip the rest.
    """
    pending = pending_files(lines, table).withColumn("delivery", F.regexp_extract("unit", "^(.*/)?", 0))
    folders = [r["delivery"] for r in pending.select("delivery").distinct().orderBy("delivery").collect()]
    starts = range(0, len(folders), deliveries_per_commit)[:max_commits]
    for i in starts:
        first, last = folders[i], folders[min(i + deliveries_per_commit, len(folders)) - 1]
        files = pending.where(F.col("delivery").between(first, last)).select("unit")
        landed = lines.where(F.col("file").between(first, last + "\U0010ffff"))
        table.commit(lines_of(landed, files), files)
    return len(starts)
