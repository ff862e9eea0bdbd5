"""Current-flight table: newest version wins, in any order; restartable file loading."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from conftest import lines_df
from tarmac.operators.upsert import FlightTable, ingest_files, newest_per_id
from tarmac.sources.flight_json import FIELD_NAMES, flight_records


def _line(fid, delay, carrier="AB"):
    return (f'{{"_id":"{fid}","dofW":4,"carrier":"{carrier}","origin":"XXA","dest":"XXB","crsdephour":7,'
            f'"crsdeptime":705.0,"depdelay":{delay},"crsarrtime":915.0,"arrdelay":3.0,"crselapsedtime":130.0,'
            f'"dist":700.0}}')


def _deliveries():
    """Made-up deliveries: resends, corrections, a correction sent before an older copy, bad lines."""
    t = dt.datetime(2017, 1, 2, 2)
    rows = []
    for day in range(6):
        f = f"landing/flights/jan_feb/2017-01-0{day + 2}/part-000.json"
        for k in range(20):
            fid = f"AB_2017-01-0{1 + (k % 5)}_XXA_XXB_{k}"
            rows.append((f, k + 1, _line(fid, float(day * 10 + k)), t + dt.timedelta(days=day, seconds=k)))
        rows.append((f, 21, '{"_id":"AB_2017-01-01_XXA_XXB_0","dofW":"Mon"', t + dt.timedelta(days=day, seconds=30)))
        rows.append((f, 22, _line("AB_2017-01-01_XXA_XXB_0", '"late"'), t + dt.timedelta(days=day, seconds=31)))
    # an out-of-order copy: lands in a later file but carries an older receipt time
    rows.append(("landing/flights/jan_feb/2017-01-09/part-000.json", 1, _line("AB_2017-01-02_XXA_XXB_1", -99.0),
                 t - dt.timedelta(days=3)))
    return rows


def _expected(spark, lines):
    return sorted(tuple(r) for r in newest_per_id(flight_records(lines)).select(*FIELD_NAMES, "received_at").collect())


def test_newest_version_wins_whatever_the_order(spark):
    rows = _deliveries()
    base = _expected(spark, lines_df(spark, rows))
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    assert _expected(spark, lines_df(spark, shuffled).repartition(5)) == base
    by_id = {r[0]: r for r in base}
    # the stale copy of flight 1 never replaces its newer version
    assert by_id["AB_2017-01-02_XXA_XXB_1"][FIELD_NAMES.index("depdelay")] != -99.0
    # the newest version wins even with a mistyped (NULL) delay
    assert by_id["AB_2017-01-01_XXA_XXB_0"][FIELD_NAMES.index("depdelay")] is None


@pytest.mark.parametrize("compact_every", [1, 3, 16])
def test_ingest_resumes_after_stops_and_ignores_repeats(spark, workdir, compact_every):
    lines = lines_df(spark, _deliveries())
    expected = _expected(spark, lines)
    table = FlightTable(spark, f"{workdir}/table", compact_every=compact_every)
    made = 0
    while True:
        step = ingest_files(lines, table, deliveries_per_commit=1, max_commits=2)
        if step == 0:
            break
        made += step
    assert made == 7
    assert sorted(tuple(r) for r in table.current().collect()) == expected
    # running again on the same input changes nothing
    assert ingest_files(lines, table) == 0
    assert sorted(tuple(r) for r in table.current().collect()) == expected
    reasons = {(r["file"], r["line_no"]): r["reason"] for r in table.quarantine().collect()}
    assert len(reasons) == 12 and set(reasons.values()) == {"not_json", "bad_type"}


def test_ingest_order_of_files_does_not_matter(spark, workdir):
    rows = _deliveries()
    lines = lines_df(spark, rows)
    expected = _expected(spark, lines)
    files = sorted({r[0] for r in rows}, reverse=True)
    table = FlightTable(spark, f"{workdir}/reverse")
    for f in files:
        table.commit(lines.where(F.col("file") == f), [f])
    assert sorted(tuple(r) for r in table.current().collect()) == expected


def test_interrupted_commit_leaves_nothing_visible(spark, workdir):
    lines = lines_df(spark, _deliveries())
    table = FlightTable(spark, f"{workdir}/crash")
    first = sorted({r[0] for r in _deliveries()})[0]
    table.commit(lines.where(F.col("file") == first), [first])
    before = sorted(tuple(r) for r in table.current().collect())
    # a snapshot written without its log rows (a run stopped mid-commit) is ignored
    table.current().limit(1).write.parquet(f"{workdir}/crash/data/99999999-orphan")
    assert sorted(tuple(r) for r in table.current().collect()) == before
    ingest_files(lines, table)
    assert sorted(tuple(r) for r in table.current().collect()) == _expected(spark, lines)


def test_each_commit_reads_only_its_own_deliveries(spark, workdir):
    lines_df(spark, _deliveries()).write.parquet(f"{workdir}/landed")
    read = []

    class Recorded(FlightTable):
        def commit(self, lines, units):
            read.append((lines._jdf.queryExecution().toString(), sorted(r["unit"] for r in units.collect())))
            return super().commit(lines, units)

    assert ingest_files(spark.read.parquet(f"{workdir}/landed"), Recorded(spark, f"{workdir}/table"), deliveries_per_commit=3) == 3
    assert [len(files) for _, files in read] == [3, 3, 1]
    for plan, files in read:
        folder = files[0].rpartition("/")[0] + "/"
        assert f"GreaterThanOrEqual(file,{folder})" in plan
