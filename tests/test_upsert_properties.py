"""Property test: however deliveries are split, ordered and compacted, the table holds the newest versions."""

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import lines_df
from tarmac.operators.upsert import FlightTable

# Made-up flight versions for the test: few ids, clashing receipt times.
VERSION = st.tuples(st.integers(0, 4), st.integers(0, 5), st.integers(-5, 200))
_runs = itertools.count()


def _line(fid: int, delay: int) -> str:
    return (f'{{"_id":"AB_2017-01-0{1 + fid}_XXA_XXB_{fid}","dofW":1,"carrier":"AB","origin":"XXA","dest":"XXB",'
            f'"crsdephour":7,"crsdeptime":705.0,"depdelay":{float(delay)},"crsarrtime":915.0,"arrdelay":1.0,'
            f'"crselapsedtime":60.0,"dist":300.0}}')


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(VERSION, min_size=3, max_size=25), st.integers(1, 5), st.integers(1, 4), st.randoms())
def test_table_holds_newest_versions(spark, tmp_path, versions, n_files, compact_every, rnd):
    base = dt.datetime(2017, 1, 2)
    rows = []
    for i, (fid, minute, delay) in enumerate(versions):
        file = f"landing/flights/jan_feb/2017-01-02/part-{i % n_files:03d}.json"
        rows.append((file, i + 1, _line(fid, delay), base + dt.timedelta(minutes=minute)))
    newest = {}
    for file, line_no, line, received in rows:
        fid = line.split('"_id":"')[1].split('"')[0]
        key = (received, file, line_no)
        if fid not in newest or key > newest[fid][0]:
            newest[fid] = (key, float(line.split('"depdelay":')[1].split(",")[0]))
    files = sorted({r[0] for r in rows})
    rnd.shuffle(files)
    lines = lines_df(spark, rows)
    table = FlightTable(spark, str(tmp_path / f"table-{next(_runs)}"), compact_every=compact_every)
    for f in files:
        table.commit(lines.where(F.col("file") == f), [f])
    got = {r["_id"]: (r["received_at"], r["depdelay"]) for r in table.current().collect()}
    assert got == {fid: (v[0][0], v[1]) for fid, v in newest.items()}
