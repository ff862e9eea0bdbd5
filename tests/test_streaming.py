"""Streaming jobs over landing files: final results equal the batch jobs, restarts apply each line once."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import lines_df
from tarmac.operators import explore
from tarmac.operators.upsert import FlightTable, newest_per_id
from tarmac.sources.flight_json import FIELD_NAMES, flight_quarantine, flight_records
from tarmac.streaming import flights as fs
from tarmac.streaming import posts as ps
from test_upsert_and_ingest import _deliveries


def _land(spark, rows, landing, files):
    """Write each landing file of `rows` as its own Parquet file under `landing`."""
    df = lines_df(spark, rows)
    for i, f in enumerate(files):
        df.where(F.col("file") == f).coalesce(1).write.parquet(f"{landing}/delivery-{i:03d}")


def _late_rows():
    """Made-up records landing up to 60 days after their flight date, and one dated far in the future."""
    t = dt.datetime(2017, 3, 1, 2)
    rows = []
    for i in range(40):
        day = dt.date(2017, 1, 1) + dt.timedelta(days=i)
        received = t + dt.timedelta(days=i % 8)
        fid = f"AB_{day.isoformat()}_XXA_XXB_{i}"
        line = (f'{{"_id":"{fid}","dofW":1,"carrier":"AB","origin":"XXA","dest":"XXB","crsdephour":7,'
                f'"crsdeptime":705.0,"depdelay":{float(i * 3)},"crsarrtime":915.0,"arrdelay":3.0,'
                f'"crselapsedtime":130.0,"dist":700.0}}')
        rows.append((f"landing/flights/mar_apr/{received.date()}/part-000.json", i + 1, line, received))
    future = _late_line("AB_2071-01-01_XXA_XXB_999", 50.0)
    rows.append(("landing/flights/jan_feb/2017-01-02/part-000.json", 99, future, dt.datetime(2017, 1, 2, 3)))
    return rows


def _late_line(fid, delay):
    return (f'{{"_id":"{fid}","dofW":1,"carrier":"AB","origin":"XXA","dest":"XXB","crsdephour":7,'
            f'"crsdeptime":705.0,"depdelay":{delay},"crsarrtime":915.0,"arrdelay":3.0,'
            f'"crselapsedtime":130.0,"dist":700.0}}')


def test_stream_upsert_restarts_and_equals_batch(spark, workdir):
    rows = _deliveries()
    files = sorted({r[0] for r in rows})
    landing, table_root, ck = f"{workdir}/landing", f"{workdir}/table", f"{workdir}/ck"
    _land(spark, rows, landing, files[:3])
    fs.start_upsert(fs.line_stream(spark, landing, max_files_per_trigger=1), table_root, ck).awaitTermination()
    _land(spark, [r for r in rows if r[0] in files[3:]], landing + "-later", files[3:])
    # later deliveries arrive in the same landing folder; the restarted query picks them up
    for sub in sorted(__import__("os").listdir(landing + "-later")):
        spark.read.parquet(f"{landing}-later/{sub}").write.parquet(f"{landing}/later-{sub}")
    fs.start_upsert(fs.line_stream(spark, landing, max_files_per_trigger=2), table_root, ck).awaitTermination()
    expected = newest_per_id(flight_records(lines_df(spark, rows))).select(*FIELD_NAMES, "received_at")
    got = FlightTable(spark, table_root).current()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_quarantine_writes_each_line_once(spark, workdir):
    rows = _deliveries()
    files = sorted({r[0] for r in rows})
    landing, out, ck = f"{workdir}/landing", f"{workdir}/out", f"{workdir}/ck"
    _land(spark, rows, landing, files)
    for _ in range(2):  # a second run over the same checkpoint adds nothing
        fs.start_quarantine(fs.line_stream(spark, landing, max_files_per_trigger=3), out, ck).awaitTermination()
    got = fs.read_output(spark, out, "quarantine", fs.QUARANTINE_SCHEMA)
    expected = flight_quarantine(lines_df(spark, rows))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    good = fs.read_output(spark, out, "good", "file string, line_no bigint")
    assert good.count() + got.count() == len(rows)


def test_stream_counts_keep_late_rows(spark, workdir):
    rows = _late_rows() + _deliveries()
    files = sorted({r[0] for r in rows}, key=lambda f: f.split("/")[3])
    landing = f"{workdir}/landing"
    _land(spark, rows, landing, files)
    fs.start_daily_counts(fs.line_stream(spark, landing, max_files_per_trigger=1), f"{workdir}/daily",
                          f"{workdir}/ck1").awaitTermination()
    got = fs.daily_counts_result(spark, f"{workdir}/daily")
    expected = explore.daily_counts(flight_records(lines_df(spark, rows)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    fs.start_carrier_counts(fs.line_stream(spark, landing, max_files_per_trigger=2), f"{workdir}/carrier",
                            f"{workdir}/ck2").awaitTermination()
    carrier = fs.read_latest(spark, f"{workdir}/carrier", "counts", "carrier string, n_flights bigint, n_delayed bigint")
    exp = explore.delay_rate_by(flight_records(lines_df(spark, rows)), "carrier").select("carrier", "n_flights", "n_delayed")
    assert sorted(map(tuple, carrier.collect())) == sorted(map(tuple, exp.collect()))


def test_post_stream_join_equals_batch_join(spark, workdir):
    posts = [("p1.csv", 1, "u,1,f,5"), ("p1.csv", 2, "u,1,f,6"), ("p2.csv", 1, "u,2,f,"), ("p2.csv", 2, "u,3,f,7"),
             ("p3.csv", 1, "u,,f,1")]
    times = lines_df(spark, [("t.csv", 1, "1,a"), ("t.csv", 2, "1,b"), ("t.csv", 3, "3,c"), ("t.csv", 4, ",e")],
                     with_time=False)
    df = lines_df(spark, posts, with_time=False)
    for i, f in enumerate(["p1.csv", "p2.csv", "p3.csv"]):
        df.where(F.col("file") == f).coalesce(1).write.parquet(f"{workdir}/landing/d{i}")
    stream = fs.line_stream(spark, f"{workdir}/landing", ps.POST_LINES_SCHEMA, max_files_per_trigger=1)
    ps.start_post_join(stream, times, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    got = sorted(map(tuple, fs.read_output(spark, f"{workdir}/out", "joined", ps.JOINED_SCHEMA).collect()))
    assert got == [("", "e", "1"), ("1", "a", "5"), ("1", "a", "6"), ("1", "b", "5"), ("1", "b", "6"), ("3", "c", "7")]
    q = fs.read_output(spark, f"{workdir}/out", "quarantine", "file string, line_no bigint, reason string, line string")
    assert [tuple(r) for r in q.collect()] == [("p2.csv", 1, "empty_likes", "u,2,f,")]


def test_lines_are_not_lost_when_a_checkpoint_is_replaced(spark, workdir):
    rows = _deliveries()
    files = sorted({r[0] for r in rows})
    halves = files[:len(files) // 2], files[len(files) // 2:]
    for i, half in enumerate(halves):
        _land(spark, [r for r in rows if r[0] in half], f"{workdir}/landing{i}", half)
    starts = {"table": fs.start_upsert, "quarantine": fs.start_quarantine}
    for name, start in starts.items():
        for i in range(2):  # each half is a source of its own with a fresh checkpoint, and both write to one place
            start(fs.line_stream(spark, f"{workdir}/landing{i}"), f"{workdir}/{name}", f"{workdir}/{name}-ck{i}").awaitTermination()
    records = flight_records(lines_df(spark, rows))
    got = FlightTable(spark, f"{workdir}/table").current()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, newest_per_id(records).select(*FIELD_NAMES, "received_at").collect()))
    written = [fs.read_output(spark, f"{workdir}/quarantine", name, "file string, line_no bigint").count() for name in ("good", "quarantine")]
    assert sum(written) == len(rows)


def test_counts_start_anew_with_a_new_checkpoint(spark, workdir):
    rows = _late_rows()
    _land(spark, rows, f"{workdir}/landing", sorted({r[0] for r in rows}))
    expected = sorted(map(tuple, explore.daily_counts(flight_records(lines_df(spark, rows))).collect()))
    for i in range(2):
        stream = fs.line_stream(spark, f"{workdir}/landing", max_files_per_trigger=4)
        fs.start_daily_counts(stream, f"{workdir}/daily", f"{workdir}/ck{i}").awaitTermination()
        assert sorted(map(tuple, fs.daily_counts_result(spark, f"{workdir}/daily").collect())) == expected


def test_posts_are_joined_after_a_new_checkpoint(spark, workdir):
    times = lines_df(spark, [("t.csv", 1, "1,a"), ("t.csv", 2, "2,b")], with_time=False)
    for i in (1, 2):
        lines_df(spark, [(f"p{i}.csv", 1, f"u,{i},f,5")], with_time=False).write.parquet(f"{workdir}/landing{i}")
        ps.start_post_join(fs.line_stream(spark, f"{workdir}/landing{i}", ps.POST_LINES_SCHEMA), times, f"{workdir}/out", f"{workdir}/ck{i}").awaitTermination()
    got = fs.read_output(spark, f"{workdir}/out", "joined", ps.JOINED_SCHEMA).collect()
    assert sorted(map(tuple, got)) == [("1", "a", "5"), ("2", "b", "5")]


def test_posts_and_times_join_in_any_order_of_landing(spark, workdir):
    # Post and time lines made up for this test; id 1 has repeated lines on both sides.
    posts = [("p1.csv", 1, "u,1,f,5"), ("p1.csv", 2, "u,1,f,5"), ("p2.csv", 1, "u,2,f,6"), ("p2.csv", 2, "u,3,f,"), ("p3.csv", 1, "u,,f,1"), ("p3.csv", 2, "u,1,f,9")]
    times = [("t1.csv", 1, "1,a"), ("t1.csv", 2, "1,a"), ("t2.csv", 1, "2,b"), ("t2.csv", 2, "3,c"), ("t3.csv", 1, ",d"), ("t3.csv", 2, "4")]
    expected = sorted([("1", "a", "5")] * 4 + [("1", "a", "9")] * 2 + [("2", "b", "6"), ("", "d", "1")])
    orders = {"posts-first": ["p1", "p2", "p3", "t1", "t2", "t3"], "times-first": ["t3", "t2", "t1", "p3", "p2", "p1"], "mixed": ["p2", "t1", "p1", "t2", "t3", "p3"]}
    for name, order in orders.items():
        root = f"{workdir}/{name}"
        for side in "pt":
            lines_df(spark, [], with_time=False).write.parquet(f"{root}/{side}")

        def run(checkpoint):  # every start goes on from the checkpoint
            sides = [fs.line_stream(spark, f"{root}/{side}", ps.POST_LINES_SCHEMA) for side in "pt"]
            ps.start_two_sided_join(*sides, f"{root}/out", f"{root}/{checkpoint}").awaitTermination()
            return sorted(map(tuple, ps.two_sided_rows(spark, f"{root}/out").collect()))

        for step, file in enumerate(order):
            lines_df(spark, [r for r in posts + times if r[0] == f"{file}.csv"], with_time=False).coalesce(1).write.mode("append").parquet(f"{root}/{file[0]}")
            if step % 2:
                got = run("ck")
        assert got == expected and run("ck") == expected
        if name == "mixed":  # a replaced checkpoint reads both feeds again, and its rows take over
            assert run("new-ck") == expected


def test_malformed_lines_of_both_photo_feeds_are_set_aside(spark, workdir):
    lines = {"posts": ["u,1,f,5", "u,1", "u,1,f,"], "times": ["1,a", "1", "1,"]}
    for kind, texts in lines.items():
        lines_df(spark, [("x.csv", i, t) for i, t in enumerate(texts)], with_time=False).write.parquet(f"{workdir}/{kind}")
        for _ in range(2):
            stream = fs.line_stream(spark, f"{workdir}/{kind}", ps.POST_LINES_SCHEMA)
            ps.start_line_quarantine(stream, kind, f"{workdir}/{kind}-out", f"{workdir}/{kind}-ck").awaitTermination()
        got = fs.read_output(spark, f"{workdir}/{kind}-out", "quarantine", fs.QUARANTINE_SCHEMA).collect()
        assert sorted((r.line_no, r.reason) for r in got) == [(1, "too_few_fields"), (2, "empty_likes" if kind == "posts" else "empty_time")]
