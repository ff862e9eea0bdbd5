"""Flight-line parsing against a plain-Python model of the rules, with odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import lines_df, plan_text
from json_model import FIELDS, parse_line, same
from tarmac.sources.flight_json import flight_quarantine, flight_records, parse_flight_lines

FULL = ('{"_id":"AB_2017-01-05_XXA_XXB_1","dofW":4,"carrier":"AB","origin":"XXA","dest":"XXB","crsdephour":7,'
        '"crsdeptime":705.0,"depdelay":12.0,"crsarrtime":915.0,"arrdelay":3.0,"crselapsedtime":130.0,"dist":700.0}')

# Made-up lines for the test: each exercises one delivery fault.
ODD_LINES = [
    FULL,
    FULL + ' {"x":1}',                                # a second object after the first
    FULL + "}",                                       # text after the object that also ends in "}"
    FULL + " junk}",
    FULL + "],[" + FULL,
    FULL + "   ",                                   # trailing white space
    FULL.replace('"depdelay":12.0', '"depdelay":NaN'),      # bare NaN token
    FULL.replace('"depdelay":12.0', '"depdelay":"NaN"'),    # quoted NaN is a string
    FULL.replace('"depdelay":12.0', '"depdelay":"17"'),     # quoted number
    FULL.replace('"dofW":4', '"dofW":"Thursday"'),          # weekday name
    FULL.replace('"dofW":4', '"dofW":4.0'),                 # float in an INT field
    FULL.replace('"dist":700.0', '"dist":"700 mi"'),
    FULL.replace('"depdelay":12.0', '"DepDelay":12.0'),     # other case: absent
    FULL.replace('"depdelay":12.0', '"depdelay":-8.0'),     # early departure
    FULL.replace('"carrier":"AB"', '"carrier":" ab "'),     # untrimmed text kept
    FULL.replace('"carrier":"AB"', '"carrier":17'),         # number in a STRING field
    FULL.replace('"dist":700.0', '"dist":null'),
    FULL.replace('"dist":700.0,', '').replace(',"dist":700.0', ''),
    FULL.replace('}', ',"remarks":"Verspätung 遅延 retard"}'),
    FULL.replace('"depdelay":12.0', '"depdelay":1e2'),
    FULL.replace('"crsdephour":7', '"crsdephour":99999999999'),
    FULL[:60],                                       # truncated object
    FULL + " x",                                     # text after the object
    "[1, 2]",
    '"just text"',
    "{}",
    "",
    "   ",
]


def test_parse_matches_model(spark):
    rows = [("landing/flights/jan_feb/2017-01-06/part-000.json", i + 1, line, dt.datetime(2017, 1, 6, 2))
            for i, line in enumerate(ODD_LINES)]
    got = {r["line_no"]: r for r in parse_flight_lines(lines_df(spark, rows)).collect()}
    for i, line in enumerate(ODD_LINES):
        expected = parse_line(line)
        if expected == "blank":
            assert i + 1 not in got
            continue
        fields, bad = expected
        r = got[i + 1]
        if fields is None:
            assert r["_not_json"] and all(r[n] is None for n, _ in FIELDS), line
            continue
        assert not r["_not_json"], line
        assert r["_bad_type"] == bad, line
        for n, _ in FIELDS:
            assert same(fields[n], r[n]), (line, n, fields[n], r[n])


def test_quarantine_reasons(spark):
    rows = [("landing/flights/jan_feb/2017-01-06/part-000.json", i + 1, line, dt.datetime(2017, 1, 6, 2))
            for i, line in enumerate(ODD_LINES)]
    q = {r["line_no"]: r["reason"] for r in flight_quarantine(lines_df(spark, rows)).collect()}
    for i, line in enumerate(ODD_LINES):
        expected = parse_line(line)
        if expected == "blank":
            assert i + 1 not in q
        elif expected[0] is None:
            assert q.get(i + 1) == "not_json", line
        elif expected[1]:
            assert q.get(i + 1) == "bad_type", line
        else:
            assert i + 1 not in q, line


def test_landing_table_matches_model(spark, data_dir):
    import os

    import pyarrow.parquet as pq

    path = os.path.join(data_dir, "sf0.001", "flight_lines.parquet")
    lines = spark.read.parquet(path)
    got = {(r["file"], r["line_no"]): r for r in parse_flight_lines(lines).collect()}
    for row in pq.read_table(path).to_pylist():
        expected = parse_line(row["line"])
        key = (row["file"], row["line_no"])
        if expected == "blank":
            assert key not in got
            continue
        fields, bad = expected
        r = got[key]
        if fields is None:
            assert r["_not_json"]
            continue
        assert r["_bad_type"] == bad
        assert all(same(fields[n], r[n]) for n, _ in FIELDS), row["line"]


def test_scan_keeps_every_line_and_plans_no_python(spark):
    rows = [("landing/flights/mar_apr/2017-03-02/part-000.json", i + 1, line, dt.datetime(2017, 3, 2, 2))
            for i, line in enumerate(ODD_LINES)]
    parsed = parse_flight_lines(lines_df(spark, rows))
    assert parsed.count() == sum(1 for line in ODD_LINES if line.strip())
    plan = plan_text(parsed)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert parsed.where(F.col("_id").isNull()).count() == 9


def test_numbers_in_text_fields_keep_their_text(spark):
    texts = ["12.50", "1e3", "-0", "7", "1.0E+2", "123456789012345678901234567890", "0.10"]
    lines = [(f"f{i}", i, f'{{"_id": {t} ,"carrier":{t}, "origin":"{t}","dest":true}}', None) for i, t in enumerate(texts)]
    rows = flight_records(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [(r._id, r.carrier, r.origin, r.dest) for r in rows] == [(t, t, t, "true") for t in texts]
