"""Flight history, repairs and traffic on small flights made up for these tests."""

import datetime as dt
import itertools
import json

from conftest import lines_df
from tarmac.operators import traffic
from tarmac.operators.repair import clean_flights

DAY = dt.datetime(2017, 2, 1)
FLIGHT = {"_id": "AB_2017-01-31_XXA_XXB_1", "dofW": 2, "carrier": "AB", "origin": "XXA", "dest": "XXB", "crsdephour": 7, "crsdeptime": 705.0,
          "depdelay": 1.0, "crsarrtime": 915.0, "arrdelay": 3.0, "crselapsedtime": 130.0, "dist": 700.0}


def _line(**changes):
    return json.dumps({k: v for k, v in (FLIGHT | changes).items() if v is not ...})


def test_repairs(spark):
    changes = [
        {"carrier": " ab ", "dist": "812 mi", "dofW": "Sunday"[:3], "depdelay": "17"}, {"depdelay": ..., "DepDelay": 44}, {"origin": "", "depdelay": "1e3"},
        {"depdelay": ..., "DepDelay": 4, "DEPDELAY": 5}, {"depdelay": None, "DepDelay": 4}, {"dofW": "3.0", "dist": " -7. "}, {"dofW": "Monday"}, {},
    ]
    rows = [("f.json", i, _line(_id=f"id{i}", **c), DAY) for i, c in enumerate(changes)]
    rows.append(("f.json", 90, _line(_id="nan").replace("1.0", "NaN", 1), DAY))
    got = {r._id: r for r in clean_flights(lines_df(spark, rows)).collect()}
    r = got["id0"]
    assert (r.carrier, r.dist, r.dofW, r.depdelay, r.n_repaired) == ("AB", 812.0, 7, 17.0, 4)
    assert [(got[f"id{i}"].depdelay, got[f"id{i}"].n_repaired) for i in (1, 2, 3, 4, 7)] == [(44.0, 1), (None, 1), (None, 0), (None, 0), (1.0, 0)]
    assert (got["id5"].dofW, got["id5"].dist, got["id5"].n_repaired) == (None, -7.0, 1) and got["id6"].dofW is None
    assert (got["nan"].depdelay, got["nan"].n_repaired) == (None, 1)


def _timed(spark, flights):
    schema = "_id string, origin string, dest string, crsdeptime double, crsarrtime double, depdelay double, arrdelay double"
    return spark.createDataFrame([(f"AB_{day}_x_y_{i}", *rest) for i, (day, *rest) in enumerate(flights)], schema)


def test_arrivals_up_to_two_hours_before_count_across_midnight(spark):
    arrivals = [("2017-01-31", "Q", "A", 2000.0, t, 0.0, d) for t, d in ((2259.0, 50.0), (2300.0, 40.0), (2359.0, None), (10.0, float("nan")), (59.0, 41.0), (100.0, 90.0), (2360.0, 90.0))]
    flights = _timed(spark, arrivals + [("2017-02-01", "A", "Q", 100.0, 300.0, 45.0, 0.0), ("2017-02-01", "A", "Q", 2400.0, 300.0, 45.0, 0.0)])
    rows = [(r.origin, r.label, r.n_due, r.n_late) for r in traffic.arrival_exposure(flights).collect()]
    assert [r for r in rows if r[0] == "A"] == [("A", 1.0, 4, 2)] and len(rows) == len(arrivals) + 1


def test_spells_end_after_an_hour_without_delays(spark):
    times = [("2017-01-31", 2230.0), ("2017-01-31", 2329.0), ("2017-02-01", 28.0), ("2017-02-01", 128.0), ("2017-02-01", 128.0)]
    flights = _timed(spark, [(day, "A", "Q", t, 300.0, 40.0 + i, 0.0) for i, (day, t) in enumerate(times)] + [("2017-02-01", "A", "Q", 100.0, 300.0, 39.0, 0.0)])
    rows = sorted(map(tuple, traffic.disruption_spells(flights).collect()))
    at = dt.datetime
    assert rows == [("A", at(2017, 1, 31, 22, 30), at(2017, 2, 1, 0, 28), 3, 41.0), ("A", at(2017, 2, 1, 1, 28), at(2017, 2, 1, 1, 28), 2, 43.5)]


def test_traffic_handles_clock_times_in_every_minute(spark):
    times = [float(h * 100 + m) for h, m in itertools.product(range(25), (0, 59, 60))] + [-1.0, 0.5, None, float("nan")]
    df = spark.createDataFrame([(t,) for t in times], "t double").select("t", traffic.clock_minutes("t").alias("m"))
    assert [r.m for r in df.collect()] == [int(t) // 100 * 60 + int(t) % 100 if t is not None and t == t and t >= 0 and t % 1 == 0 and t < 2400 and t % 100 < 60 else None for t in times]
