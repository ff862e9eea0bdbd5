"""Recent delay records and stored delay summaries against plain versions, on flights made up for these tests."""

import datetime as dt
import random

from tarmac.operators.daily_quantiles import QUANTILES, daily_summaries, percentiles_between, rolling_percentiles

HISTORY = "_id string, carrier string, origin string, dest string, depdelay double, valid_from timestamp_ntz, valid_to timestamp_ntz"
START = dt.date(2017, 1, 1)


def _midnight(day):
    return dt.datetime.combine(day, dt.time())


def _within(value, delays, q, share=0.01):
    """Whether one of the ranks of `value` lies near the rank of `q`."""
    low, high, n = sum(d < value for d in delays) + 1, sum(d <= value for d in delays), len(delays)
    return low <= high and low - (share * n + 1) <= q * n <= high + share * n + 1


def test_summaries_answer_for_any_dates(spark):
    rng = random.Random(8)
    flights = [(f"AB_{START + dt.timedelta(days=int(40 * rng.random() ** 2))}_x_y_{i}", rng.choice(["AB", "AB", "AB", None]), round(rng.expovariate(0.02) - 10))
               for i in range(20000)]
    schema = "_id string, carrier string, depdelay double"
    rows = [(i, c, float(d)) for i, c, d in flights]
    odd = [("undated", "AB", 1.0), ("AB_2017-01-01_x", "AB", None), ("AB_2017-01-01_x", "AB", float("nan")), ("AB_2017-03-30_x", "CD", 5.0)]
    # Two deliveries, each summarised by itself.
    stored = daily_summaries(spark.createDataFrame(rows[:9000] + odd, schema)).unionByName(daily_summaries(spark.createDataFrame(rows[9000:], schema)))

    def delays(carrier, first, last):
        return [d for i, c, d in rows if c == carrier and first <= dt.date.fromisoformat(i.split("_")[1]) <= last]

    got = rolling_percentiles(stored).collect()
    assert {(r.carrier, r.flight_date) for r in got if r.carrier != "CD"} == {(c, dt.date.fromisoformat(i.split("_")[1])) for i, c, _ in rows}
    assert len(got) == len({(r.carrier, r.flight_date) for r in got})
    assert [tuple(r) for r in got if r.carrier == "CD"] == [("CD", dt.date(2017, 3, 30), 1, 5.0, 5.0, 5.0)]
    spans = [(r, delays(r.carrier, r.flight_date - dt.timedelta(days=27), r.flight_date)) for r in got if r.carrier != "CD"]
    between = percentiles_between(stored, "2017-01-03", "2017-01-20").collect()
    assert len(between) == 2
    for r, covered in spans + [(r, delays(r.carrier, dt.date(2017, 1, 3), dt.date(2017, 1, 20))) for r in between]:
        assert r.n == len(covered) and r.p50 <= r.p90 <= r.p99
        assert all(_within(r[f"p{round(q * 100)}"], covered, q) for q in QUANTILES)
