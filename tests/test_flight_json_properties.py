"""Property test: for random JSON lines, Spark's parse equals the plain-Python model."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import lines_df
from json_model import FIELDS, parse_line, same
from tarmac.sources.flight_json import parse_flight_lines

# Made-up member values for the test: every JSON kind a field may carry.
VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["17", "Mon", "812 mi", "", " AB ", "NaN", "Infinity", "é"]),
    st.text(max_size=6),
)
NAMES = [name for name, _ in FIELDS]


@st.composite
def lines(draw):
    obj = {}
    for name in draw(st.lists(st.sampled_from(NAMES + ["remarks", "DepDelay"]), unique=True)):
        obj[name] = draw(VALUES)
    text = json.dumps(obj, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    if draw(st.booleans()) and "depdelay" in obj and isinstance(obj["depdelay"], (int, float)):
        text = text.replace(f'"depdelay": {json.dumps(obj["depdelay"])}', '"depdelay": NaN', 1)
        text = text.replace(f'"depdelay":{json.dumps(obj["depdelay"])}', '"depdelay":NaN', 1)
    damage = draw(st.sampled_from(["none", "none", "none", "truncate", "trailing", "space"]))
    if damage == "truncate" and len(text) > 2:
        text = text[: draw(st.integers(min_value=1, max_value=len(text) - 1))]
    elif damage == "trailing":
        text = text + " x"
    elif damage == "space":
        text = "  " + text + " \t"
    return text


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=20, max_size=60))
def test_parse_equals_model(spark, batch):
    rows = [("landing/flights/jan_feb/2017-01-06/part-000.json", i + 1, line, dt.datetime(2017, 1, 6))
            for i, line in enumerate(batch)]
    got = {r["line_no"]: r for r in parse_flight_lines(lines_df(spark, rows)).collect()}
    for i, line in enumerate(batch):
        expected = parse_line(line)
        if expected == "blank":
            assert i + 1 not in got
            continue
        fields, bad = expected
        r = got[i + 1]
        if fields is None:
            assert r["_not_json"], line
            continue
        assert not r["_not_json"] and r["_bad_type"] == bad, line
        for name, kind in FIELDS:
            if kind == "string" and fields[name] is not None and not isinstance(json.loads(line).get(name), str):
                continue  # numbers in text fields: the rendering of the number text is not compared
            assert same(fields[name], r[name]), (line, name, fields[name], r[name])
