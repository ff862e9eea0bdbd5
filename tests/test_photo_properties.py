"""Property test: the photo join and quarantine equal a plain-Python model on random lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import lines_df
from tarmac.plans.photo_reports import photo_join
from tarmac.sources.delimited import DROP, parse_posts, parse_times, post_quarantine, time_quarantine

# Made-up field values for the test, including empty fields and a quoted pair.
FIELD = st.sampled_from(["", "1", "01", "7", "x", '"a', 'b"', " 2", "Crème", "10"])


@st.composite
def line(draw, max_fields):
    return ",".join(draw(st.lists(FIELD, min_size=0, max_size=max_fields)))


def model(posts, times):
    p = [x.split(",") for x in posts]
    t = [x.split(",") for x in times]
    good_p = [f for f in p if len(f) >= 4 and f[3] != ""]
    good_t = [f for f in t if len(f) >= 2 and f[1] != ""]
    joined = sorted((a[1], b[1], a[3]) for a in good_p for b in good_t if a[1] == b[0])
    preasons = {i + 1: ("too_few_fields" if len(f) < 4 else "empty_likes")
                for i, f in enumerate(p) if len(f) < 4 or f[3] == ""}
    treasons = {i + 1: ("too_few_fields" if len(f) < 2 else "empty_time")
                for i, f in enumerate(t) if len(f) < 2 or f[1] == ""}
    return joined, preasons, treasons


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line(6), min_size=5, max_size=40), st.lists(line(3), min_size=5, max_size=30))
def test_join_and_quarantine_equal_model(spark, posts, times):
    p = lines_df(spark, [("p.csv", i + 1, x) for i, x in enumerate(posts)], with_time=False)
    t = lines_df(spark, [("t.csv", i + 1, x) for i, x in enumerate(times)], with_time=False)
    joined, preasons, treasons = model(posts, times)
    got = sorted(tuple(r) for r in photo_join(parse_posts(p, DROP, keep=("file", "line_no")),
                                              parse_times(t, DROP)).collect())
    assert got == joined
    assert {r["line_no"]: r["reason"] for r in post_quarantine(p).collect()} == preasons
    assert {r["line_no"]: r["reason"] for r in time_quarantine(t).collect()} == treasons
