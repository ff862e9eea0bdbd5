"""The photo join: relational semantics, malformed lines, skew salting and the TSV sink."""

import os
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import lines_df, plan_text

JOB_FAILED = (PySparkException, Py4JJavaError)
from tarmac.operators.joins import skew_join
from tarmac.plans.photo_reports import join_to_tsv, photo_join
from tarmac.sources.delimited import DROP, FAIL, parse_posts, parse_times, post_quarantine, time_quarantine


# Post and time lines in these tests are made up for the test.


def _posts(spark, lines):
    return lines_df(spark, [("posts.csv", i + 1, x) for i, x in enumerate(lines)], with_time=False)


def _times(spark, lines):
    return lines_df(spark, [("times.csv", i + 1, x) for i, x in enumerate(lines)], with_time=False)


def _join(spark, posts, times, mode=DROP):
    p = parse_posts(_posts(spark, posts), mode, keep=("file", "line_no"))
    t = parse_times(_times(spark, times), mode)
    return sorted(tuple(r) for r in photo_join(p, t).collect())


def test_one_to_one_and_one_to_many(spark):
    assert _join(spark, ["u1,p1,Lark,10"], ["p1,t1"]) == [("p1", "t1", "10")]
    assert _join(spark, ["u2,p2,Juno,20", "u3,p2,Juno,21"], ["p2,t2"]) == [("p2", "t2", "20"), ("p2", "t2", "21")]


def test_many_to_many_and_one_sided_repeats(spark):
    assert len(_join(spark, ["a,p3,f,1", "b,p3,f,2"], ["p3,x", "p3,y"])) == 4
    assert _join(spark, ["a,p4,f,1", "b,p4,f,2"], ["p5,x", "p5,y"]) == []


def test_keys_are_exact_text(spark):
    assert _join(spark, ["u,,f,6"], [",t0"]) == [("", "t0", "6")]
    assert _join(spark, ["u,007,f,1"], ["7,t"]) == []
    # a quoted pair is not a quoting convention: the comma splits it
    assert _join(spark, ['u,3,"a,b",7'], ["3,t"]) == [("3", "t", 'b"')]


def test_malformed_lines_fail_or_drop(spark):
    bad_posts = ["", "u,2", "u,2,f,", "u,2,f,9"]
    assert _join(spark, bad_posts, ["2,t"], DROP) == [("2", "t", "9")]
    with pytest.raises(JOB_FAILED):
        _join(spark, bad_posts, ["2,t"], FAIL)
    reasons = {r["line_no"]: r["reason"] for r in post_quarantine(_posts(spark, bad_posts)).collect()}
    assert reasons == {1: "too_few_fields", 2: "too_few_fields", 3: "empty_likes"}
    treasons = {r["line_no"]: r["reason"] for r in time_quarantine(_times(spark, ["", "p", "p,", "p,t "])).collect()}
    assert treasons == {1: "too_few_fields", 2: "too_few_fields", 3: "empty_time"}


def test_join_equals_nested_loop_with_hot_keys(spark):
    rng = random.Random(7)
    keys = [str(k) for k in range(30)]
    # key "0" holds a third of the posts, to exercise salting
    posts = [f"u{i},{'0' if i % 3 == 0 else rng.choice(keys)},f,{i}" for i in range(600)]
    times = [f"{rng.choice(keys)},t{i}" for i in range(60)] + ["0,hot-a", "0,hot-b"]
    expected = sorted((pk, tv, pl) for pu, pk, pf, pl in (p.split(",") for p in posts)
                      for tk, tv in (t.split(",") for t in times) if pk == tk)
    assert _join(spark, posts, times) == expected


def test_skew_join_salts_only_hot_keys(spark):
    left = spark.createDataFrame([(i, "hot" if i % 2 else f"k{i}") for i in range(400)], "rid long, k string")
    right = spark.createDataFrame([("hot", "r1"), ("k2", "r2")], "k string, v string")
    out = skew_join(left, right, "k", row_id=["rid"], share=0.1)
    assert out.count() == 201
    assert "CartesianProduct" not in plan_text(out)


def test_tsv_is_sorted_by_bytes_and_refuses_existing_path(spark, workdir):
    posts = ["u,2,f,1", "u,10,f,2", "u,007,f,3", "u,7,f,4"]
    times = ["2,a", "10,b", "007,c", "7,d"]
    out = os.path.join(workdir, "joined.tsv")
    join_to_tsv(spark, _posts(spark, posts), _times(spark, times), out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text.splitlines() == ["007\tc\t3", "10\tb\t2", "2\ta\t1", "7\td\t4"]
    with pytest.raises(JOB_FAILED):
        join_to_tsv(spark, _posts(spark, posts), _times(spark, times), out)


def test_tsv_rejects_tab_in_value(spark, workdir):
    with pytest.raises(JOB_FAILED):
        join_to_tsv(spark, _posts(spark, ["u,1,f,2"]), _times(spark, ["1,a\tb"]), os.path.join(workdir, "x.tsv"))


def test_reads_are_pruned(spark, data_dir):
    p = parse_posts(spark.read.parquet(os.path.join(data_dir, "sf0.001", "post_lines.parquet")), DROP)
    plan = plan_text(p.select("photo_id").where(F.col("photo_id") != ""))
    assert "ReadSchema: struct<file:string,line_no:bigint,line:string>" in plan or "ReadSchema: struct<line:string>" in plan
