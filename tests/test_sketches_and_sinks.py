"""Approximate aggregates within their bounds, and the CSV export."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators.explore import approx_percentiles, exact_percentiles
from tarmac.operators.sketches import heavy_hitters


# User ids, delays and flight rows below are made up for the test.


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    users = ["bot"] * 3000 + ["fan"] * 150 + ["mid"] * 95 + [f"u{rng.randrange(5000)}" for _ in range(6755)]
    rng.shuffle(users)
    df = spark.createDataFrame([(u,) for u in users], "user_id string").repartition(6)
    n = len(users)
    exact = {r["user_id"]: r["c"] for r in df.groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    got = {r["key"]: r["est"] for r in heavy_hitters(df, "user_id", share=0.01, tolerance=0.0005).collect()}
    for u, c in exact.items():
        if c > 0.01 * n:
            assert u in got
        if c < 0.009 * n:
            assert u not in got
    for u, est in got.items():
        assert exact[u] - 0.0005 * n <= est <= exact[u]


def test_approx_percentiles_within_rank_bound(spark):
    rng = random.Random(5)
    rows = [("A" if i % 3 else "B", float(rng.randrange(500))) for i in range(6000)]
    df = spark.createDataFrame(rows, "carrier string, depdelay double")
    exact = {r["carrier"]: r for r in exact_percentiles(df).collect()}
    for r in approx_percentiles(df).collect():
        values = sorted(v for c, v in rows if c == r["carrier"])
        n = len(values)
        assert r["n"] == n == exact[r["carrier"]]["n"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)
        assert r["p50"] <= r["p90"] <= r["p99"]


def test_nearest_rank_percentiles(spark):
    df = spark.createDataFrame([("A", float(v)) for v in range(1, 11)], "carrier string, depdelay double")
    r = exact_percentiles(df).first()
    assert (r["n"], r["p50"], r["p90"], r["p99"]) == (10, 5.0, 9.0, 10.0)
