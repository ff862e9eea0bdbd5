"""The command line finds every job and writes a result."""

import os

from tarmac.cli import jobs, main


def test_cli_lists_jobs():
    names = set(jobs())
    assert {"flight_delay_study", "photo_likes_join", "top_delays", "flight_stream_upsert"} <= names
    assert "flight_lines" in names or "flights" in names


def test_cli_writes_result(spark, data_dir, workdir):
    out = os.path.join(workdir, "routes")
    main(["distinct_routes", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
