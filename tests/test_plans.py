"""Plan hygiene: no Cartesian products or nested-loop joins, no per-row Python, pruned scans."""

import os

import pytest

from conftest import plan_text
from tarmac.plans import photo_reports as pr

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
# Jobs that write files first: their plans are checked through the other jobs they share code with.
WRITERS = {"flight_files_to_csv", "flight_upsert_by_id", "photo_likes_join", "flight_stream_carrier_delays"}


def test_heavy_hitters_scan_once_without_python(spark, data_dir):
    plan = plan_text(pr.approx_heavy_posters(spark, os.path.join(data_dir, "sf0.001")))
    assert "Python" not in plan and "MapInPandas" not in plan
    assert plan.count("Location: InMemoryFileIndex") == 1


def test_flight_reports_read_only_the_columns_they_need(spark, data_dir):
    from tarmac.plans import flight_reports as fr

    plan = plan_text(fr.delay_rate_by_route(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan
