"""Jobs without exact SQL, checked by their laws on the landing tables."""

import math
import os

import pytest
from tarmac.plans import delay_study as ds
from tarmac.plans import refresh


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_model_refresh_reports_one_serving_model(spark, folder):
    rows = {r["model"]: r for r in refresh.model_refresh_on_new_files(spark, folder).collect()}
    assert sorted(rows) == ["candidate", "serving"]
    assert sum(r["serving"] for r in rows.values()) == 1
    assert rows["serving"]["n_eval"] == rows["candidate"]["n_eval"] > 0
    better = rows["candidate"]["weighted_f1"] > rows["serving"]["weighted_f1"]
    assert rows["candidate"]["serving"] == better


def test_later_sessions_reuse_the_saved_study(spark, folder, monkeypatch):
    study = ds.study_for(spark, folder)

    def no_training(*args):
        raise AssertionError("a finished study was run again")

    monkeypatch.setattr(ds, "run_study", no_training)
    assert ds.study_for(spark.newSession(), folder) == study


def test_tree_root_matches_exhaustive_split_search(spark, folder):
    best = ds.tree_root_split(spark, folder).first()
    nodes = ds.train_decision_tree(spark, folder).collect()
    root = [r for r in nodes if r["parent_id"] is None][0]
    kids = sorted((r for r in nodes if r["parent_id"] == root["node_id"]), key=lambda r: r["node_id"])
    assert root["feature_idx"] == best["feature_idx"]
    assert {k["n_rows"] for k in kids} == {best["n_left"], best["n_right"]}
    n, d = root["n_rows"], root["n_delayed"]
    gini = lambda rows, delayed: 1 - ((rows - delayed) / rows) ** 2 - (delayed / rows) ** 2
    gain = gini(n, d) - sum(k["n_rows"] / n * gini(k["n_rows"], k["n_delayed"]) for k in kids)
    assert gain == pytest.approx(best["gain"], rel=1e-9)


def test_tuned_tree_finds_delayed_flights(spark, folder):
    conf = {(r["label"], r["prediction"]): r["n"] for r in ds.confusion_counts(spark, folder).collect()}
    assert conf.get((1.0, 1.0), 0) > 0
