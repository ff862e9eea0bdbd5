"""The delay model in service: months follow each other, better models take over, new sessions only score."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import tree
from tarmac.plans import delay_study


def _untrainable(*_):
    raise AssertionError("a model was trained")


def test_importance_and_thresholds_follow_from_the_tree(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    importance = delay_study.delay_feature_importance(spark, folder).orderBy("rank").collect()
    out, dm = delay_study._study(spark, folder)
    nodes = tree.tree_nodes(spark, dm.tree_path)
    assert len(importance) == 9 and sum(r.importance for r in importance) == pytest.approx(1.0)
    assert sum(r.n_splits for r in importance) == sum(not n.is_leaf for n in nodes)
    assert [r.importance for r in importance] == sorted((r.importance for r in importance), reverse=True)
    root = delay_study.tree_root_split(spark, folder).first()
    assert next(r for r in importance if root.feature_name.startswith(r.feature)).n_splits > 0

    rows = spark.read.parquet(f"{out}/scored").select("label", tree.leaf_of(nodes, F.col("features")).alias("leaf")).collect()
    share = {n.node_id: n.n_delayed / n.n_rows for n in nodes}
    got = delay_study.delay_alarm_thresholds(spark, folder).collect()
    assert {r.threshold for r in got} == {share[r.leaf] for r in rows} and sum(r.is_best for r in got) == 1
    for r in got:
        flagged = [row.label for row in rows if share[row.leaf] >= r.threshold]
        predicted = spark.createDataFrame([(row.label, float(share[row.leaf] >= r.threshold)) for row in rows], "label double, prediction double")
        assert (r.n_flagged, r.n_caught) == (len(flagged), sum(flagged))
        assert r.weighted_f1 == pytest.approx(tree.f1_report(predicted).first().weighted_f1)
        assert r.weighted_f1 <= next(b.weighted_f1 for b in got if b.is_best)


def test_scoring_never_trains_once_a_model_is_saved(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    delay_study.study_for(spark, folder)
    monkeypatch.setattr(delay_study, "_landed_files", lambda *_: "another file has landed")
    monkeypatch.setattr(delay_study, "fit_delay_model", _untrainable)
    assert delay_study.flight_batch_scoring(spark, folder).count() > 0
