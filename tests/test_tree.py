"""Tree training, node laws, readable rules, the single-leaf case and weighted F1."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.operators import tree


def _vectors(spark, n=400, constant=False):
    """Made-up feature rows for the test: a hot carrier slot and an hour decide the label."""
    rows = []
    for i in range(n):
        hot, hour = float(i % 4 == 0), float(i % 24)
        label = 0.0 if constant else float((hot == 1.0 and hour > 5) or hour > 20)
        rows.append((i, label, [hot, 1.0 - hot, hour, float(i % 7)]))
    return tree.with_vector(spark.createDataFrame(rows, "rid long, label double, features array<double>"))


def test_tree_laws_and_rules_reproduce_predictions(spark, workdir):
    vec = _vectors(spark)
    model = tree.tree_estimator(depth=3).fit(vec)
    model.write().save(f"{workdir}/tree")
    nodes = tree.tree_nodes(spark, f"{workdir}/tree")
    by_id = {n.node_id: n for n in nodes}
    root = [n for n in nodes if n.parent_id is None]
    assert len(root) == 1 and root[0].n_rows == 400 and root[0].depth == 0
    for n in nodes:
        assert n.depth <= 3
        kids = [k for k in nodes if k.parent_id == n.node_id]
        if n.is_leaf:
            assert not kids
            assert n.prediction == (1.0 if n.n_delayed * 2 > n.n_rows else 0.0) or n.n_delayed * 2 == n.n_rows
        else:
            assert len(kids) == 2 and sum(k.n_rows for k in kids) == n.n_rows
    scored = tree.score(model, vec)
    names = {0: "carrier_encoded_A", 1: "carrier_encoded_B", 2: "crsdephour", 3: "dist"}
    rules = tree.rule_table(spark, nodes, names, first_numeric=2, scored=scored).collect()
    rr = {r["node_id"]: r for r in rules}
    assert rr[root[0].node_id]["n_rows"] == 400 and rr[root[0].node_id]["rule"] is None
    for r in rules:
        if r["parent_id"] is not None:
            siblings = [x for x in rules if x["parent_id"] == r["parent_id"]]
            assert sum(x["n_rows"] for x in siblings) == rr[r["parent_id"]]["n_rows"]
        if r["is_leaf"] and r["n_rows"]:
            # every scored row meeting a leaf's rule carries that leaf's prediction
            assert r["prediction"] == by_id[r["node_id"]].prediction
    leaf_rules = [r for r in rules if r["is_leaf"]]
    assert sum(r["n_rows"] for r in leaf_rules) == 400
    for r in leaf_rules:
        cond = F.lit(True)
        for part in r["rule"].split(" AND ") if r["rule"] else []:
            name, op, value = part.split(" ")
            slot = {v: k for k, v in names.items()}[name]
            col = F.col("features")[slot]
            if op == "=":
                cond = cond & ((col <= 0.5) if value == "0" else (col > 0.5))
            else:
                cond = cond & ((col <= float(value)) if op == "<=" else (col > float(value)))
        preds = {x["prediction"] for x in scored.where(cond).select("prediction").collect()}
        assert preds <= {r["prediction"]}


def test_training_partitions_follow_rows_not_file_sizes(spark, workdir):
    hot = F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: (i == F.col("id") % 100).cast("double"))
    spark.range(0, 5000, numPartitions=1).select("id", (F.col("id") % 2).cast("double").alias("label"), hot.alias("features")).write.parquet(f"{workdir}/one-hot")
    table = spark.read.parquet(f"{workdir}/one-hot")
    rows = tree.training_rows(table, task_values=50_000)
    sizes = rows.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) <= 600
    same = rows.select("id", vector_to_array("features_vec").alias("features")).join(table, ["id", "features"])
    assert same.count() == 5000
    assert tree.training_rows(table.limit(0)).count() == 0


def test_constant_label_gives_single_leaf(spark, workdir):
    model = tree.tree_estimator(depth=5).fit(_vectors(spark, constant=True))
    model.write().save(f"{workdir}/leaf")
    nodes = tree.tree_nodes(spark, f"{workdir}/leaf")
    assert len(nodes) == 1 and nodes[0].is_leaf and nodes[0].parent_id is None and nodes[0].n_rows == 400


def test_f1_report_matches_spark_evaluator(spark):
    rows = [(1.0, 1.0)] * 30 + [(1.0, 0.0)] * 20 + [(0.0, 0.0)] * 140 + [(0.0, 1.0)] * 10
    df = spark.createDataFrame(rows, "label double, prediction double")
    r = tree.f1_report(df).first()
    assert r["n"] == 200
    assert r["weighted_f1"] == pytest.approx(tree.f1_evaluator().evaluate(df), rel=1e-12)
    s0, n = 150, 200
    assert r["baseline_f1"] == pytest.approx(s0 / n * 2 * s0 / (s0 + n), rel=1e-12)


def test_cross_validation_picks_best_depth(spark):
    vec = _vectors(spark).withColumn("fold", (F.col("rid") % 3).cast("int"))
    scores, best = tree.cross_validate(vec, depths=(1, 2, 3), parallelism=2)
    assert len(scores) == 3 and all(0.0 <= s <= 1.0 for s in scores)
    table = tree.depth_table(spark, (1, 2, 3), scores).collect()
    chosen = [r for r in table if r["is_best"]]
    assert len(chosen) == 1 and chosen[0]["mean_f1"] == max(scores)
    assert best.getOrDefault("maxDepth") == chosen[0]["depth"]
