"""Decision-tree training, tuning, scoring and explanation for delay labels.

Training and tuning use Spark ML (`DecisionTreeClassifier`, `CrossValidator`)
on cached feature vectors.  The fitted tree is small (at most 2^(depth+1)-1
nodes), so its node table is read from the saved model and shaped on the
driver; every count over data rows is a distributed aggregate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.features import VECTOR_BLOCKS, block_offsets
from tarmac.operators.sampling import NUMERIC_FEATURES

MAX_DEPTH = 5
MAX_BINS = 7000
SEED = 36
DEPTH_GRID = (4, 5, 6)
#: Feature values that one task trains on; with Spark ML's own objects around them they take some 40 MB.
TASK_VALUES = 4_000_000


def gini(n: Column, d: Column) -> Column:
    """Gini impurity 1 - p0^2 - p1^2 of a set of n rows, d of them delayed."""
    p1 = d / n
    p0 = (n - d) / n
    return F.lit(1.0) - p0 * p0 - p1 * p1


def split_gain(n: Column, d: Column, n_left: Column, d_left: Column) -> Column:
    """Gini(all) - nL/n Gini(left) - nR/n Gini(right)."""
    n_right, d_right = n - n_left, d - d_left
    return gini(n, d) - (n_left / n) * gini(n_left, d_left) - (n_right / n) * gini(n_right, d_right)


def root_split(indexed: DataFrame, sizes: dict[str, int], names: DataFrame) -> DataFrame:
    """The best single split over all feature slots, as one row.

    Rows at or below a threshold go left; one-hot slots send 0.0 left.  The
    data is reduced first to counts per (block, category) and per (numeric
    slot, value), nine entries per row instead of the whole vector, then
    every candidate threshold is scored from running sums over those counts.
    Ties go to the lowest slot, then the lowest threshold.
    """
    offsets = block_offsets(sizes)
    first_numeric = sum(sizes.values())
    entries = [F.struct(F.lit(c).alias("g"), F.lit(-1).alias("slot"), F.col(f"{c}_indexed").alias("v"))
               for c in VECTOR_BLOCKS]
    entries += [F.struct(F.lit("num").alias("g"), F.lit(first_numeric + i).alias("slot"),
                         F.col(c).cast("double").alias("v"))
                for i, c in enumerate(NUMERIC_FEATURES)]
    counts = (indexed.select(F.col("label"), F.explode(F.array(*entries)).alias("e"))
              .groupBy("e.g", "e.slot", "e.v")
              .agg(F.count(F.lit(1)).cast("double").alias("c"), F.sum("label").alias("dl")))
    per_group = Window.partitionBy("g", "slot")
    running = per_group.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stats = counts.select(
        "g", "slot", "v", "c", "dl",
        F.sum("c").over(per_group).alias("n"), F.sum("dl").over(per_group).alias("d"),
        F.sum("c").over(running).alias("cum_c"), F.sum("dl").over(running).alias("cum_d"),
    )
    offset = F.create_map(*[x for c in VECTOR_BLOCKS for x in (F.lit(c), F.lit(offsets[c]))])
    one_hot = stats.where(F.col("g") != "num").select(
        (F.element_at(offset, F.col("g")) + F.col("v").cast("int")).alias("slot"), F.lit(0.0).alias("threshold"),
        "n", "d", (F.col("n") - F.col("c")).alias("n_left"), (F.col("d") - F.col("dl")).alias("d_left"),
    )
    numeric = stats.where(F.col("g") == "num").select(
        "slot", F.col("v").alias("threshold"), "n", "d", F.col("cum_c").alias("n_left"), F.col("cum_d").alias("d_left"),
    )
    candidates = one_hot.unionByName(numeric).where((F.col("n_left") > 0) & (F.col("n_left") < F.col("n")))
    best = candidates.select(
        F.col("slot").cast("int").alias("feature_idx"), "threshold",
        split_gain(F.col("n"), F.col("d"), F.col("n_left"), F.col("d_left")).alias("gain"),
        F.col("n_left").cast("bigint").alias("n_left"), (F.col("n") - F.col("n_left")).cast("bigint").alias("n_right"),
    ).orderBy(F.desc("gain"), "feature_idx", "threshold").limit(1)
    return best.join(names.select(F.col("idx").alias("feature_idx"), F.col("name").alias("feature_name")),
                     "feature_idx", "left").select("feature_idx", "feature_name", "gain", "n_left", "n_right")


def with_vector(df: DataFrame, array_col: str = "features", vector_col: str = "features_vec") -> DataFrame:
    """Adds the ML vector form of a feature array."""
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))


def training_rows(table: DataFrame, task_values: int = TASK_VALUES) -> DataFrame:
    """`table` with its feature arrays as sparse ML vectors (`features_vec`), in as many partitions as training needs.

    Written one-hot arrays shrink so much that a small file holds very many rows, and training keeps them unpacked.
    So the number of partitions follows the rows and their width, not the size of the files.
    """
    first = table.select(F.size("features").alias("width")).first()
    if first is None:
        return with_vector(table).drop("features")
    dense = with_vector(table, vector_col="_dense").drop("features")
    rows = VectorAssembler(inputCols=["_dense"], outputCol="features_vec").transform(dense).drop("_dense")
    parts = math.ceil(table.count() * first.width / task_values)
    return rows.repartition(parts) if parts > table.rdd.getNumPartitions() else rows


def tree_estimator(depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, seed: int = SEED) -> DecisionTreeClassifier:
    """Gini tree on `features_vec` predicting `label`, nothing limited but depth and bins."""
    return DecisionTreeClassifier(featuresCol="features_vec", labelCol="label", predictionCol="prediction",
                                  maxDepth=depth, maxBins=max_bins, impurity="gini", seed=seed,
                                  minInstancesPerNode=1, minInfoGain=0.0, cacheNodeIds=True)


def f1_evaluator() -> MulticlassClassificationEvaluator:
    """Label-weighted F1, the tuning metric."""
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")


def cross_validate(vectors: DataFrame, depths: tuple[int, ...] = DEPTH_GRID, max_bins: int = MAX_BINS,
                   seed: int = SEED, parallelism: int = 3):
    """Tune the depth over the `fold` column; returns (mean F1 per depth, refitted best tree)."""
    dt = tree_estimator(max(depths), max_bins, seed)
    grid = ParamGridBuilder().addGrid(dt.maxDepth, list(depths)).build()
    cv = CrossValidator(estimator=dt, estimatorParamMaps=grid, evaluator=f1_evaluator(), foldCol="fold",
                        numFolds=3, parallelism=parallelism, seed=seed)
    model = cv.fit(vectors)
    return [float(m) for m in model.avgMetrics], model.bestModel


def depth_table(spark: SparkSession, depths: tuple[int, ...], scores: list[float]) -> DataFrame:
    """(depth, mean_f1, is_best): the best is the highest score, ties to the smaller depth."""
    best = max(range(len(depths)), key=lambda i: (scores[i], -depths[i]))
    rows = [(int(d), float(s), i == best) for i, (d, s) in enumerate(zip(depths, scores))]
    return spark.createDataFrame(rows, "depth int, mean_f1 double, is_best boolean")


@dataclass
class TreeNode:
    node_id: int
    parent_id: int | None
    depth: int
    feature_idx: int | None
    threshold: float | None
    is_leaf: bool
    prediction: float
    n_rows: int
    n_delayed: int
    went_left: bool | None  # side of the parent this node hangs on


def tree_nodes(spark: SparkSession, model_path: str) -> list[TreeNode]:
    """Nodes of a saved tree (its persisted node table), with parents and depths.

    The table has one row per node, at most 2^(depth+1)-1 of them, so it is
    read to the driver.  Counts are the training rows that reached each node.
    """
    rows = spark.read.parquet(f"{model_path}/data").select(
        "id", "prediction", "impurityStats", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("feature"), F.col("split.leftCategoriesOrThreshold").alias("thr"),
        F.col("split.numCategories").alias("categories"),
    ).collect()
    if any(r["leftChild"] >= 0 and r["categories"] is not None and r["categories"] > 0 for r in rows):
        # Vectors carrying nominal metadata give category-set splits, not thresholds.
        raise ValueError("tree has categorical splits; train on vectors without nominal metadata")
    by_id = {r["id"]: r for r in rows}
    parent: dict[int, tuple[int, bool]] = {}
    for r in rows:
        if r["leftChild"] >= 0:
            parent[r["leftChild"]] = (r["id"], True)
            parent[r["rightChild"]] = (r["id"], False)
    nodes = []
    for r in rows:
        depth, at = 0, r["id"]
        while at in parent:
            at = parent[at][0]
            depth += 1
        leaf = r["leftChild"] < 0
        stats = list(r["impurityStats"]) + [0.0, 0.0]
        nodes.append(TreeNode(
            node_id=int(r["id"]), parent_id=parent.get(r["id"], (None,))[0], depth=depth,
            feature_idx=None if leaf else int(r["feature"]), threshold=None if leaf else float(r["thr"][0]),
            is_leaf=leaf, prediction=float(r["prediction"]), n_rows=int(round(stats[0] + stats[1])),
            n_delayed=int(round(stats[1])), went_left=parent[r["id"]][1] if r["id"] in parent else None,
        ))
    assert len(nodes) == len(by_id)
    return sorted(nodes, key=lambda n: n.node_id)


def node_table(spark: SparkSession, nodes: list[TreeNode]) -> DataFrame:
    """Training node table: ids, structure, split and training counts."""
    rows = [(n.node_id, n.parent_id, n.depth, n.feature_idx, n.threshold, n.is_leaf, n.prediction,
             n.n_rows, n.n_delayed) for n in nodes]
    return spark.createDataFrame(rows, "node_id int, parent_id int, depth int, feature_idx int, threshold double, "
                                       "is_leaf boolean, prediction double, n_rows bigint, n_delayed bigint")


def _number(x: float) -> str:
    return repr(float(x))


def leaf_of(nodes: list[TreeNode], features: Column, max_depth: int | None = None) -> Column:
    """The id of the leaf a feature array falls into, as one nested CASE expression.

    Each row is routed with at most depth comparisons, exactly as the tree
    routes it: left when the slot's value is at or below the threshold.
    With `max_depth`, routing stops at that depth, as if the tree had been
    grown no deeper.
    """
    children: dict[int, list[TreeNode]] = {}
    for n in nodes:
        if n.parent_id is not None:
            children.setdefault(n.parent_id, []).append(n)

    def route(n: TreeNode) -> Column:
        if n.is_leaf or (max_depth is not None and n.depth >= max_depth):
            return F.lit(n.node_id)
        left = next(c for c in children[n.node_id] if c.went_left)
        right = next(c for c in children[n.node_id] if not c.went_left)
        return F.when(features[n.feature_idx] <= F.lit(n.threshold), route(left)).otherwise(route(right))

    root = next(n for n in nodes if n.parent_id is None)
    return route(root)


def rule_table(spark: SparkSession, nodes: list[TreeNode], names: dict[int, str], first_numeric: int,
               scored: DataFrame) -> DataFrame:
    """Readable rules per node, counted over `scored` rows (label, features array).

    A node's condition is the test from its parent ('dist <= 812.5',
    'carrier_encoded_XY = 0') and its rule the AND of the conditions from the
    root.  Rows are routed to leaves in one pass and counted per leaf; a
    node's counts are the sums over the leaves below it (a table of at most
    nodes x depth pairs built from the model).
    """
    by_id = {n.node_id: n for n in nodes}
    text: dict[int, str | None] = {}
    for n in nodes:
        if n.parent_id is None:
            text[n.node_id] = None
            continue
        p = by_id[n.parent_id]
        name = names.get(p.feature_idx, f"feature_{p.feature_idx}")
        if p.feature_idx < first_numeric:
            text[n.node_id] = f"{name} = {0 if n.went_left else 1}"
        else:
            text[n.node_id] = f"{name} {'<=' if n.went_left else '>'} {_number(p.threshold)}"

    def ancestors(node_id: int) -> list[int]:
        chain = [node_id]
        while by_id[chain[-1]].parent_id is not None:
            chain.append(by_id[chain[-1]].parent_id)
        return chain

    def rule_of(node_id: int) -> str | None:
        parts = [text[a] for a in reversed(ancestors(node_id)) if text[a] is not None]
        return " AND ".join(parts) if parts else None

    info = spark.createDataFrame(
        [(n.node_id, n.parent_id, n.depth, text[n.node_id], rule_of(n.node_id), n.is_leaf, n.prediction)
         for n in nodes],
        "node_id int, parent_id int, depth int, condition string, rule string, is_leaf boolean, prediction double")
    under = spark.createDataFrame([(a, n.node_id) for n in nodes if n.is_leaf for a in ancestors(n.node_id)],
                                  "node_id int, leaf int")
    per_leaf = scored.select(leaf_of(nodes, F.col("features")).cast("int").alias("leaf"), "label").groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1.0).alias("n_delayed"))
    per_node = under.join(per_leaf, "leaf").groupBy("node_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_delayed").alias("n_delayed"))
    return info.join(per_node, "node_id", "left").select(
        "node_id", "parent_id", "depth", "condition", "rule", "is_leaf", "prediction",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_delayed", F.lit(0)).cast("bigint").alias("n_delayed"))


def _impurity(n: int, delayed: int) -> float:
    return 1.0 - (delayed / n) ** 2 - ((n - delayed) / n) ** 2 if n else 0.0


def field_importance(spark: SparkSession, nodes: list[TreeNode], sizes: dict[str, int]) -> DataFrame:
    """rank, feature, importance and n_splits of each input field; slots of a one-hot block count for their column.

    A split contributes its training rows times the impurity it removes. Only the
    tree's node table (at most 127 nodes at depth 6) is worked on here.
    """
    fields = [c for c in VECTOR_BLOCKS for _ in range(sizes[c])] + list(NUMERIC_FEATURES)
    gains, splits = dict.fromkeys(VECTOR_BLOCKS + NUMERIC_FEATURES, 0.0), dict.fromkeys(VECTOR_BLOCKS + NUMERIC_FEATURES, 0)
    for node in nodes:
        if not node.is_leaf:
            below = sum(c.n_rows * _impurity(c.n_rows, c.n_delayed) for c in nodes if c.parent_id == node.node_id)
            gains[fields[node.feature_idx]] += max(node.n_rows * _impurity(node.n_rows, node.n_delayed) - below, 0.0)
            splits[fields[node.feature_idx]] += 1
    total = sum(gains.values())
    shares = {name: gain / total if total else 0.0 for name, gain in gains.items()}
    ranked = sorted(shares, key=lambda name: (-shares[name], name))
    return spark.createDataFrame([(i, name, shares[name], splits[name]) for i, name in enumerate(ranked, 1)],
                                 "rank int, feature string, importance double, n_splits bigint")


def alarm_thresholds(spark: SparkSession, nodes: list[TreeNode], scored: DataFrame) -> DataFrame:
    """Flagged and caught rows, precision, recall and weighted F1 when rows from each score up are flagged.

    A row's score is the delayed share of the training rows in its leaf, so there are at most as many
    scores as leaves, and the rows are counted per score before anything is ordered.
    """
    leaves = spark.createDataFrame([(n.node_id, n.n_delayed / n.n_rows) for n in nodes if n.is_leaf], "leaf int, threshold double")
    per_leaf = scored.groupBy(leaf_of(nodes, F.col("features")).cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("d"))
    per_score = per_leaf.join(F.broadcast(leaves), "leaf").groupBy("threshold").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    down, whole = Window.orderBy(F.desc("threshold")), Window.partitionBy()
    c = F.col
    sums = per_score.select("threshold", F.sum("n").over(down).alias("n_flagged"), F.sum("d").over(down).alias("n_caught"),
                            F.sum("n").over(whole).alias("n"), F.sum("d").over(whole).alias("d"))
    passed = c("n") - c("n_flagged")  # rows not flagged
    late = F.when(c("d") > 0, c("d") / c("n") * (2.0 * c("n_caught") / (c("d") + c("n_flagged")))).otherwise(0.0)
    timely = c("n") - c("d")
    on_time = F.when(timely > 0, timely / c("n") * (2.0 * (passed - c("d") + c("n_caught")) / (timely + passed))).otherwise(0.0)
    measured = sums.select("threshold", "n_flagged", "n_caught", (c("n_caught") / c("n_flagged")).alias("precision"),
                           F.when(c("d") > 0, c("n_caught") / c("d")).alias("recall"), (on_time + late).alias("weighted_f1"))
    best = F.row_number().over(Window.orderBy(F.desc("weighted_f1"), F.desc("threshold"))) == 1
    return measured.withColumn("is_best", best)


def score(model: DecisionTreeClassificationModel, vectors: DataFrame) -> DataFrame:
    """Adds `prediction` (0.0 or 1.0) to rows holding `features_vec`."""
    return model.transform(vectors).drop("rawPrediction", "probability")


def f1_report(scored: DataFrame) -> DataFrame:
    """n, label-weighted F1 of the predictions, and that of always predicting 0.0."""
    lab, pred = F.col("label"), F.col("prediction")
    s = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lab == 0.0).alias("s0"), F.count_if(lab == 1.0).alias("s1"),
        F.count_if(pred == 0.0).alias("p0"), F.count_if(pred == 1.0).alias("p1"),
        F.count_if((lab == 0.0) & (pred == 0.0)).alias("t0"), F.count_if((lab == 1.0) & (pred == 1.0)).alias("t1"),
    )
    n = F.col("n").cast("double")

    def part(s_c: str, p_c: Column, t_c: Column) -> Column:
        sc = F.col(s_c).cast("double")
        return F.when(sc > 0, sc / n * (2.0 * t_c.cast("double") / (sc + p_c.cast("double")))).otherwise(0.0)

    weighted = part("s0", F.col("p0"), F.col("t0")) + part("s1", F.col("p1"), F.col("t1"))
    baseline = part("s0", F.col("n"), F.col("s0"))
    return s.select(F.col("n").cast("bigint").alias("n"),
                    F.when(n > 0, weighted).alias("weighted_f1"), F.when(n > 0, baseline).alias("baseline_f1"))


def confusion(scored: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair."""
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
