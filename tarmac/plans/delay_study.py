"""The flight-delay study: label, rebalance, encode, tune a tree, score, explain.

`run_study` is the whole job.  It parses the landing lines once into a
Parquet table of flights (so later passes read columns, not JSON), exports
the merged CSV, writes the exploration reports, learns the vocabularies once
on the downsample, cross-validates the tree depth over hash folds on a
written table of feature vectors, saves the tuned model with its
vocabularies, scores the test period and writes the rule table.

Finished studies are recorded in a table in the shared folder. The per-step jobs
below reuse the newest study of the same landing files, also one of an earlier
session, or run the study first.
"""

from __future__ import annotations

import contextlib
import logging
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import explore, features, tree
from tarmac.operators.sampling import (
    CATEGORICAL,
    downsample,
    eligible,
    eligible_condition,
    keep_condition,
    with_fold,
    with_label,
)
from tarmac.plans.flight_reports import TEST, TRAIN, flight_lines
from tarmac.session import new_run_dir, read_if_written, shared_root, work_root
from tarmac.sources.flight_json import FIELD_NAMES, flight_records
from tarmac.sources.sinks import write_csv

_STUDY_RECORD = "folder string, files string, path string, finished timestamp"
log = logging.getLogger("tarmac.delay_study")


@contextlib.contextmanager
def _step(name: str):
    start = time.monotonic()
    yield
    log.info("%s took %.2fs", name, time.monotonic() - start)


@dataclass
class DelayModel:
    """The fitted recipe: vocabularies, feature layout and tuned tree, applied alike to any period.

    Training and scoring rows go through the same steps (label, eligibility,
    category indexes from the training vocabulary, one-hot blocks, assembled
    vector, tree), so a saved model scores new files exactly as it was
    trained.
    """

    path: str
    model: DecisionTreeClassificationModel
    dictionary: DataFrame
    sizes: dict[str, int]

    def vectors(self, flights: DataFrame) -> DataFrame:
        """Scorable rows of `flights` with label, feature array and ML vector."""
        return tree.with_vector(scorable(flights, self.dictionary, self.sizes))

    def transform(self, flights: DataFrame) -> DataFrame:
        """Scorable rows of `flights` with their prediction."""
        return tree.score(self.model, self.vectors(flights))

    @property
    def tree_path(self) -> str:
        return f"{self.path}/tree"

    @property
    def first_numeric(self) -> int:
        return sum(self.sizes.values())


def materialize_flights(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Parse landing lines once into a Parquet table partitioned by period."""
    flight_records(lines).write.mode("errorifexists").partitionBy("period").parquet(path)
    return spark.read.parquet(path)


def training_vectors(downsampled: DataFrame, dictionary: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Downsampled rows with their fold, category indexes and feature array."""
    indexed = features.index_categories(with_fold(downsampled), dictionary)
    return indexed.withColumn("features", features.assembled_features(sizes))


def scorable(test: DataFrame, dictionary: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Eligible test rows whose categories are all in the vocabulary, with features."""
    indexed = features.index_categories(eligible(with_label(test)), dictionary)
    return indexed.withColumn("features", features.assembled_features(sizes))


def unscorable(test: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Test rows that cannot be scored, with a reason: 'ineligible' or 'unseen_category'."""
    indexed = features.index_categories(with_label(test), dictionary, how="left")
    seen = F.lit(True)
    for c in CATEGORICAL:
        seen = seen & F.col(f"{c}_indexed").isNotNull()
    reason = F.when(~eligible_condition(), F.lit("ineligible")).when(~seen, F.lit("unseen_category"))
    return indexed.select("file", "line_no", "_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def fit_delay_model(spark: SparkSession, train: DataFrame, path: str) -> tuple[DelayModel, DataFrame]:
    """Learn vocabularies on the downsample, tune the depth, refit and save.

    Returns the model and the depth table (depth, mean_f1, is_best).
    """
    ds = downsample(train)
    with _step("vocabulary"):
        features.category_dictionary(ds).write.mode("errorifexists").parquet(f"{path}/vocabulary")
        dictionary = spark.read.parquet(f"{path}/vocabulary")
        sizes = features.vocabulary_sizes(dictionary)
    # The vectors are written once and read back: ten tree fits then scan a
    # compact table instead of recomputing parsing, sampling and joins.
    with _step("training vectors"):
        training_vectors(ds, dictionary, sizes).select("file", "line_no", "_id", "fold", "label", "features") \
            .write.mode("errorifexists").parquet(f"{path}/train_vectors")
    table = spark.read.parquet(f"{path}/train_vectors").select("fold", "label", "features")
    vectors = tree.training_rows(table).persist(StorageLevel.MEMORY_AND_DISK)
    with _step("cross-validation"):
        scores, best = tree.cross_validate(vectors)
    vectors.unpersist()
    best.write().save(f"{path}/tree")
    depths = tree.depth_table(spark, tree.DEPTH_GRID, scores)
    depths.write.mode("errorifexists").parquet(f"{path}/depths")
    return DelayModel(path, best, dictionary, sizes), spark.read.parquet(f"{path}/depths")


def load_delay_model(spark: SparkSession, path: str) -> DelayModel:
    """A model saved by `fit_delay_model` (tree and vocabularies); nothing is refitted."""
    dictionary = spark.read.parquet(f"{path}/vocabulary")
    model = DecisionTreeClassificationModel.load(f"{path}/tree")
    return DelayModel(path, model, dictionary, features.vocabulary_sizes(dictionary))


def score_flights(dm: DelayModel, test: DataFrame) -> DataFrame:
    """file, line_no, _id, carrier, label, prediction, features for every scorable row."""
    return dm.transform(test).select("file", "line_no", "_id", "carrier", "label", "prediction", "features")


def rules(spark: SparkSession, dm: DelayModel, scored: DataFrame) -> DataFrame:
    """The tree's rules counted over scored rows (see `tree.rule_table`)."""
    nodes = tree.tree_nodes(spark, dm.tree_path)
    used = sorted({n.feature_idx for n in nodes if n.feature_idx is not None})
    names_df = features.feature_dictionary(spark, dm.dictionary, dm.sizes)
    names = {r["idx"]: r["name"] for r in names_df.where(F.col("idx").isin(used)).collect()}
    return tree.rule_table(spark, nodes, names, dm.first_numeric, scored)


def study_counts(train: DataFrame) -> DataFrame:
    """n_train, n_eligible, n_downsampled and n_delayed in one pass."""
    labelled = with_label(train)
    elig = eligible_condition()
    kept = elig & keep_condition()
    return labelled.agg(
        F.count(F.lit(1)).alias("n_train"), F.count_if(elig).alias("n_eligible"),
        F.count_if(kept).alias("n_downsampled"), F.count_if(kept & (F.col("label") == 1.0)).alias("n_delayed"),
    )


def run_study(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """The whole study over landing lines, writing everything under `out`; returns the summary row."""
    with _step("parse flights"):
        fl = materialize_flights(spark, lines, f"{out}/flights")
    train, test = fl.where(F.col("period") == TRAIN), fl.where(F.col("period") == TEST)
    with _step("export csv"):
        write_csv(train.select(*FIELD_NAMES).unionAll(test.select(*FIELD_NAMES)), f"{out}/csv-flights")
    reports = {
        "describe": explore.describe_columns(train),
        "top_delays": explore.top_delays(train),
        "top_delays_sql": explore.top_delays_sql(spark, train),
        "avg_delay_by_carrier": explore.avg_delay_by_carrier(train),
        "delay_count_by_carrier": explore.delay_count_by_carrier(train),
    }
    with _step("exploration reports"):
        for name, df in reports.items():
            df.write.mode("errorifexists").parquet(f"{out}/reports/{name}")
    with _step("fit model"):
        dm, depths = fit_delay_model(spark, train, f"{out}/model")
    with _step("score test set"):
        score_flights(dm, test).write.mode("errorifexists").parquet(f"{out}/scored")
        scored = spark.read.parquet(f"{out}/scored")
    with _step("rule table"):
        rules(spark, dm, scored).write.mode("errorifexists").parquet(f"{out}/reports/tree_rules")
    with _step("summary"):
        f1 = tree.f1_report(scored).first()
        best_depth = depths.where("is_best").first()["depth"]
        summary = study_counts(train).select(
            F.col("n_train").cast("bigint"), F.col("n_eligible").cast("bigint"),
            F.col("n_downsampled").cast("bigint"), F.col("n_delayed").cast("bigint"),
            F.lit(int(best_depth)).alias("best_depth"), F.lit(int(f1["n"])).cast("bigint").alias("n_scored"),
            F.lit(f1["weighted_f1"]).cast("double").alias("weighted_f1"),
        )
        summary.write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def _landed_files(spark: SparkSession, folder: str) -> str:
    """Fingerprint of the landing files by path, size and time of change; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/flight_lines.parquet")
    key = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count(F.lit(1)), F.sum(key)).first()
    return f"{n}:{total}"


def _studies(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/finished-delay-studies"


def _run_recorded(spark: SparkSession, folder: str, files: str) -> tuple[str, DataFrame]:
    """Run a study of `folder` and record its folder and the files it was trained on."""
    out = new_run_dir(spark, "delay-study")
    summary = run_study(spark, flight_lines(spark, folder), out)
    record = spark.createDataFrame([(folder.rstrip("/"), files, out)], "folder string, files string, path string").withColumn("finished", F.current_timestamp())
    record.coalesce(1).write.mode("append").parquet(_studies(spark))
    return out, summary


def _newest_study(spark: SparkSession, condition: Column) -> str | None:
    studies = read_if_written(spark, _studies(spark), _STUDY_RECORD)
    newest = None if studies is None else studies.where(condition).orderBy(F.desc("finished")).first()
    return newest and newest["path"]


def study_for(spark: SparkSession, folder: str) -> str:
    """Folder of the newest finished study of the landing files in `folder`, running one if there is none."""
    files = _landed_files(spark, folder)
    return _newest_study(spark, F.col("files") == files) or _run_recorded(spark, folder, files)[0]


def saved_model(spark: SparkSession, folder: str) -> str:
    """Path of the model that the newest study of `folder` saved, whatever has landed since.

    Scoring jobs use it, so that new files are scored and never trained on. A study runs only if none was ever finished.
    """
    return (_newest_study(spark, F.col("folder") == folder.rstrip("/")) or study_for(spark, folder)) + "/model"


# Jobs over one folder of landing tables -------------------------------------------------

def flight_delay_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole study on `folder` and return its summary row."""
    return _run_recorded(spark, folder, _landed_files(spark, folder))[1]


def _study(spark: SparkSession, folder: str) -> tuple[str, DelayModel]:
    out = study_for(spark, folder)
    return out, load_delay_model(spark, f"{out}/model")


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return flight_records(flight_lines(spark, folder)).where(F.col("period") == TRAIN)


def _test(spark: SparkSession, folder: str) -> DataFrame:
    return flight_records(flight_lines(spark, folder)).where(F.col("period") == TEST)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per delay label (0.0, 1.0 or NULL), before ('all') and after ('downsampled') rebalancing.

    One pass counts rows per (label, kept by the downsample); both stages
    are read off those few counts.
    """
    labelled = with_label(_train(spark, folder))
    kept = F.coalesce(eligible_condition() & keep_condition(), F.lit(False))
    counts = labelled.groupBy("label", kept.alias("kept")).agg(F.count(F.lit(1)).alias("n"))
    every = counts.groupBy("label").agg(F.sum("n").alias("n")).select(
        F.lit("all").alias("stage"), F.col("label").alias("delayed"), F.col("n").cast("bigint").alias("n"))
    rebalanced = counts.where("kept").select(
        F.lit("downsampled").alias("stage"), F.col("label").alias("delayed"), F.col("n").cast("bigint").alias("n"))
    return every.unionByName(rebalanced)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each label's share of its stage in percent, rounded half-to-even to 2 places; a missing label has no row."""
    return explore.class_balance(class_counts(spark, folder))


def sample_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """The downsample: eligible training rows, every delayed one and 29% of on-time ones by keyed hash."""
    return downsample(_train(spark, folder)).select("file", "line_no", "_id", "label")


def hash_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validation fold (0, 1 or 2) of each downsampled row, from a keyed hash of its flight id."""
    return with_fold(downsample(_train(spark, folder))).select("file", "line_no", "fold")


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of carrier, origin, dest and dofW in the downsample, NULL counted as a value."""
    return explore.column_cardinality(downsample(_train(spark, folder)), CATEGORICAL)


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary learned on the downsample: (column, value, idx, n), idx by frequency then byte order."""
    return features.category_dictionary(downsample(_train(spark, folder)))


def _vocabulary(spark: SparkSession, folder: str):
    """The downsample and its vocabulary, both checkpointed (parsed once, lineage cut), and sizes."""
    work_root(spark)  # checkpoints go to the session's shared checkpoint folder
    ds = downsample(_train(spark, folder)).checkpoint()
    dictionary = features.category_dictionary(ds).checkpoint()
    return ds, dictionary, features.vocabulary_sizes(dictionary)


def string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each downsampled row's four category indexes (as doubles) from the vocabulary."""
    ds, dictionary, _ = _vocabulary(spark, folder)
    return features.index_categories(ds, dictionary).select(
        "file", "line_no", *[f"{c}_indexed" for c in CATEGORICAL])


def _one_hot(spark: SparkSession, folder: str, drop_last: bool) -> DataFrame:
    ds, dictionary, sizes = _vocabulary(spark, folder)
    indexed = features.index_categories(ds, dictionary)
    return indexed.select("file", "line_no", *[
        features.one_hot(F.col(f"{c}_indexed"), sizes[c], drop_last).alias(f"{c}_encoded") for c in CATEGORICAL])


def one_hot_drop_last(spark: SparkSession, folder: str) -> DataFrame:
    """Each downsampled row's categories as indicator arrays of k-1 slots (the last category all zeros)."""
    return _one_hot(spark, folder, True)


def one_hot_full(spark: SparkSession, folder: str) -> DataFrame:
    """Each downsampled row's categories as indicator arrays of k slots, the form the model uses."""
    return _one_hot(spark, folder, False)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each downsampled row's label and feature array: carrier, dest, origin, dofW blocks, then 5 numbers."""
    ds, dictionary, sizes = _vocabulary(spark, folder)
    return training_vectors(ds, dictionary, sizes).select("file", "line_no", "label", "features")


def feature_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The name of every feature slot, in vector order."""
    _, dictionary, sizes = _vocabulary(spark, folder)
    return features.feature_dictionary(spark, dictionary, sizes)


def unseen_test_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Test values outside the training vocabulary, per column, with their row counts."""
    _, dictionary, _ = _vocabulary(spark, folder)
    test = eligible(with_label(_test(spark, folder)))
    stacked = test.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), features.category_text(c).alias("value")) for c in CATEGORICAL
    ])).alias("kv")).select("kv.*")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(dictionary.select("column", "value"), ["column", "value"], "left_anti")


def test_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Scorable test rows (eligible, all categories known) with label and feature array from the training recipe."""
    _, dictionary, sizes = _vocabulary(spark, folder)
    return scorable(_test(spark, folder), dictionary, sizes).select("file", "line_no", "label", "features")


def tree_root_split(spark: SparkSession, folder: str) -> DataFrame:
    """The best first split of the downsample by exhaustive Gini search over every slot and threshold."""
    ds, dictionary, sizes = _vocabulary(spark, folder)
    indexed = features.index_categories(ds, dictionary)
    names = features.feature_dictionary(spark, dictionary, sizes)
    return tree.root_split(indexed, sizes, names)


def train_decision_tree(spark: SparkSession, folder: str, depth: int = tree.MAX_DEPTH) -> DataFrame:
    """Fit one tree of `depth` on the downsample, save it, and return its node table."""
    ds, dictionary, sizes = _vocabulary(spark, folder)
    out = new_run_dir(spark, "delay-tree")
    training_vectors(ds, dictionary, sizes).select("label", "features").write.parquet(f"{out}/train_vectors")
    vectors = tree.training_rows(spark.read.parquet(f"{out}/train_vectors"))
    model = tree.tree_estimator(depth).fit(vectors)
    model.write().save(f"{out}/tree")
    return tree.node_table(spark, tree.tree_nodes(spark, f"{out}/tree"))


def cross_validate_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Mean three-fold weighted F1 for depths 4, 5 and 6, with the chosen depth marked."""
    out, _ = _study(spark, folder)
    return spark.read.parquet(f"{out}/model/depths")


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the tuned tree for every scorable test row."""
    out, _ = _study(spark, folder)
    return spark.read.parquet(f"{out}/scored").select("file", "line_no", "_id", "label", "prediction")


def delay_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The nine input fields ranked by how much their splits in the tuned tree separate delayed flights."""
    out, dm = _study(spark, folder)
    return tree.field_importance(spark, tree.tree_nodes(spark, dm.tree_path), dm.sizes)


def delay_alarm_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """What the tuned tree catches and flags wrongly on the test flights at every alarm threshold."""
    out, dm = _study(spark, folder)
    return tree.alarm_thresholds(spark, tree.tree_nodes(spark, dm.tree_path), spark.read.parquet(f"{out}/scored"))


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Label-weighted F1 of the tuned tree on the test rows, and that of always predicting on time."""
    out, _ = _study(spark, folder)
    return tree.f1_report(spark.read.parquet(f"{out}/scored"))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored test rows per (label, prediction) pair."""
    out, _ = _study(spark, folder)
    return tree.confusion(spark.read.parquet(f"{out}/scored"))


def tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned tree as readable rules, each counted over the scored test rows."""
    out, _ = _study(spark, folder)
    return spark.read.parquet(f"{out}/reports/tree_rules")


def batch_score(spark: SparkSession, lines: DataFrame, model_path: str, out: str) -> DataFrame:
    """Score test-period landing lines with a saved model; writes predictions and rejects.

    Returns the predictions read back from `out/predictions`; unscorable rows
    are written to `out/rejects` with a reason.  The model is not refitted.
    """
    dm = load_delay_model(spark, model_path)
    test = flight_records(lines).where(F.col("period") == TEST).persist(StorageLevel.MEMORY_AND_DISK)
    score_flights(dm, test).select("file", "line_no", "_id", "label", "prediction") \
        .write.mode("errorifexists").parquet(f"{out}/predictions")
    unscorable(test, dm.dictionary).write.mode("errorifexists").parquet(f"{out}/rejects")
    test.unpersist()
    return spark.read.parquet(f"{out}/predictions")


def scored_delay_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Actual versus predicted delay rate per carrier on the scored test period.

    A carrier whose predicted rate is far from its actual rate is one the
    tuned tree misjudges.
    """
    out, _ = _study(spark, folder)
    scored = spark.read.parquet(f"{out}/scored")
    return scored.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("label").alias("actual_rate"),
        F.avg("prediction").alias("predicted_rate"))


def flight_batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test files with the saved model and vocabularies; rejects are written beside the predictions."""
    return batch_score(spark, flight_lines(spark, folder), saved_model(spark, folder), new_run_dir(spark, "batch-scoring"))
