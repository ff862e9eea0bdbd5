"""Score text quality with a sparse ensemble of readable rules.

Shallow trees are grown over text statistics. Every path from a root to a node is
a conjunctive rule ("symbol_share > 0.03 and words <= 80"). A logistic model with a
lasso penalty weighs the rules and drops most of them. The rest is compiled into
one Spark column expression, so scoring is plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tarmac.llm.common import fold, labelled_sample, logistic, scratch_table
from tarmac.session import read_table, spread

STATISTICS = ("words", "mean_word", "longest_word", "distinct_share", "repeat_share", "upper_share", "digit_share",
              "symbol_share", "mark_share", "stop_share", "line_words", "distinct_line_share")
#: Byte classes counted in a text, in the order of the *_share statistics from upper_share on.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~_=+{}[]\\", b"!?", b".,;:")
_CLASS_TABLE = np.array([[byte in group for group in CLASSES] for byte in range(256)], np.int64)


def _describe(text: str) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, raw = len(words), np.frombuffer(text.encode(), np.uint8)
    sizes = list(map(len, words))
    lines = [line for line in text.split("\n") if line.strip()]
    shares = np.bincount(raw, minlength=256) @ _CLASS_TABLE / sum(sizes)
    repeats = sum(map(str.__eq__, words, words[1:]))
    return (n, sum(sizes) / n, max(sizes), len(set(words)) / n, repeats / n, *shares.tolist(),
            n / len(lines), len(set(lines)) / len(lines))


def text_statistics(text: Column) -> Column:
    """A struct of STATISTICS of a text; all 0 for a NULL, empty or blank one."""
    def describe(texts: pa.Array) -> pa.Array:
        rows = np.array([_describe(x.as_py() or "") for x in texts], float).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], list(STATISTICS))

    return F.arrow_udf(describe, "struct<" + ",".join(f"{s}:double" for s in STATISTICS) + ">")(text)


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self, stats: str) -> Column:
        value = F.col(f"{stats}.{self.statistic}")
        return value > self.threshold if self.above else value <= self.threshold


Rule = frozenset[Condition]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; `score` is the probability of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, stats: str) -> Column:
        """The compiled model over a column of statistics."""
        margin = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            margin = margin + F.when(_holds(rule, stats), weight).otherwise(0.0)
        return logistic(margin)


def _holds(rule: Rule, stats: str) -> Column:
    conditions = [c.column(stats) for c in sorted(rule, key=lambda c: (c.statistic, c.above, c.threshold))]
    holds = conditions[0]
    for condition in conditions[1:]:
        holds = holds & condition
    return holds


def tree_rules(forest) -> list[Rule]:
    """Every distinct root-to-node path of a fitted forest."""
    rules: dict[Rule, None] = {}

    def walk(node, path: Rule) -> None:
        if path:
            rules[path] = None
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            name, threshold = STATISTICS[split.featureIndex()], split.threshold()
            walk(node.leftChild(), path | {Condition(name, False, threshold)})
            walk(node.rightChild(), path | {Condition(name, True, threshold)})

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), frozenset())
    return list(rules)


def fit_rules(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 1) -> RuleEnsemble:
    """Fit the ensemble to rows of (stats, label). Without both labels, the score is the smoothed share of label 1."""
    totals = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("ones")).first()
    if totals.ones in (0, totals.n):
        share = (totals.ones + 1) / (totals.n + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples.select("label", "stats.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(vectors)
    rules = tree_rules(forest)
    held = examples.select("label", array_to_vector(F.array(*(_holds(r, "stats").cast("double") for r in rules))).alias("features"))
    # The sample is bounded and small: two partitions keep the many short passes over it cheap.
    held = scratch_table(held.coalesce(2), "quality-rules")
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=30).fit(held)
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray()) if w}
    return RuleEnsemble(float(model.intercept), weights)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 20_000) -> RuleEnsemble:
    """Fit on at most `max_rows` labelled documents; `usable` may exclude ids (column `_id`) from training."""
    sample = labelled_sample(docs, labels, "quality", F.lit(True) if usable is None else usable, max_rows)
    examples = scratch_table(spread(sample).select("label", text_statistics(F.col("text")).alias("stats")), "quality-examples")
    return fit_rules(examples)


def reject_low_quality(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that score at least `threshold`, with their own columns, whatever their names.

    NULL and empty texts are scored like blank ones, repeated rows are judged alike, and an empty table stays empty.
    """
    scored = spread(docs).select(F.struct("*").alias("row"), text_statistics(F.col(text_col)).alias("stats"))
    return scored.filter(model.score("stats") >= threshold).select("row.*")


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1), predicted (1 from 0.7 on).

    Ids whose CRC-32 leaves remainder 2 modulo 4 are held out of training. Every row gets a score, also one
    with a NULL or empty text. An empty table gives an empty result.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels"), usable=fold(F.col("_id"), 4) != 2)
    stats = spread(docs).select("doc_id", text_statistics(F.col("text")).alias("stats"))
    scored = stats.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), model.score("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
