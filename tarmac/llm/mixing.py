"""Mix document sources to target weights, with a cap on how often a source repeats.

Targets come from capped water-filling: the word budget is shared by weight, a
source whose share exceeds `max_epochs` times its own size is clamped there, and
its excess goes to the others by weight until no share is too large.

A source's target is met by whole repetitions of all its documents plus one
partial repetition: documents in the order of a seeded hash, up to the hash value
at which the words taken come closest to the target. That value is found from a
histogram of hash ranges, then exactly within one range, so no task ever sees all
documents of a source, and choosing documents needs no shuffle of their texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tarmac.llm.common import scratch_table, word_count
from tarmac.session import read_table

#: Hash keys have 63 bits; their top 16 bits name a range of the histogram.
RANGE_SHIFT = 47


def _source_key(source: Column) -> Column:
    """A join key for a source name; NULL is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _draw_key(id_: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_), 1)


def _weight(weights: Sequence[float] | Mapping[str, float]) -> Column:
    if isinstance(weights, Mapping):
        table = F.create_map(*(F.lit(x) for name, w in weights.items() for x in (name, float(w))))
        return F.coalesce(F.element_at(table, F.col("source")), F.lit(0.0))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (rank % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float] | Mapping[str, float],
                   share: float, max_epochs: float) -> DataFrame:
    """Target words per source by capped water-filling.

    `sizes` has one row per source (source, source_size). The windows below run
    over that one-row-per-source table only. Sorted by how soon they fill up, the
    clamped sources come first, so running sums give the final water level.
    """
    everything = Window.partitionBy()
    fill_order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    filled = F.coalesce(F.sum("cap").over(fill_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill_order.rowsBetween(0, Window.unboundedFollowing))
    weighted = sizes.withColumn("weight", _weight(weights))
    levels = (weighted.filter("weight > 0").withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("level", (budget - filled) / open_weight)
              .withColumn("place", F.row_number().over(fill_order)))
    first_open = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"),
                              F.struct("place", "level"))).over(everything)
    filled_up = levels.withColumn("target", F.coalesce(F.least("cap", first_open["level"] * F.col("weight")), "cap"))
    return (filled_up.select("source", "source_size", "target")
            .unionByName(weighted.filter("weight <= 0").select("source", "source_size", F.lit(0.0).alias("target"))))


def draw_plan(sized: DataFrame, weights: Sequence[float] | Mapping[str, float],
              share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """One row per source: its size and target, whole repetitions, and the hash value up to which one more is taken.

    `sized` has columns source, source_key, draw_key and size (words).
    """
    sizes = sized.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_epochs)
    targets = scratch_table(
        targets.withColumn("source_key", _source_key(F.col("source")))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")

    hash_range = F.shiftright("draw_key", RANGE_SHIFT)
    by_range = Window.partitionBy("source_key").orderBy("hash_range")
    histogram = sized.groupBy("source_key", hash_range.alias("hash_range")).agg(F.sum("size").alias("words"))
    edges = (histogram.withColumn("before", F.sum("words").over(by_range) - F.col("words"))
             .join(targets.select("source_key", "part"), "source_key")
             .filter((F.col("before") <= F.col("part")) & (F.col("part") < F.col("before") + F.col("words")))
             .select("source_key", "hash_range", (F.col("part") - F.col("before")).alias("left_over")))
    edges = scratch_table(edges, "mix-edges")
    by_key = Window.partitionBy("source_key").orderBy("draw_key")
    last = (sized.withColumn("hash_range", hash_range).join(edges, ["source_key", "hash_range"])
            .groupBy("source_key", "draw_key").agg(F.sum("size").alias("words"), F.first("left_over").alias("left_over"))
            .withColumn("upto", F.sum("words").over(by_key))
            .filter(2 * F.col("upto") - F.col("words") <= 2 * F.col("left_over"))
            .groupBy("source_key").agg(F.max("draw_key").alias("last_key")))
    cuts = edges.join(last, "source_key", "left").select(
        "source_key", F.coalesce("last_key", F.shiftleft("hash_range", RANGE_SHIFT) - 1).alias("cut"))
    return scratch_table(targets.join(cuts, "source_key", "left")
                         .select("source_key", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")),
                         "mix-plan")


def _repeats() -> Column:
    return F.col("whole") + F.when(F.col("draw_key") <= F.col("cut"), 1).otherwise(0)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return scratch_table(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        _source_key(F.col(source_col)).alias("source_key"), _draw_key(F.col(id_col), seed).alias("draw_key"),
        word_count(F.col(text_col)).alias("size")), "mix-sizes")


def mix(docs: DataFrame, weights: Sequence[float] | Mapping[str, float], share: float = 1.5, max_epochs: float = 2.0,
        seed: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of `docs`.

    `weights` maps source names to weights (sources not named are left out) or is a
    sequence dealt over the sources in code-point order. `share` is the size of the
    mix as a share of all words. Rows with the same id and source are taken together.
    A NULL source is a source; a NULL or empty text has no words and rides along with
    its neighbours in the draw. An empty table gives an empty mix.
    """
    plan = draw_plan(_sized(docs, id_col, text_col, source_col, seed), weights, share, max_epochs)
    keyed = docs.select(F.struct("*").alias("row"), _source_key(F.col(source_col)).alias("source_key"),
                        _draw_key(F.col(id_col), seed).alias("draw_key"))
    taken = keyed.join(plan, "source_key").filter(_repeats() > 0)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), _repeats().cast("int")))).select("row.*")


def mixed_source_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150% of all words takes from each document, sources weighing 5, 2, 1 in turn, at most two epochs.

    One row per document: doc_id, size, source_size, target (of its source) and taken (words, repeats counted).
    """
    sized = _sized(read_table(spark, folder, "documents"), "doc_id", "text", "source", seed=1)
    plan = draw_plan(sized, weights=(5, 2, 1), share=1.5, max_epochs=2.0)
    return sized.join(plan, "source_key", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * _repeats()).alias("taken"))
