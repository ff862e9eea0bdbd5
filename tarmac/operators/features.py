"""Category vocabularies and the model's feature vector.

The vocabulary of each categorical column is learned once, from the training
downsample, as a small Spark table (column, value, idx, n): idx ranks values
by frequency, ties by value text in byte order.  Rows are indexed by joins
against it; Spark broadcasts it while it is small and shuffles otherwise.  One-hot slots and the assembled vector are
plain array expressions, turned into ML vectors only for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.sampling import CATEGORICAL, NUMERIC_FEATURES

# Blocks of the feature vector, in vector order: destination before origin.
VECTOR_BLOCKS = ("carrier", "dest", "origin", "dofW")


def category_text(column: str) -> Column:
    """A categorical column as exact text (integers in decimal)."""
    return F.col(column).cast("string")


def category_dictionary(df: DataFrame, columns: tuple[str, ...] = CATEGORICAL) -> DataFrame:
    """One row per (column, value) with its count `n` and frequency rank `idx` from 0."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), category_text(c).alias("value")) for c in columns]))
        .alias("kv")
    ).select("kv.column", "kv.value")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    return counts.select(
        "column", "value", (F.row_number().over(rank) - 1).cast("int").alias("idx"), "n"
    )


def vocabulary_sizes(dictionary: DataFrame, columns: tuple[str, ...] = CATEGORICAL) -> dict[str, int]:
    """Number of values per column (a handful of numbers)."""
    rows = dictionary.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()
    sizes = {c: 0 for c in columns}
    sizes.update({r["column"]: int(r["k"]) for r in rows})
    return sizes


def index_categories(df: DataFrame, dictionary: DataFrame, columns: tuple[str, ...] = CATEGORICAL,
                     how: str = "inner") -> DataFrame:
    """Adds `<column>_indexed` (double) for each column by lookup in the dictionary.

    `how='inner'` drops rows holding a value outside the vocabulary; 'left'
    keeps them with a NULL index.
    """
    out = df
    for c in columns:
        lookup = dictionary.where(F.col("column") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("idx").cast("double").alias(f"{c}_indexed")
        )
        out = out.join(lookup, category_text(c) == F.col(f"_v_{c}"), how).drop(f"_v_{c}")
    return out


def one_hot(index: Column, size: int, drop_last: bool = False) -> Column:
    """Indicator array of `size` slots (one fewer with `drop_last`) for an index column."""
    width = size - 1 if drop_last else size
    if width <= 0:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(i.cast("double") == index, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def assembled_features(sizes: dict[str, int]) -> Column:
    """The feature array: one-hot carrier, dest, origin, dofW, then five numbers."""
    blocks = [one_hot(F.col(f"{c}_indexed"), sizes[c]) for c in VECTOR_BLOCKS]
    numbers = F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])
    return F.concat(*blocks, numbers)


def block_offsets(sizes: dict[str, int]) -> dict[str, int]:
    """Position of each one-hot block's first slot in the feature array."""
    offsets, at = {}, 0
    for c in VECTOR_BLOCKS:
        offsets[c] = at
        at += sizes[c]
    return offsets


def feature_dictionary(spark: SparkSession, dictionary: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """(idx, name) for every slot of the feature array, in vector order."""
    offsets = block_offsets(sizes)
    offset = F.create_map(*[x for c in VECTOR_BLOCKS for x in (F.lit(c), F.lit(offsets[c]))])
    slots = dictionary.where(F.col("column").isin(*VECTOR_BLOCKS)).select(
        (F.element_at(offset, F.col("column")) + F.col("idx")).cast("int").alias("idx"),
        F.concat(F.col("column"), F.lit("_encoded_"), F.col("value")).alias("name"),
    )
    first_numeric = sum(sizes[c] for c in VECTOR_BLOCKS)
    numeric = spark.createDataFrame(
        [(first_numeric + i, c) for i, c in enumerate(NUMERIC_FEATURES)], "idx int, name string"
    )
    return slots.unionByName(numeric)
