"""Prepare a training corpus: drop poor texts, exact and near copies, mix the sources, and tokenize.

`STAGES` lists the steps in order. Each takes (spark, docs, folder) and returns a
DataFrame, which `run` writes to the shared folder and reads again, so a step can be
repeated or inspected without the ones before it.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.llm import bpe, exact_dedup, mixing, near_dedup, quality
from tarmac.llm.common import scratch_table
from tarmac.session import read_table, spread


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that a classifier trained on the folder's `labels` rejects."""
    return quality.reject_low_quality(docs, quality.train(docs, read_table(spark, folder, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix sources weighing 5, 2, 1 in turn to 150% of all words; no document is taken more than twice."""
    return mixing.mix(docs, weights=(5, 2, 1), share=1.5, max_epochs=2.0)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids per document, and whether they decode to the text again. A NULL text has none."""
    texts = spread(docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")))
    encoded = bpe.round_trip(bpe.load(spark), texts)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
                          (F.col("decoded") == F.col("text")).alias("lossless"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", keep_one_copy),
    ("near_copies", keep_one_near_copy),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's `documents`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, folder), f"corpus-{name}")
    return docs
