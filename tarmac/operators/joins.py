"""The photo join and the key statistics that size it.

`skew_join` is an inner equi-join that stays balanced when a few keys hold a
large share of one side: keys above a share of the left side are found with
one grouped count (at most 1/share of them, so their list is broadcast
safely), their left rows are spread over salt values by the size of the key and their
right rows are copied once per salt value.  Every other key joins as usual
on salt 0.  Adaptive execution may still split large partitions further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOT_SHARE = 0.001  # a key holding more than this share of the left side is salted


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys holding more than `share` of the rows (at most 1/share of them), each with its number of salt values.

    A key gets as many salt values as it has shares, so no salt value holds more than one.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    # The total comes from the per-key counts, so Spark reuses their shuffle
    # instead of scanning the input again.
    total = counts.select(F.sum("_c")).scalar()
    return counts.where(F.col("_c") > total * F.lit(share)).select(
        F.col(key).alias("_hot_key"), F.ceil(F.col("_c") / (total * F.lit(share))).cast("int").alias("_hot"))


def skew_join(left: DataFrame, right: DataFrame, key: str, row_id: list[str], share: float = HOT_SHARE) -> DataFrame:
    """Inner equi-join on `key` with hot keys salted; returns all columns of both sides.

    `row_id` names left columns that identify a row, so each row's salt is
    fixed and a recomputed task sends it to the same place.
    """
    hot = F.broadcast(hot_keys(left, key, share))
    lh = left.join(hot, left[key] == hot["_hot_key"], "left").drop("_hot_key")
    salt = F.when(F.col("_hot").isNotNull(), F.pmod(F.xxhash64(*[F.col(c) for c in row_id]), F.col("_hot"))).otherwise(F.lit(0))
    lh = lh.withColumn("_salt", salt.cast("int")).drop("_hot")
    rh = right.join(hot, right[key] == hot["_hot_key"], "left").drop("_hot_key")
    copies = F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.col("_hot") - 1)).otherwise(F.array(F.lit(0)))
    rh = rh.withColumn("_salt", F.explode(copies)).drop("_hot")
    return lh.join(rh, [key, "_salt"], "inner").drop("_salt")


def key_counts(posts: DataFrame, times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines per photo id on each side (aggregated before any join)."""
    p = posts.groupBy("photo_id").agg(F.count(F.lit(1)).alias("n_posts"))
    t = times.groupBy("photo_id").agg(F.count(F.lit(1)).alias("n_times"))
    return p, t


def orphan_keys(posts: DataFrame, times: DataFrame) -> DataFrame:
    """Photo ids present on exactly one side, with that side's line count."""
    p, t = key_counts(posts, times)
    both = p.join(t, "photo_id", "full_outer")
    return both.where(F.col("n_posts").isNull() | F.col("n_times").isNull()).select(
        "photo_id",
        F.when(F.col("n_times").isNull(), F.lit("posts_only")).otherwise(F.lit("times_only")).alias("side"),
        F.coalesce("n_posts", "n_times").alias("n_lines"),
    )


def join_fanout(posts: DataFrame, times: DataFrame, k: int = 10) -> DataFrame:
    """The k ids producing the most joined rows (n_posts x n_times), ranked."""
    p, t = key_counts(posts, times)
    sized = p.join(t, "photo_id").withColumn("join_rows", F.col("n_posts") * F.col("n_times"))
    order = [F.desc("join_rows"), F.asc("photo_id")]
    top = sized.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "photo_id", "n_posts", "n_times", "join_rows")
