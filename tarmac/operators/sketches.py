"""Heavy hitters in one pass with bounded memory, through Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, tolerance: float = 0.0005) -> DataFrame:
    """Keys with more than `share` of all non-NULL values, with counts estimated within tolerance*N: (key, est).

    The sketch tracks enough values for that error.  A key is reported when
    its estimate exceeds (share - tolerance)*N: every key above share*N is
    reported, and none below (share - 2*tolerance)*N.
    """
    least = share - tolerance
    tracked = 5 * math.ceil(1 / tolerance)
    found = df.select(F.col(column).cast("string").alias("key")).where("key IS NOT NULL").agg(
        F.expr(f"approx_top_k(key, {math.ceil(1 / least) + 1}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select("n", F.inline("top")).where(F.col("count") > F.col("n") * F.lit(least)).select(
        F.col("item").alias("key"), F.col("count").cast("bigint").alias("est"))
