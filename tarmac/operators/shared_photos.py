"""Pairs of accounts that have several photos in common.

Comparing all accounts of every photo would grow with the square of a popular photo's accounts. Two accounts
with `least` photos in common also share one that is not among the `least` - 1 most popular photos of either.
So only the other photos, the telling ones, bring pairs together. The few popular ones are then looked up per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import skew_join
from tarmac.session import written


def user_photos(posts: DataFrame) -> DataFrame:
    """Each user's distinct photos, among ids of ASCII digits."""
    return posts.where(F.col("photo_id").rlike("^[0-9]+$")).select("user_id", "photo_id").distinct()


def sharing_pairs(owned: DataFrame, least: int = 3) -> DataFrame:
    """Pairs of users with at least `least` common photos: user_a, user_b (in byte order), n_shared, n_photos_a, n_photos_b.

    `owned` holds each user's photos once. `least` is 2 or more.
    """
    if least < 2:
        raise ValueError("least must be 2 or more")
    owned = written(owned.select("user_id", "photo_id"), "user-photos")
    users = F.count("*").alias("n_users")
    popularity = owned.groupBy("photo_id").agg(users).where("n_users > 1")
    shared = written(skew_join(owned, popularity, "photo_id", ["user_id"]), "shared-photos")

    # Spark keeps the first few rows of each user before the shuffle, so an account with many photos fills no task.
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("n_users"), F.desc("photo_id")))
    popular = shared.withColumn("rank", rank).where(F.col("rank") < least).groupBy("user_id").agg(
        F.collect_list("photo_id").alias("popular"), F.min(F.struct("n_users", "photo_id")).alias("last"))
    popular = written(popular.join(owned.groupBy("user_id").agg(F.count("*").alias("n_photos")), "user_id"), "popular-photos")
    telling = skew_join(shared, popular, "user_id", ["photo_id"]).where(
        (F.struct("n_users", "photo_id") < F.col("last"))).select("user_id", "photo_id")
    telling = written(telling, "telling-photos")

    a, b = telling.withColumnRenamed("user_id", "user_a"), telling.withColumnRenamed("user_id", "user_b")
    pairs = skew_join(a, b, "photo_id", ["user_a"]).where("user_a < user_b").groupBy("user_a", "user_b").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        mine = popular.select(*(F.col(c).alias(f"{name}_{side}") for c, name in (("user_id", "user"), ("popular", "popular"), ("n_photos", "n_photos"))))
        pairs = skew_join(pairs, mine, f"user_{side}", ["user_a", "user_b"])
    pairs = written(pairs.withColumn("n", F.col("n") + F.size(F.array_intersect("popular_a", "popular_b"))), "photo-pairs")

    # A photo popular for one of the two only is common to both if it is a telling one of the other.
    asks = [pairs.drop("n").withColumns({"photo_id": F.explode(F.array_except(f"popular_{x}", f"popular_{y}")), "user_id": F.col(f"user_{y}")})
            for x, y in (("a", "b"), ("b", "a"))]
    asked = asks[0].unionByName(asks[1]).withColumn("owned", F.struct("user_id", "photo_id"))
    found = skew_join(asked, telling.select(F.struct("user_id", "photo_id").alias("owned")), "owned", ["user_a", "user_b"])
    ids = ("user_a", "user_b", "n_photos_a", "n_photos_b")
    counted = pairs.select(*ids, "n").unionByName(found.select(*ids, F.lit(1).cast("bigint").alias("n")))
    result = counted.groupBy(*ids).agg(F.sum("n").alias("n_shared")).where(F.col("n_shared") >= least)
    return result.select("user_a", "user_b", "n_shared", "n_photos_a", "n_photos_b")
