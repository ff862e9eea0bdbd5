"""Reports over parsed photo posts and photo times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import ascii_digits_value, percent_of, valid_ymd_date


def _likes_sum():
    return F.coalesce(F.sum(ascii_digits_value("likes")), F.lit(0)).cast("bigint")


def likes_by_filter(posts: DataFrame) -> DataFrame:
    """Posts and total numeric likes per filter name (exact text)."""
    return posts.groupBy("filter_name").agg(F.count(F.lit(1)).alias("n_posts"), _likes_sum().alias("total_likes"))


def filter_share(posts: DataFrame) -> DataFrame:
    """Posts per filter and their share of all posts in percent (2 places, half-to-even).

    The total is a scalar subquery: Spark runs it once and inlines the value,
    with no cross join and no single-partition window.
    """
    total = posts.select(F.count(F.lit(1))).scalar()
    counts = posts.groupBy("filter_name").agg(F.count(F.lit(1)).alias("n_posts"))
    return counts.select("filter_name", "n_posts", percent_of(F.col("n_posts"), total).alias("pct"))


def _ranked(df: DataFrame, order: list, k: int, cols: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_liked_photos(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k photos with the most numeric likes over all their posts."""
    per_photo = posts.groupBy("photo_id").agg(_likes_sum().alias("total_likes"), F.count(F.lit(1)).alias("n_posts"))
    return _ranked(per_photo, [F.desc("total_likes"), F.asc("photo_id")], k,
                   ["photo_id", "total_likes", "n_posts"])


def posts_per_user(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the most post lines, with their distinct photo ids.

    Spark computes the distinct count in two aggregation steps keyed by
    (user, photo) first, which spreads a hot user's rows over many tasks.
    """
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"),
                                            F.count_distinct("photo_id").alias("n_photos"))
    return _ranked(per_user, [F.desc("n_posts"), F.asc("user_id")], k, ["user_id", "n_posts", "n_photos"])


def likes_by_created_day(posts: DataFrame, times: DataFrame) -> DataFrame:
    """Joined rows and numeric likes per creation day, without building the join.

    Each side is first reduced per photo id (and per day on the time side);
    a photo with p posts and t time lines on a day contributes p*t rows and
    t times its likes.  Hot photo ids therefore never fan out.
    """
    per_photo = posts.groupBy("photo_id").agg(F.count(F.lit(1)).alias("p"), _likes_sum().alias("likes"))
    per_day = times.select("photo_id", valid_ymd_date(F.substring("created_dt", 1, 10)).alias("created_day")) \
        .groupBy("photo_id", "created_day").agg(F.count(F.lit(1)).alias("t"))
    joined = per_photo.join(per_day, "photo_id")
    return joined.groupBy("created_day").agg(
        F.sum(F.col("p") * F.col("t")).cast("bigint").alias("n_rows"),
        F.sum(F.col("likes") * F.col("t")).cast("bigint").alias("total_likes"),
    )


def approx_distinct_photos(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact posts and a HyperLogLog++ estimate of distinct photo ids per filter."""
    return posts.groupBy("filter_name").agg(
        F.count(F.lit(1)).alias("n_posts"), F.approx_count_distinct("photo_id", rsd).alias("approx_photos")
    )


def time_conflicts(times: DataFrame) -> DataFrame:
    """Photo ids whose well-formed time lines carry more than one distinct time.

    Each such id multiplies its joined rows; listing them lets the feed be
    corrected before the join.
    """
    return times.groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("created_dt").alias("n_times"),
        F.min("created_dt").alias("first_time"), F.max("created_dt").alias("last_time"),
    ).where(F.col("n_times") >= 2)


#: Ways in which a creation time may be written, and how each becomes `yyyy-mm-dd hh:mm:ss`.
TIME_FORMS = (
    (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$", "$1 $2"),
    (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z$", "$1 $2"),
    (r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$", "$3-$2-$1 $4:00"),
    (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$", "$1 00:00:00"),
)


def readable_time(text: Column) -> Column:
    """The clock time that a creation time states, whatever its form; NULL when it is no real date and time."""
    trimmed = F.btrim(text, F.lit(" "))
    forms = [F.when(trimmed.rlike(form), F.regexp_replace(trimmed, form, plain)) for form, plain in TIME_FORMS]
    return F.coalesce(*forms).try_cast("timestamp_ntz")


def photo_catalog(posts: DataFrame, times: DataFrame) -> DataFrame:
    """One row per photo id of ASCII digits: earliest readable time, distinct times, posts and likes.

    Each side is reduced per photo before they meet, so several times never multiply a photo's posts.
    """
    numbered = F.col("photo_id").rlike("^[0-9]+$")
    liked = posts.where(numbered).groupBy("photo_id").agg(F.count("*").alias("n_posts"), _likes_sum().alias("total_likes"))
    created = times.where(numbered).groupBy("photo_id", readable_time(F.col("created_dt")).alias("time")).agg(F.lit(1).alias("one"))
    created = created.groupBy("photo_id").agg(F.min("time").alias("created_at"), F.count("time").alias("n_times"))
    return created.join(liked, "photo_id", "full_outer").select(
        "photo_id", "created_at", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_times", "n_posts", "total_likes")))
