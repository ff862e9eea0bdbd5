"""Photo jobs over the `post_lines` and `photo_time_lines` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import joins, photos, shared_photos
from tarmac.operators.sketches import heavy_hitters
from tarmac.session import new_run_dir, read_table, written
from tarmac.sources.delimited import DROP, FAIL, parse_posts, parse_times, post_quarantine, time_quarantine
from tarmac.sources.sinks import read_tsv, write_tsv

JOIN_COLUMNS = ["photo_id", "created_dt", "likes"]


def posts(spark: SparkSession, folder: str, mode: str = DROP, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed post lines split by position: user_id, photo_id, filter_name, likes."""
    return parse_posts(read_table(spark, folder, "post_lines"), mode, keep)


def times(spark: SparkSession, folder: str, mode: str = DROP) -> DataFrame:
    """Well-formed photo-time lines split by position: photo_id, created_dt."""
    return parse_times(read_table(spark, folder, "photo_time_lines"), mode)


def photo_join(post_rows: DataFrame, time_rows: DataFrame) -> DataFrame:
    """(photo_id, created_dt, likes) for every matching pair of lines, hot ids salted."""
    joined = joins.skew_join(post_rows, time_rows, "photo_id", row_id=["file", "line_no"])
    return joined.select(*JOIN_COLUMNS)


def join_to_tsv(spark: SparkSession, post_lines: DataFrame, time_lines: DataFrame, out: str,
                mode: str = FAIL) -> DataFrame:
    """Join the two feeds and write sorted tab-separated text to `out`; returns the written rows.

    `mode` 'fail' stops on the first malformed line; 'drop' leaves such lines out.
    """
    p = parse_posts(post_lines, mode, keep=("file", "line_no"))
    t = parse_times(time_lines, mode)
    write_tsv(photo_join(p, t), out, sort_by=["photo_id"])
    return read_tsv(spark, out, JOIN_COLUMNS)


def photo_likes_join(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The photo join in drop mode, written as TSV under a fresh folder."""
    out = out or f"{new_run_dir(spark, 'photo-join')}/joined.tsv"
    return join_to_tsv(spark, read_table(spark, folder, "post_lines"), read_table(spark, folder, "photo_time_lines"),
                       out, mode=DROP)


def post_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed post lines with a reason ('too_few_fields' or 'empty_likes'), written to a table of their own."""
    return written(post_quarantine(read_table(spark, folder, "post_lines")), "post-quarantine")


def photo_time_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed photo-time lines with a reason ('too_few_fields' or 'empty_time'), written to a table of their own."""
    return written(time_quarantine(read_table(spark, folder, "photo_time_lines")), "photo-time-quarantine")


def orphan_photo_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Photo ids present on only one side of the join, with that side's line count."""
    return joins.orphan_keys(posts(spark, folder), times(spark, folder))


def join_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The ten photo ids producing the most joined rows (posts x time lines)."""
    return joins.join_fanout(posts(spark, folder), times(spark, folder))


def likes_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and total numeric likes per filter name."""
    return photos.likes_by_filter(posts(spark, folder))


def filter_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each filter's share of all well-formed posts, in percent."""
    return photos.filter_share(posts(spark, folder))


def top_liked_photos(spark: SparkSession, folder: str) -> DataFrame:
    """The ten photos with the most numeric likes over all their posts."""
    return photos.top_liked_photos(posts(spark, folder))


def posts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most active users, with their distinct photo ids."""
    return photos.posts_per_user(posts(spark, folder))


def likes_by_created_day(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows and numeric likes per creation day, computed from per-key counts."""
    return photos.likes_by_created_day(posts(spark, folder), times(spark, folder))


def approx_distinct_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Exact posts and estimated distinct photo ids per filter (HyperLogLog++, about 1% error)."""
    return photos.approx_distinct_photos(posts(spark, folder))


def approx_heavy_posters(spark: SparkSession, folder: str) -> DataFrame:
    """Users above 1% of well-formed post lines, found with a bounded-memory sketch."""
    hh = heavy_hitters(posts(spark, folder), "user_id", share=0.01)
    return hh.withColumnRenamed("key", "user_id").withColumnRenamed("est", "est_posts")


def photo_time_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Photo ids with disagreeing creation times, to audit the time feed before the join."""
    return photos.time_conflicts(times(spark, folder))


def photo_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One record per photo: when it was created and its posts and likes, written to a table of its own."""
    return written(photos.photo_catalog(posts(spark, folder), times(spark, folder)), "photo-catalog")


def accounts_sharing_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts with at least three photos in common, to uncover reposting rings."""
    return shared_photos.sharing_pairs(shared_photos.user_photos(posts(spark, folder)))
