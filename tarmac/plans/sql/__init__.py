"""Reference SQL (DuckDB dialect) stating what each job returns.

Each `<job>.sql` file holds the final SELECT of one job; it reads the shared
definitions of `_flights.sql` (parsed and labelled flights, the downsample
and its vocabulary), `_indexed.sql` (category indexes, one-hot arrays and
feature vectors of a row set) or `_photos.sql` (split photo lines).  The
tests run these statements in DuckDB over the same landing tables and
compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PHOTO_JOBS = {
    "photo_likes_join", "post_line_quarantine", "photo_time_quarantine", "orphan_photo_keys", "join_key_fanout",
    "likes_by_filter", "filter_share", "top_liked_photos", "posts_per_user", "likes_by_created_day", "photo_time_conflicts", "photo_catalog",
    "accounts_sharing_photos",
}
# Jobs over the feature vectors, and the rows they encode.
_VECTOR_ROWS = {
    "string_index": "downsample", "one_hot_drop_last": "downsample", "one_hot_full": "downsample",
    "assemble_features": "downsample", "tree_root_split": "downsample", "test_feature_vectors": "eligible_test",
}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def available() -> list[str]:
    """Jobs that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if not n.startswith("_"))
