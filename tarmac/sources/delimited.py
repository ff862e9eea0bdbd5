"""Comma-separated landing lines split by position.

The photo feeds are not CSV: a line is split at every comma, with no quoting,
trimming or header handling, and every field stays text.  A header line is
data and a quoted pair holding a comma shifts the later fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POST_FIELDS = ("user_id", "photo_id", "filter_name", "likes")
TIME_FIELDS = ("photo_id", "created_dt")

DROP = "drop"
FAIL = "fail"


def _parts(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    # limit -1 keeps trailing empty fields, so "u,p,f," has four fields
    return F.split(line, ",", -1)


def post_reason() -> Column:
    """Why a post line is malformed, or NULL when it is well formed."""
    parts = _parts()
    return F.when(F.size(parts) < 4, F.lit("too_few_fields")).when(F.get(parts, 3) == "", F.lit("empty_likes"))


def time_reason() -> Column:
    """Why a photo-time line is malformed, or NULL when it is well formed."""
    parts = _parts()
    return F.when(F.size(parts) < 2, F.lit("too_few_fields")).when(F.get(parts, 1) == "", F.lit("empty_time"))


def post_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed post lines with a reason: file, line_no, reason, line."""
    return (
        lines.select("file", "line_no", "line", post_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("file", "line_no", "reason", "line")
    )


def time_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed photo-time lines with a reason: file, line_no, reason, line."""
    return (
        lines.select("file", "line_no", "line", time_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("file", "line_no", "reason", "line")
    )


def _checked(lines: DataFrame, reason: Column, mode: str, what: str) -> DataFrame:
    if mode == DROP:
        return lines.where(reason.isNull())
    if mode == FAIL:
        # Fails the job on the first malformed line it meets, inside the scan.
        return lines.where(
            F.when(reason.isNull(), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"malformed {what} line: "), reason, F.lit(" in "), F.col("file"),
                                       F.lit(":"), F.col("line_no").cast("string")))
            )
        )
    raise ValueError(f"mode must be '{DROP}' or '{FAIL}', not {mode!r}")


def parse_posts(lines: DataFrame, mode: str = FAIL, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed post lines as (user_id, photo_id, filter_name, likes) text.

    `mode` 'fail' raises on a malformed line; 'drop' leaves it out.
    """
    parts = _parts()
    checked = _checked(lines, post_reason(), mode, "post")
    return checked.select(*keep, *[F.get(parts, i).alias(n) for i, n in enumerate(POST_FIELDS)])


def parse_times(lines: DataFrame, mode: str = FAIL, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed photo-time lines as (photo_id, created_dt) text."""
    parts = _parts()
    checked = _checked(lines, time_reason(), mode, "photo time")
    return checked.select(*keep, *[F.get(parts, i).alias(n) for i, n in enumerate(TIME_FIELDS)])
