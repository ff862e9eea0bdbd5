"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 4294967296  # 2**32: the keyed hash is an unsigned 32-bit number


def keyed_hash(salt: str, key: Column | str) -> Column:
    """Unsigned integer of the first 8 hex digits of MD5(salt + ':' + key).

    It depends only on the key text, never on partitioning or row order, so
    samples and folds drawn with it repeat exactly on any cluster size.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_cutoff(fraction: float) -> int:
    """Number of hash values kept for a keep probability `fraction`."""
    return math.floor(fraction * HASH_SPACE)


def hash_below(salt: str, key: Column | str, fraction: float) -> Column:
    """True for keys whose keyed hash falls in the kept `fraction` of the range."""
    return keyed_hash(salt, key) < F.lit(hash_cutoff(fraction))


def delay_label(depdelay: Column | str, threshold: float = 40.0) -> Column:
    """1.0 for a delay of `threshold` minutes or more, 0.0 below, NULL when unknown.

    NaN and NULL give NULL; +infinity is delayed and negative delays
    (early departures) are on time.
    """
    d = F.col(depdelay) if isinstance(depdelay, str) else depdelay
    return (
        F.when(d.isNull() | F.isnan(d), F.lit(None).cast("double"))
        .when(d >= F.lit(threshold), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def valid_ymd_date(text: Column) -> Column:
    """The DATE written as exactly `yyyy-mm-dd` in `text`, else NULL."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def flight_date_from_id(flight_id: Column | str) -> Column:
    """Flight date held in the second underscore-separated part of a flight id."""
    fid = F.col(flight_id) if isinstance(flight_id, str) else flight_id
    return valid_ymd_date(F.get(F.split(fid, "_"), 1))


def landing_period(file: Column | str) -> Column:
    """Period folder of a landing path `.../landing/flights/<period>/...`, NULL if absent."""
    f = F.col(file) if isinstance(file, str) else file
    p = F.regexp_extract(f, r"(?:^|/)landing/flights/([^/]+)/", 1)
    return F.when(p != "", p)


def ascii_digits_value(text: Column | str) -> Column:
    """Whole number written with ASCII digits only, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def percent_of(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half-to-even, NULL when whole is 0."""
    return F.bround(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), digits)
