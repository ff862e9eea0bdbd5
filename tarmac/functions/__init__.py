"""Column expressions shared by the jobs; all run inside the JVM."""

from tarmac.functions.columns import (
    ascii_digits_value,
    delay_label,
    flight_date_from_id,
    hash_below,
    hash_cutoff,
    keyed_hash,
    landing_period,
    percent_of,
    valid_ymd_date,
)

__all__ = [
    "ascii_digits_value",
    "delay_label",
    "flight_date_from_id",
    "hash_below",
    "hash_cutoff",
    "keyed_hash",
    "landing_period",
    "percent_of",
    "valid_ymd_date",
]
