"""Reusable column expressions, all built from Spark's own functions."""

from tessera.functions.columns import (
    band,
    int_key,
    parse_loose_time,
    parse_strict_time,
    safe_ratio,
    seconds_between,
    utc_date,
)

__all__ = [
    "band",
    "int_key",
    "parse_loose_time",
    "parse_strict_time",
    "safe_ratio",
    "seconds_between",
    "utc_date",
]
