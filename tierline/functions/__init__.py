"""Scalar column functions built from Spark's JVM-side expressions."""

from tierline.functions.columns import (
    date_key,
    full_name,
    interleave_bits,
    iso_weekday,
    month_start,
    null_safe_differs,
    ratio,
    round_half_up,
    word_capitalize,
)

__all__ = [
    "date_key",
    "full_name",
    "interleave_bits",
    "iso_weekday",
    "month_start",
    "null_safe_differs",
    "ratio",
    "round_half_up",
    "word_capitalize",
]
