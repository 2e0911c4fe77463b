"""Column expressions shared by the operators."""

from tripzones.functions.casts import cast_nullable, cast_or_zero, zero_value
from tripzones.functions.timefn import (
    BUCKET_UNITS,
    bucket_width_micros,
    floor_time,
    month_text,
    parse_strict_time,
    to_utc_instant,
    utc_date,
    utc_hour,
    utc_micros,
)
from tripzones.functions.numbers import plain_number

__all__ = [
    "BUCKET_UNITS",
    "bucket_width_micros",
    "cast_nullable",
    "cast_or_zero",
    "floor_time",
    "month_text",
    "parse_strict_time",
    "plain_number",
    "to_utc_instant",
    "utc_date",
    "utc_hour",
    "utc_micros",
    "zero_value",
]
