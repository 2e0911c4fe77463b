"""Time handling that does not depend on the session time zone.

Trip files store wall-clock times without a zone (``timestamp_ntz``) or, for
2009-2010, as text. The project reads all of them as UTC. Converting through
microseconds since the epoch keeps every step exact and independent of
``spark.sql.session.timeZone``: an NTZ value's distance from the NTZ epoch is
its UTC epoch offset.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bucket widths in microseconds for the supported flooring units. Units longer
# than a day (week, month) have no fixed width and are rejected.
BUCKET_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "half-day": 43_200_000_000,
    "day": 86_400_000_000,
}

# Legacy text times: four-digit year and two-digit fields, seconds 00-59.
_STRICT_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def bucket_width_micros(unit: str) -> int:
    """Width of a flooring unit in microseconds; an unknown unit is an error."""
    key = unit.strip().lower().replace("_", "-")
    if key == "halfday":
        key = "half-day"
    if key not in BUCKET_UNITS:
        raise ValueError(
            f"unsupported time unit {unit!r}; use one of {', '.join(BUCKET_UNITS)}"
        )
    return BUCKET_UNITS[key]


def parse_strict_time(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``, else null.

    The text must match the form exactly (no blanks, two-digit fields) and name
    a real calendar date and time; ``2009-02-30 25:61:00``, ``NULL`` and empty
    text give null. One anchored match checks the form, one split yields the
    six fields, and ``try_make_timestamp_ntz`` rejects impossible dates and
    times; the fields are only cast once the form is known to be digits.
    """
    parts = F.split(col, "[- :]")
    field = [F.get(parts, i).cast("int") for i in range(6)]
    return F.when(
        col.rlike(_STRICT_TIME_RE),
        F.try_make_timestamp_ntz(field[0], field[1], field[2], field[3], field[4], field[5]),
    )


def _session_in_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "GMT", "Z")


def utc_micros(col: Column, dtype: T.DataType) -> Column:
    """Microseconds since 1970-01-01 00:00:00 UTC, reading wall clocks as UTC."""
    if isinstance(dtype, T.TimestampNTZType) and not _session_in_utc():
        # Field by field: differences of timestamps would pass through the session zone.
        minutes = (F.unix_date(col.cast("date")).cast("long") * 24 + F.hour(col)) * 60 + F.minute(col)
        return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("long")
    return F.unix_micros(to_utc_instant(col, dtype))


def to_utc_instant(col: Column, dtype: T.DataType) -> Column:
    """A ``timestamp`` instant for a wall-clock time read as UTC."""
    if isinstance(dtype, T.TimestampType):
        return col
    if isinstance(dtype, T.TimestampNTZType):
        # Spark reads wall clocks in the session's zone; the cast keeps the zone that holds when it is planned.
        return col.cast("timestamp") if _session_in_utc() else F.timestamp_micros(utc_micros(col, dtype))
    if isinstance(dtype, T.StringType):
        return F.when(col.rlike(_STRICT_TIME_RE), F.concat(col, F.lit("Z")).try_cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return to_utc_instant(col.cast("timestamp_ntz"), T.TimestampNTZType())
    raise TypeError(f"cannot read {dtype.simpleString()} as a time")


def floor_time(ts: Column, unit: str) -> Column:
    """Floor a ``timestamp`` to the start of its UTC bucket.

    The bucket start is the greatest multiple of the unit since the epoch that
    is not after the time, so flooring is the same in every session zone and
    ``half-day`` gives 00:00 and 12:00 buckets.
    """
    width = bucket_width_micros(unit)
    if width == 1:
        return ts
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    us = F.unix_micros(ts)
    day_us = F.lit(BUCKET_UNITS["day"])
    return F.date_from_unix_date(((us - F.pmod(us, day_us)) / day_us).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    us = F.unix_micros(ts)
    return (F.pmod(us, F.lit(BUCKET_UNITS["day"])) / F.lit(BUCKET_UNITS["hour"])).cast("int")


def month_text(ts: Column) -> Column:
    """The ``yyyy-MM`` UTC month of an instant."""
    return F.date_format(utc_date(ts), "yyyy-MM")
