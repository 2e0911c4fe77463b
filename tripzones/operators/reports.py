"""Data-quality reports over the raw trip tables.

Each report is one grouped pass over a table (or a union of the four), keyed
by service and source month, so Spark combines rows per partition before the
shuffle. Services in these reports are named by their table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.functions.timefn import BUCKET_UNITS, month_text, parse_strict_time, utc_micros
from tripzones.operators import records as R

# Pickup and drop-off time columns of each raw trip table.
TIME_COLUMNS = {
    "yellow_trips": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "yellow_legacy_trips": ("Trip_Pickup_DateTime", "Trip_Dropoff_DateTime"),
    "green_trips": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv_trips": ("pickup_datetime", "dropOff_datetime"),
}


def _times(df: DataFrame, service: str) -> DataFrame:
    """``service, source_month, pu_us, do_us`` (UTC microseconds, null when unreadable)."""
    pu, do = (R.resolve(df, c) for c in TIME_COLUMNS[service])
    month = R.resolve(df, "source_month")
    return df.select(
        F.lit(service).alias("service"),
        F.col(f"`{month}`").alias("source_month"),
        utc_micros(F.col(f"`{pu}`"), df.schema[pu].dataType).alias("pu_us"),
        utc_micros(F.col(f"`{do}`"), df.schema[do].dataType).alias("do_us"),
    )


def late_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose pickup month is before (late) or after (early) their file's month.

    ``max_lag_days`` is the largest whole number of days from a late pickup to
    the first instant of the source month.
    """
    day = F.lit(BUCKET_UNITS["day"])
    times = reduce(DataFrame.unionByName, [_times(df, s) for s, df in tables.items()])
    pickup_month = month_text(F.timestamp_micros(F.col("pu_us")))
    month_start = F.unix_date(F.try_to_date(F.concat(F.col("source_month"), F.lit("-01")), "yyyy-MM-dd")).cast("long") * day
    lag_us = month_start - F.col("pu_us")
    lag_days = ((lag_us - F.pmod(lag_us, day)) / day).cast("int")
    late = F.col("pu_us").isNotNull() & (pickup_month < F.col("source_month"))
    return times.groupBy("service", "source_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("pu_us").isNotNull() & (pickup_month > F.col("source_month"))).alias("early"),
        F.count_if(F.col("pu_us").isNull()).alias("untimed"),
        F.max(F.when(late, lag_days)).alias("max_lag_days"),
    )


def invalid_time_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of missing, reversed, zero-length and overlong (over 24 h) trips."""
    times = reduce(DataFrame.unionByName, [_times(df, s) for s, df in tables.items()])
    missing = F.col("pu_us").isNull() | F.col("do_us").isNull()
    diff = F.col("do_us") - F.col("pu_us")
    return times.groupBy("service", "source_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing"),
        F.count_if(~missing & (diff < 0)).alias("reversed"),
        F.count_if(~missing & (diff == 0)).alias("zero"),
        F.count_if(~missing & (diff > F.lit(BUCKET_UNITS["day"]))).alias("overlong"),
    )


def duplicate_trip_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats per table and source month.

    Rows are grouped on every column (nulls group with nulls, NaN with NaN);
    repeated copies collapse in the map-side partial aggregate, so a heavily
    repeated row never reaches one task whole.
    """
    parts = []
    for service, df in tables.items():
        month = R.resolve(df, "source_month")
        per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            per_row.groupBy(F.col(f"`{month}`").alias("source_month")).agg(
                F.sum("__n").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(F.col("__n") > 1).alias("repeated_groups"),
            ).withColumn("service", F.lit(service))
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "service",
        "source_month",
        F.col("rows").cast("long").alias("rows"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("extra_copies"),
        "repeated_groups",
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts per table, source month and column (NaN is not null).

    One aggregate pass per table computes every column's count, then the wide
    row is unpivoted to one row per column.
    """
    parts = []
    for service, df in tables.items():
        month = R.resolve(df, "source_month")
        cols = [c for c in df.columns if c != month]
        wide = df.groupBy(F.col(f"`{month}`").alias("source_month")).agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        )
        long = wide.select(
            "source_month",
            "__rows",
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                        for i, c in enumerate(cols)
                    ]
                )
            ),
        )
        parts.append(
            long.select(
                F.lit(service).alias("service"),
                "source_month",
                "column_name",
                F.col("__rows").alias("rows"),
                "nulls",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unknown_zone_report(tables: dict[str, DataFrame], lookup: DataFrame) -> DataFrame:
    """Zone ids with no lookup row, counted per table and end.

    Zone values are counted first, so the anti-join only sees one row per
    distinct (table, end, zone).
    """
    zone_cols = {
        "yellow_trips": ("PULocationID", "DOLocationID"),
        "green_trips": ("PULocationID", "DOLocationID"),
        "fhv_trips": ("PUlocationID", "DOlocationID"),
    }
    parts = []
    for service, df in tables.items():
        pu, do = (R.resolve(df, c) for c in zone_cols[service])
        ends = df.select(
            F.inline(
                F.array(
                    F.struct(F.lit("pickup").alias("direction"), F.col(f"`{pu}`").try_cast("long").alias("zone_id")),
                    F.struct(F.lit("dropoff").alias("direction"), F.col(f"`{do}`").try_cast("long").alias("zone_id")),
                )
            )
        ).where(F.col("zone_id").isNotNull())
        parts.append(
            ends.groupBy("direction", "zone_id")
            .agg(F.count(F.lit(1)).alias("trips"))
            .withColumn("service", F.lit(service))
        )
    counts = reduce(DataFrame.unionByName, parts)
    known = lookup.select(F.col("LocationID").cast("long").alias("zone_id")).where(F.col("zone_id").isNotNull())
    return counts.join(known, "zone_id", "left_anti").select("service", "direction", "zone_id", "trips")


def legacy_time_parse_report(legacy_raw: DataFrame) -> DataFrame:
    """Distinct legacy time texts that do not parse, with their counts."""
    cols = [R.resolve(legacy_raw, c) for c in TIME_COLUMNS["yellow_legacy_trips"]]
    texts = legacy_raw.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("text")) for c in cols]
            )
        )
    )
    bad = texts.where(F.col("text").isNotNull() & parse_strict_time(F.col("text")).isNull())
    return bad.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("rows"))
