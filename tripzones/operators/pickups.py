"""Pickup events and time buckets.

A pickup event is ``(zone_id, passenger_count, pickup_ts)``. Each service has
its own passenger rule: green drops trips with no passenger count, yellow
counts a missing count as 0, and a for-hire trip is one passenger. Events with
no pickup time are dropped. The filters are column predicates, so Catalyst
pushes them into the Parquet scans and prunes every column the events do not
use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.functions.timefn import floor_time
from tripzones.operators import records as R
from tripzones.operators.trips import PICKUP_FALLBACK
from tripzones.operators.zones import ZoneIndex, assign_zone

EVENT_COLUMNS = ["zone_id", "passenger_count", "pickup_ts"]


def _events(df: DataFrame, zone: str, passengers, ts: str, keep: list[str] | None) -> DataFrame:
    return df.select(
        F.col(zone).cast("long").alias("zone_id"),
        (F.col(passengers) if isinstance(passengers, str) else passengers)
        .cast("int")
        .alias("passenger_count"),
        F.col(ts).alias("pickup_ts"),
        *(keep or []),
    )


def green_pickups(green_raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Green pickup events; trips with no passenger count or time are dropped.

    ``keep`` names raw columns (such as ``source_month``) to carry along.
    """
    g = R.conform(green_raw, R.GREEN, keep=keep)
    g = g.where(F.col("passenger_count").isNotNull() & F.col("lpep_pickup_datetime").isNotNull())
    return _events(g, "PULocationID", "passenger_count", "lpep_pickup_datetime", keep)


def modern_yellow_pickups(yellow_raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Modern yellow pickup events; a missing passenger count is 0."""
    y = R.conform(yellow_raw, R.YELLOW, keep=keep).where(F.col("tpep_pickup_datetime").isNotNull())
    return _events(y, "PULocationID", "passenger_count", "tpep_pickup_datetime", keep)


def legacy_yellow_pickups(
    legacy_raw: DataFrame, index: ZoneIndex, keep: list[str] | None = None
) -> DataFrame:
    """Legacy yellow pickup events, zoned by point-in-polygon (fallback 264).

    Only the pickup point is assigned; the drop-off join is not needed here.
    """
    legacy = R.conform(legacy_raw, R.YELLOW_LEGACY, keep=keep).where(
        F.col("pickup_datetime").isNotNull()
    )
    zoned = assign_zone(
        legacy, index, "pickup_longitude", "pickup_latitude", "PULocationID", PICKUP_FALLBACK
    )
    return _events(zoned, "PULocationID", "passenger_count", "pickup_datetime", keep)


def yellow_pickups(yellow_raw: DataFrame, legacy_raw: DataFrame, index: ZoneIndex) -> DataFrame:
    """Pickup events of all yellow trips, modern and legacy."""
    return modern_yellow_pickups(yellow_raw).unionByName(legacy_yellow_pickups(legacy_raw, index))


def fhv_pickups(fhv_raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """For-hire pickup events, one passenger each; trips with no zone are dropped."""
    f = R.conform(fhv_raw, R.FHV, keep=keep).where(
        F.col("PUlocationID").isNotNull() & F.col("pickup_datetime").isNotNull()
    )
    return _events(f, "PUlocationID", F.lit(1), "pickup_datetime", keep)


def combined_pickups(
    yellow_raw: DataFrame,
    legacy_raw: DataFrame,
    green_raw: DataFrame,
    fhv_raw: DataFrame,
    index: ZoneIndex,
) -> DataFrame:
    """All pickup events with a ``service`` column: green, yellow or fhv."""
    parts = [
        green_pickups(green_raw).withColumn("service", F.lit("green")),
        yellow_pickups(yellow_raw, legacy_raw, index).withColumn("service", F.lit("yellow")),
        fhv_pickups(fhv_raw).withColumn("service", F.lit("fhv")),
    ]
    return reduce(DataFrame.unionByName, parts)


def bucket_pickups(events: DataFrame, unit: str) -> DataFrame:
    """Replace ``pickup_ts`` by the UTC start of its bucket; one row per event."""
    return events.withColumn("pickup_ts", floor_time(F.col("pickup_ts"), unit))


__all__ = [
    "EVENT_COLUMNS",
    "bucket_pickups",
    "combined_pickups",
    "fhv_pickups",
    "green_pickups",
    "legacy_yellow_pickups",
    "modern_yellow_pickups",
    "yellow_pickups",
]
