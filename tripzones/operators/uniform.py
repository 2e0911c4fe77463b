"""One row shape for the trips of all services and years.

Every trip row counts, repeats included. Modern yellow, green and for-hire
trips carry zone ids; legacy yellow trips get theirs from the zone shapes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.operators import records as R
from tripzones.operators.trips import with_legacy_zones
from tripzones.operators.zones import ZoneIndex

UNIFORM_COLUMNS = {
    "service": "string",
    "source_month": "string",
    "pickup_ts": "timestamp",
    "dropoff_ts": "timestamp",
    "pu_zone": "bigint",
    "do_zone": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "total_amount": "double",
}

_MODERN = {"pu_zone": "PULocationID", "do_zone": "DOLocationID", "passenger_count": "passenger_count"}
_AMOUNTS = {"trip_distance": "trip_distance", "total_amount": "total_amount"}


def _uniform(trips: DataFrame, service: str, columns: dict[str, str]) -> DataFrame:
    """``trips`` in the uniform shape; columns that the layout lacks are null."""
    known = {"service": F.lit(service), "source_month": F.col("source_month")} | {name: F.col(c) for name, c in columns.items()}
    return trips.select(*[known.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in UNIFORM_COLUMNS.items()])


def uniform_yellow(raw: DataFrame) -> DataFrame:
    times = {"pickup_ts": "tpep_pickup_datetime", "dropoff_ts": "tpep_dropoff_datetime"}
    return _uniform(R.conform(raw, R.YELLOW, keep=["source_month"]), "yellow", times | _MODERN | _AMOUNTS)


def uniform_legacy(raw: DataFrame, index: ZoneIndex | None) -> DataFrame:
    """Yellow trips of 2009-2010; without an ``index`` their zones stay null and aren't searched."""
    trips = R.conform(raw, R.YELLOW_LEGACY, keep=["source_month"])
    columns = {"pickup_ts": "pickup_datetime", "dropoff_ts": "dropoff_datetime", "passenger_count": "passenger_count"} | _AMOUNTS
    if index:
        trips, columns = with_legacy_zones(trips, index), columns | _MODERN
    return _uniform(trips, "yellow", columns)


def uniform_green(raw: DataFrame) -> DataFrame:
    times = {"pickup_ts": "lpep_pickup_datetime", "dropoff_ts": "lpep_dropoff_datetime"}
    return _uniform(R.conform(raw, R.GREEN, keep=["source_month"]), "green", times | _MODERN | _AMOUNTS)


def uniform_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips, which have neither passengers nor distances nor amounts."""
    columns = {"pickup_ts": "pickup_datetime", "dropoff_ts": "dropOff_datetime", "pu_zone": "PUlocationID", "do_zone": "DOlocationID"}
    return _uniform(R.conform(raw, R.FHV, keep=["source_month"]), "fhv", columns)


def uniform_trips(yellow: DataFrame, legacy: DataFrame, green: DataFrame, fhv: DataFrame, index: ZoneIndex | None = None) -> DataFrame:
    """All trips in the shape of ``UNIFORM_COLUMNS``; ``index`` gives legacy trips their zones."""
    return reduce(DataFrame.unionByName, [uniform_yellow(yellow), uniform_legacy(legacy, index), uniform_green(green), uniform_fhv(fhv)])
