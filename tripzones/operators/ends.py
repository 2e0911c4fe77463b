"""Trip ends: one row per trip with its service, pickup zone, drop-off zone and time.

Zone counts, rankings and the origin-destination matrix all start here. Every
trip row counts, repeats included. Modern yellow and green trips carry zone
ids; for-hire zone ids are stored as doubles and are truncated; legacy yellow
trips get zones from their coordinates (pickup fallback 264, drop-off fallback
265 after a null drop-off coordinate becomes 0.0).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.operators import records as R
from tripzones.operators.trips import with_legacy_zones
from tripzones.operators.zones import ZoneIndex
from tripzones.functions.timefn import to_utc_instant

END_COLUMNS = ["service", "pu_zone", "do_zone", "pickup_ts", "source_month"]


def _raw_ends(df: DataFrame, service: str, pu: str, do: str, ts: str) -> DataFrame:
    pu_c, do_c, ts_c = (R.resolve(df, c) for c in (pu, do, ts))
    month = R.resolve(df, "source_month")
    return df.select(
        F.lit(service).alias("service"),
        F.col(f"`{pu_c}`").try_cast("long").alias("pu_zone"),
        F.col(f"`{do_c}`").try_cast("long").alias("do_zone"),
        to_utc_instant(F.col(f"`{ts_c}`"), df.schema[ts_c].dataType).alias("pickup_ts"),
        (F.col(f"`{month}`") if month else F.lit(None).cast("string")).alias("source_month"),
    )


def legacy_ends(legacy_raw: DataFrame, index: ZoneIndex, pickup: bool = True, dropoff: bool = True) -> DataFrame:
    """Ends of legacy yellow trips with zones from the shapes."""
    month = R.resolve(legacy_raw, "source_month")
    clean = R.conform(legacy_raw, R.YELLOW_LEGACY, keep=["source_month"] if month else None)
    if not month:
        clean = clean.withColumn("source_month", F.lit(None).cast("string"))
    zoned = with_legacy_zones(clean, index, pickup, dropoff)
    return zoned.select(
        F.lit("yellow").alias("service"),
        (F.col("PULocationID") if pickup else F.lit(None).cast("long")).alias("pu_zone"),
        (F.col("DOLocationID") if dropoff else F.lit(None).cast("long")).alias("do_zone"),
        F.col("pickup_datetime").alias("pickup_ts"),
        F.col("source_month"),
    )


def trip_ends(
    yellow_raw: DataFrame,
    legacy_raw: DataFrame,
    green_raw: DataFrame,
    fhv_raw: DataFrame,
    index: ZoneIndex,
    pickup: bool = True,
    dropoff: bool = True,
) -> DataFrame:
    """``service, pu_zone, do_zone, pickup_ts, source_month`` for every trip row.

    ``pickup``/``dropoff`` False skips that end's point-in-polygon join for
    legacy trips when a job does not need it.
    """
    parts = [
        _raw_ends(yellow_raw, "yellow", "PULocationID", "DOLocationID", "tpep_pickup_datetime"),
        legacy_ends(legacy_raw, index, pickup, dropoff),
        _raw_ends(green_raw, "green", "PULocationID", "DOLocationID", "lpep_pickup_datetime"),
        _raw_ends(fhv_raw, "fhv", "PUlocationID", "DOlocationID", "pickup_datetime"),
    ]
    return reduce(DataFrame.unionByName, parts)


def unpivot_ends(ends: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per non-null trip end: ``*keep, direction, zone_id``."""
    keep = keep or []
    both = F.array(
        F.struct(F.lit("pickup").alias("direction"), F.col("pu_zone").alias("zone_id")),
        F.struct(F.lit("dropoff").alias("direction"), F.col("do_zone").alias("zone_id")),
    )
    return (
        ends.select(*keep, F.inline(both))
        .where(F.col("zone_id").isNotNull())
    )

