"""Business statistics over trips and pickup events.

All are grouped aggregates with small outputs (zones, months, bases); small
dimension tables such as the zone lookup are joined after aggregating, so the
joins never see trip-sized inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.functions.timefn import month_text, utc_date, utc_hour, utc_micros
from tripzones.operators import records as R

# Zone lookup service zones that mark airports.
AIRPORT_SERVICE_ZONES = ["Airports", "Airfield"]


def monthly_trip_volume(yellow: DataFrame, legacy: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips and passengers per service and UTC pickup month (null month kept)."""
    def part(df, service, ts, passengers):
        return df.select(
            F.lit(service).alias("service"),
            month_text(R.raw_time(df, ts)).alias("pickup_month"),
            (R.raw_col(df, passengers).try_cast("int") if passengers else F.lit(None).cast("int")).alias("p"),
        )

    events = reduce(
        DataFrame.unionByName,
        [
            part(yellow, "yellow", "tpep_pickup_datetime", "passenger_count"),
            part(legacy, "yellow", "Trip_Pickup_DateTime", "Passenger_Count"),
            part(green, "green", "lpep_pickup_datetime", "passenger_count"),
            part(fhv, "fhv", "pickup_datetime", None),
        ],
    )
    return events.groupBy("service", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("p").cast("long").alias("passengers")
    )


def revenue_by_zone_month(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips and fare, tip and total sums per taxi service, pickup zone and source month."""
    def part(df, service):
        return df.select(
            F.lit(service).alias("service"),
            R.raw_col(df, "PULocationID").try_cast("long").alias("zone_id"),
            R.raw_col(df, "source_month").alias("source_month"),
            R.raw_col(df, "fare_amount").try_cast("double").alias("fare_amount"),
            R.raw_col(df, "tip_amount").try_cast("double").alias("tip_amount"),
            R.raw_col(df, "total_amount").try_cast("double").alias("total_amount"),
        )

    rows = part(yellow, "yellow").unionByName(part(green, "green"))
    return rows.groupBy("service", "zone_id", "source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_amount"),
        F.sum("tip_amount").alias("tip_amount"),
        F.sum("total_amount").alias("total_amount"),
    )


def fare_per_mile_by_month(yellow: DataFrame, green: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Fare per mile per taxi service and UTC pickup month.

    Trips count when the fare is positive and 0 < distance <= ``max_miles``
    (voided trips and odometer outliers are left out). Columns: ``service``,
    ``pickup_month``, ``trips``, ``fare``, ``miles``, ``fare_per_mile``.
    """
    def part(df, service, ts):
        return df.select(
            F.lit(service).alias("service"),
            month_text(R.raw_time(df, ts)).alias("pickup_month"),
            R.raw_col(df, "fare_amount").try_cast("double").alias("fare"),
            R.raw_col(df, "trip_distance").try_cast("double").alias("miles"),
        )

    rows = part(yellow, "yellow", "tpep_pickup_datetime").unionByName(
        part(green, "green", "lpep_pickup_datetime")
    )
    ok = (F.col("fare") > 0) & (F.col("miles") > 0) & (F.col("miles") <= F.lit(max_miles))
    out = rows.where(ok & F.col("pickup_month").isNotNull()).groupBy("service", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare"), F.sum("miles").alias("miles")
    )
    return out.withColumn("fare_per_mile", F.col("fare") / F.col("miles"))


def duration_seconds(df: DataFrame, pickup: str, dropoff: str):
    """Drop-off minus pickup in seconds (double), null when either time is missing."""
    pu, do = R.resolve(df, pickup), R.resolve(df, dropoff)
    us = utc_micros(F.col(f"`{do}`"), df.schema[do].dataType) - utc_micros(
        F.col(f"`{pu}`"), df.schema[pu].dataType
    )
    return us / F.lit(1_000_000.0)


def trip_duration_stats(yellow: DataFrame, max_seconds: int = 86_400) -> DataFrame:
    """Per pickup zone: all trips, plausible trips and their mean and maximum duration."""
    d = duration_seconds(yellow, "tpep_pickup_datetime", "tpep_dropoff_datetime")
    rows = yellow.select(R.raw_col(yellow, "PULocationID").try_cast("long").alias("zone_id"), d.alias("d"))
    ok = F.col("d").isNotNull() & (F.col("d") > 0) & (F.col("d") <= F.lit(float(max_seconds)))
    return rows.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(ok).alias("valid"),
        F.avg(F.when(ok, F.col("d"))).alias("mean_seconds"),
        F.max(F.when(ok, F.col("d"))).cast("long").alias("max_seconds"),
    )


def base_key(col):
    """A dispatching base licence with blanks trimmed and letters upper-cased."""
    return F.upper(F.trim(col))


def base_activity(fhv: DataFrame) -> DataFrame:
    """Per base and source month: trips, shared rides, distinct pickup zones, trips without a zone."""
    rows = fhv.select(
        base_key(R.raw_col(fhv, "dispatching_base_num")).alias("base"),
        R.raw_col(fhv, "source_month").alias("source_month"),
        R.raw_col(fhv, "PUlocationID").try_cast("long").alias("zone"),
        R.raw_col(fhv, "SR_Flag").alias("sr"),
    )
    return rows.groupBy("base", "source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("sr") == 1).alias("shared"),
        F.count_distinct("zone").alias("zones"),
        F.count_if(F.col("zone").isNull()).alias("null_zone"),
    )


def shared_ride_share(fhv: DataFrame) -> DataFrame:
    """Share of for-hire trips flagged as shared rides, per UTC pickup month."""
    rows = fhv.select(
        month_text(R.raw_time(fhv, "pickup_datetime")).alias("pickup_month"), R.raw_col(fhv, "SR_Flag").alias("sr")
    )
    out = rows.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("sr") == 1).alias("shared")
    )
    return out.withColumn("share", F.col("shared") / F.col("trips"))


def tip_share_by_zone(yellow: DataFrame) -> DataFrame:
    """Tip over fare for card-paid trips with a positive fare, per pickup zone."""
    rows = yellow.where((R.raw_col(yellow, "payment_type") == 1) & (R.raw_col(yellow, "fare_amount") > 0))
    out = rows.groupBy(R.raw_col(yellow, "PULocationID").try_cast("long").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(R.raw_col(yellow, "fare_amount")).alias("fare"),
        F.sum(R.raw_col(yellow, "tip_amount")).alias("tips"),
    )
    return out.withColumn("tip_share", F.col("tips") / F.col("fare"))


def airport_zones(lookup: DataFrame) -> DataFrame:
    """Location ids whose service zone is exactly ``Airports`` or ``Airfield``."""
    return lookup.where(F.col("service_zone").isin(AIRPORT_SERVICE_ZONES)).select(
        F.col("LocationID").cast("long").alias("zone_id")
    ).distinct()


def airport_trips_monthly(yellow: DataFrame, green: DataFrame, fhv: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips starting and ending at airport zones per service and source month."""
    def part(df, service, pu, do):
        return df.select(
            F.lit(service).alias("service"),
            R.raw_col(df, "source_month").alias("source_month"),
            F.inline(
                F.array(
                    F.struct(F.lit(True).alias("is_pickup"), R.raw_col(df, pu).try_cast("long").alias("zone_id")),
                    F.struct(F.lit(False).alias("is_pickup"), R.raw_col(df, do).try_cast("long").alias("zone_id")),
                )
            ),
        )

    ends = reduce(
        DataFrame.unionByName,
        [
            part(yellow, "yellow", "PULocationID", "DOLocationID"),
            part(green, "green", "PULocationID", "DOLocationID"),
            part(fhv, "fhv", "PUlocationID", "DOlocationID"),
        ],
    )
    # The airport list is a handful of lookup rows; a semi-join keeps trips at airports.
    at_airport = ends.join(airport_zones(lookup), "zone_id", "left_semi")
    return at_airport.groupBy("service", "source_month", "zone_id").agg(
        F.count_if(F.col("is_pickup")).alias("pickups"),
        F.count_if(~F.col("is_pickup")).alias("dropoffs"),
    )


def with_zone_names(heat: DataFrame, lookup: DataFrame) -> DataFrame:
    """Heat map rows with borough, zone and service zone; unknown ids keep null names."""
    names = lookup.select(
        F.col("LocationID").cast("long").alias("zone_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )
    return heat.join(names, "zone_id", "left").select(
        "zone_id", "pickup_ts", "passenger_count", "borough", "zone", "service_zone"
    )


def borough_daily_passengers(heat: DataFrame, lookup: DataFrame) -> DataFrame:
    """Passengers and distinct zones per borough and day, from the daily heat map."""
    named = with_zone_names(heat, lookup)
    return named.groupBy("borough", "pickup_ts").agg(
        F.sum("passenger_count").cast("long").alias("passenger_count"),
        F.count("zone_id").alias("zones"),
    )


def zone_hour_of_week_profile(events: DataFrame) -> DataFrame:
    """Pickup events and passengers per zone, UTC weekday (1 Monday) and hour."""
    rows = events.select(
        "zone_id",
        (F.weekday(utc_date(F.col("pickup_ts"))) + 1).cast("int").alias("weekday"),
        utc_hour(F.col("pickup_ts")).alias("hour"),
        "passenger_count",
    )
    return rows.groupBy("zone_id", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("pickups"), F.sum("passenger_count").cast("long").alias("passengers")
    )


def zone_share(zoned: DataFrame, zone_col: str) -> DataFrame:
    """Rows per zone and their share of all rows (the total is a scalar subquery)."""
    total = zoned.select(F.count(F.lit(1))).scalar()
    counts = zoned.groupBy(F.col(zone_col).alias("zone_id")).agg(F.count(F.lit(1)).alias("trips"))
    return counts.withColumn("share", F.col("trips") / total)


def zone_dimension(lookup: DataFrame, features: DataFrame) -> DataFrame:
    """Lookup rows with the count and summed area of their MultiPolygon features."""
    shapes = features.groupBy(F.col("location_id").alias("LocationID")).agg(
        F.count(F.lit(1)).alias("feature_count"), F.sum("shape_area").alias("shape_area")
    )
    joined = lookup.join(shapes, "LocationID", "left")
    return joined.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
        F.coalesce(F.col("feature_count"), F.lit(0)).cast("long").alias("feature_count"),
        F.col("shape_area"),
    )


__all__ = [
    "airport_trips_monthly",
    "base_activity",
    "borough_daily_passengers",
    "fare_per_mile_by_month",
    "monthly_trip_volume",
    "revenue_by_zone_month",
    "shared_ride_share",
    "tip_share_by_zone",
    "trip_duration_stats",
    "with_zone_names",
    "zone_dimension",
    "zone_hour_of_week_profile",
    "zone_share",
]
