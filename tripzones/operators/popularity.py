"""Zone trip counts, popularity ranks and origin-destination counts.

Counts are grouped aggregates over trip ends; Spark combines them per input
partition before the shuffle, so the shuffled volume is bounded by zones, not
trips. Ranks are computed over those small count tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripzones.functions.timefn import utc_date
from tripzones.operators.ends import unpivot_ends


def zone_trip_counts(ends: DataFrame) -> DataFrame:
    """``zone_id, pickups, dropoffs`` for every zone that starts or ends a trip."""
    return (
        unpivot_ends(ends)
        .groupBy("zone_id")
        .agg(
            F.count_if(F.col("direction") == "pickup").alias("pickups"),
            F.count_if(F.col("direction") == "dropoff").alias("dropoffs"),
        )
    )


def rank_desc(df: DataFrame, partition: list[str], value: str, name: str = "rank") -> DataFrame:
    """Competition rank: 1 plus the number of rows in the partition with a larger value."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(w).cast("int"))


def zone_popularity(ends: DataFrame, top: int | None = None) -> DataFrame:
    """``direction, zone_id, trips, rank`` per end; ties share a rank.

    ``top=k`` keeps ranks up to k, so ties at the boundary are all kept. The
    window runs over one small count row per (direction, zone).
    """
    counts = unpivot_ends(ends).groupBy("direction", "zone_id").agg(F.count(F.lit(1)).alias("trips"))
    ranked = rank_desc(counts, ["direction"], "trips")
    if top is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(int(top)))
    return ranked.select("direction", "zone_id", "trips", "rank")


def zone_popularity_by_year(ends: DataFrame) -> DataFrame:
    """Popularity ranks per UTC pickup year and direction; untimed trips are left out."""
    timed = ends.where(F.col("pickup_ts").isNotNull()).withColumn(
        "year", F.year(utc_date(F.col("pickup_ts"))).cast("int")
    )
    counts = (
        unpivot_ends(timed, keep=["year"])
        .groupBy("year", "direction", "zone_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return rank_desc(counts, ["year", "direction"], "trips").select(
        "year", "direction", "zone_id", "trips", "rank"
    )


def od_matrix(ends: DataFrame) -> DataFrame:
    """Trips per (pickup zone, drop-off zone); trips missing either zone are left out."""
    return (
        ends.where(F.col("pu_zone").isNotNull() & F.col("do_zone").isNotNull())
        .groupBy("pu_zone", "do_zone")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def service_share_by_zone(ends: DataFrame) -> DataFrame:
    """Per pickup zone: yellow, green and fhv trip counts and the yellow share."""
    counts = (
        ends.where(F.col("pu_zone").isNotNull())
        .groupBy(F.col("pu_zone").alias("zone_id"))
        .agg(
            F.count_if(F.col("service") == "yellow").alias("yellow"),
            F.count_if(F.col("service") == "green").alias("green"),
            F.count_if(F.col("service") == "fhv").alias("fhv"),
        )
    )
    total = F.col("yellow") + F.col("green") + F.col("fhv")
    return counts.withColumn("yellow_share", F.col("yellow") / total)


def borough_flows(od: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips between pickup and drop-off boroughs, from the zone-to-zone counts.

    The origin-destination table is aggregated first, so the two lookup joins
    see at most one row per zone pair. Zones without a lookup row fall under a
    null borough.
    """
    names = lookup.select(F.col("LocationID").cast("long").alias("zone"), F.col("Borough").alias("borough"))
    pu = names.select(F.col("zone").alias("pu_zone"), F.col("borough").alias("pu_borough"))
    do = names.select(F.col("zone").alias("do_zone"), F.col("borough").alias("do_borough"))
    return (
        od.join(pu, "pu_zone", "left")
        .join(do, "do_zone", "left")
        .groupBy("pu_borough", "do_borough")
        .agg(F.sum("trips").cast("long").alias("trips"))
    )
