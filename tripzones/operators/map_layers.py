"""The heat map as map layers: every zone's shape with its passengers, one GeoJSON document per year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.functions.timefn import utc_date


def yearly_passengers(heat: DataFrame) -> DataFrame:
    """``year, zone_id, passenger_count``: a heat map summed by UTC year."""
    return heat.groupBy(F.year(utc_date(F.col("pickup_ts"))).alias("year"), "zone_id").agg(F.sum("passenger_count").alias("passenger_count"))


def map_layers(features: DataFrame, passengers: DataFrame) -> DataFrame:
    """``year, feature_index, location_id, passenger_count, feature`` for every year and zone shape.

    ``features`` are zone features with their ``coordinates`` as text, and
    ``passengers`` come from ``yearly_passengers``. Each year that has any gets
    all shapes, those without passengers with 0. Shapes that share a
    ``location_id`` each carry its whole sum, and passengers of zones without
    a shape are on no layer. ``feature`` is the GeoJSON text of the shape.
    """
    # A few dozen at most: one for each year with pickups, wrong clocks included.
    years = sorted(r[0] for r in passengers.select("year").where("year IS NOT NULL").distinct().collect())
    shapes = features.withColumn("year", F.explode(F.lit(years).cast("array<int>")))
    filled = shapes.join(passengers.withColumnRenamed("zone_id", "location_id"), ["year", "location_id"], "left").withColumn("passenger_count", F.coalesce("passenger_count", F.lit(0).cast("long")))
    properties = F.to_json(F.struct("location_id", "zone", "borough", "passenger_count"), {"ignoreNullFields": "false"})
    geometry = F.concat(F.lit('{"type":"MultiPolygon","coordinates":'), "coordinates", F.lit("}"))
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), geometry, F.lit(',"properties":'), properties, F.lit("}"))
    return filled.select("year", "feature_index", "location_id", "passenger_count", feature.alias("feature"))


def write_layers(layers: DataFrame, folder: str) -> None:
    """Write each year's features, in document order, as one FeatureCollection under ``<folder>/year=<year>``.

    One task joins the text of a year, which is as long as the document that
    the shapes come from.
    """
    ordered = F.array_sort(F.collect_list(F.struct("feature_index", "feature")))
    document = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join(F.transform(ordered, lambda f: f["feature"]), ","), F.lit("]}"))
    layers.groupBy("year").agg(document.alias("value")).write.partitionBy("year").text(folder)
