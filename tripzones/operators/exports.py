"""Geometry exports as text: GeoJSON points and WKT multipolygons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.functions.numbers import plain_number


def points_to_geojson(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """``{"type":"Point","coordinates":[x,y]}`` per row with both coordinates numeric."""
    x, y = F.col(lon), F.col(lat)
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    text = F.concat(
        F.lit('{"type":"Point","coordinates":['),
        plain_number(x, whole_fraction=True),
        F.lit(","),
        plain_number(y, whole_fraction=True),
        F.lit("]}"),
    )
    return df.where(ok).select(text.alias("geojson"))


def multipolygon_wkt(geometry) -> F.Column:
    """WKT text of a MultiPolygon coordinate array."""
    def position(p):
        return F.concat(plain_number(F.get(p, 0), False), F.lit(" "), plain_number(F.get(p, 1), False))

    def ring(r):
        return F.concat(F.lit("("), F.array_join(F.transform(r, position), ", "), F.lit(")"))

    def polygon(poly):
        return F.concat(F.lit("("), F.array_join(F.transform(poly, ring), ", "), F.lit(")"))

    return F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(geometry, polygon), ", "), F.lit(")"))


def zones_to_wkt(features: DataFrame) -> DataFrame:
    """Zone features with their properties and geometry as WKT."""
    return features.select(
        "feature_index", "location_id", "zone", "borough", multipolygon_wkt(F.col("geometry")).alias("wkt")
    )
