"""Zone shapes from a GeoJSON FeatureCollection.

The document arrives as one text value (one row per file). It is parsed with
``from_json`` in fail-fast mode, so a malformed document is an error rather
than a silently empty table. Only MultiPolygon features are kept; their
position in the ``features`` array is kept as ``feature_index`` because the
first matching feature decides a point's zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every property is read as raw text first, because numbers sometimes arrive
# as JSON strings ("7"); typed columns are cast from that text.
_PROPERTY_TYPES = [
    ("shape_area", T.DoubleType()),
    ("objectid", T.IntegerType()),
    ("shape_leng", T.DoubleType()),
    ("location_id", T.IntegerType()),
    ("zone", T.StringType()),
    ("borough", T.StringType()),
]

_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("coordinates", T.StringType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "properties",
                            T.StructType(
                                [T.StructField(n, T.StringType()) for n, _ in _PROPERTY_TYPES]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))


def _typed_property(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        # "7" and 7 both read as 7; "7.0" reads through a double.
        return F.coalesce(text.try_cast("int"), text.try_cast("double").try_cast("int"))
    return text.try_cast(dtype)


def parse_zone_features(documents: DataFrame, body_col: str = "body", as_text: bool = False) -> DataFrame:
    """One row per MultiPolygon feature of each GeoJSON document.

    Columns: ``feature_index`` (zero-based position among all features),
    ``shape_area``, ``objectid``, ``shape_leng``, ``location_id``, ``zone``,
    ``borough`` and ``geometry`` (polygons, rings, positions, then
    longitude and latitude). ``as_text`` adds ``coordinates``, the same
    positions as JSON text, with every number's value as in the document.
    """
    doc = F.from_json(F.col(body_col), _DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    feats = documents.select(F.posexplode(doc["features"]).alias("feature_index", "f"))
    mp = feats.where(F.col("f.geometry.type") == F.lit("MultiPolygon"))
    props = [
        _typed_property(F.col(f"f.properties.{name}"), dtype).alias(name)
        for name, dtype in _PROPERTY_TYPES
    ]
    return mp.select(
        F.col("feature_index").cast("int").alias("feature_index"),
        *props,
        F.from_json(F.col("f.geometry.coordinates"), MULTIPOLYGON, {"mode": "FAILFAST"}).alias(
            "geometry"
        ),
        *([F.col("f.geometry.coordinates").alias("coordinates")] if as_text else []),
    )


def read_geojson_documents(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON files as ``(file_name, body)`` rows, one row per whole file."""
    return spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.col("value").alias("body"),
    )
