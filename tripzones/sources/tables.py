"""Access to a dataset root: one Parquet table (file or folder) per name.

A root holds the four trip tables, the zone lookup and the zone GeoJSON
documents. A trip table may also be a folder of monthly files
``<service>_tripdata_<yyyy-MM>.parquet`` whose schemas drift; other files there
are read with them. Paths may be local, HDFS or object-store URIs; the caller sets any
filesystem credentials on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripzones.sources import monthly

YELLOW = "yellow_trips"
YELLOW_LEGACY = "yellow_legacy_trips"
GREEN = "green_trips"
FHV = "fhv_trips"
ZONE_LOOKUP = "zone_lookup"
ZONE_GEOJSON = "zone_geojson"

TRIP_TABLES = [YELLOW, YELLOW_LEGACY, GREEN, FHV]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``: a Parquet table, or monthly trip files brought to one schema."""
    path = table_path(root, name)
    files = monthly.month_files(spark, path) if name in TRIP_TABLES else []
    return monthly.scan_files(spark, files) if files else spark.read.parquet(path)


class Tables:
    """Lazy readers for the tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def yellow(self) -> DataFrame:
        return self.read(YELLOW)

    @property
    def yellow_legacy(self) -> DataFrame:
        return self.read(YELLOW_LEGACY)

    @property
    def green(self) -> DataFrame:
        return self.read(GREEN)

    @property
    def fhv(self) -> DataFrame:
        return self.read(FHV)

    @property
    def zone_lookup(self) -> DataFrame:
        return self.read(ZONE_LOOKUP)

    @property
    def zone_geojson(self) -> DataFrame:
        return self.read(ZONE_GEOJSON)
