"""A dataset root with its derived building blocks, shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripzones.operators import pickups as P
from tripzones.operators import trips as TR
from tripzones.operators.zones import DEFAULT_CELL_SIZE, ZoneIndex, build_zone_index
from tripzones.sources import fs
from tripzones.sources.geojson import parse_zone_features
from tripzones.sources.tables import ZONE_GEOJSON, Tables, table_path


# Zone indexes already built in this process, by (session, root, cell size, version of the shapes).
# The index depends only on the shapes, so jobs in one session share it.
_INDEX_CACHE: dict[tuple, ZoneIndex] = {}


class TripData:
    """The trip tables under one root, plus the zone index built from its shapes."""

    def __init__(self, spark: SparkSession, root: str, cell_size: float = DEFAULT_CELL_SIZE):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self.cell_size = cell_size

    @cached_property
    def zone_features(self) -> DataFrame:
        return parse_zone_features(self.tables.zone_geojson)

    @cached_property
    def zone_index(self) -> ZoneIndex:
        shapes = fs.version(self.spark, table_path(self.root, ZONE_GEOJSON))
        key = (self.spark.sparkContext.applicationId, self.root, self.cell_size, shapes)
        index = _INDEX_CACHE.get(key)
        if index is None:
            index = build_zone_index(self.zone_features, self.cell_size)
            _INDEX_CACHE[key] = index
        return index

    # Cleaned trips.
    def yellow_clean(self) -> DataFrame:
        return TR.yellow_clean(self.tables.yellow)

    def legacy_clean(self) -> DataFrame:
        return TR.legacy_clean(self.tables.yellow_legacy)

    def green_clean(self, strict: bool = False) -> DataFrame:
        return TR.green_clean(self.tables.green, strict=strict)

    def fhv_clean(self, before=None) -> DataFrame:
        return TR.fhv_clean(self.tables.fhv, before=before)

    def legacy_zoned(self, pickup: bool = True, dropoff: bool = True) -> DataFrame:
        return TR.with_legacy_zones(self.legacy_clean(), self.zone_index, pickup, dropoff)

    def yellow_all_years(self) -> DataFrame:
        return TR.yellow_all_years(self.tables.yellow, self.tables.yellow_legacy, self.zone_index)

    # Pickup events.
    def combined_pickups(self) -> DataFrame:
        t = self.tables
        return P.combined_pickups(t.yellow, t.yellow_legacy, t.green, t.fhv, self.zone_index)
