"""Complete jobs over a dataset root.

Each job takes a session and the root folder holding the trip tables, the
zone lookup and the zone GeoJSON, and returns a lazy DataFrame. Nothing is
collected; the caller decides how to run or write the result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzones.functions import casts
from tripzones.operators import demand
from tripzones.operators import ends as E
from tripzones.operators import exports as X
from tripzones.operators import fleet
from tripzones.operators import graph as GR
from tripzones.operators import grid as G
from tripzones.operators import heatmap as H
from tripzones.operators import map_layers
from tripzones.operators import models as M
from tripzones.operators import pickups as P
from tripzones.operators import popularity as POP
from tripzones.operators import records as R
from tripzones.operators import reports as RP
from tripzones.operators import sketches as SK
from tripzones.operators import stats as S
from tripzones.operators import trips as TR
from tripzones.operators.columns import ensure_columns
from tripzones.operators.uniform import uniform_trips
from tripzones.operators.zones import assign_zone, feature_edges
from tripzones.plans import incremental as INC
from tripzones.plans import samples
from tripzones.functions.timefn import utc_date
from tripzones.plans.context import TripData
from tripzones.session import work_folder
from tripzones.sources import tables as TB
from tripzones.sources.commits import new_part
from tripzones.sources.geojson import parse_zone_features
from tripzones.sources.sinks import read_result, write_result

# The pickup cutoff the project's own for-hire run used.
PROJECT_FHV_CUTOFF = "2015-01-02 00:00:00"


def _data(spark: SparkSession, root: str) -> TripData:
    return TripData(spark, root)


def _trip_tables(d: TripData, names: list[str]) -> dict[str, DataFrame]:
    return {n: d.tables.read(n) for n in names}


def _ends(d: TripData, pickup: bool = True, dropoff: bool = True) -> DataFrame:
    t = d.tables
    return E.trip_ends(t.yellow, t.yellow_legacy, t.green, t.fhv, d.zone_index, pickup, dropoff)


# Heat maps -----------------------------------------------------------------


def heat_map_job(spark: SparkSession, root: str, unit: str = "day") -> DataFrame:
    """Passengers per pickup zone and UTC time bucket over all four trip layouts."""
    return H.heat_map(_data(spark, root).combined_pickups(), unit)


def heat_map_daily(spark: SparkSession, root: str) -> DataFrame:
    """The project's main job: passengers per pickup zone and UTC day."""
    return heat_map_job(spark, root, "day")


def heat_map_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per pickup zone and UTC hour over all four trip layouts."""
    return heat_map_job(spark, root, "hour")


def heat_map_half_day(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per pickup zone and UTC half-day (00:00 and 12:00 buckets)."""
    return heat_map_job(spark, root, "half-day")


def heat_map_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 daily heat map rows by zone and day, as the main job prints them."""
    return H.heat_map_preview(heat_map_daily(spark, root), 100)


def heat_map_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Daily passengers per pickup zone, split by service (green, yellow, fhv)."""
    heat = H.heat_map(_data(spark, root).combined_pickups(), "day", by=["service"])
    return heat.select("service", "zone_id", "pickup_ts", "passenger_count")


def print_main_preview(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Run the main job and print its first ``n`` rows; returns the preview."""
    preview = H.heat_map_preview(heat_map_daily(spark, root), n)
    preview.show(n, truncate=False)
    return preview


# Pickup events --------------------------------------------------------------


def green_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Green pickup events; trips without a passenger count or time are dropped."""
    return P.green_pickups(TB.read_table(spark, root, TB.GREEN))


def yellow_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Pickup events of modern and legacy yellow trips; a missing count is 0."""
    d = _data(spark, root)
    return P.yellow_pickups(d.tables.yellow, d.tables.yellow_legacy, d.zone_index)


def fhv_pickups(spark: SparkSession, root: str) -> DataFrame:
    """For-hire pickup events, one passenger each; trips without a zone are dropped."""
    return P.fhv_pickups(TB.read_table(spark, root, TB.FHV))


def combined_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Pickup events of all services with a ``service`` column."""
    return _data(spark, root).combined_pickups()


def bucket_pickups(spark: SparkSession, root: str, unit: str = "day") -> DataFrame:
    """Pickup events with their time floored to a UTC bucket (default: day)."""
    return P.bucket_pickups(_data(spark, root).combined_pickups(), unit)


# Normalized trips -----------------------------------------------------------


def yellow_trips_clean(spark: SparkSession, root: str) -> DataFrame:
    """Modern yellow trips in the 19-field yellow record."""
    return TR.yellow_clean(TB.read_table(spark, root, TB.YELLOW))


def yellow_legacy_clean(spark: SparkSession, root: str) -> DataFrame:
    """2009-2010 yellow trips in the 18-field legacy record."""
    return TR.legacy_clean(TB.read_table(spark, root, TB.YELLOW_LEGACY))


def green_trips_clean(spark: SparkSession, root: str) -> DataFrame:
    """Green trips in the 20-field green record."""
    return TR.green_clean(TB.read_table(spark, root, TB.GREEN))


def fhv_trips_clean(spark: SparkSession, root: str, before=None) -> DataFrame:
    """For-hire trips in the 7-field record, optionally only pickups before ``before``."""
    return TR.fhv_clean(TB.read_table(spark, root, TB.FHV), before=before)


def conform_schema(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Green trips bound to the green record; ``strict`` fails on a null required field."""
    return TR.green_clean(TB.read_table(spark, root, TB.GREEN), strict=strict)


def trips_before(spark: SparkSession, root: str, cutoff: str = PROJECT_FHV_CUTOFF) -> DataFrame:
    """For-hire trips picked up strictly before the cutoff (the project ran with 2015-01-02)."""
    return fhv_trips_clean(spark, root, before=cutoff)


def upgrade_legacy(spark: SparkSession, root: str) -> DataFrame:
    """2009-2010 yellow trips in the modern record, zoned from the shapes."""
    d = _data(spark, root)
    return TR.upgrade_legacy(d.legacy_clean(), d.zone_index)


def yellow_all_years(spark: SparkSession, root: str) -> DataFrame:
    """All yellow trips, 2009 on, in the modern 19-field record."""
    return _data(spark, root).yellow_all_years()


def ensure_column(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with ``airport_fee`` and ``ehail_fee`` ensured (names matched ignoring case)."""
    return ensure_columns(
        TB.read_table(spark, root, TB.YELLOW), [("airport_fee", "double"), ("ehail_fee", "double")]
    )


def cast_or_zero(spark: SparkSession, root: str) -> DataFrame:
    """Legacy columns cast with null as zero: vendor, passengers, rate code, drop-off point."""
    coz = casts.cast_or_zero
    raw = TB.read_table(spark, root, TB.YELLOW_LEGACY)

    def c(name):
        return R.raw_col(raw, name)

    return raw.select(
        coz(c("vendor_name"), R.INT).alias("vendor_id"),
        coz(c("Passenger_Count"), R.INT).alias("passenger_count"),
        coz(c("Rate_Code"), R.LONG).alias("rate_code"),
        coz(c("End_Lon"), R.DOUBLE).alias("dropoff_longitude"),
        coz(c("End_Lat"), R.DOUBLE).alias("dropoff_latitude"),
        c("source_month").alias("source_month"),
    )


def cast_nullable(spark: SparkSession, root: str) -> DataFrame:
    """Green code columns cast with nulls kept."""
    cn = casts.cast_nullable
    raw = TB.read_table(spark, root, TB.GREEN)

    def c(name):
        return R.raw_col(raw, name)

    return raw.select(
        cn(c("RatecodeID"), R.LONG).alias("RatecodeID"),
        cn(c("payment_type"), R.LONG).alias("payment_type"),
        cn(c("trip_type"), R.LONG).alias("trip_type"),
        cn(c("passenger_count"), R.INT).alias("passenger_count"),
        c("source_month").alias("source_month"),
    )


def payment_recode(spark: SparkSession, root: str) -> DataFrame:
    """Legacy payment labels with their recoded payment type."""
    raw = TB.read_table(spark, root, TB.YELLOW_LEGACY)
    src = R.raw_col(raw, "Payment_Type")
    return raw.select(src.alias("Payment_Type"), R.payment_recode(src).alias("payment_code"))


def sample_trips(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable md5-bucket sample of modern yellow trips."""
    return TR.sample_trips(TB.read_table(spark, root, TB.YELLOW), fraction, seed)


def dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    """Modern yellow trips with exact repeated rows collapsed to one."""
    return TR.dedup_rows(TB.read_table(spark, root, TB.YELLOW))


def quarantine_split(green_raw: DataFrame) -> DataFrame:
    """Green records with ``source_month`` and ``reason``: null when valid, else the first null required field."""
    conformed = R.conform(green_raw, R.GREEN, keep=["source_month"])
    return conformed.withColumn("reason", R.first_null_reason(R.GREEN_REQUIRED))


def write_quarantine(split: DataFrame, folder: str) -> tuple[str, str]:
    """Write accepted and rejected rows in one pass; returns the clean and quarantine table paths.

    The two tables are the ``status`` partitions of one write, so the input is
    read once.
    """
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    write_result(split.withColumn("status", status), folder, ["status"])
    return f"{folder}/status=accepted", f"{folder}/status=quarantine"


def conform_quarantine(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Split green trips into clean and quarantined tables, then read both back."""
    folder = folder or f"{work_folder(spark)}/green-quarantine-{uuid.uuid4().hex[:12]}"
    split = quarantine_split(TB.read_table(spark, root, TB.GREEN))
    write_quarantine(split, folder)
    columns = list(split.columns)
    stored = T.StructType([*split.schema.fields, T.StructField("status", T.StringType())])
    return spark.read.schema(stored).parquet(folder).select(*columns)


# Result tables ----------------------------------------------------------------


def write_heat_map(heat: DataFrame, folder: str, mode: str = "errorifexists", tasks: int | None = None) -> None:
    """Write a daily heat map as a table partitioned by UTC pickup day (one file per day).

    Rows are hash-partitioned by day over ``tasks`` writers (default: the
    cluster's parallelism). The count is explicit so adaptive execution does
    not merge the small input into one task that writes every day alone.
    """
    day = F.date_format(utc_date(F.col("pickup_ts")), "yyyy-MM-dd")
    n = tasks or heat.sparkSession.sparkContext.defaultParallelism
    write_result(heat.withColumn("pickup_day", day).repartition(n, "pickup_day"), folder, ["pickup_day"], mode)


HEAT_MAP_TABLE_SCHEMA = "zone_id bigint, pickup_ts timestamp, passenger_count bigint, pickup_day string"


def result_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the daily heat map partitioned by day, replacing the folder, and read it back."""
    folder = folder or f"{work_folder(spark)}/heat-map-result-{uuid.uuid4().hex[:12]}"
    write_heat_map(heat_map_daily(spark, root), folder, mode="overwrite")
    back = read_result(spark, folder, HEAT_MAP_TABLE_SCHEMA)
    return back.select("zone_id", "pickup_ts", "passenger_count")


# Zones ----------------------------------------------------------------------


def assign_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """Legacy pickup points with their zone (fallback 264)."""
    d = _data(spark, root)
    raw = d.tables.yellow_legacy
    out = assign_zone(raw.select("Start_Lon", "Start_Lat"), d.zone_index, "Start_Lon", "Start_Lat",
                      "PULocationID", TR.PICKUP_FALLBACK)
    return out


def assign_dropoff_zone(spark: SparkSession, root: str) -> DataFrame:
    """Legacy drop-off points (null as 0.0) with their zone (fallback 265)."""
    d = _data(spark, root)
    clean = d.legacy_clean().select("dropoff_longitude", "dropoff_latitude")
    return assign_zone(clean, d.zone_index, "dropoff_longitude", "dropoff_latitude",
                       "DOLocationID", TR.DROPOFF_FALLBACK)


def zone_map_layer(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The heat map as one GeoJSON document per year under ``<folder>/layers/year=<year>``, and its features as rows."""
    folder = folder or new_part(work_folder(spark), "zone-map-")
    # Stored, so that the trips are read once for the years, the documents and the rows.
    write_result(map_layers.yearly_passengers(heat_map_daily(spark, root)), f"{folder}/passengers")
    passengers = read_result(spark, f"{folder}/passengers")
    features = parse_zone_features(TB.read_table(spark, root, TB.ZONE_GEOJSON), as_text=True)
    layers = map_layers.map_layers(features, passengers)
    map_layers.write_layers(layers, f"{folder}/layers")
    return layers


def legacy_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How legacy pickups spread over zones, with each zone's share."""
    return S.zone_share(assign_pickup_zone(spark, root), "PULocationID")


def geojson_zones(spark: SparkSession, root: str) -> DataFrame:
    """The MultiPolygon features of the zone GeoJSON with typed properties."""
    return _data(spark, root).zone_features


def zone_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup rows with the count and area of their shape features."""
    d = _data(spark, root)
    return S.zone_dimension(d.tables.zone_lookup, d.zone_features)


def with_zone_names(spark: SparkSession, root: str) -> DataFrame:
    """The daily heat map with borough, zone and service zone names."""
    return S.with_zone_names(heat_map_daily(spark, root), TB.read_table(spark, root, TB.ZONE_LOOKUP))


def borough_daily_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Passengers and distinct zones per borough and UTC day."""
    return S.borough_daily_passengers(heat_map_daily(spark, root), TB.read_table(spark, root, TB.ZONE_LOOKUP))


def points_to_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Legacy pickup points as GeoJSON Point texts."""
    return X.points_to_geojson(TB.read_table(spark, root, TB.YELLOW_LEGACY), "Start_Lon", "Start_Lat")


def zones_to_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Zone features with their geometry as WKT."""
    return X.zones_to_wkt(_data(spark, root).zone_features)


def density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Legacy pickups on the 100 x 100 city-centre raster, empty cells included."""
    return G.density_grid(spark, TB.read_table(spark, root, TB.YELLOW_LEGACY), "Start_Lon", "Start_Lat")


def density_classes(spark: SparkSession, root: str) -> DataFrame:
    """Density grid cells with their colour class."""
    return G.density_classes(density_grid(spark, root))


# Counts and rankings --------------------------------------------------------


def zone_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips starting and ending in each zone over all services."""
    return POP.zone_trip_counts(_ends(_data(spark, root)))


def zone_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Zone ranks by trips starting and by trips ending there; ties share a rank."""
    return POP.zone_popularity(_ends(_data(spark, root)))


def zone_popularity_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The top ``k`` zones per direction, ties at the boundary kept."""
    return POP.zone_popularity(_ends(_data(spark, root)), top=k)


def zone_popularity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Zone popularity ranks per UTC pickup year and direction."""
    return POP.zone_popularity_by_year(_ends(_data(spark, root)))


def od_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips per (pickup zone, drop-off zone) pair over all services."""
    return POP.od_matrix(_ends(_data(spark, root)))


def borough_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips from each pickup borough to each drop-off borough over all four services."""
    d = _data(spark, root)
    return POP.borough_flows(POP.od_matrix(_ends(d)), d.tables.zone_lookup)


def service_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone: trips by service and the yellow share."""
    return POP.service_share_by_zone(_ends(_data(spark, root), dropoff=False))


def zone_hour_of_week_profile(spark: SparkSession, root: str) -> DataFrame:
    """Pickup events and passengers per zone, UTC weekday and hour."""
    return S.zone_hour_of_week_profile(_data(spark, root).combined_pickups())


def monthly_trip_volume(spark: SparkSession, root: str) -> DataFrame:
    """Trips and passengers per service and UTC pickup month."""
    t = TB.Tables(spark, root)
    return S.monthly_trip_volume(t.yellow, t.yellow_legacy, t.green, t.fhv)


def fare_per_mile_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Fare per mile per taxi service and UTC pickup month."""
    t = TB.Tables(spark, root)
    return S.fare_per_mile_by_month(t.yellow, t.green)


def revenue_by_zone_month(spark: SparkSession, root: str) -> DataFrame:
    """Fare, tip and total sums per taxi service, pickup zone and source month."""
    t = TB.Tables(spark, root)
    return S.revenue_by_zone_month(t.yellow, t.green)


def trip_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Duration statistics per pickup zone for plausible modern yellow trips."""
    return S.trip_duration_stats(TB.read_table(spark, root, TB.YELLOW))


def base_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips, shared rides and zones per for-hire dispatching base."""
    return S.base_activity(TB.read_table(spark, root, TB.FHV))


def shared_ride_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of for-hire trips flagged as shared rides per pickup month."""
    return S.shared_ride_share(TB.read_table(spark, root, TB.FHV))


def tip_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Tip over fare for card-paid modern yellow trips per pickup zone."""
    return S.tip_share_by_zone(TB.read_table(spark, root, TB.YELLOW))


def airport_trips_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Trips starting and ending at airport zones per service and source month."""
    t = TB.Tables(spark, root)
    return S.airport_trips_monthly(t.yellow, t.green, t.fhv, t.zone_lookup)


# Vehicles -------------------------------------------------------------------


def trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """The most trips under way at once, per service and UTC day."""
    t = TB.Tables(spark, root)
    return fleet.trips_in_progress(uniform_trips(t.yellow, t.yellow_legacy, t.green, t.fhv))


def shareable_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips that started within five minutes of another one between the same zones, per service and month.

    Rows of one table that are equal in every column are one trip.
    """
    return fleet.shareable_trips(_distinct_trips(_data(spark, root)))


# The record fields that tell when and where a trip started and where it ended.
FLOW_FIELDS = {
    TB.YELLOW: (R.YELLOW, ["tpep_pickup_datetime", "PULocationID", "DOLocationID"]),
    TB.YELLOW_LEGACY: (R.YELLOW_LEGACY, ["pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]),
    TB.GREEN: (R.GREEN, ["lpep_pickup_datetime", "PULocationID", "DOLocationID"]),
    TB.FHV: (R.FHV, ["pickup_datetime", "PUlocationID", "DOlocationID"]),
}


def _distinct_trips(d: TripData) -> DataFrame:
    """Each trip once, with its service, zones and pickup time only."""
    needed = {name: [raw for f in record if f.name in fields for raw in (f.raw, f.name)] for name, (record, fields) in FLOW_FIELDS.items()}
    trips = uniform_trips(*[TR.dedup_rows(d.tables.read(name), needed[name]) for name in TB.TRIP_TABLES], index=d.zone_index)
    return trips.select("service", "pu_zone", "do_zone", "pickup_ts")


def travel_times(spark: SparkSession, root: str) -> DataFrame:
    """The median time of a ride between any two zones by hour of the day, from all services' trips."""
    d = _data(spark, root)
    t = d.tables
    return fleet.travel_times(uniform_trips(t.yellow, t.yellow_legacy, t.green, t.fhv, d.zone_index))


# Demand and publishing ------------------------------------------------------


def unusual_demand(spark: SparkSession, root: str, first: str = "2009-02-26", last: str = "2024-06-30") -> DataFrame:
    """Daily pickups per zone against the median of the same weekday in the eight weeks before.

    By default from the first day with eight weeks of trips before it to the last day of the files.
    """
    return demand.unusual_demand(_data(spark, root).combined_pickups(), dt.date.fromisoformat(first), dt.date.fromisoformat(last))


def anonymous_flows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Trips between zones, by the shortest time that at least five trips share.

    ``<folder>/withheld`` reports how many trips of each service are in no row.
    """
    folder = folder or new_part(work_folder(spark), "anonymous-flows-")
    write_result(demand.anonymous_flows(_distinct_trips(_data(spark, root))), f"{folder}/all")
    flows = read_result(spark, f"{folder}/all")
    write_result(flows.where("unit IS NULL").select("service", "trips"), f"{folder}/withheld")
    return flows.where("unit IS NOT NULL")


def sample_datasets(spark: SparkSession, root: str, folder: str | None = None, size: int = 100, seed: int = 42) -> DataFrame:
    """Write a small copy of the dataset with ``size`` trips from every monthly file, and list its trips' times."""
    folder = folder or new_part(work_folder(spark), "sample-")
    samples.write_sample(spark, root, folder, size, seed)
    return samples.sampled_times(spark, folder)


# Quality reports ------------------------------------------------------------


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows picked up before or after their file's month, per table and month."""
    return RP.late_row_report(_trip_tables(_data(spark, root), TB.TRIP_TABLES))


def invalid_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing, reversed, zero-length and overlong trips per table and month."""
    return RP.invalid_time_report(_trip_tables(_data(spark, root), TB.TRIP_TABLES))


def duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per table and source month."""
    return RP.duplicate_trip_report(_trip_tables(_data(spark, root), TB.TRIP_TABLES))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null counts per table, source month and column."""
    return RP.null_profile(_trip_tables(_data(spark, root), TB.TRIP_TABLES))


def unknown_zone_report(spark: SparkSession, root: str) -> DataFrame:
    """Zone ids with no lookup row, per table and end."""
    d = _data(spark, root)
    return RP.unknown_zone_report(_trip_tables(d, [TB.YELLOW, TB.GREEN, TB.FHV]), d.tables.zone_lookup)


def legacy_time_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct legacy time texts that do not parse, with their counts."""
    return RP.legacy_time_parse_report(TB.read_table(spark, root, TB.YELLOW_LEGACY))


# Sketches -------------------------------------------------------------------


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup zone."""
    return SK.approx_fare_quantiles(TB.read_table(spark, root, TB.YELLOW))


def approx_distinct_bases_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct dispatching bases per for-hire pickup zone."""
    return SK.approx_distinct_bases_by_zone(TB.read_table(spark, root, TB.FHV))


def approx_top_zones(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones holding at least 1 % of modern yellow trips."""
    return SK.heavy_hitter_zones(TB.read_table(spark, root, TB.YELLOW), "PULocationID", 0.01)


# Graphs, models and forecasts -------------------------------------------------


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of zones over trips flowing from pickup to drop-off zone."""
    nodes, edges = GR.flow_graph(_ends(_data(spark, root)))
    return GR.pagerank(nodes, edges)


def zone_adjacency_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected land areas of zones whose shapes share a border segment."""
    return GR.zone_adjacency_components(_data(spark, root).zone_features)


def pickup_hotspot_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """k-means hotspots of legacy pickup coordinates inside the zones' bounding box."""
    d = _data(spark, root)
    bounds = feature_edges(d.zone_features).agg(
        F.least(F.min("x1"), F.min("x2")).alias("xmin"),
        F.greatest(F.max("x1"), F.max("x2")).alias("xmax"),
        F.least(F.min("y1"), F.min("y2")).alias("ymin"),
        F.greatest(F.max("y1"), F.max("y2")).alias("ymax"),
    )
    return M.pickup_hotspots(d.tables.yellow_legacy, "Start_Lon", "Start_Lat", bounds, k)


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of a boosted-tree trip duration model and of the median."""
    return M.trip_duration_model(TB.read_table(spark, root, TB.YELLOW))


def fare_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of a boosted-tree fare model and of the median."""
    return M.fare_model(TB.read_table(spark, root, TB.YELLOW))


def zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day pickups per zone after the last source month; only the days that count are read."""
    d = _data(spark, root)
    t = d.tables
    months = INC.source_months(t.yellow, t.yellow_legacy, t.green, t.fhv)
    year, month = map(int, months[-1].split("-"))
    end = dt.date(year, month, monthrange(year, month)[1])

    def recent(trips: DataFrame, time: str) -> DataFrame:
        return TR.trips_between(trips, R.resolve(trips, time), end - dt.timedelta(days=M.FORECAST_DAYS - 1), end)

    events = P.combined_pickups(
        recent(t.yellow, "tpep_pickup_datetime"),
        recent(t.yellow_legacy, "Trip_Pickup_DateTime"),
        recent(t.green, "lpep_pickup_datetime"),
        recent(t.fhv, "pickup_datetime"),
        d.zone_index,
    )
    zones = t.zone_lookup.select(F.col("LocationID").alias("zone_id")).where("zone_id IS NOT NULL")
    return M.zone_demand_forecast(events, (months[0], months[-1]), zones)


def heat_map_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The daily heat map maintained month by month in a versioned store."""
    return INC.heat_map_incremental(spark, root)
