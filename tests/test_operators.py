"""Normalizers, pickups, heat maps, rankings, sampling and reports on hand-made rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tripzones.operators import heatmap, pickups, popularity, trips
from tripzones.operators.columns import ensure_columns
from tripzones.operators.ends import trip_ends
from tripzones.operators.zones import build_zone_index
from tripzones.sources.geojson import parse_zone_features


@pytest.fixture(scope="module")
def unit_index(spark):
    body = json.dumps({"type": "FeatureCollection", "features": [{
        "type": "Feature", "properties": {"location_id": 1},
        "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]]}}]})
    return build_zone_index(parse_zone_features(spark.createDataFrame([("u", body)], "file_name string, body string")), 0.5)


def empty_legacy(spark):
    return spark.createDataFrame(
        [], "Trip_Pickup_DateTime string, Passenger_Count long, Start_Lon double, Start_Lat double, "
            "End_Lon double, End_Lat double, source_month string")


def test_heat_map_sums_services_with_their_passenger_rules(spark, unit_index):
    green = spark.sql(
        "SELECT * FROM VALUES (7L, 2.0D, TIMESTAMP_NTZ'2024-01-02 10:00:00'), (7L, NULL, TIMESTAMP_NTZ'2024-01-02 11:00:00')"
        " AS t(PULocationID, passenger_count, lpep_pickup_datetime)")
    yellow = spark.sql(
        "SELECT * FROM VALUES (7L, 3.0D, TIMESTAMP_NTZ'2024-01-02 12:00:00'), (7L, NULL, TIMESTAMP_NTZ'2024-01-02 13:00:00'),"
        " (8L, NULL, TIMESTAMP_NTZ'2024-01-03 13:00:00') AS t(PULocationID, passenger_count, tpep_pickup_datetime)")
    fhv = spark.sql(
        "SELECT * FROM VALUES (7.0D, TIMESTAMP_NTZ'2024-01-02 23:59:59'), (NULL, TIMESTAMP_NTZ'2024-01-02 10:00:00')"
        " AS t(PUlocationID, pickup_datetime)")
    green_only_null = spark.sql(
        "SELECT * FROM VALUES (9L, CAST(NULL AS DOUBLE), TIMESTAMP_NTZ'2024-01-02 10:00:00')"
        " AS t(PULocationID, passenger_count, lpep_pickup_datetime)")
    events = pickups.combined_pickups(yellow, empty_legacy(spark), green.unionByName(green_only_null), fhv, unit_index)
    rows = {(r.zone_id, r.pickup_ts.strftime("%Y-%m-%d")): r.passenger_count for r in heatmap.heat_map(events, "day").collect()}
    assert rows == {(7, "2024-01-02"): 6, (8, "2024-01-03"): 0}


def test_hourly_rows_add_up_to_daily(spark, sf0001):
    from tripzones.plans import jobs

    hourly = jobs.heat_map_hourly(spark, sf0001)
    daily = jobs.heat_map_daily(spark, sf0001)
    from tripzones.functions.timefn import floor_time

    rolled = hourly.groupBy("zone_id", floor_time(F.col("pickup_ts"), "day").alias("pickup_ts")).agg(
        F.sum("passenger_count").alias("passenger_count"))
    assert sorted(rolled.collect()) == sorted(daily.collect())


def test_ensure_column_matches_names_ignoring_case(spark):
    df = spark.createDataFrame([(1.25,), (None,)], "airport_fee double")
    out = ensure_columns(df, [("Airport_fee", "double"), ("ehail_fee", "double")])
    assert out.columns == ["airport_fee", "ehail_fee"]
    assert [tuple(r) for r in out.collect()] == [(1.25, 0.0), (None, 0.0)]
    assert ensure_columns(out, [("Airport_fee", "double"), ("ehail_fee", "double")]).columns == out.columns


def test_strict_conform_names_the_null_field(spark):
    df = spark.sql("SELECT 1L AS PULocationID, CAST(NULL AS DOUBLE) AS fare_amount")
    trips.green_clean(df).collect()  # lenient by default
    with pytest.raises(Exception, match="lpep_pickup_datetime|fare_amount"):
        trips.green_clean(df, strict=True).collect()


def test_upgrade_moves_surcharge_and_zero_fills(spark, unit_index):
    legacy = spark.sql(
        "SELECT 'CMT' AS vendor_name, '2009-01-05 10:00:00' AS Trip_Pickup_DateTime, "
        "'2009-01-05 10:10:00' AS Trip_Dropoff_DateTime, CAST(NULL AS BIGINT) AS Passenger_Count, "
        "1.5D AS Trip_Distance, 0.5D AS Start_Lon, 0.5D AS Start_Lat, CAST(NULL AS DOUBLE) AS Rate_Code, "
        "CAST(NULL AS DOUBLE) AS store_and_forward, CAST(NULL AS DOUBLE) AS End_Lon, CAST(NULL AS DOUBLE) AS End_Lat, "
        "'N' AS Payment_Type, 5.0D AS Fare_Amt, 0.5D AS surcharge, CAST(NULL AS DOUBLE) AS mta_tax, "
        "0.0D AS Tip_Amt, 0.0D AS Tolls_Amt, 6.0D AS Total_Amt")
    r = trips.upgrade_legacy(trips.legacy_clean(legacy), unit_index).first()
    assert r.congestion_surcharge == 0.5 and r.extra == 0.0 and r.Airport_fee == 0.0
    assert r.improvement_surcharge == 0.0 and r.passenger_count == 0 and r.RatecodeID == 0
    assert r.VendorID is None and r.payment_type == 5
    assert r.PULocationID == 1 and r.DOLocationID == 265


def test_trips_before_is_strict_and_drops_null_times(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP_NTZ'2015-01-01 23:59:59.999999'), (TIMESTAMP_NTZ'2015-01-02 00:00:00'),"
        " (CAST(NULL AS TIMESTAMP_NTZ)) AS t(pickup_datetime)")
    out = trips.fhv_clean(df, before="2015-01-02 00:00:00")
    assert out.count() == 1


def test_ranks_share_ties_and_top_k_keeps_them(spark):
    ends = spark.createDataFrame(
        [("yellow", z, None, None, None) for z, n in [(1, 5), (2, 5), (3, 3), (4, 1)] for _ in range(n)],
        "service string, pu_zone bigint, do_zone bigint, pickup_ts timestamp, source_month string")
    ranked = {r.zone_id: (r.trips, r.rank) for r in popularity.zone_popularity(ends).collect()}
    assert ranked == {1: (5, 1), 2: (5, 1), 3: (3, 3), 4: (1, 4)}
    top = {r.zone_id for r in popularity.zone_popularity(ends, top=1).collect()}
    assert top == {1, 2}


def test_sample_ignores_partitioning_and_grows_with_fraction(spark, sf001):
    from tripzones.sources.tables import read_table

    y = read_table(spark, sf001, "yellow_trips")
    a = sorted(trips.sample_trips(y, 0.05).collect())
    b = sorted(trips.sample_trips(y.repartition(7), 0.05).collect())
    bigger = trips.sample_trips(y, 0.2)
    assert a == b and len(a) > 0
    assert trips.sample_trips(y, 0.05).exceptAll(bigger).count() == 0


def test_dedup_is_idempotent(spark, sf001):
    from tripzones.sources.tables import read_table

    y = read_table(spark, sf001, "yellow_trips")
    once = trips.dedup_rows(y)
    assert once.count() == trips.dedup_rows(once).count() == y.distinct().count()


def test_rows_compared_by_hashes_are_those_of_distinct(spark):
    nan = float("nan")
    rows = [(1, 2, None, "a", 0.5), (1, None, 2, "a", 0.5), (None, 1, 2, "a", 0.5), (1, 1, 1, "", 0.0), (1, 1, 1, "", -0.0), (1, 1, 1, None, 0.0)]
    rows += [(1, 1, 1, "", nan), (1, 1, 1, "", None), (1, 2, 1, "a", nan), (None,) * 5, (1, 12, 3, "4", 0.5), (1, 1, 23, "4", 0.5)]
    df = spark.createDataFrame(rows * 3, "zone long, a long, b long, c string, d double").repartition(4)
    for needed in (["ZONE", "missing"], ["zone", "d"], []):
        kept = [c for c in needed if c != "missing"]
        got = trips.dedup_rows(df, needed)
        assert [c.lower() for c in got.columns] == [c.lower() for c in kept]
        assert sorted(map(str, got.collect())) == sorted(map(str, df.distinct().select([c.lower() for c in kept]).collect()))
    assert trips.dedup_rows(df.limit(0), ["zone"]).collect() == []
    shuffled = trips.dedup_rows(df, ["zone"])._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert shuffled.startswith("Aggregate [zone#") and " c#" not in shuffled


def test_trip_ends_keep_every_row(spark, sf0001):
    from tripzones.plans.context import TripData

    d = TripData(spark, sf0001)
    t = d.tables
    ends = trip_ends(t.yellow, t.yellow_legacy, t.green, t.fhv, d.zone_index)
    assert ends.count() == sum(df.count() for df in (t.yellow, t.yellow_legacy, t.green, t.fhv))
