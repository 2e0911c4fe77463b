"""Results do not depend on ANSI mode or the session time zone; whole-file GeoJSON reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzones.functions import casts
from tripzones.operators.records import payment_recode
from tripzones.plans import jobs
from tripzones.sources.geojson import parse_zone_features, read_geojson_documents
from tripzones.sources.tables import read_table


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    prev = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", prev)


def test_casts_and_recode_under_both_ansi_modes(spark, ansi):
    df = spark.createDataFrame([(None, None), ("2", 2.0), ("CMT", 1.9), ("N", float("nan"))], "s string, d double")
    got = df.select(
        casts.cast_or_zero(F.col("s"), T.IntegerType()),
        casts.cast_nullable(F.col("d"), T.IntegerType()),
        payment_recode(F.col("s")),
    ).collect()
    assert [tuple(r) for r in got] == [(0, None, 5), (2, 2, None), (None, 1, None), (None, None, 5)]


def test_normalizers_under_both_ansi_modes(spark, sf0001, ansi):
    for name in ["yellow_legacy_clean", "green_trips_clean", "fhv_trips_clean", "late_row_report"]:
        assert getattr(jobs, name)(spark, sf0001).count() > 0


def test_heat_map_is_the_same_in_any_session_zone(spark, sf0001):
    def instants(df):
        return sorted((r[0], r[1], r[2]) for r in df.select("zone_id", F.unix_micros("pickup_ts"), "passenger_count").collect())

    utc = instants(jobs.heat_map_daily(spark, sf0001))
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = instants(jobs.heat_map_daily(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert utc == other


def test_whole_file_geojson_read_matches_the_table(spark, sf0001, scratch):
    body = read_table(spark, sf0001, "zone_geojson").first()["body"]
    path = f"{scratch}/zones.geojson"
    with open(path, "w", encoding="utf-8") as f:
        f.write(body)
    docs = read_geojson_documents(spark, path)
    assert docs.first()["file_name"] == "zones.geojson"
    from_file = parse_zone_features(docs).drop("geometry").collect()
    from_table = parse_zone_features(read_table(spark, sf0001, "zone_geojson")).drop("geometry").collect()
    assert sorted(from_file) == sorted(from_table)
