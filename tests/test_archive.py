"""The stored trip table: loads from drifting monthly files, and loads that replace a month."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripzones.plans.archive import TripArchive
from tripzones.plans.context import TripData


def write_month(df, folder, service, month, columns=("*",)):
    own = df.where(F.col("source_month") == month).drop("source_month")
    own.select(*columns).coalesce(1).write.parquet(f"{folder}/{service}_tripdata_{month}.parquet")


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def raw(spark, sf0001, scratch):
    """Four months of yellow files of both layouts and two of for-hire ones, differing in names, order and types."""
    d = TripData(spark, sf0001)
    folder = f"{scratch}/raw"
    legacy, yellow, fhv = d.tables.yellow_legacy, d.tables.yellow, d.tables.fhv
    write_month(legacy, folder, "yellow", "2009-01")
    write_month(legacy, folder, "yellow", "2010-12", [F.col(c).alias(c.lower()) for c in reversed(legacy.columns[:-1])])
    write_month(yellow, folder, "yellow", "2011-01")
    write_month(yellow, folder, "yellow", "2019-03", [F.col(c).alias(c.upper()) for c in reversed(yellow.columns[:-1])])
    write_month(fhv, folder, "fhv", "2018-01", ["*", F.lit(1).alias("Rec")])
    write_month(fhv, folder, "fhv", "1999-01")  # no trips
    return d, folder, {"yellow": ["2009-01", "2010-12", "2011-01", "2019-03"], "fhv": ["2018-01", "1999-01"]}


def test_rows_do_not_depend_on_how_the_files_differ(spark, scratch, raw):
    d, source, months = raw
    archive = TripArchive(spark, f"{scratch}/archive")
    archive.load(source, months, d.zone_index)
    trips = archive.read()
    assert archive.months("yellow") == months["yellow"] and archive.months("fhv") == sorted(months["fhv"])
    counts = {(r.service, r.source_month): r["count"] for r in trips.groupBy("service", "source_month").count().collect()}
    t = d.tables
    for service, month, table in [("yellow", "2009-01", t.yellow_legacy), ("yellow", "2019-03", t.yellow), ("fhv", "2018-01", t.fhv)]:
        assert counts[service, month] == table.where(F.col("source_month") == month).count()
    got = trips.where("source_month = '2019-03'").select("pu_zone", "do_zone", "passenger_count", "trip_distance", "total_amount")
    want = t.yellow.where("source_month = '2019-03'").selectExpr(
        "PULocationID AS pu_zone", "DOLocationID AS do_zone", "int(coalesce(passenger_count, 0)) AS passenger_count", "trip_distance", "total_amount"
    )
    assert rows(got) == rows(want)


def test_loading_a_month_again_changes_only_that_month(spark, scratch, raw):
    d, source, months = raw
    archive = TripArchive(spark, f"{scratch}/archive")
    archive.load(source, months, d.zone_index)
    before = rows(archive.read({"yellow": ["2009-01", "2010-12", "2011-01"], "fhv": months["fhv"]}))
    write_month(d.tables.yellow.limit(40).withColumn("source_month", F.lit("2019-03")), f"{scratch}/again", "yellow", "2019-03")
    readers = archive.read({"yellow": ["2019-03"]})
    held = rows(readers)
    archive.load(f"{scratch}/again", {"yellow": ["2019-03"]}, d.zone_index)
    again = TripArchive(spark, f"{scratch}/archive")
    assert again.read({"yellow": ["2019-03"]}).count() == 40
    assert rows(again.read({"yellow": ["2009-01", "2010-12", "2011-01"], "fhv": months["fhv"]})) == before
    assert rows(readers) == held  # a table read before the load stays as it was


def test_missing_file_is_named_and_a_load_cut_short_changes_nothing(spark, scratch, raw):
    d, source, months = raw
    archive = TripArchive(spark, f"{scratch}/archive")
    with pytest.raises(FileNotFoundError, match="green_tripdata_2020-05.parquet"):
        archive.load(source, months | {"green": ["2020-05"]}, d.zone_index)
    assert not os.path.exists(f"{scratch}/archive") and archive.read().count() == 0
    # A load that stopped before its commit leaves a folder that nothing reads.
    write_month(d.tables.fhv, f"{scratch}/archive/load=stopped/service=fhv", "source_month=2018-01", "2018-01")
    assert archive.read().count() == 0 and archive.months("fhv") == []
