"""Readers: monthly files with drifting schemas, schema-first text reads, result tables."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tripzones.sources import monthly
from tripzones.sources.sinks import read_result, write_result

TARGET = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("source_month", T.StringType()),
    ]
)


def write_month(spark, folder, month, sql):
    spark.sql(sql).coalesce(1).write.parquet(f"{folder}/yellow_tripdata_{month}.parquet")


def test_scan_reconciles_type_order_case_and_strays(spark, scratch):
    write_month(spark, scratch, "2020-01", "SELECT 1L AS VendorID, 2.0D AS passenger_count, 1.25D AS Airport_fee, '2020-01' AS source_month")
    write_month(spark, scratch, "2020-02", "SELECT 2.0D AS VendorID, 1.0D AS passenger_count, CAST(NULL AS INT) AS Airport_fee, '2020-02' AS source_month")
    write_month(spark, scratch, "2020-03", "SELECT '2020-03' AS SOURCE_MONTH, 3L AS Rec, 0.5D AS airport_fee, 4L AS passenger_count, 6L AS vendorid")
    write_month(spark, scratch, "2020-04", "SELECT 1L AS VendorID, 1.0D AS passenger_count, '2020-04' AS source_month")
    out = monthly.scan_monthly(spark, scratch, "yellow", "2020-01", "2020-04", TARGET)
    assert out.schema == TARGET
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, 1.0, None, "2020-04"),
        (1, 2.0, 1.25, "2020-01"),
        (2, 1.0, None, "2020-02"),
        (6, 4.0, 0.5, "2020-03"),
    ]


def test_spark_reads_one_schema_and_makes_one_scan_for_files_alike(spark, scratch):
    sql = ["SELECT {}L AS VendorID, CAST(null AS DOUBLE) AS Airport_fee", "SELECT 0.5D AS airport_FEE, {}L AS vendorid"]
    months = monthly.month_range("2020-01", "2021-12")
    for n, month in enumerate(months):
        write_month(spark, scratch, month, sql[n % 2].format(n))
    context = spark.sparkContext

    def last_job() -> int:
        context.parallelize([1], 1).count()
        context._jsc.sc().listenerBus().waitUntilEmpty()
        return max(context.statusTracker().getJobIdsForGroup(None))

    before = last_job()
    out = monthly.scan_monthly(spark, scratch, "yellow", months[0], months[-1], TARGET)
    assert last_job() - before - 1 == 2
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    want = [(n, None, 0.5 if n % 2 else None, month) for n, month in enumerate(months)]
    assert sorted(map(tuple, out.collect())) == want


def test_a_month_may_be_stored_in_folders_by_column(spark, scratch):
    write_month(spark, scratch, "2020-01", "SELECT 1L AS VendorID, 2.0D AS passenger_count")
    parts = spark.sql("SELECT 3.0D AS passenger_count, id AS VendorID FROM range(2) UNION ALL SELECT null, null")
    parts.write.partitionBy("VendorID").parquet(f"{scratch}/yellow_tripdata_2020-02.parquet")
    out = monthly.scan_monthly(spark, scratch, "yellow", "2020-01", "2020-02", TARGET)
    got = {tuple(r) for r in out.collect()}
    assert got == {(1, 2.0, None, "2020-01"), (0, 3.0, None, "2020-02"), (1, 3.0, None, "2020-02"), (None, None, None, "2020-02")}


def test_missing_month_names_the_file(spark, scratch):
    write_month(spark, scratch, "2020-01", "SELECT 1L AS VendorID")
    with pytest.raises(FileNotFoundError, match="yellow_tripdata_2020-02.parquet"):
        monthly.scan_monthly(spark, scratch, "yellow", "2020-01", "2020-02", TARGET)


def test_month_range():
    assert monthly.month_range("2019-11", "2020-02") == ["2019-11", "2019-12", "2020-01", "2020-02"]
    with pytest.raises(ValueError):
        monthly.month_range("2020-02", "2020-01")


def test_result_table_refuses_to_replace_by_default(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    out = f"{scratch}/result"
    write_result(df, out, ["p"])
    with pytest.raises(Exception):
        write_result(df, out, ["p"])
    write_result(df, out, ["p"], mode="overwrite")
    back = read_result(spark, out, T.StructType([T.StructField("v", T.IntegerType()), T.StructField("p", T.StringType())]))
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, "b")]


def test_heat_map_result_table_is_the_same_after_writing_twice(spark, sf0001, scratch):
    import os

    from tripzones.plans import jobs

    heat = jobs.heat_map_daily(spark, sf0001).cache()
    folder = f"{scratch}/heat"

    def content():
        parts = sorted(
            os.path.relpath(root, folder)
            for root, _, files in os.walk(folder)
            if any(f.endswith(".parquet") for f in files)
        )
        rows = sorted(tuple(r) for r in read_result(spark, folder, jobs.HEAT_MAP_TABLE_SCHEMA).collect())
        return parts, rows

    jobs.write_heat_map(heat, folder, mode="overwrite")
    first = content()
    jobs.write_heat_map(heat, folder, mode="overwrite")
    assert content() == first
    assert len(first[1]) == heat.count()
    assert all(p.startswith("pickup_day=") for p in first[0])


def test_heat_map_is_the_same_from_drifting_monthly_files(spark, sf0001, scratch):
    import os

    from pyspark.sql import functions as F

    from tripzones.plans import jobs
    from tripzones.sources import tables

    whole, split = f"{scratch}/whole", f"{scratch}/split"
    for root in (whole, split):
        tables.read_table(spark, sf0001, tables.ZONE_GEOJSON).write.parquet(tables.table_path(root, tables.ZONE_GEOJSON))
    for name in tables.TRIP_TABLES:
        trips = tables.read_table(spark, sf0001, name)
        trips = trips.where(F.col("source_month").isin("2009-03", "2010-04", "2019-01", "2019-02", "2023-05", "2023-06"))
        trips.write.parquet(tables.table_path(whole, name))
        # Every other month has its numbers as doubles, its names in lower case and its columns reversed.
        drifted = trips.select(
            *(F.col(f.name).cast("double" if isinstance(f.dataType, T.NumericType) else f.dataType).alias(f.name.lower()) for f in reversed(trips.schema.fields))
        )
        even = F.substring("source_month", 7, 1).cast("int") % 2 == 0
        for kind, part in (("plain", trips.where(~even)), ("drifted", drifted.where(even))):
            part.write.partitionBy("source_month").parquet(f"{scratch}/{kind}-{name}")
            os.makedirs(tables.table_path(split, name), exist_ok=True)
            for d in os.listdir(f"{scratch}/{kind}-{name}"):
                if d.startswith("source_month="):
                    os.rename(f"{scratch}/{kind}-{name}/{d}", f"{tables.table_path(split, name)}/any_tripdata_{d[13:]}.parquet")
        months = lambda root: sorted(map(tuple, tables.read_table(spark, root, name).groupBy("source_month").count().collect()))
        assert months(split) == months(whole) and len(months(whole)) >= 2
    heat = lambda root: sorted(map(tuple, jobs.heat_map_daily(spark, root).collect()))
    assert heat(split) == heat(whole) != []


def test_files_of_any_name_are_read_beside_monthly_ones(spark, scratch):
    from tripzones.sources import tables

    folder = tables.table_path(scratch, tables.YELLOW)
    write_month(spark, folder, "2023-01", "SELECT 1L AS VendorID")
    write_month(spark, folder, "2023-02_fixed", "SELECT 2.0D AS vendorid")
    spark.sql("SELECT 3L AS VendorID, '2023-03' AS source_month").write.parquet(f"{folder}/part-00000.parquet")
    spark.sql("SELECT 4L AS VendorID").write.parquet(f"{folder}/source_month=2023-04")
    spark.sql("SELECT 5L AS VendorID").write.parquet(f"{folder}/more.parquet")
    spark.sql("SELECT 6L AS VendorID").write.parquet(f"{folder}/_temporary")
    got = tables.read_table(spark, scratch, tables.YELLOW).select("VendorID", "source_month").collect()
    assert sorted(map(tuple, got)) == [(1, "2023-01"), (2, "2023-02"), (3, "2023-03"), (4, "2023-04"), (5, None)]
