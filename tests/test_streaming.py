"""Streaming jobs: equal to batch results and resumable from their checkpoints."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripzones.functions.timefn import floor_time
from tripzones.operators.pickups import modern_yellow_pickups
from tripzones.operators.trips import legacy_clean, with_legacy_zones
from tripzones.plans.context import TripData
from tripzones.sources.tables import read_table
from tripzones.streaming import jobs as S
from tripzones.streaming.updated import UpdatedTable


def write_months(df, folder, months, service="yellow"):
    for m in months:
        df.where(F.col("source_month") == m).coalesce(1).write.parquet(f"{folder}/{service}_tripdata_{m}.parquet")


def test_heat_map_stream_resumes_without_double_counting(spark, sf0001, scratch):
    y = read_table(spark, sf0001, "yellow_trips")
    months = sorted(r[0] for r in y.select("source_month").distinct().collect())[:6]
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    write_months(y, src, months[:3])
    S.heat_map_stream(spark, src, y.schema, sink, ckpt)
    write_months(y, src, months[3:])  # more files arrive after a stop
    out = S.heat_map_stream(spark, src, y.schema, sink, ckpt)
    subset = y.where(F.col("source_month").isin(months))
    ev = modern_yellow_pickups(subset)
    expected = ev.groupBy("zone_id", floor_time(F.col("pickup_ts"), "hour").alias("pickup_ts")).agg(
        F.sum("passenger_count").cast("long").alias("passenger_count"))
    assert sorted(out.collect()) == sorted(expected.collect())


def test_months_in_many_files_take_no_more_batches(spark, sf0001, scratch):
    y = read_table(spark, sf0001, "yellow_trips")
    for m in ("2019-01", "2019-02", "2019-03"):
        y.where(F.col("source_month") == m).repartition(9).write.parquet(f"{scratch}/in/yellow_tripdata_{m}.parquet")
    out = S.late_arrival_stream(spark, f"{scratch}/in", y.schema, f"{scratch}/sink", f"{scratch}/ckpt")
    assert out.count() == 3
    assert UpdatedTable(spark, f"{scratch}/sink", ["source_month"], out.schema).log.latest()[1]["batch"] == 0


def test_state_does_not_get_more_partitions_with_every_shuffle_partition(spark, sf0001, scratch):
    y = read_table(spark, sf0001, "yellow_trips")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    write_months(y, f"{scratch}/in", ["2019-01"])
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        out = S.late_arrival_stream(spark, f"{scratch}/in", y.schema, f"{scratch}/sink", f"{scratch}/ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "150"
        assert out.first().rows == y.where("source_month = '2019-01'").count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([d for d in os.listdir(f"{scratch}/ckpt/state/0") if d.isdigit()]) == S.MOST_STATE_PARTITIONS


def test_late_arrival_stream_counts_late_rows(spark, sf0001, scratch):
    y = read_table(spark, sf0001, "yellow_trips")
    months = sorted(r[0] for r in y.select("source_month").distinct().collect())[:4]
    write_months(y, f"{scratch}/in", months)
    out = S.late_arrival_stream(spark, f"{scratch}/in", y.schema, f"{scratch}/sink", f"{scratch}/ckpt")
    got = {r.source_month: (r.rows, r.late) for r in out.collect()}
    sub = y.where(F.col("source_month").isin(months))
    late = F.date_format(F.col("tpep_pickup_datetime"), "yyyy-MM") < F.col("source_month")
    want = {r[0]: (r[1], r[2]) for r in sub.groupBy("source_month").agg(F.count("*"), F.count_if(late)).collect()}
    assert got == want


def test_zone_popularity_stream_resumes(spark, sf0001, scratch):
    fhv = read_table(spark, sf0001, "fhv_trips")
    months = sorted(r[0] for r in fhv.where("PUlocationID IS NOT NULL").select("source_month").distinct().collect())[-6:]
    for some in (months[:2], months[2:]):
        write_months(fhv, f"{scratch}/in", some, "fhv")
        out = S.zone_popularity_stream(spark, f"{scratch}/in", fhv.schema, f"{scratch}/sink", f"{scratch}/ckpt")
    trips = fhv.where(F.col("source_month").isin(months) & F.col("PUlocationID").isNotNull())
    counts = {r[0]: r[1] for r in trips.groupBy(F.col("PUlocationID").cast("long")).count().collect()}
    assert {(r.zone_id, r.trips, r["rank"]) for r in out.collect()} == {(z, n, 1 + sum(m > n for m in counts.values())) for z, n in counts.items()}


def test_legacy_zone_stream_resumes(spark, sf0001, scratch):
    d = TripData(spark, sf0001)
    legacy = d.tables.yellow_legacy
    for months in (["2009-01", "2009-02"], ["2009-03"]):
        write_months(legacy, f"{scratch}/in", months, "yellow_legacy")
        out = S.legacy_zone_assign_stream(spark, f"{scratch}/in", legacy.schema, d.zone_index, f"{scratch}/sink", f"{scratch}/ckpt")
    clean = legacy_clean(legacy.where("source_month <= '2009-03'"))
    want = with_legacy_zones(clean, d.zone_index).select("pickup_longitude", "pickup_latitude", "PULocationID", "DOLocationID")
    assert sorted(map(str, (tuple(r) for r in out.collect()))) == sorted(map(str, (tuple(r) for r in want.collect())))


def counts(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, n long")


def test_batch_cut_short_is_written_again_and_a_committed_one_is_not(spark, scratch):
    schema = counts(spark, a=1).schema
    table = UpdatedTable(spark, scratch, ["key"], schema)
    assert table.read().collect() == []
    table.write(counts(spark, a=1, b=1), 0)
    # The stream stopped while it wrote the next batch: some rows lie there, but no commit names them.
    counts(spark, a=77).write.parquet(f"{scratch}/batch-1-stopped")
    again = UpdatedTable(spark, scratch, ["key"], schema)
    assert {tuple(r) for r in again.read().collect()} == {("a", 1), ("b", 1)}
    again.write(counts(spark, a=2), 1)
    again.write(counts(spark, a=99), 1)  # repeated after a restart
    assert {tuple(r) for r in again.read().collect()} == {("a", 2), ("b", 1)}


def test_reading_does_not_slow_down_with_the_number_of_batches(spark, scratch):
    table = UpdatedTable(spark, scratch, ["key"], counts(spark, a=1).schema, snapshot_every=3)
    for batch in range(8):
        table.write(counts(spark, **{"a": batch, f"k{batch % 4}": batch}), batch)
        assert len(table.log.latest()[1]["parts"]) <= 3
    assert {tuple(r) for r in table.read().collect()} == {("a", 7), ("k0", 4), ("k1", 5), ("k2", 6), ("k3", 7)}
