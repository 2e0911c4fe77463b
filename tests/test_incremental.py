"""The stored heat map: month-by-month commits, restarts and upserts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripzones.operators import heatmap, pickups
from tripzones.plans import incremental
from tripzones.plans.context import TripData


def sorted_rows(df):
    return sorted(tuple(r) for r in df.select("zone_id", "pickup_ts", "passenger_count").collect())


def test_restart_skips_committed_months_and_matches_batch(spark, sf0001, scratch):
    d = TripData(spark, sf0001)
    t = d.tables
    events = incremental.pickups_with_month(t.yellow, t.yellow_legacy, t.green, t.fhv, d.zone_index)
    months = incremental.source_months(t.yellow, t.yellow_legacy, t.green, t.fhv)
    store = incremental.HeatMapStore(spark, scratch, compact_every=5)
    # First run stops after a few months (only those are committed).
    paths = incremental.stage_partials(events, scratch, months[:7])
    for m in months[:7]:
        store.replace_months({m: paths[m]})
    partial = heatmap.heat_map(events.where(F.col("source_month").isin(months[:7])).drop("source_month"), "day")
    assert sorted_rows(store.read()) == sorted_rows(partial)
    # A restart with a fresh store object resumes after the committed months.
    out = incremental.maintain_heat_map(spark, sf0001, scratch)
    assert incremental.HeatMapStore(spark, scratch).committed_months() == months
    assert sorted_rows(out) == sorted_rows(heatmap.heat_map(d.combined_pickups(), "day"))


def test_upsert_replaces_months_and_deletes_empty_keys(spark, sf0001, scratch):
    d = TripData(spark, sf0001)
    t = d.tables
    incremental.build_store(spark, sf0001, scratch)
    months = ["2019-01", "2019-02", "2019-03"]
    yellow = t.yellow.where(~F.col("source_month").isin(months))
    events = incremental.pickups_with_month(yellow, t.yellow_legacy, t.green, t.fhv, d.zone_index)
    out = incremental.upsert_months(spark, scratch, events, months)
    expected = heatmap.heat_map(pickups.combined_pickups(yellow, t.yellow_legacy, t.green, t.fhv, d.zone_index), "day")
    assert sorted_rows(out) == sorted_rows(expected)
