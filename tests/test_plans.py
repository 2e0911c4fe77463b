"""Plan checks: the flagship stays in the JVM, prunes columns and shuffles only aggregates."""

from __future__ import annotations

from tripzones.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_heat_map_plan(spark, sf0001):
    df = jobs.heat_map_daily(spark, sf0001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    physical = plan_text(df)
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert "ExternalRDD" not in plan
    assert "BroadcastHashJoin" in physical or "BroadcastExchange" in physical
    # The yellow scan reads only the three columns the pickups use.
    assert "struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:double,PULocationID:bigint>" in physical
    # Trips are shuffled once, by the aggregate; other exchanges belong to the zone index build.
    top = physical.split("BroadcastExchange")[0]
    assert top.count("Exchange hashpartitioning(zone_id") == 1


def test_fhv_cutoff_reaches_the_scan(spark, sf0001):
    physical = plan_text(jobs.trips_before(spark, sf0001))
    assert "LessThan(pickup_datetime,2015-01-02T00:00)" in physical
