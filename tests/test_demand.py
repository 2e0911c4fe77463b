"""Unusual demand, anonymous flows and travel times on made-up trips."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tripzones.operators.demand import anonymous_flows, unusual_demand
from tripzones.operators.fleet import travel_times
from tripzones.plans import jobs

UTC = dt.timezone.utc
MONDAY = dt.date(2020, 3, 2)


def at(day, hour=0, minute=0):
    return dt.datetime(2020, 1, 1, hour, minute, tzinfo=UTC) + dt.timedelta(days=day)


def test_a_busy_zone_without_pickups_has_a_row(spark):
    numbers = {MONDAY - dt.timedelta(weeks=w): n for w, n in enumerate([0, 3, 9, 4, 8, 0, 5, 6, 7])}
    events = [(1, dt.datetime(d.year, d.month, d.day, 23, 59, tzinfo=UTC)) for d, n in numbers.items() for _ in range(n)]
    events += [(2, dt.datetime(2020, 3, 2, tzinfo=UTC)), (None, dt.datetime(2020, 3, 2, tzinfo=UTC))]
    rows = unusual_demand(spark.createDataFrame(events, "zone_id long, pickup_ts timestamp"), MONDAY, MONDAY).collect()
    assert {tuple(r) for r in rows} == {(1, MONDAY, 0, 5.5, -5.5), (2, MONDAY, 1, 0.0, 1.0), (None, MONDAY, 1, 0.0, 1.0)}


def test_flows_are_as_fine_as_five_trips_allow(spark):
    flow = lambda zone, times: [("green", zone, 9, t) for t in times]
    trips = flow(1, [at(0, 5, m) for m in range(5)] + [at(0, 6, m) for m in range(4)] + [at(0, 7)])  # an hour, and a day of the rest
    trips += flow(2, [at(d) for d in range(5)]) + flow(3, [at(40 * d) for d in range(5)])  # a month, a year
    trips += flow(4, [at(d) for d in range(4)]) + flow(None, [at(0)] * 9) + flow(5, [None] * 9) + [("fhv", 1, 9, at(0, 5))]
    rows = anonymous_flows(spark.createDataFrame(trips, "service string, pu_zone long, do_zone long, pickup_ts timestamp").repartition(4)).collect()
    got = {(r.service, r.pu_zone, r.unit, r.pickup_ts and r.pickup_ts.astimezone(UTC), r.trips) for r in rows}
    year = at(0)
    assert got == {
        ("green", 1, "hour", at(0, 5), 5),
        ("green", 1, "day", at(0), 5),
        ("green", 2, "month", year, 5),
        ("green", 3, "year", year, 5),
        ("green", None, None, None, 22),
        ("fhv", None, None, None, 1),
    }


def test_hours_are_dealt_without_the_days_they_lie_in(spark):
    """The shuffle by year has the hours' counts only, and serves all sums."""
    trips = spark.createDataFrame([], "service string, pu_zone long, do_zone long, pickup_ts timestamp")
    query = anonymous_flows(trips)._jdf.queryExecution()
    dealt = query.optimizedPlan().toString().split("RepartitionByExpression")[1].splitlines()[1]
    assert "Aggregate" in dealt and "trunc" not in dealt
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = anonymous_flows(trips)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 3


def test_published_and_withheld_trips_add_up(spark, sf0001, scratch):
    flows = jobs.anonymous_flows(spark, sf0001, scratch)
    withheld = {r.service: r.trips for r in spark.read.parquet(f"{scratch}/withheld").collect()}
    total = Counter()
    for service, table in (("yellow", "yellow_trips"), ("yellow", "yellow_legacy_trips"), ("green", "green_trips"), ("fhv", "fhv_trips")):
        total[service] += spark.read.parquet(f"{sf0001}/{table}.parquet").distinct().count()
    published = Counter({r.service: r.n for r in flows.groupBy("service").agg({"trips": "sum"}).toDF("service", "n").collect()})
    assert published + Counter(withheld) == total and flows.where("trips < 5").count() == 0


def test_hours_with_few_rides_take_the_median_of_all(spark):
    ride = lambda hour, seconds, do=2: (1, do, at(0, hour), at(0, hour) + dt.timedelta(seconds=seconds))
    trips = [ride(8, s) for s in range(100, 200, 10)] + [ride(9, 1000), ride(9, 2000)] + [ride(8, 50, do=265), ride(8, -5, do=3), (1, None, at(0), at(1))]
    rows = travel_times(spark.createDataFrame(trips, "pu_zone long, do_zone long, pickup_ts timestamp, dropoff_ts timestamp")).collect()
    assert len(rows) == 24 and {(r.pu_zone, r.do_zone) for r in rows} == {(1, 2)}
    got = {r.hour: (r.rides, r.median_seconds) for r in rows}
    assert got[8] == (10, 145.0) and got[9] == (2, 155.0) and got[0] == (0, 155.0)
