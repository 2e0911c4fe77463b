"""Trips under way at once and shareable trips, against counting by hand over made-up trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tripzones.operators.fleet import shareable_trips, trips_in_progress

UTC = dt.timezone.utc
MIDNIGHT = dt.datetime(2020, 3, 1, tzinfo=UTC)


def at(seconds):
    return MIDNIGHT + dt.timedelta(seconds=seconds)


def peaks(trips):
    """Counts the trips under way at every start, and at every midnight within a trip."""
    day = dt.timedelta(days=1)
    valid = [(s, a, b) for s, a, b in trips if a and b and a < b <= a + day]
    found = {}
    for service, a, b in valid:
        for t in {a, b.replace(hour=0, minute=0, second=0, microsecond=0)}:
            n = sum(s == service and x <= t < y for s, x, y in valid)
            if n:
                key = (service, t.date())
                found[key] = max(found.get(key, (0, -t.timestamp())), (n, -t.timestamp()))
    return {key: (n, dt.datetime.fromtimestamp(-t, UTC)) for key, (n, t) in found.items()}


def test_peaks_equal_counting_every_instant(spark):
    rng = random.Random(11)
    day = 86_400
    trips = [("yellow", at(0), at(day)), ("yellow", at(day), at(2 * day + 1)), ("green", at(-60), at(0)), ("green", at(0), at(60)), ("fhv", at(5), at(5))]
    trips += [("fhv", at(9), at(3)), ("fhv", None, at(9)), ("fhv", at(9), None), ("fhv", at(-3600), at(7200)), ("fhv", at(3600), at(7200))]
    for _ in range(400):
        start = rng.choice([rng.randrange(-day, 3 * day), rng.randrange(day - 900, day + 900)])
        trips += [("yellow", at(start), at(start + rng.choice([30, 300, 3000, 50_000])))] * rng.choice([1, 1, 2])
    rows = spark.createDataFrame(trips, "service string, pickup_ts timestamp, dropoff_ts timestamp").repartition(5)
    got = trips_in_progress(rows).collect()
    assert {(r.service, r.day): (r.peak, r.peak_ts.astimezone(UTC)) for r in got} == peaks(trips)
    assert trips_in_progress(rows.limit(0)).collect() == []


def test_changes_are_shuffled_once_and_only_new_highs_go_on(spark):
    """An hour in which trips only end has one high, however many trips there are."""
    rows = spark.createDataFrame([("yellow", at(-3600), at(n)) for n in range(1, 500)], "service string, pickup_ts timestamp, dropoff_ts timestamp")
    found = trips_in_progress(rows)
    assert {(r.day.day, r.peak, r.peak_ts.astimezone(UTC)) for r in found.collect()} == {(29, 499, at(-3600)), (1, 499, at(0))}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Aggregate(") == 2  # both for the days' peaks: no table of all instants is held
    assert "most_before" in plan[: plan.index("Window [")]
    assert "REPARTITION_BY_NUM" in plan  # these partitions aren't merged


def test_shareable_trips_equal_comparing_all_pairs(spark):
    rng = random.Random(12)
    month_end = 31 * 86_400
    trips = [("yellow", 1, 2, at(month_end - 150)), ("yellow", 1, 2, at(month_end + 150)), ("green", 1, 2, at(month_end)), ("fhv", 1, 2, None)]
    trips += [("fhv", 3, 4, at(0)), ("fhv", 3, 4, at(300)), ("fhv", 3, 4, at(601)), ("fhv", None, 4, at(0)), ("fhv", None, 4, at(1)), ("fhv", 3, 265, at(0)), ("fhv", 3, 265, at(0))]
    trips += [("yellow", rng.choice([7, 7, 7, 8, 264]), 9, at(rng.randrange(-40_000, 40_000))) for _ in range(300)]
    counts, shared = Counter(), Counter()
    for n, (service, pu, do, t) in enumerate(trips):
        if t:
            counts[service, f"{t:%Y-%m}"] += 1
            near = any(m != n and o[:3] == (service, pu, do) and o[3] and abs((o[3] - t).total_seconds()) <= 300 for m, o in enumerate(trips))
            shared[service, f"{t:%Y-%m}"] += near and None not in (pu, do) and not {pu, do} & {264, 265}
    rows = spark.createDataFrame(trips, "service string, pu_zone long, do_zone long, pickup_ts timestamp").repartition(5)
    got = {(r.service, r.pickup_month): (r.trips, r.shareable, r.share) for r in shareable_trips(rows).collect()}
    assert got == {key: (n, shared[key], shared[key] / n) for key, n in counts.items()}


def test_shareable_trips_are_shuffled_once(spark):
    """Besides the shuffle by day, only the months' counts are shuffled."""
    rows = spark.createDataFrame([], "service string, pu_zone long, do_zone long, pickup_ts timestamp")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = shareable_trips(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2 and "REPARTITION_BY_NUM" in plan


def test_no_task_gets_a_whole_service_or_zone_pair(spark):
    """Windows over trips are cut by hour or day."""
    rows = spark.createDataFrame([], "service string, pickup_ts timestamp, dropoff_ts timestamp, pu_zone long, do_zone long")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    for trips, block in ((trips_in_progress(rows), "hour#"), (shareable_trips(rows), "block#")):
        windows = [line for line in plan(trips).splitlines() if "Window [" in line]
        assert windows and all(block in line for line in windows)
