"""Approximate aggregates stay within their stated error of exact answers."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tripzones.plans import jobs
from tripzones.sources.tables import read_table


def test_fare_quantiles_within_one_percent_rank(spark, sf001):
    y = read_table(spark, sf001, "yellow_trips").select("PULocationID", "fare_amount").collect()
    fares = collections.defaultdict(list)
    for z, f in y:
        fares[z].append(f)
    for r in jobs.approx_fare_quantiles(spark, sf001).collect():
        values = sorted(v for v in fares[r.zone_id] if v is not None)
        n = len(fares[r.zone_id])
        assert r.trips == n
        for q, got in ((0.5, r.fare_p50), (0.9, r.fare_p90)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * len(values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.zone_id, q)


def test_distinct_bases_within_five_percent(spark, sf001):
    f = read_table(spark, sf001, "fhv_trips")
    exact = {
        r[0]: (r[1], r[2])
        for r in f.where(F.col("PUlocationID").isNotNull())
        .groupBy(F.col("PUlocationID").cast("long"))
        .agg(F.count("*"), F.countDistinct(F.upper(F.trim("dispatching_base_num"))))
        .collect()
    }
    got = {r.zone_id: (r.trips, r.bases) for r in jobs.approx_distinct_bases_by_zone(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for z, (trips, bases) in got.items():
        assert trips == exact[z][0]
        assert abs(bases - exact[z][1]) <= 0.05 * exact[z][1]


def test_heavy_hitters(spark, sf001):
    y = read_table(spark, sf001, "yellow_trips")
    n = y.count()
    exact = {r[0]: r[1] for r in y.groupBy("PULocationID").count().collect()}
    got = {r.zone_id: r.trips for r in jobs.approx_top_zones(spark, sf001).collect()}
    assert 161 in got
    for z, c in exact.items():
        if c >= 0.01 * n:
            assert z in got
        if c < 0.005 * n:
            assert z not in got
    for z, c in got.items():
        assert abs(c - exact[z]) <= 0.001 * n
