"""Geometry text exports checked against numpy's shortest positional number text."""

from __future__ import annotations

import collections
import math

import numpy as np

from tripzones.plans import jobs
from tripzones.sources.tables import read_table


def num(x: float, whole_fraction: bool) -> str:
    return np.format_float_positional(x, unique=True, trim="0" if whole_fraction else "-")


def test_points_to_geojson_over_the_whole_table(spark, sf001):
    raw = read_table(spark, sf001, "yellow_legacy_trips").select("Start_Lon", "Start_Lat").collect()
    want = collections.Counter(
        f'{{"type":"Point","coordinates":[{num(x, True)},{num(y, True)}]}}'
        for x, y in raw
        if x is not None and y is not None and not math.isnan(x) and not math.isnan(y)
    )
    got = collections.Counter(r.geojson for r in jobs.points_to_geojson(spark, sf001).collect())
    assert got == want


def test_point_one_one(spark):
    from tripzones.operators.exports import points_to_geojson

    df = spark.createDataFrame([(1.0, 1.0)], "x double, y double")
    assert points_to_geojson(df, "x", "y").first().geojson == '{"type":"Point","coordinates":[1.0,1.0]}'


def test_zones_to_wkt_for_every_feature(spark, sf001):
    feats = {r.feature_index: r for r in jobs.geojson_zones(spark, sf001).collect()}
    got = {r.feature_index: r for r in jobs.zones_to_wkt(spark, sf001).collect()}
    assert got.keys() == feats.keys()
    for i, f in feats.items():
        polys = ", ".join(
            "(" + ", ".join("(" + ", ".join(f"{num(p[0], False)} {num(p[1], False)}" for p in ring) + ")" for ring in poly) + ")"
            for poly in f.geometry
        )
        assert got[i].wkt == f"MULTIPOLYGON ({polys})"
        assert (got[i].location_id, got[i].zone, got[i].borough) == (f.location_id, f.zone, f.borough)
