"""Zone shapes: GeoJSON parsing and point-in-polygon assignment."""

from __future__ import annotations

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripzones.operators.zones import assign_zone, build_zone_index
from tripzones.sources.geojson import parse_zone_features


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


# Hand-made shapes in document order: zone 9 is a square with a hole, zone 3
# overlaps it, zone 5 has two parts (a square and a diamond).
FEATURES = [
    (9, [[square(0, 0, 4, 4), square(1, 1, 2, 2)]]),
    (3, [[square(3, 3, 6, 6)]]),
    (5, [[square(4, 0, 6, 2)], [[[10, 1], [11, 0], [12, 1], [11, 2], [10, 1]]]]),
]

POINTS = [
    ((0.5, 0.5), 9),  # interior
    ((1.5, 1.5), 264),  # in the hole
    ((1.0, 1.5), 264),  # on the hole's edge
    ((0.0, 0.0), 264),  # on a vertex
    ((4.0, 1.0), 264),  # on a shared border
    ((3.5, 3.5), 9),  # overlap: document order beats the lower id
    ((4.0, 3.5), 3),  # on the edge of 9, inside 3
    ((11.0, 1.0), 5),  # second part; the ray passes through a vertex
    ((10.5, 0.5), 264),  # on a slanted edge
    ((9.0, 1.0), 264),  # outside; the ray passes through two vertices
    ((None, 1.0), 264),  # missing coordinate
    ((float("nan"), 0.5), 264),  # not a number
]


def geojson(features, extra=()):
    feats = [
        {
            "type": "Feature",
            "properties": {"location_id": zid, "zone": f"z{zid}", "borough": "b", "objectid": zid,
                           "shape_area": 1.0, "shape_leng": 2.0},
            "geometry": {"type": "MultiPolygon", "coordinates": coords},
        }
        for zid, coords in features
    ]
    return json.dumps({"type": "FeatureCollection", "features": feats + list(extra)})


@pytest.fixture(scope="module")
def features(spark):
    doc = spark.createDataFrame([("zones.geojson", geojson(FEATURES))], "file_name string, body string")
    return parse_zone_features(doc).cache()


@pytest.mark.parametrize("cell_size", [0.3, 1.0, 2.5, 7.0])
def test_hand_made_points(spark, features, cell_size):
    index = build_zone_index(features, cell_size)
    pts = spark.createDataFrame([(i, p[0], p[1]) for i, (p, _) in enumerate(POINTS)], "i int, x double, y double")
    got = {r["i"]: r["z"] for r in assign_zone(pts, index, "x", "y", "z", 264).collect()}
    assert [got[i] for i in range(len(POINTS))] == [z for _, z in POINTS]


def test_dropoff_fallback_and_row_count(spark, features):
    index = build_zone_index(features, 1.0)
    rows = [(0.5, 0.5), (0.5, 0.5), (50.0, 50.0), (None, None)]
    pts = spark.createDataFrame(rows, "x double, y double")
    got = sorted(r["z"] for r in assign_zone(pts, index, "x", "y", "z", 265).collect())
    assert got == [9, 9, 265, 265]


def test_shuffled_join_gives_the_same_zones(spark, features):
    index = build_zone_index(features, 1.0, broadcast_limit_bytes=1)
    assert not index.broadcast
    pts = spark.createDataFrame([(i, p[0], p[1]) for i, (p, _) in enumerate(POINTS)], "i int, x double, y double")
    got = {r["i"]: r["z"] for r in assign_zone(pts, index, "x", "y", "z", 264).collect()}
    assert [got[i] for i in range(len(POINTS))] == [z for _, z in POINTS]


def test_small_index_is_broadcast(features):
    index = build_zone_index(features, 1.0)
    assert index.broadcast and index.approx_bytes > 0
    assert not build_zone_index(features, 1.0, broadcast_limit_bytes=1).broadcast


def _on_segment(px, py, x1, y1, x2, y2):
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def _inside(px, py, polygons):
    """Brute-force even-odd test over every ring; boundary points are outside."""
    crossings = 0
    for poly in polygons:
        for ring in poly:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                if _on_segment(px, py, x1, y1, x2, y2):
                    return False
                if (y1 > py) != (y2 > py):
                    xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                    if px < xi:
                        crossings += 1
    return crossings % 2 == 1


def brute_zone(px, py, default):
    if px is None or py is None or math.isnan(px) or math.isnan(py):
        return default
    for zid, coords in FEATURES:
        if _inside(px, py, coords):
            return zid
    return default


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-4, 52).map(lambda v: v / 4), st.integers(-4, 28).map(lambda v: v / 4)),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([0.25, 0.7, 1.0, 3.0]),
)
def test_matches_brute_force_for_any_cell_size(spark, features, points, cell_size):
    index = build_zone_index(features, cell_size)
    pts = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "i int, x double, y double")
    got = {r["i"]: r["z"] for r in assign_zone(pts, index, "x", "y", "z", 264).collect()}
    assert len(got) == len(points)
    for i, (x, y) in enumerate(points):
        assert got[i] == brute_zone(x, y, 264), (x, y)


def test_geojson_keeps_only_multipolygons_with_typed_properties(spark):
    other = [
        {"type": "Feature", "properties": {"location_id": 8}, "geometry": {"type": "Polygon", "coordinates": [square(0, 0, 1, 1)]}},
        {"type": "Feature", "properties": {"location_id": "265"}, "geometry": {"type": "Point", "coordinates": [1, 1]}},
    ]
    body = json.dumps(
        {
            "type": "FeatureCollection",
            "features": [
                other[0],
                {
                    "type": "Feature",
                    "properties": {"location_id": "7", "objectid": "7", "shape_area": "0.5", "shape_leng": 1,
                                   "zone": "Seven", "borough": "B"},
                    "geometry": {"type": "MultiPolygon", "coordinates": [[square(0, 0, 1, 1)]]},
                },
                other[1],
            ],
        }
    )
    doc = spark.createDataFrame([("z.geojson", body)], "file_name string, body string")
    rows = parse_zone_features(doc).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.feature_index, r.location_id, r.objectid, r.shape_area, r.shape_leng, r.zone) == (1, 7, 7, 0.5, 1.0, "Seven")
    assert r.geometry == [[square(0.0, 0.0, 1.0, 1.0)]]


def test_malformed_document_is_an_error(spark):
    doc = spark.createDataFrame([("z.geojson", '{"type": "FeatureCollection", "features": [')], "file_name string, body string")
    with pytest.raises(Exception):
        parse_zone_features(doc).collect()
