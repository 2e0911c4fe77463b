"""Map layers read back from their documents."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tripzones.operators import map_layers as M
from tripzones.plans import jobs
from tripzones.plans.context import TripData
from tripzones.sources.geojson import parse_zone_features, read_geojson_documents


def test_documents_hold_the_same_shapes_names_and_sums(spark, sf0001, scratch):
    layers = jobs.zone_map_layer(spark, sf0001, scratch)
    shapes = TripData(spark, sf0001).zone_features.select("feature_index", "location_id", "zone", "borough", "geometry").collect()
    heat = jobs.heat_map_daily(spark, sf0001).groupBy(F.year("pickup_ts").alias("year"), "zone_id").agg(F.sum("passenger_count").alias("n"))
    sums = {(r.year, r.zone_id): r.n for r in heat.collect()}
    years = {year for year, _ in sums}
    assert layers.count() == len(years) * len(shapes)
    got = {(r.year, r.feature_index): (r.location_id, r.passenger_count) for r in layers.drop("feature").collect()}
    assert got == {(y, s.feature_index): (s.location_id, sums.get((y, s.location_id), 0)) for y in years for s in shapes}
    for year in (min(years), 2019):
        # The documents are read by the same reader as the zone shapes.
        documents = read_geojson_documents(spark, f"{scratch}/layers/year={year}")
        back = parse_zone_features(documents).orderBy("feature_index").collect()
        assert [(r.location_id, r.zone, r.borough, r.geometry) for r in back] == [(s.location_id, s.zone, s.borough, s.geometry) for s in shapes]
        features = json.loads(documents.first().body)["features"]
        assert [f["properties"]["passenger_count"] for f in features] == [got[year, s.feature_index][1] for s in shapes]


def test_numbers_and_names_keep_their_values(spark):
    # Made-up zones: one with numbers and names that are easily changed, one without an id or a name.
    ring = "[[[[-73.90000000000000001,4e1],[1.10,-0.0],[2,3],[-73.90000000000000001,4e1]]]]"
    feature = lambda properties: f'{{"type":"Feature","geometry":{{"type":"MultiPolygon","coordinates":{ring}}},"properties":{properties}}}'
    body = f'{{"type":"FeatureCollection","features":[{feature("""{"location_id":"7","zone":" Ñandú \\"Q\\" ","borough":"b"}""")},{feature("{}")}]}}'
    features = parse_zone_features(spark.createDataFrame([(body,)], "body string"), as_text=True)
    passengers = spark.createDataFrame([(2038, 7, 5), (2038, 264, 9), (2040, None, 1)], "year int, zone_id long, passenger_count long")
    rows = M.map_layers(features, passengers).orderBy("year", "feature_index").collect()
    assert [(r.year, r.location_id, r.passenger_count) for r in rows] == [(2038, 7, 5), (2038, None, 0), (2040, 7, 0), (2040, None, 0)]
    assert all(json.loads(r.feature)["geometry"]["coordinates"] == json.loads(ring) for r in rows)
    assert json.loads(rows[0].feature)["properties"] == {"location_id": 7, "zone": ' Ñandú "Q" ', "borough": "b", "passenger_count": 5}
    assert M.map_layers(features, passengers.limit(0)).count() == 0

