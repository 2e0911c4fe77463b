"""PageRank and connected components against direct computations."""

from __future__ import annotations

import json

import numpy as np

from tripzones.operators.graph import connected_components, pagerank, zone_adjacency_components
from tripzones.sources.geojson import parse_zone_features


def numpy_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[s], idx[t]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (flow + dangling / n)
    return {node: r[idx[node]] for node in nodes}


def test_pagerank_matches_power_iteration(spark):
    nodes = [1, 2, 3, 4, 5]
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (1, 3, 1), (4, 1, 5)]  # node 5 has no edges, 2 feeds 3 only
    got = {
        r.zone_id: r.score
        for r in pagerank(
            spark.createDataFrame([(n,) for n in nodes], "zone_id bigint"),
            spark.createDataFrame(edges, "src bigint, dst bigint, w bigint"),
        ).collect()
    }
    want = numpy_pagerank(nodes, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for n in nodes:
        assert abs(got[n] - want[n]) < 1e-9


def test_components_take_the_smallest_reachable_id(spark):
    nodes = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 7]], "node int")
    links = spark.createDataFrame([(7, 6), (6, 5), (5, 4), (2, 3)], "a int, b int")
    got = {r.node: r.component for r in connected_components(nodes, links).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 4, 7: 4}


def test_adjacency_needs_a_shared_segment_not_a_point(spark):
    def feature(zid, ring):
        return {"type": "Feature", "properties": {"location_id": zid},
                "geometry": {"type": "MultiPolygon", "coordinates": [[ring]]}}

    body = json.dumps({"type": "FeatureCollection", "features": [
        feature(10, [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]),
        feature(11, [[1, 1], [1, 0], [2, 0], [2, 1], [1, 1]]),  # shares (1,0)-(1,1) in the other direction
        feature(12, [[2, 1], [3, 1], [3, 2], [2, 2], [2, 1]]),  # touches 11 at one point only
    ]})
    feats = parse_zone_features(spark.createDataFrame([("z", body)], "file_name string, body string"))
    got = {r.location_id: (r.component, r.size) for r in zone_adjacency_components(feats).collect()}
    assert got == {10: (10, 2), 11: (10, 2), 12: (12, 1)}
