"""Points next to slanted edges, against a test with fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tripzones.functions.geometry import side, strictly_inside


def exact_side(x1, y1, x2, y2, px, py):
    x1, y1, x2, y2, px, py = map(Fraction, (x1, y1, x2, y2, px, py))
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return (cross > 0) - (cross < 0)


def near_edges(rng, n):
    """Edges with a point as close to each as doubles allow."""
    rows = []
    for _ in range(n):
        x1, y1, x2, y2 = (rng.uniform(a, a + d) for a, d in ((-74.3, 0.6), (40.5, 0.4)) * 2)
        t = rng.random()
        px, py = x1 + t * (x2 - x1), y1 + t * (y2 - y1)
        for _ in range(rng.randrange(3)):
            px = math.nextafter(px, rng.choice([-math.inf, math.inf]))
        rows.append((x1, y1, x2, y2, px, py))
    return rows


def test_side_of_close_points_equals_fractions(spark):
    rng = random.Random(8)
    rows = near_edges(rng, 1500) + [(0.1, 0.1, 0.7, 0.7, 0.3, 0.3), (0.0, 0.0, 3.0, 1.0, 1.5, 0.5), (1e-9, 1e9, -1e-9, -1e9, 0.0, 0.0), (0.5, 0.5, 0.5, 0.5, 9.0, 1.0)]
    df = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double, px double, py double").repartition(4)
    got = df.select("*", F.signum(side(F.struct("x1", "y1", "x2", "y2"), F.col("px"), F.col("py"))).alias("side")).collect()
    assert all(r.side == exact_side(*r[:6]) for r in got)
    # Plain doubles get some of these wrong, so the exact part is needed.
    plain = lambda x1, y1, x2, y2, px, py: (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    assert any(((c := plain(*r[:6])) > 0) - (c < 0) != exact_side(*r[:6]) for r in got)


def test_point_is_inside_one_of_two_triangles_or_on_their_border(spark):
    """A slanted border splits a square: a point off the border is in one half and not in both."""
    rng = random.Random(9)
    rows = []
    for x1, y1, x2, y2, px, py in near_edges(rng, 300):
        if x1 != x2 and y1 != y2:
            rows.append((x1, y1, x2, y2, px, py))
    df = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double, px double, py double")
    a, b, c, d = ((F.col(x), F.col(y)) for x, y in (("x1", "y1"), ("x2", "y2"), ("x1", "y2"), ("x2", "y1")))
    edge = lambda p, q: F.struct(p[0].alias("x1"), p[1].alias("y1"), q[0].alias("x2"), q[1].alias("y2"))
    inside = lambda p, q, r: strictly_inside(F.array(edge(p, q), edge(q, r), edge(r, p)), F.col("px"), F.col("py"))
    got = df.select("*", inside(a, b, c).alias("one"), inside(b, a, d).alias("other")).collect()
    assert all(r.one + r.other == abs(exact_side(*r[:6])) for r in got)
