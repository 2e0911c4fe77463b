"""Planar geometry as Spark column expressions.

Shapes are kept as arrays of edges ``struct<x1, y1, x2, y2>`` (longitude,
latitude). The containment test is the even-odd ray rule on an eastward ray,
decided with the sign of a cross product so nothing is divided. Where rounding
could turn that sign, it is worked out exactly. A point that
lies on an edge or a vertex is not inside, which also puts points on a
hole's edge and on shared borders outside.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_edges(ring: Column) -> Column:
    """Edges of one ring of ``[x, y]`` positions, closing it if it is open.

    The edge from the last position back to the first has zero length when the
    ring is already closed; such an edge never counts as a crossing and only
    matches points on the vertex itself, which are on the boundary anyway.
    """
    n = F.size(ring)
    return F.transform(
        F.sequence(F.lit(0), n - F.lit(1)),
        lambda i: F.struct(
            F.get(F.get(ring, i), 0).alias("x1"),
            F.get(F.get(ring, i), 1).alias("y1"),
            F.get(F.get(ring, F.pmod(i + F.lit(1), n)), 0).alias("x2"),
            F.get(F.get(ring, F.pmod(i + F.lit(1), n)), 1).alias("y2"),
        ),
    )


def multipolygon_edges(geometry: Column) -> Column:
    """All edges of a MultiPolygon's rings, outer rings and holes alike."""
    return F.flatten(
        F.transform(
            geometry,
            lambda poly: F.flatten(
                F.transform(F.filter(poly, lambda r: F.size(r) > 0), ring_edges)
            ),
        )
    )


# A cross product further from 0 than this share of its two terms has the right sign: three roundings of at most 2**-53 each.
_DOUBT = 3.5 * 2.0**-53
_SPLIT = 2.0**27 + 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def _product_parts(a: Column, b: Column) -> list[Column]:
    """A rounded product and what the rounding left out; their sum is exact."""
    halves = lambda x: (_SPLIT * x - (_SPLIT * x - x), x - (_SPLIT * x - (_SPLIT * x - x)))
    (a1, a2), (b1, b2) = halves(a), halves(b)
    return [a * b, a2 * b2 - (((a * b - a1 * b1) - a2 * b1) - a1 * b2)]


def _add_exactly(parts: Column, x: Column) -> Column:
    """``parts``, from small to large without common bits, with ``x`` added and no bit lost."""
    none = F.array().cast("array<double>")

    def step(held: Column, part: Column) -> Column:
        a, total = held["sum"], held["sum"] + part
        lost = (a - (total - (total - a))) + (part - (total - a))
        return F.struct(total.alias("sum"), F.array_append(held["parts"], lost).alias("parts"))

    return F.aggregate(parts, F.struct(x.alias("sum"), none.alias("parts")), step, lambda held: F.array_append(held["parts"], held["sum"]))


def _exact_side(e: Column, px: Column, py: Column) -> Column:
    """The exact sign of the cross product, multiplied out so that every term is a product of two given numbers."""
    terms = [(e["x2"], py), (-e["x2"], e["y1"]), (-e["x1"], py), (-e["y2"], px), (e["y2"], e["x1"]), (e["y1"], px)]
    parts = F.array(*[part for a, b in terms for part in _product_parts(a, b)])
    total = F.aggregate(parts, F.array().cast("array<double>"), _add_exactly)
    # The largest part that isn't 0 decides.
    return F.aggregate(total, F.lit(0.0), lambda sign, part: F.when(part != 0, F.signum(part)).otherwise(sign))


def side(e: Column, px: Column, py: Column) -> Column:
    """Positive for a point to the left of the edge, negative to the right, and 0 just if it lies on the edge's line."""
    one, other = (e["x2"] - e["x1"]) * (py - e["y1"]), (e["y2"] - e["y1"]) * (px - e["x1"])
    sure = (F.abs(one - other) > _DOUBT * (F.abs(one) + F.abs(other))) | ((one == 0) & (other == 0))
    return F.when(sure, one - other).otherwise(_exact_side(e, px, py))


def _meeting(e: Column, px: Column, py: Column) -> Column:
    """2 if the point lies on the closed segment, 1 if an eastward ray from it crosses the edge (half-open in y), else 0."""
    low, high = F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
    left, right = F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])
    up = F.when(e["y1"] < e["y2"], 1).otherwise(-1)

    def place(s: Column) -> Column:
        on = (s == 0) & px.between(left, right)
        return F.when(on, 2).when((py < high) & (s * up > 0), 1).otherwise(0)

    # Most edges lie above or below the point, and no ray gets to those west of it.
    return F.when((py < low) | (py > high) | (px > right), 0).otherwise(_let(side(e, px, py), place))


def ray_crosses(e: Column, px: Column, py: Column) -> Column:
    """An eastward ray from the point crosses the edge."""
    return _meeting(e, px, py) == 1


def strictly_inside(edges: Column, px: Column, py: Column) -> Column:
    """The point is in the interior of the shape bounded by ``edges``."""
    crossed = lambda met: ~F.array_contains(met, 2) & (F.pmod(F.size(F.filter(met, lambda m: m == 1)), F.lit(2)) == 1)
    return _let(F.transform(edges, lambda e: _meeting(e, px, py)), crossed)
