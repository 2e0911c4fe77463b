"""Point-in-polygon zone assignment as a grid-cell equi-join.

Spark has no spatial join, so the zone shapes are turned into a grid index
of square cells of ``cell_size`` degrees:

1. Every MultiPolygon feature is flattened into edges, and each edge goes to
   the latitude bands (cell rows) its y-range covers.
2. Within a band a feature can only contain points between its westmost and
   eastmost band edge, so cells are generated from that x-range. For each
   (feature, cell) pair the cell is *clean* when no edge comes within a hair
   of it; a clean cell is wholly inside the feature (decided once, at build
   time, by testing the cell centre) or wholly outside (dropped). Otherwise
   the pair keeps only the band edges that reach the cell's column or further
   east, which are all the edges an eastward ray from a point there can meet.
3. The pairs are grouped into one row per cell, candidates sorted by
   ``feature_index`` and cut after the first wholly-inside candidate.

Points join the index on their cell key. One index row per cell means the
join never multiplies trips, so no trip id or regrouping is needed. Each point
then takes the first candidate that is wholly inside or passes the exact ray
test over its few edges. The index size depends only on the shapes, not on
the trips; it is measured and broadcast only under a size limit, otherwise
the join shuffles on the cell key (adaptive execution splits hot cells).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzones.functions.geometry import multipolygon_edges, ray_crosses, strictly_inside

DEFAULT_CELL_SIZE = 0.0025
# Largest index that is broadcast to every task; bigger indexes are shuffled.
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Margin, in degrees, around a cell within which an edge makes the cell unclean.
_EPS = 1e-9


@dataclass
class ZoneIndex:
    """A grid index over zone shapes, ready to join points against."""

    cells: DataFrame  # cx, cy, cands array<struct<fi, zone, full, edges>>, direct zone or null
    cell_size: float
    broadcast: bool
    approx_bytes: int
    # Range of cell keys present in the index: (min cx, max cx, min cy, max cy).
    key_range: tuple[int, int, int, int] | None = None

    def lookup_side(self) -> DataFrame:
        return F.broadcast(self.cells) if self.broadcast else self.cells


def feature_edges(features: DataFrame) -> DataFrame:
    """One row per edge: ``feature_index, location_id, x1, y1, x2, y2``."""
    return features.select(
        "feature_index",
        F.col("location_id").cast("long").alias("location_id"),
        F.explode(multipolygon_edges(F.col("geometry"))).alias("e"),
    ).select("feature_index", "location_id", "e.*")


def build_zone_index(
    features: DataFrame,
    cell_size: float = DEFAULT_CELL_SIZE,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> ZoneIndex:
    """Build the grid index from ``parse_zone_features`` output.

    Work is per latitude band: each edge goes to the bands its y-range covers
    (widened by a hair, which only adds edges). Within a band, a feature can
    only contain points between its westmost and eastmost band edge, so cells
    are generated from that x-range. A point's ray test only needs band edges
    that reach the point's cell column or further east.
    """
    s = float(cell_size)
    if not s > 0:
        raise ValueError("cell_size must be positive")
    edges = feature_edges(features).where(
        F.col("x1").isNotNull() & F.col("y1").isNotNull()
        & F.col("x2").isNotNull() & F.col("y2").isNotNull()
    )
    eps = F.lit(_EPS)
    edges = edges.select(
        "feature_index",
        "location_id",
        F.struct("x1", "y1", "x2", "y2").alias("e"),
        F.least("x1", "x2").alias("xmin"),
        F.greatest("x1", "x2").alias("xmax"),
        F.least("y1", "y2").alias("ymin"),
        F.greatest("y1", "y2").alias("ymax"),
    ).withColumn("east_cx", F.floor((F.col("xmax") + eps) / s))
    banded = edges.withColumn(
        "cy",
        F.explode(
            F.sequence(F.floor((F.col("ymin") - eps) / s), F.floor((F.col("ymax") + eps) / s))
        ),
    )
    per_band = (
        banded.groupBy("feature_index", "location_id", "cy")
        .agg(
            F.collect_list(F.struct("e", "east_cx", "xmin", "xmax", "ymin", "ymax")).alias("edges"),
            F.min("xmin").alias("bxmin"),
            F.max("xmax").alias("bxmax"),
        )
        .repartition("feature_index", "cy")
    )
    cells = per_band.withColumn(
        "cx",
        F.explode(
            F.sequence(F.floor((F.col("bxmin") - eps) / s), F.floor((F.col("bxmax") + eps) / s))
        ),
    )
    local = F.filter("edges", lambda d: d["east_cx"] >= F.col("cx"))
    cells = cells.select("feature_index", "location_id", "cx", "cy", local.alias("local"))
    x0 = F.col("cx") * F.lit(s)
    x1 = (F.col("cx") + F.lit(1)) * F.lit(s)
    y0 = F.col("cy") * F.lit(s)
    y1 = (F.col("cy") + F.lit(1)) * F.lit(s)
    touching = F.exists(
        "local",
        lambda d: (d["xmax"] >= x0 - eps)
        & (d["xmin"] <= x1 + eps)
        & (d["ymax"] >= y0 - eps)
        & (d["ymin"] <= y1 + eps),
    )
    cx_c = (F.col("cx") + F.lit(0.5)) * F.lit(s)
    cy_c = (F.col("cy") + F.lit(0.5)) * F.lit(s)
    centre_inside = (
        F.pmod(F.size(F.filter("local", lambda d: ray_crosses(d["e"], cx_c, cy_c))), F.lit(2)) == 1
    )
    edge_type = "array<struct<x1:double,y1:double,x2:double,y2:double>>"
    pairs = (
        cells.withColumn("touching", touching)
        .withColumn("full", ~F.col("touching") & centre_inside)
        .where(F.col("touching") | F.col("full"))
        .select(
            "cx",
            "cy",
            F.struct(
                F.col("feature_index").alias("fi"),
                F.col("location_id").alias("zone"),
                F.col("full"),
                F.when(F.col("full"), F.array().cast(edge_type))
                .otherwise(F.transform("local", lambda d: d["e"]))
                .alias("edges"),
            ).alias("cand"),
        )
    )
    grouped = pairs.groupBy("cx", "cy").agg(F.array_sort(F.collect_list("cand")).alias("cands"))
    # Candidates after the first wholly-inside one can never win.
    first_full = F.array_position(F.transform("cands", lambda c: c["full"]), True)
    kept = F.when(first_full > 0, F.slice("cands", F.lit(1), first_full.cast("int"))).otherwise(
        F.col("cands")
    )
    # When the first candidate is wholly inside, the cell's answer needs no test.
    direct = F.when(first_full == 1, F.get(F.col("cands"), 0)["zone"])
    index = grouped.select("cx", "cy", kept.alias("cands"), direct.alias("direct")).cache()
    stats = index.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(
            F.sum(F.aggregate("cands", F.lit(0), lambda a, c: a + F.size(c["edges"]) + 1)),
            F.lit(0),
        ).alias("items"),
        F.min("cx").alias("cx0"),
        F.max("cx").alias("cx1"),
        F.min("cy").alias("cy0"),
        F.max("cy").alias("cy1"),
    ).first()
    approx_bytes = int(stats["rows"]) * 64 + int(stats["items"]) * 48
    key_range = None
    if stats["rows"]:
        key_range = (int(stats["cx0"]), int(stats["cx1"]), int(stats["cy0"]), int(stats["cy1"]))
    return ZoneIndex(index, s, approx_bytes <= broadcast_limit_bytes, approx_bytes, key_range)


def cell_key(
    lon: Column, lat: Column, cell_size: float, key_range: tuple[int, int, int, int] | None = None
) -> tuple[Column, Column]:
    """Cell of a point; null for a null or NaN coordinate or a cell outside ``key_range``."""
    ok = ~F.isnan(lon) & ~F.isnan(lat)
    cx = F.floor(lon / F.lit(cell_size))
    cy = F.floor(lat / F.lit(cell_size))
    if key_range is not None:
        x0, x1, y0, y1 = key_range
        ok = ok & cx.between(x0, x1) & cy.between(y0, y1)
    return F.when(ok, cx), F.when(ok, cy)


def assign_zone(
    df: DataFrame,
    index: ZoneIndex,
    lon: str,
    lat: str,
    out: str,
    default: int,
) -> DataFrame:
    """Add column ``out``: the zone of point ``(lon, lat)`` or ``default``.

    The zone is the ``location_id`` of the first feature, in document order,
    whose interior strictly contains the point. Every input row yields exactly
    one output row.
    """
    tag = f"__{out}"
    cx, cy = cell_key(F.col(lon), F.col(lat), index.cell_size, index.key_range)
    keyed = df.withColumn(f"{tag}_cx", cx).withColumn(f"{tag}_cy", cy)
    side = index.lookup_side().select(
        F.col("cx").alias(f"{tag}_cx"),
        F.col("cy").alias(f"{tag}_cy"),
        F.col("cands").alias(f"{tag}_cands"),
        F.col("direct").alias(f"{tag}_direct"),
    )
    keys = [f"{tag}_cx", f"{tag}_cy"]
    if index.broadcast:
        joined = keyed.join(side, keys, "left")
    else:
        # A shuffled join would send every point without a cell (null, NaN, far
        # away such as (0, 0)) to one partition; those points skip the join.
        nokey = F.col(keys[0]).isNull() | F.col(keys[1]).isNull()
        missed = keyed.where(nokey).select(
            *keys,
            *[c for c in keyed.columns if c not in keys],
            F.lit(None).cast(side.schema[f"{tag}_cands"].dataType).alias(f"{tag}_cands"),
            F.lit(None).cast("long").alias(f"{tag}_direct"),
        )
        joined = keyed.where(~nokey).join(side, keys, "left").unionByName(missed)
    px, py = F.col(lon), F.col(lat)
    hit = F.get(
        F.filter(
            F.col(f"{tag}_cands"),
            lambda c: c["full"] | strictly_inside(c["edges"], px, py),
        ),
        0,
    )["zone"]
    # Cells wholly inside their first zone answer directly; only border cells run the test.
    zone = F.when(F.col(f"{tag}_direct").isNotNull(), F.col(f"{tag}_direct")).otherwise(hit)
    return joined.withColumn(out, F.coalesce(zone, F.lit(default).cast("long"))).drop(
        f"{tag}_cx", f"{tag}_cy", f"{tag}_cands", f"{tag}_direct"
    )
