"""Trip density on a fixed raster and its colour classes.

Points map to cells with column arithmetic; the counts are a grouped
aggregate whose output is bounded by the number of cells. Empty cells come
from a generated grid of ``cols * rows`` rows joined to the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Raster:
    """An extent cut into ``cols`` x ``rows`` cells.

    ``cell_width`` and ``cell_height`` give the cell size exactly as stated;
    when left out they are derived from the extent (which in floating point
    can differ from the intended size in the last digits).
    """

    xmin: float
    xmax: float
    ymin: float
    ymax: float
    cols: int
    rows: int
    cell_width: float | None = None
    cell_height: float | None = None

    @property
    def width(self) -> float:
        return self.cell_width if self.cell_width is not None else (self.xmax - self.xmin) / self.cols

    @property
    def height(self) -> float:
        return self.cell_height if self.cell_height is not None else (self.ymax - self.ymin) / self.rows


# The city-centre raster: longitude -74.05 to -73.85, latitude 40.68 to 40.85,
# 100 x 100 cells of 0.002 by 0.0017 degrees.
CITY_CENTRE = Raster(-74.05, -73.85, 40.68, 40.85, 100, 100, 0.002, 0.0017)

# Colour classes: the first break at or above a count wins; RGBA as unsigned 32-bit values.
DENSITY_BREAKS = [(0, 0xFFFFFF00), (10, 0xFFDDDDFF), (50, 0xFF8888FF), (100, 0xFF0000FF)]
ABOVE_LAST_BREAK = 0x00000000


def density_grid(spark: SparkSession, points: DataFrame, lon: str, lat: str, raster: Raster = CITY_CENTRE) -> DataFrame:
    """Point counts per raster cell, all cells present, with each cell's bounds.

    Row 0 is the north edge. A point is in column ``floor((lon - xmin) / width)``
    and row ``floor((ymax - lat) / height)``; points outside the extent, on
    its east or south limit, or with a null or NaN coordinate are dropped.
    """
    w, h = raster.width, raster.height
    x, y = F.col(lon), F.col(lat)
    inside = (
        x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
        & (x >= raster.xmin) & (x < raster.xmax) & (y > raster.ymin) & (y <= raster.ymax)
    )
    cells = points.where(inside).select(
        F.floor((x - F.lit(raster.xmin)) / F.lit(w)).cast("int").alias("grid_col"),
        F.floor((F.lit(raster.ymax) - y) / F.lit(h)).cast("int").alias("grid_row"),
    ).where(
        (F.col("grid_col") >= 0) & (F.col("grid_col") < raster.cols)
        & (F.col("grid_row") >= 0) & (F.col("grid_row") < raster.rows)
    )
    counts = cells.groupBy("grid_row", "grid_col").agg(F.count(F.lit(1)).alias("trip_count"))
    grid = spark.range(raster.cols * raster.rows).select(
        (F.col("id") / raster.cols).cast("int").alias("grid_row"),
        F.pmod(F.col("id"), F.lit(raster.cols)).cast("int").alias("grid_col"),
    )
    out = grid.join(counts, ["grid_row", "grid_col"], "left")
    return out.select(
        "grid_row",
        "grid_col",
        F.coalesce(F.col("trip_count"), F.lit(0)).cast("long").alias("trip_count"),
        (F.lit(raster.xmin) + F.col("grid_col") * F.lit(w)).alias("xmin"),
        (F.lit(raster.xmin) + (F.col("grid_col") + 1) * F.lit(w)).alias("xmax"),
        (F.lit(raster.ymax) - (F.col("grid_row") + 1) * F.lit(h)).alias("ymin"),
        (F.lit(raster.ymax) - F.col("grid_row") * F.lit(h)).alias("ymax"),
    )


def density_classes(grid: DataFrame, breaks: list[tuple[int, int]] = DENSITY_BREAKS, above: int = ABOVE_LAST_BREAK) -> DataFrame:
    """Colour each cell: the first break at or above its count gives the RGBA value."""
    ordered = sorted(breaks)
    expr = F.when(F.col("trip_count") <= ordered[0][0], F.lit(ordered[0][1]))
    for limit, colour in ordered[1:]:
        expr = expr.when(F.col("trip_count") <= limit, F.lit(colour))
    rgba = expr.otherwise(F.lit(above)).cast("long")
    return grid.select("grid_row", "grid_col", "trip_count", rgba.alias("rgba"))
