"""Approximate aggregates: quantiles, distinct counts and heavy hitters.

These use Spark's mergeable sketches (``percentile_approx``'s quantile
summaries, HyperLogLog++ for ``approx_count_distinct``), so each partition
builds a small sketch and only sketches cross the shuffle, however large or
skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.operators import records as R
from tripzones.operators.stats import base_key


def approx_fare_quantiles(yellow: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip counts and approximate median and 90th percentile fare per pickup zone.

    The rank error of the quantile summary is at most ``1 / accuracy`` of a
    group's rows (0.01 % by default).
    """
    q = F.percentile_approx(R.raw_col(yellow, "fare_amount"), [0.5, 0.9], accuracy)
    out = yellow.groupBy(R.raw_col(yellow, "PULocationID").try_cast("long").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")
    )
    return out.select("zone_id", "trips", F.get("q", 0).alias("fare_p50"), F.get("q", 1).alias("fare_p90"))


def approx_distinct_bases_by_zone(fhv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an estimated count of distinct bases per for-hire pickup zone."""
    rows = fhv.select(
        R.raw_col(fhv, "PUlocationID").try_cast("long").alias("zone_id"),
        base_key(R.raw_col(fhv, "dispatching_base_num")).alias("base"),
    ).where(F.col("zone_id").isNotNull())
    return rows.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("base", rsd).alias("bases")
    )


def heavy_hitter_zones(df: DataFrame, zone_col: str, min_share: float = 0.01) -> DataFrame:
    """Zones holding at least ``min_share`` of all rows, with their row counts.

    Zone ids are a low-cardinality key, so the per-zone counts are combined on
    each partition before the shuffle and are exact; a sketch would only be
    needed for keys with millions of values. The total is a scalar subquery.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(R.raw_col(df, zone_col).try_cast("long").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return counts.where(F.col("trips") >= total * F.lit(float(min_share)))
