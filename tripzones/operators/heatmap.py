"""Passenger heat maps: passengers per pickup zone and time bucket.

The aggregate is a plain ``groupBy().agg(sum)``, which Spark runs as a partial
aggregate on each input partition followed by one shuffle of per-partition
group sums. The shuffled volume is bounded by zones x buckets x partitions,
not by trips, so a zone holding a large share of all pickups adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.operators.pickups import bucket_pickups


def heat_map(events: DataFrame, unit: str = "day", by: list[str] | None = None) -> DataFrame:
    """Sum passengers per ``(*by, zone_id, pickup_ts)`` with ``pickup_ts`` floored to ``unit``.

    Buckets with no pickups are absent; groups that sum to 0 are kept.
    """
    keys = [*(by or []), "zone_id", "pickup_ts"]
    return (
        bucket_pickups(events, unit)
        .groupBy(*keys)
        .agg(F.sum("passenger_count").cast("long").alias("passenger_count"))
    )


def heat_map_preview(heat: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` heat map rows ordered by zone and time (a top-k, not a full sort)."""
    return heat.orderBy("zone_id", "pickup_ts").limit(n)
