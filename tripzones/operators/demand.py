"""Demand per zone compared with what is usual, and trip flows that show no single trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripzones.functions.timefn import utc_date

WEEKS = 8


def unusual_demand(pickups: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``zone_id, day, pickups, usual, difference`` for UTC days from ``first`` to ``last``.

    ``usual`` is the median number of pickups on the same weekday of the eight
    weeks before; days without pickups count as 0. A zone has a row for each
    day on which its pickups or the usual ones are above 0. ``pickups`` has
    ``zone_id`` and ``pickup_ts``.

    Each day's number is handed on to the eight days that look back at it, so
    days without pickups need no rows of their own.
    """
    counts = pickups.groupBy("zone_id", utc_date(F.col("pickup_ts")).alias("counted")).agg(F.count("*").alias("n"))
    ahead = counts.withColumn("weeks", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))))
    ahead = ahead.withColumn("day", F.date_add("counted", F.col("weeks") * 7)).where(F.col("day").between(F.lit(first), F.lit(last)))
    own = F.coalesce(F.sum(F.when(F.col("weeks") == 0, F.col("n"))), F.lit(0)).alias("pickups")
    seen = F.collect_list(F.when(F.col("weeks") > 0, F.col("n"))).alias("seen")
    days = ahead.groupBy("zone_id", "day").agg(own, seen)
    all_weeks = F.array_sort(F.concat("seen", F.array_repeat(F.lit(0).cast("long"), F.lit(WEEKS) - F.size("seen"))))
    days = days.withColumn("usual", (all_weeks[WEEKS // 2 - 1] + all_weeks[WEEKS // 2]) / 2).where("pickups > 0 OR usual > 0")
    return days.select("zone_id", "day", "pickups", "usual", (F.col("pickups") - F.col("usual")).alias("difference"))


def anonymous_flows(trips: DataFrame, least: int = 5) -> DataFrame:
    """``service, pu_zone, do_zone, unit, pickup_ts, trips``: flows between zones in which no trip stands alone.

    ``trips`` has ``service, pu_zone, do_zone, pickup_ts``, one row per trip.
    Trips of a service between two zones are published by the hour where at
    least ``least`` of them started in it. The others are put together by day,
    then by month and by year, each time with those still left. Trips left at
    the end, or without a zone or time, are withheld: they come as one row per
    service with a null ``unit``.
    """
    pair = ["service", "pu_zone", "do_zone"]
    known = F.col("pu_zone").isNotNull() & F.col("do_zone").isNotNull()
    micros = F.unix_micros("pickup_ts")
    hour = F.when(known, F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))).alias("hour")
    counted = trips.groupBy(*[F.when(hour.isNotNull(), F.col(c)).alias(c) if c != "service" else c for c in pair], hour).agg(F.count("*").alias("n"))
    day = utc_date(F.col("hour"))
    begins = {"year": F.trunc(day, "year"), "month": F.trunc(day, "month"), "day": day}
    # Dealt once by pair and year, which serves the sums by month and day as well; the days are worked out afterwards.
    # With a number given, Spark doesn't merge partitions by their compressed size, of which sorting takes a multiple.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = counted.repartition(tasks, *pair, begins["year"]).withColumns(begins)
    unit = F.when(F.col("hour").isNotNull() & (F.col("n") >= least), F.lit("hour"))
    keys = [*pair, "year", "month", "day"]
    for name in ("day", "month", "year"):
        rows = rows.withColumn("unit", unit)
        left = F.sum(F.when(F.col("unit").isNull(), F.col("n"))).over(Window.partitionBy(*keys[: keys.index(name) + 1]))
        unit = F.coalesce("unit", F.when(F.col("hour").isNotNull() & (left >= least), F.lit(name)))
    rows = rows.withColumn("unit", unit)
    at = F.when(F.col("unit") == "hour", F.unix_micros("hour"))
    for name in begins:
        at = at.when(F.col("unit") == name, F.unix_date(name).cast("long") * 86_400_000_000)
    shown = [F.when(F.col("unit").isNotNull(), F.col(c)).alias(c) for c in pair[1:]]
    return rows.groupBy("service", *shown, "unit", F.timestamp_micros(at).alias("pickup_ts")).agg(F.sum("n").alias("trips"))
