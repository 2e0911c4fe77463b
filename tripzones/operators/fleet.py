"""What the vehicles do: trips under way at once, trips that could have shared one, and how long rides take.

No task gets all trips of a service or a zone pair. Where trips are compared in
order of time, time is cut into blocks, and what a block must know of the
others is handed to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripzones.functions.timefn import BUCKET_UNITS, month_text, utc_date

HOUR, DAY = BUCKET_UNITS["hour"], BUCKET_UNITS["day"]
# Zone ids that name no place: unknown, and outside the city.
NO_PLACE = [264, 265]


def between_places() -> Column:
    """Whether a trip starts and ends in known zones of the city."""
    return F.coalesce(~F.col("pu_zone").isin(NO_PLACE) & ~F.col("do_zone").isin(NO_PLACE), F.lit(False))


def travel_times(trips: DataFrame, enough: int = 10) -> DataFrame:
    """``pu_zone, do_zone, hour, rides, median_seconds``: how long rides take between two zones, by UTC hour of their start.

    ``trips`` has ``pu_zone, do_zone, pickup_ts, dropoff_ts``. Trips without
    a usable duration or between unknown places don't count. Each pair of zones with
    a ride gets 24 rows. The median is exact; hours with fewer than ``enough``
    rides take that of all the pair's rides.

    Rides of equal length are counted before the shuffle, and both medians
    come from these counts: no task holds the rides of a busy pair.
    """
    hour = F.floor(F.pmod("start", F.lit(DAY)) / HOUR).cast("int").alias("hour")
    seconds = ((F.col("end") - F.col("start")) / 1_000_000).alias("seconds")
    pair = ["pu_zone", "do_zone"]
    counted = timed_trips(trips).where(between_places()).groupBy(*pair, hour, seconds).agg(F.count("*").alias("n"))
    median = F.percentile("seconds", 0.5, F.col("n"))
    hourly = counted.groupBy(*pair, "hour").agg(F.sum("n").alias("rides"), median.alias("own"))
    pairs = counted.groupBy(*pair).agg(median.alias("overall")).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    rides = F.coalesce("rides", F.lit(0).cast("long"))
    typical = F.when(rides >= enough, F.col("own")).otherwise(F.col("overall"))
    return pairs.join(hourly, [*pair, "hour"], "left").select(*pair, "hour", rides.alias("rides"), typical.alias("median_seconds"))


def timed_trips(trips: DataFrame, longest: int = DAY) -> DataFrame:
    """The trips that end after they start, by at most ``longest`` microseconds, with ``start`` and ``end`` in microseconds."""
    timed = trips.withColumns({"start": F.unix_micros("pickup_ts"), "end": F.unix_micros("dropoff_ts")})
    return timed.where((F.col("end") > F.col("start")) & (F.col("end") - F.col("start") <= longest))


def trips_in_progress(trips: DataFrame, longest: int = DAY) -> DataFrame:
    """``service, day, peak, peak_ts``: the most trips under way at one instant of each UTC day.

    ``trips`` has ``service, pickup_ts, dropoff_ts``. A trip is under way from
    its pickup up to, but not including, its drop-off. Trips that lack a time,
    don't end after they start, or last longer than ``longest`` microseconds (a
    day) don't count. ``peak_ts`` is the first instant with that number, which
    is midnight if the day before left it behind.

    Each trip adds one at its start and takes one away at its end. Running sums
    start anew every hour, so that they run side by side; a trip also adds one
    to each hour that it goes on into. The changes are shuffled and sorted once;
    after that, only instants with more trips than any before them in their hour
    go on.
    """
    start, end = F.col("start"), F.col("end")
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"))
    next_hour = start - F.pmod(start, F.lit(HOUR)) + HOUR
    carried = F.when(next_hour < end, F.transform(F.sequence(next_hour, end - 1, F.lit(HOUR)), lambda hour: change(hour, 1)))
    # The hour that begins as a trip ends doesn't know of that trip.
    ended = F.when(F.pmod(end, F.lit(HOUR)) > 0, F.array(change(end, -1)))
    none = F.array().cast("array<struct<at:bigint,change:int>>")
    changes = F.concat(F.array(change(start, 1)), F.coalesce(ended, none), F.coalesce(carried, none))
    changed = timed_trips(trips, longest).select("service", F.inline(changes)).withColumn("hour", F.floor(F.col("at") / HOUR))
    # With a number given, Spark doesn't merge partitions by their compressed size: sorting takes over ten times that.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changed = changed.repartition(tasks, "service", "hour")

    order = Window.partitionBy("service", "hour").orderBy("at")
    # By range, not by row: all that happens at one instant counts together.
    running = changed.withColumn("trips", F.sum("change").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    most_before = F.max("trips").over(order.rowsBetween(Window.unboundedPreceding, -1))
    highs = running.withColumn("most_before", most_before).where("most_before IS NULL OR trips > most_before")
    day = utc_date(F.timestamp_micros("at")).alias("day")
    peaks = highs.groupBy("service", day).agg(F.max(F.struct("trips", -F.col("at"))).alias("top"))
    first = F.timestamp_micros(-F.col("top")["col2"])
    return peaks.select("service", "day", F.col("top.trips").alias("peak"), first.alias("peak_ts")).where("peak > 0")


def shareable_trips(trips: DataFrame, within: int = 300_000_000) -> DataFrame:
    """``service, pickup_month, trips, shareable, share``: trips that another one could have joined.

    ``trips`` has ``service, pu_zone, do_zone, pickup_ts``, one row per trip. A
    trip could have been shared if another one of its service started at most
    ``within`` microseconds (five minutes) before or after it, with the same
    pickup and drop-off zone. Trips with a null or unknown zone or one outside
    the city count as trips only; those without a pickup time don't count.

    As only the nearest neighbours in time matter, each pair's trips are cut
    into days, and a day also gets those just before and after it. So a busy
    pair is spread over as many tasks as it has days.
    """
    pair = ["service", "pu_zone", "do_zone"]
    timed = trips.where("pickup_ts IS NOT NULL").select(*pair, F.unix_micros("pickup_ts").alias("at"))
    day, into = F.floor(F.col("at") / DAY), F.pmod("at", F.lit(DAY))
    days = F.array(day, F.when(into <= within, day - 1), F.when(DAY - into <= within, day + 1))
    # With a number given, Spark doesn't merge partitions by their compressed size, of which sorting takes a multiple.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = timed.withColumn("block", F.explode(F.array_compact(days))).repartition(tasks, *pair, "block")

    order = Window.partitionBy(*pair, "block").orderBy("at")
    gap = F.least(F.col("at") - F.lag("at").over(order), F.lead("at").over(order) - F.col("at"))
    own = dealt.withColumn("gap", gap).where(F.col("block") == day)
    shared = between_places() & F.coalesce(F.col("gap") <= within, F.lit(False))
    month = month_text(F.timestamp_micros("at")).alias("pickup_month")
    counts = own.groupBy("service", month).agg(F.count("*").alias("trips"), F.count_if(shared).alias("shareable"))
    return counts.withColumn("share", F.col("shareable") / F.col("trips"))
