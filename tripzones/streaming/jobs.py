"""Streaming versions of the heat map, popularity, zone assignment and late-row jobs.

Monthly trip files land in a folder; each job reads the folder as a file
stream with a fixed schema and a checkpoint, so a stopped job resumes from
its last committed batch. ``trigger(availableNow=True)`` processes whatever
has arrived, in several batches, and stops; run it on a schedule or use a
processing-time trigger for a long-running job.

Aggregating jobs keep each group's newest values in an ``UpdatedTable``. No
watermark is set: late rows are never dropped, at the cost of state that grows
with the number of keys (use the RocksDB state store provider at scale).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzones.functions.casts import cast_or_zero
from tripzones.functions.timefn import month_text, to_utc_instant
from tripzones.operators import records as R
from tripzones.operators.popularity import rank_desc
from tripzones.operators.trips import DROPOFF_FALLBACK, PICKUP_FALLBACK
from tripzones.operators.zones import ZoneIndex, assign_zone
from tripzones.sources import fs
from tripzones.streaming.updated import UpdatedTable

# In every batch, the task of each state partition reports metrics for all of them to the driver, so their size grows with
# the square of this number. The state holds one row per key and trips are summed before the shuffle: it needs no more
# partitions when there are more trips.
MOST_STATE_PARTITIONS = 64
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 12) -> DataFrame:
    """Monthly Parquet files (or folders) under ``folder`` as a stream, oldest first.

    ``files_per_batch`` months go into each micro-batch (a year by default). Spark
    counts the files inside a month's folder one by one, so the limit is raised by
    the mean number of files a month: every batch costs a commit of the whole
    state, and their number must not grow with that of the files.
    """
    months = f"{folder.rstrip('/')}/*.parquet"
    files_a_month = fs.count_matches(spark, f"{months}/*.parquet") / max(1, fs.count_matches(spark, months))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", math.ceil(files_per_batch * max(1, files_a_month)))
        .option("latestFirst", "false")
        .parquet(months)
    )


def run_update_query(updates: DataFrame, sink: str, checkpoint: str, keys: list[str]) -> DataFrame:
    """Run an aggregating stream over what has arrived; returns the current table, one row for each of ``keys``.

    A new stream's state has as many partitions as the session's shuffles, but at
    most ``MOST_STATE_PARTITIONS``; a resumed stream keeps those it has.
    """
    spark = updates.sparkSession
    table = UpdatedTable(spark, sink, keys, updates.schema)
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(table.write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(partitions), MOST_STATE_PARTITIONS))
    try:
        q = writer.start()  # the stream copies the session's settings here
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return table.read()


def heat_map_stream(spark: SparkSession, folder: str, schema: T.StructType, sink: str, checkpoint: str) -> DataFrame:
    """Hourly passengers per pickup zone from modern yellow files arriving as a stream."""
    raw = read_stream(spark, folder, schema)
    ts = to_utc_instant(F.col("tpep_pickup_datetime"), schema["tpep_pickup_datetime"].dataType)
    events = raw.select(
        F.col("PULocationID").cast("long").alias("zone_id"),
        cast_or_zero(F.col("passenger_count"), R.INT).alias("passenger_count"),
        ts.alias("ts"),
    ).where(F.col("ts").isNotNull())
    updates = events.groupBy("zone_id", F.window("ts", "1 hour").alias("w")).agg(
        F.sum("passenger_count").cast("long").alias("passenger_count")
    ).select("zone_id", F.col("w.start").alias("pickup_ts"), "passenger_count")
    return run_update_query(updates, sink, checkpoint, ["zone_id", "pickup_ts"])


def zone_popularity_stream(spark: SparkSession, folder: str, schema: T.StructType, sink: str, checkpoint: str) -> DataFrame:
    """Running for-hire trip counts per pickup zone, ranked on the current counts."""
    raw = read_stream(spark, folder, schema)
    zones = raw.select(F.col("PUlocationID").try_cast("long").alias("zone_id")).where(
        F.col("zone_id").isNotNull()
    )
    updates = zones.groupBy("zone_id").agg(F.count(F.lit(1)).alias("trips"))
    counts = run_update_query(updates, sink, checkpoint, ["zone_id"])
    return rank_desc(counts, [], "trips").select("zone_id", "trips", "rank")


def late_arrival_stream(spark: SparkSession, folder: str, schema: T.StructType, sink: str, checkpoint: str) -> DataFrame:
    """Rows and late rows (pickup month before the file's month) per source month."""
    raw = read_stream(spark, folder, schema)
    ts = to_utc_instant(F.col("tpep_pickup_datetime"), schema["tpep_pickup_datetime"].dataType)
    rows = raw.select("source_month", month_text(ts).alias("pickup_month"))
    late = F.col("pickup_month").isNotNull() & (F.col("pickup_month") < F.col("source_month"))
    updates = rows.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late")
    )
    return run_update_query(updates, sink, checkpoint, ["source_month"])


def legacy_zone_assign_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    index: ZoneIndex,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """Legacy trips with pickup and drop-off zones, appended to a Parquet sink as they arrive.

    The zone index is a static table joined to the stream; the file sink's
    commit log makes the output exactly-once across restarts.
    """
    raw = read_stream(spark, folder, schema)
    pts = raw.select(
        "Start_Lon",
        "Start_Lat",
        cast_or_zero(F.col("End_Lon"), R.DOUBLE).alias("__end_lon"),
        cast_or_zero(F.col("End_Lat"), R.DOUBLE).alias("__end_lat"),
    )
    zoned = assign_zone(pts, index, "Start_Lon", "Start_Lat", "PULocationID", PICKUP_FALLBACK)
    zoned = assign_zone(zoned, index, "__end_lon", "__end_lat", "DOLocationID", DROPOFF_FALLBACK)
    out = zoned.select("Start_Lon", "Start_Lat", "PULocationID", "DOLocationID")
    q = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.schema(out.schema).parquet(sink)
