"""A small copy of a whole dataset for tests: a sample of fixed size from every monthly file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripzones.operators import records as R
from tripzones.sources import fs, monthly
from tripzones.sources import tables as TB

# Each trip table's service in file names, and its pickup and drop-off times.
TIMES = {
    TB.YELLOW: ("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    TB.YELLOW_LEGACY: ("yellow", "Trip_Pickup_DateTime", "Trip_Dropoff_DateTime"),
    TB.GREEN: ("green", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    TB.FHV: ("fhv", "pickup_datetime", "dropOff_datetime"),
}


def time_text(trips: DataFrame, name: str) -> Column:
    """A raw time as text to the second; null as empty text."""
    column = R.raw_col(trips, name)
    text = trips.schema[R.resolve(trips, name)].dataType.typeName() == "string"
    return F.coalesce(column if text else F.date_format(column, "yyyy-MM-dd HH:mm:ss"), F.lit(""))


def sample_months(trips: DataFrame, table: str, size: int, seed: int) -> DataFrame:
    """``size`` rows of each source month, or all where there are fewer.

    The rows with the smallest hashes of their times stay, so the sample is the
    same for any partitioning, and a larger one only adds rows. Each
    task first drops all but its own ``size`` best rows of a month, so little is shuffled.
    """
    _, pickup, dropoff = TIMES[table]
    draw = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(table), time_text(trips, pickup), time_text(trips, dropoff)))
    order = Window.partitionBy("source_month").orderBy("_draw")
    ranked = trips.withColumn("_draw", draw).withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= size).drop("_draw", "_rank")


def write_sample(spark: SparkSession, root: str, folder: str, size: int = 100, seed: int = 42) -> None:
    """Write a sample of the dataset under ``root`` to the new ``folder``, which is a dataset root itself.

    Each trip table becomes a folder of monthly files with the table's own
    columns. The zone lookup and the zone shapes are copied whole.
    """
    for table, (service, _, _) in TIMES.items():
        rows = sample_months(TB.read_table(spark, root, table), table, size, seed)
        staged, final = f"{folder}/_months/{table}", TB.table_path(folder, table)
        rows.withColumn("_month", F.col("source_month")).repartition("_month").write.partitionBy("_month").parquet(staged)
        for name in fs.child_names(spark, staged):
            if "=" in name and not fs.rename(spark, f"{staged}/{name}", monthly.month_path(final, service, name.partition("=")[2])):
                raise OSError(f"could not name the sample of {table} {name}")
    for table in (TB.ZONE_LOOKUP, TB.ZONE_GEOJSON):
        TB.read_table(spark, root, table).write.parquet(TB.table_path(folder, table))


def sampled_times(spark: SparkSession, folder: str) -> DataFrame:
    """``service, source_month, pickup, dropoff`` of every trip of a sample, by table name and with the times as text."""

    def times(table: str) -> DataFrame:
        trips = TB.read_table(spark, folder, table)
        _, pickup, dropoff = TIMES[table]
        return trips.select(F.lit(table).alias("service"), "source_month", time_text(trips, pickup).alias("pickup"), time_text(trips, dropoff).alias("dropoff"))

    return reduce(DataFrame.unionByName, map(times, TIMES))
