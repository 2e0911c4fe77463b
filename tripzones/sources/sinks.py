"""Result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_result(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a result table as Parquet, optionally partitioned by columns.

    The default mode refuses to touch an existing folder; pass
    ``mode="overwrite"`` to replace a folder the caller owns.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_result(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a result table back; partition columns come from the folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
