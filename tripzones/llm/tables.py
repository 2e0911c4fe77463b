"""Reading text tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzones.session import work_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A name for a new folder under the session's shared work folder."""
    return f"{work_folder(spark)}/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared work folder and read it back.

    The table outlives a lost executor, and later plans start from it instead
    of repeating the work behind it.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``df``, stored, with a number of its own for each row, and that column's name.

    The numbers tell rows apart that share an id or have none; stored, they stay the same.
    """
    row = unused(df, "row_number")
    return store(df.withColumn(row, F.monotonically_increasing_id()), label), row


def fold(column: str, folds: int) -> Column:
    """A repeatable fold number from 0 to ``folds`` - 1 for each id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, limit: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Texts with their 0/1 ``label`` for at most ``limit`` labelled ids, picked by hash so that reruns agree.

    The ids are few enough to broadcast, so the texts aren't shuffled. Ids
    without a label, or labelled more than once with different values, are left out.
    """
    picked = (
        labels.where(F.col(id_column).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(F.col(id_column).alias("_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("_other"))
        .where("label = _other")
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(limit)
        .select("_id", "label")
    )
    return docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).join(F.broadcast(picked), "_id").select("text", "label")
