"""The current values of an updating stream, stored so that no batch counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzones.sources.commits import CommitLog, new_part

_BATCH = "_batch"


class UpdatedTable:
    """A stored table with the newest row for each value of ``keys``.

    Each batch of updates goes to a new folder, and the commit log then names
    it together with the batch's number. A batch that a restarted stream
    repeats is written again only if that commit is missing. Every
    ``snapshot_every`` batches, all folders are merged into one with a single
    row per key, so reading doesn't slow down as batches add up.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema: T.StructType, snapshot_every: int = 16):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.snapshot_every = snapshot_every
        self.log = CommitLog(spark, f"{self.folder}/_log", {"batch": -1, "parts": []})

    def write(self, updates: DataFrame, batch: int) -> None:
        """Store one batch of updates; for ``foreachBatch``."""
        state = self.log.latest()[1]
        if batch <= state["batch"]:
            return
        part = new_part(self.folder, f"batch-{batch}-")
        updates.withColumn(_BATCH, F.lit(batch).cast("long")).write.parquet(part)
        parts = [*state["parts"], part]
        if len(parts) > self.snapshot_every:
            snapshot = new_part(self.folder, "snapshot-")
            self._newest(parts).write.parquet(snapshot)
            parts = [snapshot]
        self.log.commit({"batch": batch, "parts": parts})

    def _newest(self, parts: list[str]) -> DataFrame:
        stored = T.StructType([*self.schema, T.StructField(_BATCH, T.LongType())])
        if not parts:
            return self.spark.createDataFrame([], stored)
        values = [f.name for f in stored if f.name not in self.keys]
        newest = self.spark.read.schema(stored).parquet(*parts).groupBy(*self.keys).agg(F.max_by(F.struct(*values), _BATCH).alias("_newest"))
        return newest.select(*[F.col(f"_newest.{f.name}") if f.name in values else f.name for f in stored])

    def read(self) -> DataFrame:
        """The table as of the last complete batch."""
        return self._newest(self.log.latest()[1]["parts"]).select(self.schema.names)
