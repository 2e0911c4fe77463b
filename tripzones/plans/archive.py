"""One stored trip table filled from the raw monthly files of all services.

The table's rows have the shape of ``UNIFORM_COLUMNS`` and lie in one folder per
service and source month. Loading a month again replaces that month alone; until
the new rows are complete, readers get the old ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripzones.operators import uniform as U
from tripzones.operators.zones import ZoneIndex
from tripzones.sources import fs, monthly
from tripzones.sources.commits import CommitLog, new_part

# The last month whose yellow files have coordinates instead of zone ids.
LAST_LEGACY_MONTH = "2010-12"
PARTITIONS = ["service", "source_month"]


class TripArchive:
    """A trip table in ``folder``::

        <folder>/_log/00000001.json                             which load holds each month
        <folder>/load=<id>/service=<name>/source_month=<month>/
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log = CommitLog(spark, f"{self.folder}/_log", {"months": {}})

    def months(self, service: str) -> list[str]:
        """The source months loaded for a service, with or without trips."""
        return sorted(self.log.latest()[1]["months"].get(service, {}))

    def load(self, source: str, months: dict[str, list[str]], index: ZoneIndex) -> None:
        """Load files ``<source>/<service>_tripdata_<yyyy-MM>.parquet``, replacing these months if they are stored.

        ``months`` lists the months for each service: ``yellow``, ``green`` or
        ``fhv``. Before anything is written, a missing file ends the load with
        an error that names it. The files may differ in the order, case and
        number types of their columns; the month comes from the file name.
        """
        layouts = {"yellow": U.uniform_yellow, "green": U.uniform_green, "fhv": U.uniform_fhv}
        parts = []
        for service, wanted in months.items():
            files = {m: monthly.month_path(source, service, m) for m in wanted}
            monthly.require_files(self.spark, files.values())
            legacy = [f for m, f in files.items() if service == "yellow" and m <= LAST_LEGACY_MONTH]
            modern = [f for f in files.values() if f not in legacy]
            if legacy:
                parts.append(U.uniform_legacy(monthly.scan_files(self.spark, legacy), index))
            if modern:
                parts.append(layouts[service](monthly.scan_files(self.spark, modern)))
        if not parts:
            return
        load = new_part(self.folder, "load=")
        # Rows are brought together by month, so that each gets few files; months too large for one task are split.
        rows = reduce(DataFrame.unionByName, parts).hint("rebalance", *PARTITIONS)
        rows.write.partitionBy(*PARTITIONS).parquet(load)
        held = {k: dict(v) for k, v in self.log.latest()[1]["months"].items()}
        for service, wanted in months.items():
            written = set(fs.child_names(self.spark, f"{load}/service={service}"))
            # A month without trips has no folder.
            held.setdefault(service, {}).update({m: load.rsplit("/", 1)[1] if f"source_month={m}" in written else None for m in wanted})
        self.log.commit({"months": held})

    def read(self, months: dict[str, list[str]] | None = None) -> DataFrame:
        """The stored trips, of all or only the given ``months`` of each service."""
        paths = [
            f"{self.folder}/{load}/service={service}/source_month={month}"
            for service, held in self.log.latest()[1]["months"].items()
            for month, load in held.items()
            if load and (months is None or month in months.get(service, []))
        ]
        schema = ", ".join(f"{name} {dtype}" for name, dtype in U.UNIFORM_COLUMNS.items())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.folder).parquet(*paths).select(*U.UNIFORM_COLUMNS)
