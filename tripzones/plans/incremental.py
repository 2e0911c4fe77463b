"""A daily heat map table maintained month by month, with commits and upserts.

The stored table lives in a folder with a numbered manifest log::

    <folder>/_manifest/00000001.json   committed state (see below)
    <folder>/table-<id>/               a compacted base table
    <folder>/contrib-<id>/source_month=<month>/   partial sums per source month

A state names the committed months, the base table, the deltas not yet
folded into it (each a month's partial sums, added or subtracted), and the
current contribution folder of every month. Committing a month appends one
delta; the table is the base plus its deltas, summed by key, so after every
commit it equals the heat map over the committed months. Every
``compact_every`` deltas, and after an upsert, the deltas are folded into a
new base table. Keys left without pickups are deleted, keys whose passengers
sum to zero stay.

New data folders are written before the manifest file that names them, which is
the only commit point: a job stopped mid-way leaves uncommitted folders that
are ignored, a restart skips committed months and redoes the rest. All merges are grouped
aggregates over tables bounded by zones x days, never by trips.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzones.operators import pickups as P
from tripzones.operators.pickups import bucket_pickups
from tripzones.plans.context import TripData
from tripzones.session import work_folder
from tripzones.sources.commits import CommitLog, new_part

KEYS = ["zone_id", "pickup_ts"]


_FULL_SCHEMA = "zone_id bigint, pickup_ts timestamp, passenger_count bigint, pickups bigint"
_EMPTY_STATE = {"months": [], "base": None, "deltas": [], "contrib": {}}


class HeatMapStore:
    """A versioned daily heat map table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 24):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.compact_every = compact_every
        self.log = CommitLog(spark, f"{self.folder}/_manifest", _EMPTY_STATE)

    def committed_months(self) -> list[str]:
        return self.log.latest()[1]["months"]

    # Reading.
    def _read_part(self, path: str | None) -> DataFrame:
        if path is None:
            return self.spark.createDataFrame([], _FULL_SCHEMA)
        return self.spark.read.schema(_FULL_SCHEMA).parquet(path)

    def _merged(self, state: dict) -> DataFrame:
        parts = [self._read_part(state["base"])]
        for path, sign in state["deltas"]:
            d = self._read_part(path)
            if sign < 0:
                d = d.select(*KEYS, (-F.col("passenger_count")).alias("passenger_count"), (-F.col("pickups")).alias("pickups"))
            parts.append(d)
        if len(parts) == 1:
            return parts[0]
        return (
            reduce(DataFrame.unionByName, parts)
            .groupBy(*KEYS)
            .agg(F.sum("passenger_count").alias("passenger_count"), F.sum("pickups").alias("pickups"))
            .where(F.col("pickups") > 0)
        )

    def read(self) -> DataFrame:
        """The current table: ``zone_id, pickup_ts, passenger_count``."""
        return self._merged(self.log.latest()[1]).select(*KEYS, "passenger_count")

    # Updates.
    def compact(self) -> None:
        """Fold the committed deltas into a new base table."""
        state = self.log.latest()[1]
        if not state["deltas"]:
            return
        table = new_part(self.folder, "table-")
        self._merged(state).write.parquet(table)
        self.log.commit({**state, "base": table, "deltas": []})

    def replace_months(self, partial_paths: dict[str, str], compact: bool | None = None) -> None:
        """Commit new contributions, one folder of partial sums per source month.

        A month already stored is replaced: its old contribution is
        subtracted and the new one added.
        """
        state = self.log.latest()[1]
        deltas = list(state["deltas"])
        contrib = dict(state["contrib"])
        for m in sorted(partial_paths):
            if m in contrib:
                deltas.append([contrib[m], -1])
            deltas.append([partial_paths[m], 1])
            contrib[m] = partial_paths[m]
        new_state = {
            "months": sorted(set(state["months"]) | set(partial_paths)),
            "base": state["base"],
            "deltas": deltas,
            "contrib": contrib,
        }
        self.log.commit(new_state)
        if compact or (compact is None and len(deltas) >= self.compact_every):
            self.compact()


def monthly_partials(events: DataFrame, unit: str = "day") -> DataFrame:
    """Per source month, zone and bucket: passenger sums and pickup counts."""
    return (
        bucket_pickups(events, unit)
        .groupBy("source_month", *KEYS)
        .agg(F.sum("passenger_count").cast("long").alias("passenger_count"), F.count(F.lit(1)).alias("pickups"))
    )


def stage_partials(events: DataFrame, folder: str, months: list[str], unit: str = "day") -> dict[str, str]:
    """Write per-month partial sums of ``events`` in one job; returns each month's folder."""
    staged = new_part(folder, "contrib-")
    # One task per month writes that month's folder: a month's partial sums are
    # bounded by zones x days, so no task gets more than that.
    partials = monthly_partials(events.where(F.col("source_month").isin(months)), unit)
    partials.repartition("source_month").write.partitionBy("source_month").parquet(staged)
    return {m: f"{staged}/source_month={m}" for m in months}


def pickups_with_month(
    yellow: DataFrame, legacy: DataFrame, green: DataFrame, fhv: DataFrame, index
) -> DataFrame:
    """Pickup events of all services with the source month of their file."""
    keep = ["source_month"]
    parts = [
        P.green_pickups(green, keep),
        P.modern_yellow_pickups(yellow, keep),
        P.legacy_yellow_pickups(legacy, index, keep),
        P.fhv_pickups(fhv, keep),
    ]
    return reduce(DataFrame.unionByName, parts)


def source_months(*tables: DataFrame) -> list[str]:
    """Distinct source months of the given raw tables (only that column is read)."""
    months = reduce(DataFrame.unionByName, [df.select("source_month") for df in tables])
    return sorted(r[0] for r in months.distinct().where(F.col("source_month").isNotNull()).collect())


def maintain_heat_map(spark: SparkSession, root: str, folder: str, months_per_commit: int = 1) -> DataFrame:
    """Bring the stored heat map up to date with every source month under ``root``.

    Months are committed in ascending order. The per-month partial sums of
    all pending months are computed in one pass and staged; each commit then
    merges one month's small partial into the table.
    """
    store = HeatMapStore(spark, folder)
    data = TripData(spark, root)
    t = data.tables
    events = pickups_with_month(t.yellow, t.yellow_legacy, t.green, t.fhv, data.zone_index)
    done = set(store.committed_months())
    all_months = source_months(t.yellow, t.yellow_legacy, t.green, t.fhv)
    pending = [m for m in all_months if m not in done]
    if pending:
        paths = stage_partials(events, folder, pending)
        for i in range(0, len(pending), months_per_commit):
            batch = pending[i : i + months_per_commit]
            store.replace_months({m: paths[m] for m in batch})
    store.compact()
    return store.read()


def build_store(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Create a stored heat map from every source month in a single commit."""
    store = HeatMapStore(spark, folder)
    data = TripData(spark, root)
    t = data.tables
    events = pickups_with_month(t.yellow, t.yellow_legacy, t.green, t.fhv, data.zone_index)
    months = source_months(t.yellow, t.yellow_legacy, t.green, t.fhv)
    store.replace_months(stage_partials(events, folder, months), compact=True)
    return store.read()


def heat_map_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the daily heat map in a new store under the session's work folder."""
    folder = new_part(work_folder(spark), "heat-map-store-")
    return maintain_heat_map(spark, root, folder)


def upsert_months(spark: SparkSession, folder: str, events: DataFrame, months: list[str]) -> DataFrame:
    """Replace the stored contribution of ``months`` with that of ``events`` (pickups with ``source_month``)."""
    store = HeatMapStore(spark, folder)
    store.replace_months(stage_partials(events, folder, months), compact=True)
    return store.read()
