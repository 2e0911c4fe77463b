"""Trip normalizers and trip-level operators.

Each normalizer binds one raw layout to its record type with ``conform``.
The legacy upgrade turns 2009-2010 trips into the modern yellow record by
assigning zones to their coordinates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzones.operators import records as R
from tripzones.operators.zones import ZoneIndex, assign_zone

PICKUP_FALLBACK = 264  # unknown zone: a pickup point inside no zone
DROPOFF_FALLBACK = 265  # outside the city: a drop-off point inside no zone


def yellow_clean(raw: DataFrame) -> DataFrame:
    """Modern yellow trips as the 19-field yellow record.

    Fees that older files lack or leave null become 0.0; passenger count and
    rate code become integers with null as 0. ``source_month`` is dropped.
    """
    return R.conform(raw, R.YELLOW)


def legacy_clean(raw: DataFrame, payment_labels: dict[str, int] | None = None) -> DataFrame:
    """2009-2010 yellow trips as the 18-field legacy record.

    Renames the raw columns, parses both times strictly, zero-fills vendor,
    passenger count, rate code and drop-off coordinates, and recodes the
    payment label (``payment_labels`` can give codes to more labels).
    """
    return R.conform(raw, R.YELLOW_LEGACY, payment_labels=payment_labels)


def green_clean(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Green trips as the 20-field green record; code columns keep their nulls."""
    return R.conform(raw, R.GREEN, strict=strict, required=R.GREEN_REQUIRED)


def fhv_clean(raw: DataFrame, before: dt.datetime | str | None = None) -> DataFrame:
    """For-hire trips as the 7-field record, optionally only pickups before a cutoff."""
    if before is not None:
        raw = trips_before(raw, R.resolve(raw, "pickup_datetime"), before)
    return R.conform(raw, R.FHV)


def _utc_cutoff(cutoff: dt.datetime | str) -> dt.datetime:
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    return cutoff.astimezone(dt.timezone.utc)


def trips_before(df: DataFrame, ts_col: str, cutoff: dt.datetime | str) -> DataFrame:
    """Rows whose time is strictly before ``cutoff`` (a UTC time); null times go.

    On a raw wall-clock (``timestamp_ntz``) column the cutoff is compared as a
    wall-clock literal, so the predicate reaches the Parquet scan and skips
    row groups; reading wall clocks as UTC keeps the order, so the result is
    the same as comparing instants.
    """
    c = _utc_cutoff(cutoff)
    dtype = df.schema[ts_col].dataType
    if dtype.typeName() == "timestamp_ntz":
        wall = c.replace(tzinfo=None).isoformat(sep=" ")
        return df.where(F.col(ts_col) < F.expr(f"TIMESTAMP_NTZ'{wall}'"))
    us = int(c.timestamp() * 1_000_000)
    return df.where(F.col(ts_col) < F.timestamp_micros(F.lit(us)))


def trips_between(df: DataFrame, ts_col: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose raw time lies on a UTC day from ``first`` to ``last``; null times go.

    The column is compared with literals of its own type, so the predicate
    reaches the Parquet scan. Well-formed text times sort like the times.
    """

    def midnight(day: dt.date) -> Column:
        kind = df.schema[ts_col].dataType.typeName()
        if kind == "string":
            return F.lit(day.isoformat())
        if kind == "timestamp_ntz":
            return F.expr(f"TIMESTAMP_NTZ'{day} 00:00:00'")
        return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * 86_400_000_000))

    return df.where((F.col(ts_col) >= midnight(first)) & (F.col(ts_col) < midnight(last + dt.timedelta(days=1))))


def with_legacy_zones(
    legacy: DataFrame, index: ZoneIndex, pickup: bool = True, dropoff: bool = True
) -> DataFrame:
    """Add ``PULocationID``/``DOLocationID`` to cleaned legacy trips by point-in-polygon."""
    out = legacy
    if pickup:
        out = assign_zone(
            out, index, "pickup_longitude", "pickup_latitude", "PULocationID", PICKUP_FALLBACK
        )
    if dropoff:
        out = assign_zone(
            out, index, "dropoff_longitude", "dropoff_latitude", "DOLocationID", DROPOFF_FALLBACK
        )
    return out


def upgrade_legacy(legacy: DataFrame, index: ZoneIndex) -> DataFrame:
    """Cleaned legacy trips in the modern 19-field yellow record.

    Zones come from the shapes (fallback 264 for pickups, 265 for drop-offs);
    ``surcharge`` becomes ``congestion_surcharge``; ``extra``, ``Airport_fee``
    and ``improvement_surcharge`` are 0.0.
    """
    zoned = with_legacy_zones(legacy, index)
    mapping = {
        "Airport_fee": F.lit(0.0),
        "congestion_surcharge": F.col("surcharge"),
        "DOLocationID": F.col("DOLocationID"),
        "extra": F.lit(0.0),
        "fare_amount": F.col("fare_amount"),
        "improvement_surcharge": F.lit(0.0),
        "mta_tax": F.col("mta_tax"),
        "passenger_count": F.col("passenger_count"),
        "payment_type": F.col("payment_type"),
        "PULocationID": F.col("PULocationID"),
        "RatecodeID": F.col("rate_code"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "tip_amount": F.col("tip_amount"),
        "tolls_amount": F.col("tolls_amount"),
        "total_amount": F.col("total_amount"),
        "tpep_dropoff_datetime": F.col("dropoff_datetime"),
        "tpep_pickup_datetime": F.col("pickup_datetime"),
        "trip_distance": F.col("trip_distance"),
        "VendorID": F.col("vendor_id"),
    }
    return zoned.select(*[mapping[f.name].cast(f.dtype).alias(f.name) for f in R.YELLOW])


def yellow_all_years(modern_raw: DataFrame, legacy_raw: DataFrame, index: ZoneIndex) -> DataFrame:
    """All yellow trips in the modern record: cleaned modern plus upgraded legacy."""
    return yellow_clean(modern_raw).unionByName(upgrade_legacy(legacy_clean(legacy_raw), index))


def sample_key() -> Column:
    """The sampling key ``VendorID|pickup|PULocationID|DOLocationID``; nulls as empty text."""
    pickup = F.col("tpep_pickup_datetime").cast("timestamp_ntz")
    parts = [
        F.col("VendorID").cast("string"),
        F.substring(pickup.cast("string"), 1, 19),
        F.col("PULocationID").cast("string"),
        F.col("DOLocationID").cast("string"),
    ]
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def sample_trips(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Repeatable hash sample: keep rows whose md5 bucket is below the fraction.

    A row is kept when the first 8 hex digits of ``md5("<seed>:<key>")`` read
    as an unsigned number are below ``fraction * 2^32``. The decision depends
    only on the row, so identical rows go together, partitioning and order do
    not matter, and a larger fraction only adds rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    threshold = float(fraction) * 2.0**32
    text = F.concat(F.lit(f"{seed}:"), sample_key())
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return df.where(bucket.cast("double") < F.lit(threshold))


def dedup_rows(df: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """One copy of each distinct row; nulls equal nulls and NaN equals NaN.

    ``distinct`` aggregates partially on each partition before the shuffle,
    so a row repeated many times costs one shuffled record per partition.

    With ``needed``, only these columns come back (names in any case; those
    that ``df`` lacks are left out). They are compared as they are, and the
    others by two hashes of the whole row, so that they aren't shuffled.
    """
    if needed is None:
        return df.distinct()
    kept = dict.fromkeys(c for c in (R.resolve(df, name) for name in needed) if c)
    columns = [F.col(f"`{c}`") for c in df.columns]
    # A hash passes over nulls, so where they stand is hashed as well.
    row = [*columns, *[c.isNull() for c in columns]]
    hashed = df.select(*[F.col(f"`{c}`") for c in kept], F.xxhash64(*row).alias("__hash"), F.hash(*row).alias("__check"))
    return hashed.distinct().drop("__hash", "__check")
