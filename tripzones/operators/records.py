"""Record types for each trip layout and the conform step that binds to them.

A layout is data: an ordered list of fields, each with a target type, the raw
column it comes from and a repair rule. One ``conform`` function serves all
layouts. Raw names resolve without regard to case, every column is cast to its
target type before any union (so ANSI coercion never sees mixed types), and
times are read as UTC wall-clock values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzones.functions.casts import cast_nullable, cast_or_zero, zero_value
from tripzones.functions.timefn import to_utc_instant

LONG, INT, DOUBLE, STRING, TS = (
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.StringType(),
    T.TimestampType(),
)

KEEP = "keep"  # cast, null stays null
ZERO = "zero"  # cast, null becomes the type's zero
PAYMENT = "payment"  # legacy payment label recode


@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType
    rule: str = KEEP
    source: str | None = None  # raw column name when it differs

    @property
    def raw(self) -> str:
        return self.source or self.name


# Modern yellow trips, files from 2011 (19 fields).
YELLOW = [
    Field("Airport_fee", DOUBLE, ZERO),
    Field("congestion_surcharge", DOUBLE, ZERO),
    Field("DOLocationID", LONG),
    Field("extra", DOUBLE),
    Field("fare_amount", DOUBLE),
    Field("improvement_surcharge", DOUBLE, ZERO),
    Field("mta_tax", DOUBLE),
    Field("passenger_count", INT, ZERO),
    Field("payment_type", LONG),
    Field("PULocationID", LONG),
    Field("RatecodeID", LONG, ZERO),
    Field("store_and_fwd_flag", STRING),
    Field("tip_amount", DOUBLE),
    Field("tolls_amount", DOUBLE),
    Field("total_amount", DOUBLE),
    Field("tpep_dropoff_datetime", TS),
    Field("tpep_pickup_datetime", TS),
    Field("trip_distance", DOUBLE),
    Field("VendorID", LONG),
]

# Yellow trips of 2009-2010, which carry coordinates instead of zones (18 fields).
YELLOW_LEGACY = [
    Field("vendor_id", LONG, ZERO, "vendor_name"),
    Field("pickup_datetime", TS, KEEP, "Trip_Pickup_DateTime"),
    Field("dropoff_datetime", TS, KEEP, "Trip_Dropoff_DateTime"),
    Field("passenger_count", INT, ZERO),
    Field("trip_distance", DOUBLE),
    Field("pickup_longitude", DOUBLE, KEEP, "Start_Lon"),
    Field("pickup_latitude", DOUBLE, KEEP, "Start_Lat"),
    Field("rate_code", LONG, ZERO, "Rate_Code"),
    Field("store_and_fwd_flag", STRING, KEEP, "store_and_forward"),
    Field("dropoff_longitude", DOUBLE, ZERO, "End_Lon"),
    Field("dropoff_latitude", DOUBLE, ZERO, "End_Lat"),
    Field("payment_type", LONG, PAYMENT, "Payment_Type"),
    Field("fare_amount", DOUBLE, KEEP, "Fare_Amt"),
    Field("surcharge", DOUBLE),
    Field("mta_tax", DOUBLE),
    Field("tip_amount", DOUBLE, KEEP, "Tip_Amt"),
    Field("tolls_amount", DOUBLE, KEEP, "Tolls_Amt"),
    Field("total_amount", DOUBLE, KEEP, "Total_Amt"),
]

# Green trips (20 fields); drifting code columns keep their nulls.
GREEN = [
    Field("VendorID", LONG),
    Field("lpep_pickup_datetime", TS),
    Field("lpep_dropoff_datetime", TS),
    Field("store_and_fwd_flag", STRING),
    Field("RatecodeID", LONG),
    Field("PULocationID", LONG),
    Field("DOLocationID", LONG),
    Field("passenger_count", INT),
    Field("trip_distance", DOUBLE),
    Field("fare_amount", DOUBLE),
    Field("extra", DOUBLE),
    Field("mta_tax", DOUBLE),
    Field("tip_amount", DOUBLE),
    Field("tolls_amount", DOUBLE),
    Field("ehail_fee", DOUBLE),
    Field("improvement_surcharge", DOUBLE),
    Field("total_amount", DOUBLE),
    Field("payment_type", LONG),
    Field("trip_type", LONG),
    Field("congestion_surcharge", DOUBLE),
]

# Fields of the green record that may not be null.
GREEN_REQUIRED = [
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]

# For-hire vehicle trips (7 fields); no passengers or fares.
FHV = [
    Field("dispatching_base_num", STRING),
    Field("pickup_datetime", TS),
    Field("dropOff_datetime", TS),
    Field("PUlocationID", LONG),
    Field("DOlocationID", LONG),
    Field("SR_Flag", INT),
    Field("Affiliated_base_number", STRING),
]

# Legacy payment labels: only a missing label or exactly "N" has a code (5,
# unknown); the project leaves every other label without a code.
UNKNOWN_PAYMENT = 5


def payment_recode(col: Column, labels: dict[str, int] | None = None) -> Column:
    """Recode a legacy payment label to a payment code.

    Null or exactly ``N`` gives 5; labels listed in ``labels`` take their code;
    anything else gives null. Case and blanks matter.
    """
    text = col.cast("string")
    expr = F.when(text.isNull() | (text == F.lit("N")), F.lit(UNKNOWN_PAYMENT))
    for label, code in (labels or {}).items():
        expr = expr.when(text == F.lit(label), F.lit(code))
    return expr.cast("long")


def resolve(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` named ``name`` ignoring case, or None."""
    lower = name.lower()
    for c in df.columns:
        if c.lower() == lower:
            return c
    return None


def raw_col(df: DataFrame, name: str) -> Column:
    """The column of ``df`` named ``name`` ignoring case; an error naming it when absent."""
    src = resolve(df, name)
    if src is None:
        raise KeyError(f"column {name!r} not found among {df.columns}")
    return F.col(f"`{src}`")


def raw_time(df: DataFrame, name: str) -> Column:
    """A raw time column (wall clock or text) as a UTC instant."""
    src = resolve(df, name)
    if src is None:
        raise KeyError(f"column {name!r} not found among {df.columns}")
    return to_utc_instant(F.col(f"`{src}`"), df.schema[src].dataType)


def field_expr(df: DataFrame, f: Field, payment_labels: dict[str, int] | None = None) -> Column:
    """The expression that fills one record field from a raw frame."""
    src = resolve(df, f.raw)
    if src is None and f.source is not None:
        src = resolve(df, f.name)
    if src is None:
        if f.rule == ZERO:
            return F.lit(zero_value(f.dtype)).cast(f.dtype)
        if f.rule == PAYMENT:
            return payment_recode(F.lit(None).cast("string"), payment_labels)
        return F.lit(None).cast(f.dtype)
    col = F.col(f"`{src}`")
    src_type = df.schema[src].dataType
    if f.rule == PAYMENT:
        return payment_recode(col, payment_labels)
    if isinstance(f.dtype, T.TimestampType):
        return to_utc_instant(col, src_type)
    if f.rule == ZERO:
        return cast_or_zero(col, f.dtype)
    if src_type == f.dtype:
        return col
    return cast_nullable(col, f.dtype)


def conform(
    df: DataFrame,
    fields: list[Field],
    strict: bool = False,
    required: list[str] | None = None,
    keep: list[str] | None = None,
    payment_labels: dict[str, int] | None = None,
) -> DataFrame:
    """Bind a raw frame to a record type.

    Fields resolve by name ignoring case and are cast to their types; columns
    not in the record are dropped unless listed in ``keep``. With ``strict``
    a null in a ``required`` field fails the job with an error naming it.
    """
    required_set = {r.lower() for r in (required or [])}
    cols, checks = [], []
    for f in fields:
        expr = field_expr(df, f, payment_labels)
        if strict and f.name.lower() in required_set:
            error = F.raise_error(F.lit(f"null value in non-optional field {f.name}")).cast("boolean")
            checks.append((expr.isNull(), error))
        cols.append(expr.alias(f.name))
    for k in keep or []:
        src = resolve(df, k)
        cols.append(F.col(f"`{src}`").alias(k) if src else F.lit(None).cast("string").alias(k))
    # The first null field in record order is named. A filter runs whatever columns are read later, so a count fails as well.
    complete = reduce(lambda rest, check: F.when(*check).otherwise(rest), reversed(checks), F.lit(True))
    return (df.where(complete) if strict and required_set else df).select(*cols)


def first_null_reason(fields: list[str]) -> Column:
    """``'null <field>'`` for the first null field in order, else null."""
    return reduce(
        lambda acc, name: acc.when(F.col(name).isNull(), F.lit(f"null {name}")),
        fields[1:],
        F.when(F.col(fields[0]).isNull(), F.lit(f"null {fields[0]}")),
    )


def record_schema(fields: list[Field]) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dtype) for f in fields])
