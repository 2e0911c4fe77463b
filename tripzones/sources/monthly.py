"""Monthly trip files whose schemas drift from file to file.

Files are named ``<service>_tripdata_<yyyy-MM>.parquet`` in one folder. Over
fifteen years a column may be stored as long in one file and double in the
next, be all-null (which Parquet writers type as int), change letter case,
move, or be joined by a stray column. One Parquet scan cannot read such files
together, so the scan:

1. lists the requested months and fails naming the first missing file;
2. reads every file's footer (in a bounded thread pool), and has Spark read the
   schema of one file of each kind, since each of these reads is a Spark job;
3. groups files whose columns have the same names and types, in whatever order
   and case, and scans each group once;
4. conforms each group to the target schema by name, ignoring case, with
   ``try_cast``, dropping columns the target does not have;
5. stacks the groups by name.

Files without a ``source_month`` column take it from their name; it is null
where the name has no month.

Each group is a normal Parquet scan, so column pruning and filter pushdown
still reach the files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzones.operators.records import resolve
from tripzones.sources import fs

MONTH_FILE = r"_tripdata_\d{4}-\d{2}\.parquet$"
MONTH = r"(?:_tripdata_|source_month=)(\d{4}-\d{2})"
"""The month in a path, also where more follows it."""

# From narrow to wide: a column takes the widest type that any file gives it.
WIDTHS = ["void", "boolean", "byte", "short", "integer", "long", "float", "double", "date", "timestamp_ntz", "timestamp", "string"]


def month_range(first: str, last: str) -> list[str]:
    """Months ``yyyy-MM`` from ``first`` to ``last`` inclusive."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    if (y, m) > (ly, lm):
        raise ValueError(f"first month {first} is after last month {last}")
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_path(folder: str, service: str, month: str) -> str:
    return f"{folder.rstrip('/')}/{service}_tripdata_{month}.parquet"


def require_files(spark: SparkSession, paths: Iterable[str]) -> None:
    """An error that names the first of ``paths`` that isn't there."""
    for p in paths:
        if not fs.exists(spark, p):
            raise FileNotFoundError(f"monthly file missing: {p}")


def conform_to(df: DataFrame, target: T.StructType) -> DataFrame:
    """Select the target fields by name ignoring case, cast with ``try_cast``; absent fields are null."""
    cols = []
    for f in target.fields:
        src = resolve(df, f.name)
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(f"`{src}`").alias(f.name))
        elif isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)) and isinstance(df.schema[src].dataType, T.NumericType):
            # An all-null column written as numbers; numbers can't be cast to times directly.
            cols.append(F.col(f"`{src}`").cast("string").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def scan_monthly(
    spark: SparkSession,
    folder: str,
    service: str,
    first: str,
    last: str,
    target: T.StructType,
    max_threads: int = 16,
) -> DataFrame:
    """All rows of the monthly files in ``[first, last]`` as one table of ``target``'s shape."""
    paths = [month_path(folder, service, m) for m in month_range(first, last)]
    require_files(spark, paths)
    return scan_files(spark, paths, target, max_threads)


def month_files(spark: SparkSession, folder: str) -> list[str]:
    """All files in a folder that holds monthly ones, whatever the others are called; none if it isn't such a folder."""
    names = [n for n in sorted(fs.child_names(spark, folder)) if not n.startswith((".", "_"))]
    return [f"{folder.rstrip('/')}/{n}" for n in names] if any(re.search(MONTH_FILE, n) for n in names) else []


def common_schema(schemas: list[T.StructType]) -> T.StructType:
    """Every column that any of the files has, ignoring case, in the widest of its types, and ``source_month``."""
    found: dict[str, T.StructField] = {}
    for f in (f for schema in schemas for f in schema.fields):
        held = found.setdefault(f.name.lower(), f)
        kinds = {f.dataType.typeName(), held.dataType.typeName()}
        if f.dataType != held.dataType and not kinds <= set(WIDTHS):
            raise TypeError(f"monthly files give column {held.name!r} types without a common one: {', '.join(sorted(kinds))}")
        if f.dataType != held.dataType and WIDTHS.index(f.dataType.typeName()) > WIDTHS.index(held.dataType.typeName()):
            found[f.name.lower()] = T.StructField(held.name, f.dataType)
    found.setdefault("source_month", T.StructField("source_month", T.StringType()))
    return T.StructType(list(found.values()))


def scan_files(spark: SparkSession, paths: list[str], target: T.StructType | None = None, max_threads: int = 16) -> DataFrame:
    """All rows of monthly files as one table of ``target``'s shape (default: their common schema)."""

    def schema_of(p: str) -> T.StructType:
        return spark.read.parquet(p).schema

    with ThreadPoolExecutor(max_workers=max(1, min(max_threads, len(paths)))) as pool:
        kinds = list(pool.map(lambda p: fs.parquet_columns(spark, p) or p, paths))
        examples = dict(zip(kinds, paths))
        schemas = dict(zip(examples, pool.map(schema_of, examples.values())))
    exact = spark.conf.get("spark.sql.caseSensitive") == "true"
    groups: dict[frozenset, tuple[T.StructType, list[str]]] = {}
    for p, kind in zip(paths, kinds):
        columns = frozenset((f.name if exact else f.name.lower(), f.dataType.json()) for f in schemas[kind])
        groups.setdefault(columns, (schemas[kind], []))[1].append(p)
    target = target or common_schema([schema for schema, _ in groups.values()])

    def rows(schema: T.StructType, files: list[str]) -> DataFrame:
        df = spark.read.schema(schema).parquet(*files)
        if resolve(df, "source_month") is None:
            df = df.select("*", F.nullif(F.regexp_extract("_metadata.file_path", MONTH, 1), F.lit("")).alias("source_month"))
        return conform_to(df, target)

    return reduce(DataFrame.unionByName, [rows(*group) for group in groups.values()])
