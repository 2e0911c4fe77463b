"""Column-level repairs for files whose columns come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzones.functions.casts import zero_value
from tripzones.operators.records import resolve


def ensure_columns(df: DataFrame, columns: list[tuple[str, str | T.DataType]]) -> DataFrame:
    """Add each missing ``(name, type)`` column filled with the type's zero.

    A name that matches an existing column without regard to case leaves that
    column untouched, nulls included. Applying it twice changes nothing.
    """
    out = df
    for name, dtype in columns:
        if resolve(out, name) is not None:
            continue
        dt = T._parse_datatype_string(dtype) if isinstance(dtype, str) else dtype
        out = out.withColumn(name, F.lit(zero_value(dt)).cast(dt))
    return out
