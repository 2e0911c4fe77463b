"""Casts that tolerate dirty input.

Both casts use ``try_cast``, so a value that does not fit the target type
becomes null instead of failing the job, with ANSI mode on or off. Fractions
truncate toward zero when cast to an integer type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def zero_value(dtype: T.DataType):
    """The empty value of a type: 0, 0.0, empty text or false."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return 0
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return 0.0
    if isinstance(dtype, T.DecimalType):
        return 0
    if isinstance(dtype, T.StringType):
        return ""
    if isinstance(dtype, T.BooleanType):
        return False
    raise TypeError(f"no zero value for type {dtype.simpleString()}")


def cast_nullable(col: Column, dtype: T.DataType) -> Column:
    """Cast where null stays null and a failed cast becomes null."""
    return col.try_cast(dtype)


def cast_or_zero(col: Column, dtype: T.DataType) -> Column:
    """Cast where a null input becomes the type's zero.

    The null test looks at the input, so an input that is present but cannot
    be cast (text such as ``KTX`` cast to int, NaN cast to int) stays null.
    """
    return F.when(col.isNull(), F.lit(zero_value(dtype)).cast(dtype)).otherwise(
        col.try_cast(dtype)
    )
