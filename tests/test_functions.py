"""Column functions: casts, time parsing and flooring, number text."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzones.functions import casts, numbers, timefn
from tripzones.operators.records import payment_recode


def test_cast_or_zero_to_int(spark):
    df = spark.createDataFrame([(None,), ("2",), ("CMT",)], "v string")
    got = [r[0] for r in df.select(casts.cast_or_zero(F.col("v"), T.IntegerType())).collect()]
    assert got == [0, 2, None]


def test_cast_nullable_to_int(spark):
    df = spark.createDataFrame([(None,), (2.0,), (1.9,), (float("nan"),), (1e12,)], "v double")
    got = [r[0] for r in df.select(casts.cast_nullable(F.col("v"), T.IntegerType())).collect()]
    assert got == [None, 2, 1, None, None]


def test_cast_or_zero_keeps_failed_cast_null_for_doubles(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-0.5,)], "v double")
    got = [r[0] for r in df.select(casts.cast_or_zero(F.col("v"), T.DoubleType())).collect()]
    assert got[0] == 0.0 and math.isnan(got[1]) and got[2] == -0.5


def test_payment_recode(spark):
    df = spark.createDataFrame([(None,), ("N",), ("n",), ("CASH",), ("1",), (" N",)], "v string")
    got = [r[0] for r in df.select(payment_recode(F.col("v"))).collect()]
    assert got == [5, 5, None, None, None, None]


def test_payment_recode_with_labels(spark):
    df = spark.createDataFrame([("CASH",), ("N",), ("Credit",)], "v string")
    got = [r[0] for r in df.select(payment_recode(F.col("v"), {"CASH": 2})).collect()]
    assert got == [2, 5, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2009-01-05 13:47:05", dt.datetime(2009, 1, 5, 13, 47, 5)),
        ("2009-02-30 25:61:00", None),
        ("2009-02-28 23:59:60", None),
        ("2009-1-5 1:2:3", None),
        ("NULL", None),
        ("", None),
        ("0000-00-00 00:00:00", None),
        (" 2009-01-05 13:47:05", None),
        ("2009-01-05 13:47:05 ", None),
        (None, None),
    ],
)
def test_parse_strict_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(timefn.parse_strict_time(F.col("s")).alias("t")).first()["t"]
    assert got == expected


@pytest.mark.parametrize(
    "unit,expected",
    [
        ("minute", "2024-01-02 13:47:00"),
        ("hour", "2024-01-02 13:00:00"),
        ("half-day", "2024-01-02 12:00:00"),
        ("day", "2024-01-02 00:00:00"),
        ("second", "2024-01-02 13:47:05"),
    ],
)
def test_floor_time_units(spark, unit, expected):
    df = spark.createDataFrame([("2024-01-02 13:47:05",)], "s string")
    ts = timefn.to_utc_instant(F.col("s"), T.StringType())
    got = df.select(F.date_format(timefn.floor_time(ts, unit), "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert got == expected


@pytest.mark.parametrize("unit", ["week", "month", "fortnight"])
def test_floor_time_rejects_long_units(unit):
    with pytest.raises(ValueError):
        timefn.bucket_width_micros(unit)


def test_ntz_is_read_as_utc_in_any_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP_NTZ'2011-01-01 12:59:30' AS t")
        us = df.select(timefn.utc_micros(F.col("t"), T.TimestampNTZType())).first()[0]
        assert us == int(dt.datetime(2011, 1, 1, 12, 59, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


@pytest.mark.parametrize(
    "value,with_fraction,without",
    [
        (1.0, "1.0", "1"),
        (-73.731029, "-73.731029", "-73.731029"),
        (0.0001, "0.0001", "0.0001"),
        (1.5e-7, "0.00000015", "0.00000015"),
        (12345678.0, "12345678.0", "12345678"),
        (-1.25e10, "-12500000000.0", "-12500000000"),
        (40.5, "40.5", "40.5"),
    ],
)
def test_plain_number(spark, value, with_fraction, without):
    df = spark.createDataFrame([(value,)], "v double")
    a, b = df.select(numbers.plain_number(F.col("v"), True), numbers.plain_number(F.col("v"), False)).first()
    assert (a, b) == (with_fraction, without)
    assert float(a) == value
