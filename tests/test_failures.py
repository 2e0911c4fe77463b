"""Jobs that can't finish must say so, and times don't depend on the session's zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripzones.functions.timefn import parse_strict_time, utc_micros
from tripzones.operators import records as R
from tripzones.operators.graph import connected_components
from tripzones.plans.incremental import HeatMapStore
from tripzones.sources.commits import CommitLog


def test_components_that_have_not_settled_are_an_error(spark):
    nodes = spark.range(40).withColumnRenamed("id", "node")
    chain = spark.range(39).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    with pytest.raises(RuntimeError):
        connected_components(nodes, chain, max_rounds=1)


def test_wall_clock_times_in_a_skipped_hour(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2019-03-10 02:30:00.25' AS t")
        got = df.select(utc_micros(F.col("t"), T.TimestampNTZType())).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = dt.datetime(2019, 3, 10, 2, 30, 0, 250000, dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    assert got == want // dt.timedelta(microseconds=1)


def test_time_followed_by_a_line_break_does_not_parse(spark):
    df = spark.createDataFrame([("2009-01-02 03:04:05\n",)], "t string")
    assert df.select(parse_strict_time(F.col("t"))).first()[0] is None


def test_strict_records_fail_whatever_is_read(spark):
    df = spark.createDataFrame([(1, 2), (None, 3)], "a long, b long")
    bound = R.conform(df, [R.Field("a", T.LongType()), R.Field("b", T.LongType())], strict=True, required=["a"])
    with pytest.raises(Exception, match="non-optional field a"):
        bound.select("b").collect()
    with pytest.raises(Exception, match="non-optional field a"):
        bound.count()


def test_commit_cut_short_leaves_the_one_before(spark, scratch):
    months = lambda *m: {"base": None, "deltas": [], "months": list(m), "contrib": {}}
    HeatMapStore(spark, scratch).log.commit(months("2020-01"))
    with open(f"{scratch}/_manifest/00000002.json", "w") as f:
        f.write('{"base": nu')
    again = HeatMapStore(spark, scratch)
    assert again.committed_months() == ["2020-01"]
    again.log.commit(months("2020-01", "2020-02"))
    assert HeatMapStore(spark, scratch).committed_months() == ["2020-01", "2020-02"]


def test_second_writer_of_a_state_fails(spark, scratch):
    one, other = CommitLog(spark, scratch, {}), CommitLog(spark, scratch, {})
    assert one.latest() == other.latest() == (0, {})
    one.commit({"a": 1})
    with pytest.raises(FileExistsError, match="00000001.json"):
        other.commit({"a": 2})
    assert CommitLog(spark, scratch, {}).latest() == (1, {"a": 1})
