"""Every job with reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from tripzones.plans import jobs, oracles

LIBRARY_QUERIES = sorted(n for n in oracles.all_sql() if hasattr(jobs, n))


def normalize(v):
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def compare(spark, root, name):
    expected = collections.Counter(tuple(normalize(v) for v in r) for r in duck(root).execute(oracles.sql_for(name)).fetchall())
    got = collections.Counter(tuple(normalize(v) for v in r) for r in getattr(jobs, name)(spark, root).collect())
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (name, list(missing.items())[:3], list(extra.items())[:3])


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_job_matches_reference_sql(spark, sf0001, name):
    compare(spark, sf0001, name)


@pytest.mark.parametrize("name", ["heat_map_daily", "yellow_all_years", "zone_popularity", "null_profile"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    compare(spark, f"{data_dir}/odd", name)
