from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """A function making a table of made-up rows, with columns that the operators use themselves too."""

    def make(rows, schema):
        df = spark.createDataFrame(rows, schema)
        return df.selectExpr("*", "'x' AS id", "1 AS label", "2 AS score", "3 AS hash", "4 AS place", "5 AS path").repartition(3)

    return make
