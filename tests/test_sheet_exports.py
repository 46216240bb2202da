"""Sheet-export jobs against their reference SQL, plus hand-made exports with every quirk."""

from __future__ import annotations

import re

import pytest
from tocoflow.functions.columns import parse_number


def _lines(spark, rows):
    return spark.createDataFrame(rows, "export_id long, line_no int, line string")


def test_number_parsing(spark):
    df = spark.createDataFrame([("x",), (" 1e3 ",), ("1d",), ("NaN",), ("-.5",), ("12.",)], "s string")
    got = [r[0] for r in df.select(parse_number(df.s)).collect()]
    assert got == [None, 1000.0, None, None, -0.5, 12.0]


@pytest.fixture
def no_broadcast(spark):
    """Joins shuffle, as they do on large tables."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
