"""Shared fixtures: a local Spark session, the test table folders and a DuckDB comparator.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["exam_segments", "sheet_lines", "holdout_predictions", "fold_scores"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tocoflow-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tocoflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.tocoflow.workspace", os.path.join(scratch, "workspace"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return {k: _norm(x) for k, x in sorted(v)}
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9, columns=None):
    """Spark result equals the expected frame on the given columns, matched by key."""
    got = spark_df.toPandas()
    columns = columns or list(expected.columns)
    missing = [c for c in columns if c not in got.columns]
    assert not missing, f"missing columns {missing}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"

    def index(frame):
        out = {}
        for rec in frame[columns].to_dict("records"):
            k = tuple(_norm(rec[c]) if not isinstance(_norm(rec[c]), (dict, list)) else str(_norm(rec[c])) for c in keys)
            assert k not in out, f"duplicate key {k}"
            out[k] = {c: _norm(rec[c]) for c in columns}
        return out

    g, e = index(got), index(expected)
    assert g.keys() == e.keys(), f"keys differ: {list(g.keys() - e.keys())[:5]} vs {list(e.keys() - g.keys())[:5]}"
    bad = [(k, c, g[k][c], e[k][c]) for k in e for c in columns if not _close(g[k][c], e[k][c], tol)]
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
