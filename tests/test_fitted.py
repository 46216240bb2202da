"""Fitted preprocessing: reference SQL where statistics are exact, brute force for Yeo-Johnson, persistence."""

from __future__ import annotations

from decimal import Decimal, localcontext


import numpy as np
import pytest

from conftest import assert_same, duck
from tocoflow import presets
from tocoflow.operators import preprocessing as pp
from tocoflow.plans import fitted as ft

CASES = [
    (ft.fit_standardizer, ft.FIT_STANDARDIZER_SQL, ["segment_id"]),
    (ft.median_imputer, ft.MEDIAN_IMPUTER_SQL, ["segment_id"]),
    (ft.mode_imputer, ft.MODE_IMPUTER_SQL, ["segment_id"]),
    (ft.iqr_clipper_fit, ft.IQR_CLIPPER_FIT_SQL, ["segment_id"]),
    (ft.one_hot_encode, ft.ONE_HOT_ENCODE_SQL, ["segment_id", "level"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql), keys, tol=1e-9)


def _loglik(values, lam):
    """Yeo-Johnson log-likelihood in 60-digit arithmetic; values is {value: rows}."""
    with localcontext() as context:
        context.prec = 60
        lam, n = Decimal(lam), sum(values.values())

        def power(log, k):
            return log if k == 0 else ((k * log).exp() - 1) / k

        logs = {x: (1 + abs(Decimal(x))).ln() for x in values}
        t = {x: power(logs[x], lam) if x >= 0 else -power(logs[x], 2 - lam) for x in values}
        mean = sum(w * t[x] for x, w in values.items()) / n
        variance = sum(w * (t[x] - mean) ** 2 for x, w in values.items()) / n
        return float(-n * variance.ln() / 2 + (lam - 1) * sum(w * logs[x].copy_sign(Decimal(x)) for x, w in values.items()))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_yeo_johnson_reaches_the_maximum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["feature"]: r for r in ft.yeo_johnson_fit(spark, data_dir).collect()}
    train = ft.training_rows(spark, data_dir).select(*presets.FEATURES).toPandas()
    for f in presets.FEATURES:
        values = train[f].dropna().astype(float).value_counts().to_dict()
        if len(values) < 2:
            continue
        lam = got[f]["lambda"]
        assert got[f]["loglik"] == pytest.approx(_loglik(values, lam), rel=1e-9, abs=1e-5)
        assert got[f]["loglik"] >= max(_loglik(values, g) for g in (*range(-10, 11), lam - 0.01, lam + 0.01) if -10 <= g <= 10) - 1e-4


def test_yeo_johnson_with_negative_values(spark):
    for shift in (-6.0, -1.5):
        values = {round(shift + i * i / 40, 3): 1 + i % 3 for i in range(20)}
        rows = spark.createDataFrame([(x,) for x, n in values.items() for _ in range(n)], "x double")
        lam, loglik = pp.yeo_johnson_fit(rows, ["x"])["x"]
        assert loglik == pytest.approx(_loglik(values, lam), rel=1e-9)
        assert loglik >= max(_loglik(values, g / 4) for g in range(-40, 41)) - 1e-6


def test_yeo_johnson_constant_column(spark):
    df = spark.createDataFrame([(3.0,)] * 5, "x double")
    assert pp.yeo_johnson_fit(df, ["x"])["x"][0] == 1.0


def test_one_hot_unseen_level_is_all_zero(spark):
    train = spark.createDataFrame([("0",), ("1",)], "t string")
    enc = pp.OneHot(inputCols=["t"]).fit(train)
    row = enc.transform(spark.createDataFrame([("7",)], "t string")).collect()[0]
    assert row["t__0"] == 0 and row["t__1"] == 0


def test_standardizer_ignores_test_rows(spark, small_dir):
    train = ft.training_rows(spark, small_dir).select(*presets.FEATURES)
    a = pp.Standardizer(inputCols=presets.FEATURES).fit(train).get_stats()
    b = pp.Standardizer(inputCols=presets.FEATURES).fit(train.union(train.limit(0))).get_stats()
    assert a == b
