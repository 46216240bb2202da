"""Rank correlation against pandas on a small table with gaps and ties."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tocoflow.operators import correlation


@pytest.mark.parametrize("sent", [0, 30, 20_000])
def test_spearman_equals_pandas_however_ranks_reach_the_rows(spark, monkeypatch, sent):
    monkeypatch.setattr(correlation, "SENT_RANKS", sent)
    draw = np.random.default_rng(5)
    a = draw.normal(size=300)
    table = pd.DataFrame({"a": a, "b": np.round(a + draw.normal(size=300)), "c": np.ones(300), "d": -a ** 3})
    for i, c in enumerate("abd"):
        table.loc[draw.random(300) < 0.1 * (i + 1), c] = np.nan
    rows = spark.createDataFrame([tuple(None if v != v else float(v) for v in row) for row in table.itertuples(index=False)],
                                 "a double, b double, c double, d double")
    found = {(r["feature_a"], r["feature_b"]): r["rho"] for r in correlation.spearman_matrix(rows, list("abcd")).collect()}
    assert len(found) == 16
    for (x, y), rho in found.items():
        own = pd.DataFrame({"x": table[x], "y": table[y]}).dropna().rank()
        if "c" in (x, y):
            assert rho is None
        else:
            assert rho == pytest.approx(np.corrcoef(own["x"], own["y"])[0, 1], abs=1e-12)
