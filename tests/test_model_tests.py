"""Paired model tests and ROC areas against reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from tocoflow.plans import model_tests as m


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql, keys", [
    (m.model_pair_significance, m.MODEL_PAIR_SIGNIFICANCE_SQL, ["run_id", "model_a", "model_b"]),
    (m.roc_auc_by_class, m.ROC_AUC_BY_CLASS_SQL, ["run_id", "model", "class"])], ids=["pairs", "auc"])
def test_matches_sql(spark, request, folder, job, sql, keys):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), duck(data, sql), keys, tol=1e-8)


def test_mcnemar_p_value():
    assert m.mcnemar_p(0, 0) == 1.0
    assert m.mcnemar_p(5, 5) == 1.0
    assert m.mcnemar_p(0, 3) == pytest.approx(0.25)
    assert m.mcnemar_p(2, 8) == pytest.approx(2 * (1 + 10 + 45) / 1024)
    assert 0 < m.mcnemar_p(500_000, 501_000) < 1


def test_rows_without_a_score_stay_out(spark, tmp_path):
    rows = [(1, 1, [0.9995, 0.0, 0.0]), (2, 2, [0.9999, 0.0, 0.0]), (3, 2, None), (4, 2, [None, 0.5, 0.5]),
            (5, 2, [float("nan"), 0.5, 0.5]), (6, 2, [])]
    spark.createDataFrame([(i, "r", "m", i, y, 1, p) for i, y, p in rows],
                          "pred_id long, run_id string, model string, record_id long, y_true int, y_pred int, proba array<double>"
                          ).write.parquet(str(tmp_path / "holdout_predictions.parquet"))
    found = {r["class"]: (r["n_pos"], r["n_neg"], r["auc"]) for r in m.roc_auc_by_class(spark, str(tmp_path)).collect()}
    assert found[1] == (1, 1, 0.0) and found[3] == (0, 4, None)
