"""Evaluation jobs against their reference SQL, and the published hold-out metrics as a golden test."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from tocoflow.operators import metrics
from tocoflow.plans import evaluation as ev

CASES = [
    (ev.model_accuracy, ev.MODEL_ACCURACY_SQL, ["run_id", "model"]),
    (ev.balanced_accuracy, ev.BALANCED_ACCURACY_SQL, ["run_id", "model"]),
    (ev.macro_f1, ev.MACRO_F1_SQL, ["run_id", "model"]),
    (ev.class_report, ev.CLASS_REPORT_SQL, ["run_id", "model", "label"]),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL, ["run_id", "model", "y_true", "y_pred"]),
    (ev.confusion_normalized, ev.CONFUSION_NORMALIZED_SQL, ["run_id", "model", "y_true", "y_pred"]),
    (ev.per_class_accuracy, ev.PER_CLASS_ACCURACY_SQL, ["run_id", "model", "y_true"]),
    (ev.mean_confidence, ev.MEAN_CONFIDENCE_SQL, ["run_id", "model"]),
    (ev.confident_accuracy, ev.CONFIDENT_ACCURACY_SQL, ["run_id", "model"]),
    (ev.labels_present, ev.LABELS_PRESENT_SQL, ["run_id", "model", "label"]),
    (ev.compare_predictions_wide, ev.COMPARE_PREDICTIONS_WIDE_SQL, ["run_id", "record_id"]),
    (ev.cv_score_means, ev.CV_SCORE_MEANS_SQL, ["run_id", "model", "setting"]),
    (ev.leaderboard, ev.LEADERBOARD_SQL, ["run_id", "model"]),
    (ev.search_summary, ev.SEARCH_SUMMARY_SQL, ["run_id", "model"]),
    (ev.select_best_model, ev.SELECT_BEST_MODEL_SQL, ["run_id", "y_true", "y_pred"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql), keys, tol=1e-9)


# Confusion counts of eight published hold-out evaluations (rows: true 1, 2, 3; each triple: predicted 1, 2, 3)
# and the balanced accuracy, macro F1 and accuracy published for them.
GOLDEN = {
    "root/XGBoost": ([(251, 7, 1), (8, 35, 0), (1, 0, 25)], (0.9149, 0.9174, 0.9482)),
    "root/SVM": ([(225, 33, 1), (3, 36, 4), (1, 1, 24)], (0.8763, 0.8107, 0.8689)),
    "root/LogisticRegression": ([(221, 32, 6), (2, 35, 6), (1, 3, 22)], (0.8378, 0.7560, 0.8476)),
    "root/RandomForest": ([(255, 4, 0), (9, 33, 1), (1, 0, 25)], (0.9045, 0.9199, 0.9543)),
    "archive/XGB": ([(252, 6, 1), (7, 36, 0), (2, 1, 23)], (0.8983, 0.9088, 0.9482)),
    "archive/SVM-RBF": ([(233, 24, 2), (6, 36, 1), (2, 2, 22)], (0.8610, 0.8268, 0.8872)),
    "archive/RandomForest": ([(254, 4, 1), (12, 31, 0), (2, 1, 23)], (0.8621, 0.8896, 0.9390)),
    "archive/LogReg": ([(226, 26, 7), (5, 35, 3), (0, 2, 24)], (0.8699, 0.7943, 0.8689)),
}


def test_published_holdout_metrics(spark):
    rows = []
    for key, (matrix, _) in GOLDEN.items():
        run, model = key.split("/")
        for t, counts in enumerate(matrix, start=1):
            for p, n in enumerate(counts, start=1):
                rows += [(run, model, t, p)] * n
    df = spark.createDataFrame(rows, "run_id string, model string, y_true int, y_pred int")
    got = metrics.scores(metrics.confusion_counts(df, ["run_id", "model"]), ["run_id", "model"]).collect()
    assert len(got) == len(GOLDEN)
    for r in got:
        exp = GOLDEN[f"{r['run_id']}/{r['model']}"][1]
        assert (round(r["balanced_accuracy"], 4), round(r["macro_f1"], 4), round(r["accuracy"], 4)) == exp


def test_never_predicted_class_scores_zero(spark):
    df = spark.createDataFrame([("r", "m", 1, 1), ("r", "m", 2, 1), ("r", "m", 3, 3)],
                               "run_id string, model string, y_true int, y_pred int")
    rep = {r["label"]: r for r in metrics.class_report(metrics.confusion_counts(df, ["run_id", "model"]),
                                                       ["run_id", "model"]).collect()}
    assert rep["2"]["precision"] == 0.0 and rep["2"]["f1"] == 0.0 and rep["2"]["support"] == 1
