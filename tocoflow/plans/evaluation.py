"""Evaluation and model-selection jobs over saved hold-out predictions and fold scores.

Jobs take (spark, data_dir) and read ``holdout_predictions`` (retried appends,
which repeat a pred_id, count once) and ``fold_scores`` (NaN read as NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocoflow.operators import metrics
from tocoflow.sources.reports import output_dir
from tocoflow.sources.tables import read_fold_scores, read_predictions
from tocoflow.sources.workspace import write_versioned

KEYS = ["run_id", "model"]

# holdout_predictions with retried appends collapsed to one row per pred_id.
PREDS_CTE = "preds AS (SELECT DISTINCT ON (pred_id) * FROM holdout_predictions ORDER BY pred_id)"
# fold_scores with NaN scores read as NULL.
FOLDS_CTE = ("folds AS (SELECT * REPLACE (CASE WHEN isnan(bal_acc) THEN NULL ELSE bal_acc END AS bal_acc, "
             "CASE WHEN isnan(f1_macro) THEN NULL ELSE f1_macro END AS f1_macro, "
             "CASE WHEN isnan(acc) THEN NULL ELSE acc END AS acc) FROM fold_scores)")
# per run, model and class: tp, support and predicted, for labels in truth or prediction
CLASS_TOTALS_CTE = """ct AS (
  SELECT run_id, model, label, sum(tp) AS tp, sum(support) AS support, sum(predicted) AS predicted FROM (
    SELECT run_id, model, y_true AS label, (y_true = y_pred)::INT AS tp, 1 AS support, 0 AS predicted FROM preds
    UNION ALL SELECT run_id, model, y_pred, 0, 0, 1 FROM preds) GROUP BY ALL)"""
GRID_CTE = """grid AS (SELECT DISTINCT run_id, model, t.y AS y_true, p.y AS y_pred FROM preds,
  (VALUES (1), (2), (3)) t(y), (VALUES (1), (2), (3)) p(y))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _cm(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(read_predictions(spark, data_dir), KEYS)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy with total, correct and incorrect counts per run and model."""
    return metrics.accuracy(_cm(spark, data_dir), KEYS)


MODEL_ACCURACY_SQL = _with(PREDS_CTE) + """SELECT run_id, model, count(*) AS n_total,
  count(*) FILTER (WHERE y_true = y_pred) AS n_correct, count(*) FILTER (WHERE y_true <> y_pred) AS n_wrong,
  (count(*) FILTER (WHERE y_true = y_pred))::DOUBLE / count(*) AS accuracy
FROM preds GROUP BY run_id, model"""


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recall over the classes present in the truth, per run and model."""
    return metrics.balanced_accuracy(_cm(spark, data_dir), KEYS)


BALANCED_ACCURACY_SQL = _with(PREDS_CTE, CLASS_TOTALS_CTE) + """SELECT run_id, model,
  avg(tp::DOUBLE / support) AS balanced_accuracy FROM ct WHERE support > 0 GROUP BY run_id, model"""


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean F1 over the labels present in truth or prediction, per run and model."""
    return metrics.macro_f1(_cm(spark, data_dir), KEYS)


MACRO_F1_SQL = _with(PREDS_CTE, CLASS_TOTALS_CTE) + """SELECT run_id, model,
  avg(CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) ELSE 0 END) AS macro_f1
FROM ct GROUP BY run_id, model"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted rows."""
    return metrics.class_report(_cm(spark, data_dir), KEYS)


CLASS_REPORT_SQL = _with(PREDS_CTE, CLASS_TOTALS_CTE, """lab AS (
  SELECT k.run_id, k.model, l.y AS label, coalesce(ct.tp, 0) AS tp, coalesce(ct.support, 0) AS support,
    coalesce(ct.predicted, 0) AS predicted
  FROM (SELECT DISTINCT run_id, model FROM preds) k CROSS JOIN (VALUES (1), (2), (3)) l(y)
  LEFT JOIN ct ON ct.run_id = k.run_id AND ct.model = k.model AND ct.label = l.y)""", """per AS (
  SELECT run_id, model, label::VARCHAR AS label,
    CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0 END AS precision,
    CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0 END AS recall,
    CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) ELSE 0 END AS f1, support FROM lab)""",
    """acc AS (SELECT run_id, model, avg((y_true = y_pred)::INT::DOUBLE) AS a, count(*) AS n FROM preds GROUP BY ALL)""") + """
SELECT run_id, model, label, precision, recall, f1, support::BIGINT AS support FROM per
UNION ALL SELECT run_id, model, 'accuracy', a, a, a, n FROM acc
UNION ALL SELECT run_id, model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM per GROUP BY ALL
UNION ALL SELECT run_id, model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support)::BIGINT FROM per GROUP BY ALL"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 3 x 3 confusion counts per run and model; rows are the truth."""
    return metrics.confusion_dense(_cm(spark, data_dir), KEYS)


CONFUSION_MATRIX_SQL = _with(PREDS_CTE, GRID_CTE) + """SELECT g.run_id, g.model, g.y_true, g.y_pred, count(p.pred_id) AS n
FROM grid g LEFT JOIN preds p USING (run_id, model, y_true, y_pred) GROUP BY ALL"""


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells divided by their truth-row totals."""
    return metrics.confusion_normalized(_cm(spark, data_dir), KEYS)


_NORMALIZED_SELECT = """SELECT run_id, model, y_true, y_pred,
  CASE WHEN sum(n) OVER (PARTITION BY run_id, model, y_true) > 0
       THEN n::DOUBLE / sum(n) OVER (PARTITION BY run_id, model, y_true) END AS share
FROM (SELECT g.run_id, g.model, g.y_true, g.y_pred, count(p.pred_id) AS n
      FROM grid g LEFT JOIN preds p USING (run_id, model, y_true, y_pred) GROUP BY ALL)"""
CONFUSION_NORMALIZED_SQL = _with(PREDS_CTE, GRID_CTE) + _NORMALIZED_SELECT


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct, total and accuracy for each true class that occurs."""
    return metrics.per_class_accuracy(_cm(spark, data_dir), KEYS)


PER_CLASS_ACCURACY_SQL = _with(PREDS_CTE) + """SELECT run_id, model, y_true, count(*) FILTER (WHERE y_pred = y_true) AS n_correct,
  count(*) AS n_total, (count(*) FILTER (WHERE y_pred = y_true))::DOUBLE / count(*) AS accuracy
FROM preds GROUP BY run_id, model, y_true"""


def mean_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability of the predicted class where the model gave probabilities."""
    return metrics.mean_confidence(read_predictions(spark, data_dir), KEYS)


MEAN_CONFIDENCE_SQL = _with(PREDS_CTE) + """SELECT run_id, model, count(*) AS n_rows, avg(proba[y_pred]) AS mean_confidence
FROM preds WHERE proba IS NOT NULL GROUP BY run_id, model"""


def confident_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy among predictions with confidence above 0.8."""
    return metrics.confident_accuracy(read_predictions(spark, data_dir), KEYS, 0.8)


CONFIDENT_ACCURACY_SQL = _with(PREDS_CTE) + """SELECT run_id, model, count(*) AS n_total,
  count(*) FILTER (WHERE y_true = y_pred) AS n_correct, (count(*) FILTER (WHERE y_true = y_pred))::DOUBLE / count(*) AS accuracy
FROM preds WHERE proba IS NOT NULL AND proba[y_pred] > 0.8 GROUP BY run_id, model"""


def labels_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct labels of truth or prediction per run and model."""
    return metrics.labels_present(read_predictions(spark, data_dir, dedupe=False), KEYS)


LABELS_PRESENT_SQL = """SELECT run_id, model, label, row_number() OVER (PARTITION BY run_id, model ORDER BY label)::INT AS seq
FROM (SELECT run_id, model, y_true AS label FROM holdout_predictions UNION SELECT run_id, model, y_pred FROM holdout_predictions)"""


def compare_predictions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and record: the truth and a map of model -> prediction.

    A model with several predictions for one record contributes the one with the
    smallest pred_id. Each map is bounded by the number of models of a run.
    """
    p = read_predictions(spark, data_dir)
    per_model = p.groupBy("run_id", "record_id", "model").agg(
        F.min("y_true").alias("y_true"), F.min_by("y_pred", "pred_id").alias("y_pred"))
    return per_model.groupBy("run_id", "record_id").agg(
        F.min("y_true").alias("y_true"),
        F.map_from_entries(F.collect_list(F.struct("model", "y_pred"))).alias("preds"))


COMPARE_PREDICTIONS_WIDE_SQL = _with(PREDS_CTE) + """SELECT run_id, record_id, min(y_true) AS y_true,
  map_from_entries(list((model, y_pred) ORDER BY model)) AS preds
FROM (SELECT run_id, record_id, model, min(y_true) AS y_true, arg_min(y_pred, pred_id) AS y_pred FROM preds GROUP BY ALL)
GROUP BY run_id, record_id"""


# ---------------------------------------------------------------- cross-validation scores

def cv_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold scores per run, model and setting, skipping failed folds, with fold and failure counts."""
    f = read_fold_scores(spark, data_dir)
    return f.groupBy("run_id", "model", "setting").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.count_if(F.col("error").isNotNull() | F.col("bal_acc").isNull()).alias("n_failed"),
        F.avg("bal_acc").alias("bal_acc_mean"), F.avg("f1_macro").alias("f1_macro_mean"), F.avg("acc").alias("acc_mean"))


CV_SCORE_MEANS_SQL = _with(FOLDS_CTE) + """SELECT run_id, model, setting, count(*) AS n_folds,
  count(*) FILTER (WHERE error IS NOT NULL OR bal_acc IS NULL) AS n_failed,
  avg(bal_acc) AS bal_acc_mean, avg(f1_macro) AS f1_macro_mean, avg(acc) AS acc_mean
FROM folds GROUP BY run_id, model, setting"""


def leaderboard_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV means of compare runs joined to hold-out scores, rounded half-even to 4 places and ranked per run."""
    f = read_fold_scores(spark, data_dir).where(F.col("stage") == "compare")
    cv = f.groupBy(*KEYS).agg(F.avg("bal_acc").alias("cv_bal_acc_mean"), F.avg("f1_macro").alias("cv_f1_macro_mean"),
                              F.avg("acc").alias("cv_acc_mean"))
    test = metrics.scores(_cm(spark, data_dir), KEYS).select(
        *KEYS, F.col("balanced_accuracy").alias("test_balanced_accuracy"),
        F.col("macro_f1").alias("test_macro_f1"), F.col("accuracy").alias("test_accuracy"))
    cols = ["cv_bal_acc_mean", "cv_f1_macro_mean", "cv_acc_mean", "test_balanced_accuracy", "test_macro_f1",
            "test_accuracy"]
    board = cv.join(test, KEYS, "left").select(*KEYS, *[F.bround(c, 4).alias(c) for c in cols])
    # one row per model of a run
    order = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("cv_bal_acc_mean"),
                                                 F.desc_nulls_last("test_balanced_accuracy"),
                                                 F.desc_nulls_last("test_macro_f1"), F.asc("model"))
    return board.withColumn("rank", F.row_number().over(order).cast("int"))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked leaderboard of every comparison run, also written as CSV with a header."""
    board = leaderboard_frame(spark, data_dir)
    base = output_dir(spark, data_dir, "leaderboard")
    write_versioned(board, base, "csv", header="true")
    return board


LEADERBOARD_SQL = _with(PREDS_CTE, FOLDS_CTE, CLASS_TOTALS_CTE, """cv AS (SELECT run_id, model, avg(bal_acc) AS cb,
  avg(f1_macro) AS cf, avg(acc) AS ca FROM folds WHERE stage = 'compare' GROUP BY ALL)""", """t AS (SELECT run_id, model,
  avg(tp::DOUBLE / support) FILTER (WHERE support > 0) AS tb,
  avg(CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) ELSE 0 END) AS tf,
  sum(tp)::DOUBLE / sum(support) AS ta FROM ct GROUP BY ALL)""", """b AS (SELECT cv.run_id, cv.model,
  round_even(cb, 4) AS cv_bal_acc_mean, round_even(cf, 4) AS cv_f1_macro_mean, round_even(ca, 4) AS cv_acc_mean,
  round_even(tb, 4) AS test_balanced_accuracy, round_even(tf, 4) AS test_macro_f1, round_even(ta, 4) AS test_accuracy
  FROM cv LEFT JOIN t ON cv.run_id = t.run_id AND cv.model = t.model)""") + """SELECT *,
  row_number() OVER (PARTITION BY run_id ORDER BY cv_bal_acc_mean DESC NULLS LAST, test_balanced_accuracy DESC NULLS LAST,
  test_macro_f1 DESC NULLS LAST, model)::INT AS rank FROM b"""


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best setting per family of each grid search by mean balanced accuracy, ranked within the run."""
    f = read_fold_scores(spark, data_dir).where(F.col("stage") == "search")
    per = f.groupBy("run_id", "model", "setting").agg(F.avg("bal_acc").alias("score"), F.min("params").alias("params"))
    best = (per.where(F.col("score").isNotNull()).groupBy("run_id", "model")
            .agg(F.min_by(F.struct("setting", "params", "score"),
                          F.struct(F.negative("score").alias("a"), F.col("setting").alias("b"))).alias("b"))
            .select("run_id", "model", "b.setting", "b.params", F.col("b.score").alias("best_score")))
    # one row per family of a run
    pos = Window.partitionBy("run_id").orderBy(F.desc("best_score"), F.asc("model"))
    return best.withColumn("position", F.row_number().over(pos).cast("int"))


SEARCH_SUMMARY_SQL = _with(FOLDS_CTE, """per AS (SELECT run_id, model, setting, avg(bal_acc) AS score, min(params) AS params
  FROM folds WHERE stage = 'search' GROUP BY ALL)""", """best AS (SELECT run_id, model, setting, params, score AS best_score
  FROM per WHERE score IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY score DESC, setting) = 1)""") + """SELECT *,
  row_number() OVER (PARTITION BY run_id ORDER BY best_score DESC, model)::INT AS position FROM best"""


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top model of each comparison run and its normalized confusion matrix; the choice is saved."""
    board = leaderboard_frame(spark, data_dir).where(F.col("rank") == 1).select(*KEYS, "test_balanced_accuracy")
    norm = metrics.confusion_normalized(_cm(spark, data_dir), KEYS)
    chosen = norm.join(board, KEYS).select(*KEYS, "y_true", "y_pred", "share", "test_balanced_accuracy")
    base = output_dir(spark, data_dir, "best_model_choice")
    write_versioned(board, base)
    return chosen


SELECT_BEST_MODEL_SQL = _with(PREDS_CTE, GRID_CTE, f"lb AS ({LEADERBOARD_SQL})",
                              f"norm AS ({_NORMALIZED_SELECT})") + """SELECT n.run_id, n.model, n.y_true, n.y_pred, n.share,
  lb.test_balanced_accuracy FROM norm n JOIN lb ON lb.run_id = n.run_id AND lb.model = n.model WHERE lb.rank = 1"""
