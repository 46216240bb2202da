"""Model training jobs on the cleaned exam table.

Model rows are the training table (labelled segments longer than ten minutes)
with repeated segments removed, split 80/20 by the stratified hold-out (seed
40). Preprocessing (median impute, standardize) and class weights are fitted on
the rows each model is fitted on. Every job returns one row per test segment:
nsp, pred_class 1..3 and proba of classes 1, 2, 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.operators import cleaning, metrics, sampling
from tocoflow.operators.models import ModelSpec, fit_model, predict
from tocoflow.plans.exam_cleaning import training_rows
from tocoflow.sources.models import save_model
from tocoflow.sources.reports import output_dir
from tocoflow.sources.tables import read_exams
from tocoflow.sources.workspace import write_versioned

FEATURES = presets.FEATURES

# Model sizes and settings of the four compared models, as published.
LOGISTIC = ModelSpec("logistic", {"C": 1.0, "class_weight": True, "max_iter": 2000}, "LogisticRegression")
RANDOM_FOREST = ModelSpec("random_forest", {"n_trees": 600, "max_depth": None, "class_weight": True, "seed": 42},
                          "RandomForest")
RBF_SVM = ModelSpec("rbf_svm", {"C": 1.0, "gamma": "scale", "class_weight": True, "n_components": 300, "seed": 42},
                    "SVM")
BOOSTED_TREES = ModelSpec("boosted_trees", {"rounds": 800, "max_depth": 6, "learning_rate": 0.05, "subsample": 0.9,
                                            "colsample": 0.9, "l2": 1.0, "class_weight": True, "seed": 42}, "BoostedTrees")
LOGISTIC_OVR = ModelSpec("logistic_ovr", {"C": 1.0, "max_iter": 10000, "tol": 1e-6, "seed": 42}, "LogisticOvR")


def model_rows(spark: SparkSession, data_dir: str, seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Deduplicated training-table rows with label code (nsp - 1) and the split column, written and read back.

    Fitting reads these rows many times, so the de-duplication and the split run once.
    """
    rows = training_rows(cleaning.deduplicate(read_exams(spark, data_dir)))
    rows = rows.withColumn("label", (F.col("nsp") - 1).cast("int"))
    split = sampling.stratified_split(rows, presets.LABEL, presets.ID, 0.2, seed)
    return spark.read.schema(split.schema).parquet(
        write_versioned(split, output_dir(spark, data_dir, "model_rows")))


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = model_rows(spark, data_dir)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def fit_and_score(spark: SparkSession, data_dir: str, spec: ModelSpec, save_as: str | None = None) -> DataFrame:
    """Fits spec on the training rows and predicts the test rows; optionally saves the model."""
    train, test = train_test(spark, data_dir)
    model = fit_model(spec, train)
    if save_as:
        save_model(spark, model, output_dir(spark, data_dir, "models", save_as), FEATURES, {"spec": spec.__dict__})
    return predict(model, test, ["segment_id", "nsp"])


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted multinomial logistic regression (L2, C = 1) on the training rows, scored on test rows."""
    return fit_and_score(spark, data_dir, LOGISTIC, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted forest of 600 trees, sqrt feature sampling, depth 30 (the deepest Spark grows)."""
    return fit_and_score(spark, data_dir, RANDOM_FOREST, "random_forest")


def train_rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced RBF-kernel classifier (random Fourier features, C = 1, gamma 'scale'), Platt-calibrated."""
    return fit_and_score(spark, data_dir, RBF_SVM, "rbf_svm")


def train_logistic_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """One binary logistic model per class on upsampled training rows; normalized sigmoid probabilities."""
    return fit_and_score(spark, data_dir, LOGISTIC_OVR)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted softmax boosting: 800 rounds, depth 6, rate 0.05, row and column sampling 0.9, L2 1."""
    return fit_and_score(spark, data_dir, BOOSTED_TREES, "boosted_trees")


def test_scores(pred: DataFrame) -> DataFrame:
    """balanced_accuracy, macro_f1 and accuracy of a prediction frame (nsp vs pred_class)."""
    cm = metrics.confusion_counts(pred.withColumn("_k", F.lit(1)), ["_k"], "nsp", "pred_class")
    return metrics.scores(cm, ["_k"]).drop("_k")
