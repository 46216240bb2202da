"""What drives the predictions: exact attributions of the random forest, per segment and overall."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.operators import attribution
from tocoflow.operators.models import fit_model
from tocoflow.plans.training import FEATURES, RANDOM_FOREST, train_test
from tocoflow.sources.models import load_latest, save_model
from tocoflow.sources.reports import output_dir


def forest_and_test_rows(spark: SparkSession, data_dir: str) -> tuple[RandomForestClassificationModel, DataFrame]:
    """The saved forest and the preprocessed test segments; fits and saves a forest if there is none yet."""
    train, test = train_test(spark, data_dir)
    base = output_dir(spark, data_dir, "models", "random_forest")
    saved = load_latest(spark, base)
    model = saved[0] if saved else fit_model(RANDOM_FOREST, train)
    if not saved:
        save_model(spark, model, base, FEATURES, {"spec": RANDOM_FOREST.__dict__})
    at = next(i for i, stage in enumerate(model.stages) if isinstance(stage, RandomForestClassificationModel))
    rows = PipelineModel(stages=model.stages[:at]).transform(test)
    # explaining is heavy work per row, so the rows spread over all cores
    return model.stages[at], rows.repartition(spark.sparkContext.defaultParallelism * 2, presets.ID)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature adds to each class's probability, for every test segment."""
    forest, rows = forest_and_test_rows(spark, data_dir)
    found = attribution.shap_values(rows, forest, presets.ID, FEATURES)
    return found.select(presets.ID, "feature", (F.col("class") + 1).cast("int").alias("nsp_class"), "shap", "base")


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution of each feature to each class, ranked within the class."""
    forest, rows = forest_and_test_rows(spark, data_dir)
    found = attribution.shap_importance(rows, forest, FEATURES).withColumn("nsp_class", (F.col("class") + 1).cast("int"))
    # one row per feature and class
    order = Window.partitionBy("nsp_class").orderBy(F.desc("mean_abs_shap"), "feature")
    return found.select("feature", "nsp_class", "mean_abs_shap", F.row_number().over(order).cast("int").alias("position"))
