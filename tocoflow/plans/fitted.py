"""Fitted preprocessing jobs: learn on the training rows of the stratified split, apply to every segment."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.operators import preprocessing as pp
from tocoflow.plans.exam_cleaning import robust_clean_exams
from tocoflow.plans.exam_sql import EXAMS_CTE, LABELLED, with_ctes
from tocoflow.plans.splits import labelled_rows, split_ctes, split_rows
from tocoflow.sources.models import save_model
from tocoflow.sources.reports import output_dir
from tocoflow.sources.tables import read_exams

FEATURES = presets.FEATURES


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' rows of the stratified split of the labelled segments."""
    return split_rows(labelled_rows(spark, data_dir)).where(F.col("split") == "train")


def _fit_apply(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    model = estimator.fit(training_rows(spark, data_dir).select(*FEATURES))
    return model.transform(read_exams(spark, data_dir).select("segment_id", *FEATURES))


_TRAIN_CTES = [EXAMS_CTE, f"lab AS (SELECT * FROM exams WHERE {LABELLED})", *split_ctes("lab"),
               "train AS (SELECT * FROM split WHERE split = 'train')"]


def fit_standardizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment standardized with training means and population standard deviations."""
    return _fit_apply(spark, data_dir, pp.Standardizer(inputCols=FEATURES))


FIT_STANDARDIZER_SQL = with_ctes(*_TRAIN_CTES, "st AS (SELECT " + ", ".join(
    f"avg({c}) AS {c}_m, CASE WHEN stddev_pop({c}) = 0 OR stddev_pop({c}) IS NULL THEN 1 ELSE stddev_pop({c}) END AS {c}_s"
    for c in FEATURES) + " FROM train)") + "SELECT segment_id, " + ", ".join(
    f"(e.{c} - {c}_m) / {c}_s AS {c}" for c in FEATURES) + " FROM exams e, st"


def median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment with feature NULLs filled by training medians."""
    return _fit_apply(spark, data_dir, pp.MedianImputer(inputCols=FEATURES))


MEDIAN_IMPUTER_SQL = with_ctes(*_TRAIN_CTES, "md AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS {c}_m" for c in FEATURES) + " FROM train)") + "SELECT segment_id, " + ", ".join(
    f"coalesce(e.{c}, {c}_m) AS {c}" for c in FEATURES) + " FROM exams e, md"


def mode_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment's tendency with NULLs filled by the training mode."""
    model = pp.ModeImputer(inputCols=["tendency"]).fit(training_rows(spark, data_dir).select("tendency"))
    return model.transform(read_exams(spark, data_dir).select("segment_id", "tendency"))


_MODE_CTE = ("mo AS (SELECT tendency AS m FROM train WHERE tendency IS NOT NULL GROUP BY tendency "
             "ORDER BY count(*) DESC, tendency LIMIT 1)")
MODE_IMPUTER_SQL = with_ctes(*_TRAIN_CTES, _MODE_CTE) + \
    "SELECT segment_id, coalesce(e.tendency, (SELECT m FROM mo)) AS tendency FROM exams e"


def iqr_clipper_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment clipped to the 1.5 IQR fences learned on the training rows."""
    return _fit_apply(spark, data_dir, pp.IQRClipper(inputCols=FEATURES, k=1.5))


IQR_CLIPPER_FIT_SQL = with_ctes(*_TRAIN_CTES, "qs AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in FEATURES) + " FROM train)") + \
    "SELECT segment_id, " + ", ".join(
        f"CASE WHEN e.{c} IS NULL OR {c}_q1 IS NULL THEN e.{c} ELSE least(greatest(e.{c}, {c}_q1 - 1.5 * ({c}_q3 - {c}_q1)), "
        f"{c}_q3 + 1.5 * ({c}_q3 - {c}_q1)) END AS {c}" for c in FEATURES) + " FROM exams e, qs"


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and training level of tendency (as text, NULLs as the training mode): a 0/1 indicator."""
    train = training_rows(spark, data_dir).select("tendency")
    mode = pp.ModeImputer(inputCols=["tendency"]).fit(train)
    as_text = lambda df: df.withColumn("tendency", pp.category_text(F.col("tendency")))
    enc = pp.OneHot(inputCols=["tendency"]).fit(as_text(mode.transform(train)))
    levels = enc.levels()["tendency"]
    coded = as_text(mode.transform(read_exams(spark, data_dir).select("segment_id", "tendency")))
    every = F.array(*map(F.lit, levels)).cast("array<string>")
    return coded.select("segment_id", "tendency", F.explode(every).alias("level")).select(
        "segment_id", "level", F.coalesce((F.col("tendency") == F.col("level")).cast("int"), F.lit(0)).alias("indicator"))


_TEXT = "CASE WHEN {0} = floor({0}) THEN CAST(CAST({0} AS BIGINT) AS VARCHAR) ELSE CAST({0} AS VARCHAR) END"
ONE_HOT_ENCODE_SQL = with_ctes(*_TRAIN_CTES, _MODE_CTE,
                               f"lv AS (SELECT DISTINCT {_TEXT.format('coalesce(tendency, (SELECT m FROM mo))')} AS level FROM train)",
                               f"cat AS (SELECT segment_id, {_TEXT.format('coalesce(tendency, (SELECT m FROM mo))')} AS t FROM exams)") + \
    "SELECT segment_id, level, CASE WHEN t = level THEN 1 ELSE 0 END AS indicator FROM cat, lv"


def yeo_johnson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson lambda and its log-likelihood per feature, from the training rows."""
    train = training_rows(spark, data_dir).select(*FEATURES).cache()
    fitted = pp.yeo_johnson_fit(train, FEATURES)
    train.unpersist()
    return spark.createDataFrame([(c, float(fitted[c][0]), fitted[c][1]) for c in FEATURES],
                                 "feature string, lambda double, loglik double")


def preprocessing_pipeline(features: list[str] = FEATURES, output: str = "features_vec") -> Pipeline:
    """Median impute -> Yeo-Johnson -> 1.5 IQR clip -> standardize -> one vector column."""
    return Pipeline(stages=[pp.MedianImputer(inputCols=features), pp.YeoJohnson(inputCols=features),
                            pp.IQRClipper(inputCols=features, k=1.5), pp.Standardizer(inputCols=features),
                            VectorAssembler(inputCols=features, outputCol=output, handleInvalid="keep")])


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment through the fitted recipe, as an array of the 17 preprocessed features.

    Each step is fitted on the training rows as output by the previous step; the
    fitted pipeline is saved with its feature names.
    """
    train = training_rows(spark, data_dir).select(*FEATURES).cache()
    model = preprocessing_pipeline().fit(train)
    train.unpersist()
    save_model(spark, model, output_dir(spark, data_dir, "preprocessing"), FEATURES)
    out = model.transform(read_exams(spark, data_dir).select("segment_id", "nsp", *FEATURES))
    return out.select("segment_id", "nsp", vector_to_array("features_vec").alias("features"))


#: Inputs of the mixed preprocessing; tendency is a category there.
MIXED_NUMERIC = [c for c in FEATURES if c != "tendency"]


def fit_mixed_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robustly cleaned segments with a known label: split, and features from numeric and categorical columns.

    The preprocessing is learned from the train rows and saved with its input and output
    names, the target's name and its classes.
    """
    rows = robust_clean_exams(spark, data_dir).where(F.col("nsp").isin(*presets.LABEL_NAMES.values()))
    # the cleaning leaves out columns without any value
    known = {f.name for f in read_exams(spark, data_dir).schema.fields} - set(rows.columns)
    rows = rows.withColumns({c: F.lit(None).cast("double") for c in FEATURES if c in known})
    split = split_rows(rows.select("segment_id", "nsp", *FEATURES))
    model = pp.mixed_preprocessor(MIXED_NUMERIC, ["tendency"], presets.LABEL).fit(split.where(F.col("split") == "train"))
    save_model(spark, model, output_dir(spark, data_dir, "mixed_preprocessing"), FEATURES, model.stages[-1].bundle())
    return model.transform(split).select("segment_id", "nsp", "split", "features")
