"""Reproducible splits, folds, class weights and resampling of labelled exam segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.functions.columns import is_labelled
from tocoflow.operators import oversampling, sampling
from tocoflow.operators.preprocessing import Standardizer
from tocoflow.plans.exam_sql import EXAMS_CTE, LABELLED, with_ctes
from tocoflow.sources.tables import read_exams


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled exam segments (nsp 1, 2 or 3), repeats included."""
    return read_exams(spark, data_dir).where(is_labelled())


def split_rows(df: DataFrame, seed: int = presets.SPLIT_SEED, test_share: float = 0.2) -> DataFrame:
    """df with a 'split' column: the stratified hold-out of the given rows."""
    return sampling.stratified_split(df, presets.LABEL, presets.ID, test_share, seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 percent stratified hold-out of the labelled segments (seed 40), exact class counts."""
    return split_rows(labelled_rows(spark, data_dir)).select("segment_id", "nsp", "split")


def hash_key_sql(seed: int) -> str:
    """The seeded sort key in DuckDB SQL: first 15 hex digits of md5(seed ':' id)."""
    return f"('0x' || substr(md5('{seed}:' || segment_id::VARCHAR), 1, 15))::BIGINT"


def split_ctes(source: str, seed: int = presets.SPLIT_SEED) -> list[str]:
    """Reference SQL of the split over a view ``source`` (segment_id, nsp): yields view ``split``."""
    return [
        f"""rk AS (SELECT *, row_number() OVER (PARTITION BY nsp ORDER BY {hash_key_sql(seed)}, segment_id) - 1 AS rk
  FROM {source})""",
        "cnt AS (SELECT nsp, count(*) AS n_c FROM rk GROUP BY nsp)",
        "q AS (SELECT nsp, n_c // 5 AS base, n_c % 5 AS rem FROM cnt)",
        "extra AS (SELECT (sum(n_c) + 4) // 5 - sum(n_c // 5) AS e FROM cnt)",
        """quota AS (SELECT nsp, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, nsp) <= (SELECT e FROM extra)
  THEN 1 ELSE 0 END AS quota FROM q)""",
        "split AS (SELECT rk.* EXCLUDE (rk), CASE WHEN rk < quota THEN 'test' ELSE 'train' END AS split FROM rk JOIN quota USING (nsp))",
    ]


_LAB = f"lab AS (SELECT * FROM exams WHERE {LABELLED})"
STRATIFIED_SPLIT_SQL = with_ctes(EXAMS_CTE, _LAB, *split_ctes("lab")) + "SELECT segment_id, nsp, split FROM split"


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds (seed 40) whose per-class sizes differ by at most one."""
    df = labelled_rows(spark, data_dir).select("segment_id", "nsp")
    return sampling.stratified_folds(df, presets.LABEL, presets.ID, 5, presets.SPLIT_SEED).select("segment_id", "nsp", "fold")


STRATIFIED_FOLDS_SQL = with_ctes(EXAMS_CTE, _LAB) + f"""SELECT segment_id, nsp,
  ((row_number() OVER (PARTITION BY nsp ORDER BY {hash_key_sql(presets.SPLIT_SEED)}, segment_id) - 1) % 5)::INT AS fold FROM lab"""


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds with each exam file in exactly one fold; a segment without a file is its own group."""
    df = labelled_rows(spark, data_dir).select("segment_id", "file_name")
    return sampling.group_folds(df, "file_name", presets.ID, 5).select("segment_id", "file_name", "fold")


GROUP_FOLDS_SQL = with_ctes(EXAMS_CTE, _LAB, """g AS (SELECT CASE WHEN file_name IS NULL THEN chr(0) || segment_id::VARCHAR
  ELSE 'f' || file_name END AS gk, * FROM lab)""", """gs AS (SELECT gk, (row_number() OVER (ORDER BY count(*) DESC, min(segment_id)) - 1) % 10 AS r
  FROM g GROUP BY gk)""") + """SELECT segment_id, file_name, (CASE WHEN r < 5 THEN r ELSE 9 - r END)::INT AS fold
FROM g JOIN gs USING (gk)"""


def training_rows_of_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(labelled_rows(spark, data_dir)).where(F.col("split") == "train")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights n / (K n_c) from the training rows of the split."""
    return sampling.class_weights(training_rows_of_split(spark, data_dir), presets.LABEL)


_TRAIN = "train AS (SELECT * FROM split WHERE split = 'train')"
CLASS_WEIGHTS_SQL = with_ctes(EXAMS_CTE, _LAB, *split_ctes("lab"), _TRAIN) + """SELECT nsp, count(*) AS n_c,
  sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight FROM train GROUP BY nsp"""


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training segment with the balanced weight of its class."""
    train = training_rows_of_split(spark, data_dir).select("segment_id", "nsp")
    return sampling.with_class_weight(train, presets.LABEL).select("segment_id", "nsp", "weight")


SAMPLE_WEIGHTS_SQL = with_ctes(EXAMS_CTE, _LAB, *split_ctes("lab"), _TRAIN, """w AS (SELECT nsp,
  sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight FROM train GROUP BY nsp)""") + """SELECT segment_id, nsp, weight
FROM train JOIN w USING (nsp)"""


def upsample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class drawn with replacement up to the majority size (seed 42)."""
    df = labelled_rows(spark, data_dir).select("segment_id", "nsp")
    return sampling.upsample(df, presets.LABEL, presets.ID, presets.RESAMPLE_SEED)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible permutation (seed 42) of the labelled segments, positions 0..n-1."""
    df = labelled_rows(spark, data_dir).select("segment_id")
    return sampling.shuffle_positions(df, presets.ID, presets.RESAMPLE_SEED).select("segment_id", "position")


SHUFFLE_ROWS_SQL = with_ctes(EXAMS_CTE, _LAB) + f"""SELECT segment_id,
  row_number() OVER (ORDER BY {hash_key_sql(presets.RESAMPLE_SEED)}, segment_id) - 1 AS position FROM lab"""


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized complete training rows, with synthetic ones that bring every class to the size of the largest."""
    train = training_rows_of_split(spark, data_dir).select(presets.ID, presets.LABEL, *presets.FEATURES).dropna()
    scaled = Standardizer(inputCols=presets.FEATURES).fit(train).transform(train)
    rows = scaled.select(F.col(presets.ID).alias("id"), F.col(presets.LABEL).alias("label"), F.array(*presets.FEATURES).alias("x"))
    return oversampling.smote(rows).select(F.col("label").alias(presets.LABEL), "synthetic", F.col("x").alias("features"))
