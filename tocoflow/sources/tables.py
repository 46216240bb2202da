"""Readers for the exam tables and the shared Parquet layout (one file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tocoflow.functions.columns import nans_to_nulls


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """exam_segments with NaN turned into NULL in every floating column."""
    return nans_to_nulls(read_table(spark, data_dir, "exam_segments"))


def read_predictions(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """holdout_predictions; retried appends (same pred_id) collapse to one row.

    Retried appends are exact copies, so keeping any one row per pred_id is exact;
    dropDuplicates on the key is a partial-aggregated shuffle, safe under skew.
    """
    df = read_table(spark, data_dir, "holdout_predictions")
    return df.dropDuplicates(["pred_id"]) if dedupe else df


def read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return nans_to_nulls(read_table(spark, data_dir, "fold_scores"))


def read_sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_lines")
