"""Small side reports of a job (counts per class, nulls per column, ...), kept next to its outputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tocoflow.sources.workspace import dataset_tag, workspace, write_versioned

log = logging.getLogger("tocoflow")

LOGGED_ROWS = 50


def save_report(df: DataFrame, job: str, name: str, data_dir: str) -> DataFrame:
    """Writes a report table (JSON) under the job's report folder and logs its first rows.

    A report may have a row per input file, so the log shows only LOGGED_ROWS of them.
    Returns the written report, whole, read back.
    """
    spark = df.sparkSession
    path = write_versioned(df, workspace(spark, "reports", dataset_tag(data_dir), job, name), "json")
    out = spark.read.schema(df.schema).json(path)
    for r in out.limit(LOGGED_ROWS).collect():
        log.info("%s/%s: %s", job, name, r.asDict())
    return out


def output_dir(spark, data_dir: str, *parts: str) -> str:
    """Folder for a job's tables and models for one input folder."""
    return workspace(spark, "outputs", dataset_tag(data_dir), *parts)
