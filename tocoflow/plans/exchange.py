"""Exchange of the exam table with tools that read and write CSV."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoflow import presets
from tocoflow.sources.exchange import BAD_RECORD, read_csv, write_csv
from tocoflow.sources.reports import output_dir
from tocoflow.sources.tables import read_table
from tocoflow.sources.workspace import write_versioned

#: Columns whose names in the exchanged files differ from the table's; two pairs differ only in case.
CSV_NAMES = {"start_s": "b", "end_s": "e", "pat_b": "B", "pat_e": "E"}


def read_exam_csv(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Exam segments from CSV files; records that don't fit go to a side table with their text."""
    schema = T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, kind in presets.EXAM_COLUMNS])
    found = spark.read.parquet(write_versioned(read_csv(spark, path, schema), output_dir(spark, data_dir, "csv_records")))
    write_versioned(found.where(F.col(BAD_RECORD).isNotNull()).select(F.col(BAD_RECORD).alias("record")),
                    output_dir(spark, data_dir, "csv_bad_records"))
    return found.where(F.col(BAD_RECORD).isNull()).drop(BAD_RECORD)


def exchange_segments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exam table as it comes back from CSV files that were written from it."""
    path = f"{output_dir(spark, data_dir, 'exam_csv')}/v-{uuid.uuid4().hex}"
    exams = read_table(spark, data_dir, "exam_segments").select(*[name for name, _ in presets.EXAM_COLUMNS])
    write_csv(exams, path, [CSV_NAMES.get(name, name) for name in exams.columns])
    return read_exam_csv(spark, path, data_dir)


EXCHANGE_SEGMENTS_CSV_SQL = "SELECT " + ", ".join(
    f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" if kind == "double" else name
    for name, kind in presets.EXAM_COLUMNS) + " FROM exam_segments"
