"""Checking and scoring new exam rows with a saved model.

A saved model records the feature list it was fitted on. Before scoring, the
input table is compared with that list: every expected column must be present
and numeric; extra columns are reported but do no harm. The check is one
narrow aggregate (a null count per expected column), so it costs one pass over
the table with map-side partial counts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoflow import presets
from tocoflow.functions.columns import is_labelled
from tocoflow.operators.models import predict
from tocoflow.plans.comparison import best_model
from tocoflow.plans.exam_sql import EXAMS_CTE, with_ctes
from tocoflow.sources.reports import output_dir
from tocoflow.sources.tables import read_exams
from tocoflow.sources.workspace import current_version, read_current, write_versioned

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def input_check(df: DataFrame, expected: list[str]) -> DataFrame:
    """(column_name, status, n_null, expected_width): one row per expected or present column.

    status is 'ok' (present, numeric), 'wrong_type', 'missing' or 'extra'; n_null
    is counted for present expected columns only. Expected columns come first, in
    the model's order, then extra columns in table order.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in expected if c in types]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(present)]) \
        if present else df.sparkSession.range(1).select(F.lit(0).alias("_"))

    def row(name: str):
        if name not in expected:
            return F.struct(F.lit(name).alias("column_name"), F.lit("extra").alias("status"),
                            F.lit(None).cast("bigint").alias("n_null"))
        if name not in types:
            return F.struct(F.lit(name).alias("column_name"), F.lit("missing").alias("status"),
                            F.lit(None).cast("bigint").alias("n_null"))
        status = "ok" if isinstance(types[name], _NUMERIC) else "wrong_type"
        return F.struct(F.lit(name).alias("column_name"), F.lit(status).alias("status"),
                        F.col(f"n{present.index(name)}").cast("bigint").alias("n_null"))

    names = list(expected) + [c for c in types if c not in expected]
    return (counts.select(F.explode(F.array(*[row(n) for n in names])).alias("t"))
            .select("t.*", F.lit(len(expected)).alias("expected_width")))


def check_model_inputs(spark: SparkSession, data_dir: str, expected: list[str] | None = None) -> DataFrame:
    """Compares exam_segments with the model's inputs (the 17 features unless a list is given)."""
    return input_check(read_exams(spark, data_dir), expected or presets.FEATURES)


def require_inputs(df: DataFrame, expected: list[str]) -> None:
    """Raises ValueError naming every expected column that is missing or not a number."""
    types = {f.name: f.dataType for f in df.schema.fields}
    faults = [f"{c} is missing" for c in expected if c not in types]
    faults += [f"{c} is not a number" for c in expected if c in types and not isinstance(types[c], _NUMERIC)]
    if faults:
        raise ValueError("cannot score: " + ", ".join(faults))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """(segment_id, proba, pred_class, confidence) of every row; a narrow transform, no shuffle."""
    return predict(model, df, ["segment_id"]).select("segment_id", "proba", "pred_class",
                                                     F.array_max("proba").alias("confidence"))


def predict_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every segment, labelled or not, from the saved best model."""
    model, entry = best_model(spark, data_dir)
    exams = read_exams(spark, data_dir)
    require_inputs(exams, entry["features"])
    return score(model, exams)


def upsert_predictions(spark: SparkSession, scored: DataFrame, base: str) -> DataFrame:
    """Adds scored rows to the prediction table under base; a segment scored before gets its new row.

    The merged table is a new version that readers see only once it is complete, so a job
    that stops half-way leaves the earlier table in place and can simply run again.
    """
    if current_version(spark, base) is not None:
        earlier = read_current(spark, base)
        scored = scored.unionByName(earlier.join(scored.select("segment_id"), "segment_id", "left_anti"))
    write_versioned(scored, base)
    return read_current(spark, base)


def score_new_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the segments without a valid label and keeps one prediction per segment."""
    model, entry = best_model(spark, data_dir)
    exams = read_exams(spark, data_dir)
    require_inputs(exams, entry["features"])
    new = exams.where(~F.coalesce(is_labelled(), F.lit(False)))
    scored = score(model, new).select("segment_id", "pred_class", "proba", "confidence")
    return upsert_predictions(spark, scored, output_dir(spark, data_dir, "segment_predictions"))


_NUMERIC_SQL = "('DOUBLE', 'FLOAT', 'BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'HUGEINT') OR data_type LIKE 'DECIMAL%'"

CHECK_MODEL_INPUTS_SQL = with_ctes(
    EXAMS_CTE,
    "cols AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'exam_segments')",
    "expected AS (SELECT * FROM (VALUES {}) t(column_name))".format(
        ", ".join(f"('{c}')" for c in presets.FEATURES)),
    "nulls AS ({})".format(" UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM exams"
        for c in presets.FEATURES)),
) + f"""SELECT coalesce(e.column_name, c.column_name) AS column_name,
  CASE WHEN e.column_name IS NULL THEN 'extra' WHEN c.column_name IS NULL THEN 'missing'
       WHEN c.data_type IN {_NUMERIC_SQL} THEN 'ok' ELSE 'wrong_type' END AS status,
  CASE WHEN e.column_name IS NOT NULL AND c.column_name IS NOT NULL THEN n.n_null END AS n_null,
  {len(presets.FEATURES)} AS expected_width
FROM expected e FULL JOIN cols c ON e.column_name = c.column_name
LEFT JOIN nulls n ON n.column_name = e.column_name"""
