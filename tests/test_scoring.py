"""Input checks against a model's feature list, compared with reference SQL and made-up schemas."""

from __future__ import annotations

from conftest import assert_same, duck
from tocoflow.plans import scoring


def test_check_model_inputs_matches_sql(spark, small_dir):
    assert_same(scoring.check_model_inputs(spark, small_dir), duck(small_dir, scoring.CHECK_MODEL_INPUTS_SQL),
                ["column_name"])


def test_check_model_inputs_odd_rows(spark, odd_dir):
    assert_same(scoring.check_model_inputs(spark, odd_dir), duck(odd_dir, scoring.CHECK_MODEL_INPUTS_SQL),
                ["column_name"])


def test_input_check_statuses(spark):
    # a made-up table: one feature missing, one stored as text, one extra column, nulls in lb
    df = spark.createDataFrame([(1, None, "x", 5), (2, 3.0, None, 6)], "segment_id long, lb double, ac string, extra int")
    got = {r["column_name"]: (r["status"], r["n_null"], r["expected_width"])
           for r in scoring.input_check(df, ["lb", "ac", "fm"]).collect()}
    assert got == {"lb": ("ok", 1, 3), "ac": ("wrong_type", 1, 3), "fm": ("missing", None, 3),
                   "segment_id": ("extra", None, 3), "extra": ("extra", None, 3)}
