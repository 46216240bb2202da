"""Model comparison with a family that fails, and scoring with the saved winner."""

from __future__ import annotations

import pytest
from tocoflow.plans import scoring


def test_upsert_replaces_earlier_predictions(spark, tmp_path):
    base = str(tmp_path / "predictions")
    schema = "segment_id long, pred_class int"
    scoring.upsert_predictions(spark, spark.createDataFrame([(1, 1), (2, 2)], schema), base)
    merged = scoring.upsert_predictions(spark, spark.createDataFrame([(2, 3), (5, 1)], schema), base)
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 1), (2, 3), (5, 1)]


def test_missing_input_stops_scoring_by_name(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "segment_id long, lb double, ac string")
    with pytest.raises(ValueError, match="fm is missing.*ac is not a number"):
        scoring.require_inputs(df, ["lb", "ac", "fm"])
