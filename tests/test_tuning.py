"""Searching settings: scores, the best one, and going on after a stop."""

from __future__ import annotations

import math
from tocoflow.operators.search import BalancedAccuracy, search


def test_balanced_accuracy_is_the_mean_recall(spark):
    rows = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (1, None), (2, 2), (None, 1)], "nsp int, pred_class int")
    evaluator = BalancedAccuracy(labelCol="nsp", predictionCol="pred_class")
    assert evaluator.evaluate(rows) == (0.5 + 1.0) / 2 and evaluator.isLargerBetter()
    assert math.isnan(evaluator.evaluate(rows.limit(0)))
