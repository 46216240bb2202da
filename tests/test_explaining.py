"""Forest attributions against all coalitions of a small forest, and their sums on real rows."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tocoflow.operators import attribution


@pytest.fixture(scope="module")
def forest_rows(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, 4))
    y = (x[:, 0] + x[:, 1] * x[:, 2] > 0).astype(float) + (x[:, 3] > 1)
    rows = spark.createDataFrame([(i, a.tolist(), float(b), 1.0 + i % 3) for i, (a, b) in enumerate(zip(x, y))],
                                 "id long, x array<double>, label double, weight double").withColumn("features", array_to_vector("x"))
    return RandomForestClassifier(numTrees=5, maxDepth=6, seed=3, weightCol="weight").fit(rows), rows


def expected_value(leaves, row, known):
    """Probabilities if only the features in ``known`` are given."""
    total = np.zeros(len(leaves["value"][0]))
    for leaf in leaves.itertuples():
        share = 1.0
        for f, z, low, high in zip(leaf.features, leaf.shares, leaf.above, leaf.upto):
            share *= (low < row[f] <= high) if f in known else z
        total += share * np.asarray(leaf.value)
    return total / 5


def test_attributions_equal_all_coalitions(spark, forest_rows):
    forest, rows = forest_rows
    leaves = attribution.forest_leaves(spark, forest).toPandas()
    few = rows.where("id < 6")
    found = {(r["id"], r["feature"], r["class"]): r["shap"] for r in attribution.shap_values(few, forest, "id", list("abcd")).collect()}
    assert len(found) == 6 * 4 * forest.numClasses
    for r in few.collect():
        for f in range(4):
            others, value = [g for g in range(4) if g != f], 0
            for size in range(4):
                for known in combinations(others, size):
                    weight = math.factorial(size) * math.factorial(3 - size) / math.factorial(4)
                    value = value + weight * (expected_value(leaves, r["x"], {*known, f}) - expected_value(leaves, r["x"], known))
            assert np.allclose([found[r["id"], "abcd"[f], c] for c in range(forest.numClasses)], value, atol=1e-12)


def test_attributions_add_up_to_the_probability(forest_rows):
    forest, rows = forest_rows
    values = attribution.shap_values(rows, forest, "id", list("abcd"))
    sums = values.groupBy("id", "class").agg((F.sum("shap") + F.first("base")).alias("p"))
    given = forest.transform(rows).select("id", F.posexplode(vector_to_array("probability")).alias("class", "given"))
    joined = sums.join(given, ["id", "class"]).collect()
    assert len(joined) == 300 * forest.numClasses and max(abs(r["p"] - r["given"]) for r in joined) < 1e-9
    means = {(r["feature"], r["class"]): r["m"] for r in values.groupBy("feature", "class").agg(F.avg(F.abs("shap")).alias("m")).collect()}
    summed = attribution.shap_importance(rows, forest, list("abcd")).collect()
    assert {(r["feature"], r["class"]): r["mean_abs_shap"] for r in summed} == pytest.approx(means)
