"""Exact Shapley attributions of a random forest's class probabilities.

A leaf is reached through an interval of each feature on its path, and its share of
a row's probability depends only on which of these the row satisfies. Features
outside a coalition count by the share of training weight that takes their turns.
The Shapley weight of a coalition is an integral over [0, 1], so a leaf's sum over
all coalitions is the integral of a polynomial, which Gauss-Legendre points give
exactly. Rows are explained in parallel; every task holds the leaves.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoflow.sources.workspace import checkpoint_dir

# executors run this module's functions without having the package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows and leaves that are multiplied out at a time, which bounds a task's memory.
ROW_BLOCK, LEAF_BLOCK = 256, 2_048

_LEAVES = "features array<int>, shares array<double>, above array<double>, upto array<double>, value array<double>"


def _tree_leaves(nodes: pd.DataFrame) -> pd.DataFrame:
    """The leaves of one tree: per feature on the path its interval and the share of weight that keeps to it."""
    at = {r.id: r for r in nodes.itertuples()}
    out, waiting = [], [(0, {})]
    while waiting:
        i, path = waiting.pop()
        node = at[i]
        weight = float(np.sum(node.stats))
        if node.left < 0:
            on = sorted(path)
            out.append((on, *([path[f][part] for f in on] for part in range(3)), (np.asarray(node.stats) / weight).tolist()))
            continue
        for child, right in ((node.left, False), (node.right, True)):
            share, above, upto = path.get(node.feature, (1.0, -np.inf, np.inf))
            interval = (max(above, node.threshold), upto) if right else (above, min(upto, node.threshold))
            waiting.append((child, {**path, node.feature: (share * float(np.sum(at[child].stats)) / weight, *interval)}))
    return pd.DataFrame(out, columns=["features", "shares", "above", "upto", "value"])


def forest_leaves(spark: SparkSession, forest: RandomForestClassificationModel) -> DataFrame:
    """One row per leaf of all trees, read from the forest's saved node table."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/forest-{uuid.uuid4().hex}"
    forest.write().save(path)
    node = F.col("nodeData")
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", node["id"].alias("id"), node["impurityStats"].alias("stats"), node["leftChild"].alias("left"),
        node["rightChild"].alias("right"), node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"))
    return nodes.groupBy("treeID").applyInPandas(_tree_leaves, _LEAVES)


class LeafTable:
    """Leaves as arrays, grouped by how many features are on their paths."""

    def __init__(self, leaves: pd.DataFrame, n_trees: int):
        self.groups = []
        values = np.stack(leaves["value"].to_numpy()) / n_trees
        shares = np.array([np.prod(s) for s in leaves["shares"]])
        self.base = shares @ values
        sizes = leaves["features"].map(len).to_numpy()
        for m in np.unique(sizes[sizes > 0]):
            own = np.flatnonzero(sizes == m)
            for first in range(0, len(own), LEAF_BLOCK):
                rows = own[first:first + LEAF_BLOCK]
                self.groups.append(tuple(np.stack(leaves[c].to_numpy()[rows]) for c in ("features", "shares", "above", "upto")) +
                                   (values[rows],))

    def explain(self, x: np.ndarray) -> np.ndarray:
        """Attributions (row, feature, class) of a block of rows."""
        out = np.zeros((*x.shape, len(self.base)))
        for features, shares, above, upto, values in self.groups:
            m = features.shape[1]
            on = [(x[:, features[:, s]] > above[:, s]) & (x[:, features[:, s]] <= upto[:, s]) for s in range(m)]
            points, weights = np.polynomial.legendre.leggauss((m + 1) // 2)
            sums = [0.0] * m
            for t, w in zip((points + 1) / 2, weights / 2):
                factors = [on[s] * t + shares[:, s] * (1 - t) for s in range(m)]
                product = w * np.prod(factors, axis=0)
                for s in range(m):
                    sums[s] = sums[s] + product / factors[s]
            for s in range(m):
                part = (on[s] - shares[:, s]) * sums[s]
                for f in np.unique(features[:, s]):
                    here = features[:, s] == f
                    out[:, f] += part[:, here] @ values[here]
        return out


def _inputs(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
    x = np.array(batch.column("x").to_pylist(), np.float64)
    for first in range(0, len(x), ROW_BLOCK):
        yield slice(first, first + ROW_BLOCK), x[first:first + ROW_BLOCK]


def _shared_leaves(spark: SparkSession, forest: RandomForestClassificationModel) -> Broadcast:
    # as many leaves as the forest has, whatever the number of rows to explain
    return spark.sparkContext.broadcast(LeafTable(forest_leaves(spark, forest).toPandas(), forest.getNumTrees))


def shap_values(rows: DataFrame, forest: RandomForestClassificationModel, id_col: str, names: list[str]) -> DataFrame:
    """(id, feature, class, shap, base) for every row, feature and class 0..K-1.

    ``rows`` has the forest's feature vector, whose elements ``names`` lists. base is the
    expected probability of the class over the training weight; base plus a row's
    attributions is its predicted probability.
    """
    leaves = _shared_leaves(rows.sparkSession, forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _inputs(batch):
                found = leaves.value.explain(x)
                yield pa.RecordBatch.from_arrays([batch.column("id")[part], pa.array(
                    found.reshape(len(x), -1).tolist(), pa.list_(pa.float64()))], ["id", "shap"])

    kind = rows.schema[id_col].dataType.simpleString()
    k, base = forest.numClasses, leaves.value.base.tolist()
    found = rows.select(F.col(id_col).alias("id"), vector_to_array(forest.getFeaturesCol()).alias("x")).mapInArrow(
        run, f"id {kind}, shap array<double>")
    each = found.select("id", F.posexplode("shap").alias("at", "shap"))
    return each.select(F.col("id").alias(id_col), F.get(F.array(*map(F.lit, names)), F.floor(F.col("at") / k).cast("int")).alias("feature"),
                       (F.col("at") % k).alias("class"), "shap").withColumn(
                           "base", F.get(F.array(*map(F.lit, base)), F.col("class")))


def shap_importance(rows: DataFrame, forest: RandomForestClassificationModel, names: list[str]) -> DataFrame:
    """(feature, class, mean_abs_shap): the mean absolute attribution; only sums leave the tasks."""
    leaves = _shared_leaves(rows.sparkSession, forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = 0.0, 0
        for batch in batches:
            for _, x in _inputs(batch):
                total, count = total + np.abs(leaves.value.explain(x)).sum(axis=0), count + len(x)
        if count:
            f, c = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(f, pa.int32()), pa.array(c, pa.int32()), pa.array(total.ravel()),
                                              pa.array(np.full(f.size, count), pa.int64())], ["f", "class", "total", "n"])

    sums = rows.select(vector_to_array(forest.getFeaturesCol()).alias("x")).mapInArrow(
        run, "f int, class int, total double, n long")
    return sums.groupBy("f", "class").agg((F.sum("total") / F.sum("n")).alias("mean_abs_shap")).select(
        F.get(F.array(*map(F.lit, names)), F.col("f")).alias("feature"), "class", "mean_abs_shap")
