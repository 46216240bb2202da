"""Statistical tests on hold-out predictions: paired model comparison and ranking quality per class."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.functions.columns import nan_to_null
from tocoflow.sources.tables import read_predictions


def mcnemar_p(only_a: int, only_b: int) -> float:
    """Exact two-sided McNemar p-value.

    Sums the binomial tail from its largest term down and stops many standard
    deviations away, where terms no longer change a double.
    """
    m, s = only_a + only_b, min(only_a, only_b)
    if m == 0:
        return 1.0
    steps = min(s, int(20 * math.sqrt(m)) + 100)
    k = np.arange(s, s - steps, -1)
    log_first = math.lgamma(m + 1) - math.lgamma(s + 1) - math.lgamma(m - s + 1) - m * math.log(2)
    ratios = np.concatenate([[0.0], np.cumsum(np.log(k / (m - k + 1)))])
    return float(min(1.0, 2.0 * math.exp(log_first) * np.exp(ratios).sum()))


def model_pair_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and pair of its models: records on which only one is right, and the exact McNemar p-value."""
    latest = read_predictions(spark, data_dir).groupBy("run_id", "record_id", "model").agg(
        F.max_by(F.col("y_pred") == F.col("y_true"), "pred_id").alias("right"))
    # one entry per model of the run
    records = latest.groupBy("run_id", "record_id").agg(F.array_sort(F.collect_list(F.struct("model", "right"))).alias("m"))
    pairs = F.flatten(F.transform("m", lambda a, i: F.transform(
        F.slice("m", i + 2, F.size("m")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counts = (records.select("run_id", F.explode(pairs).alias("p"))
              .groupBy("run_id", F.col("p.a.model").alias("model_a"), F.col("p.b.model").alias("model_b"))
              .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(F.expr("p.a.right AND NOT p.b.right")).alias("n_only_a"),
                   F.count_if(F.expr("p.b.right AND NOT p.a.right")).alias("n_only_b")))

    @F.pandas_udf("double")
    def p_value(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([mcnemar_p(int(x), int(y)) for x, y in zip(a, b)], dtype="float64")

    return counts.withColumn("p_value", p_value("n_only_a", "n_only_b"))


MODEL_PAIR_SIGNIFICANCE_SQL = """WITH latest AS (SELECT run_id, record_id, model, arg_max(y_pred = y_true, pred_id) AS ok
  FROM holdout_predictions GROUP BY ALL),
pairs AS (SELECT a.run_id, a.model AS model_a, b.model AS model_b, count(*) AS n_records,
  count(*) FILTER (WHERE a.ok AND NOT b.ok) AS n_only_a, count(*) FILTER (WHERE b.ok AND NOT a.ok) AS n_only_b
  FROM latest a JOIN latest b ON a.run_id = b.run_id AND a.record_id = b.record_id AND a.model < b.model GROUP BY ALL)
SELECT *, least(1, 2 * list_sum(list_transform(range(0, least(n_only_a, n_only_b) + 1), lambda k: exp(
  lgamma(n_only_a + n_only_b + 1) - lgamma(k + 1) - lgamma(n_only_a + n_only_b - k + 1)
  - (n_only_a + n_only_b) * ln(2))))) AS p_value FROM pairs"""

#: Score ranges that rank separately, so that no task sorts all scores of a model.
SCORE_RANGES = 1024


def roc_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, model and class: share of (positive, negative) pairs in which the positive scores higher.

    Equal scores collapse to counts first; a score's smaller negatives are those of lower
    score ranges plus those below it in its own range.
    """
    keys = ["run_id", "model", "class"]
    rows = read_predictions(spark, data_dir).where(F.col("proba").isNotNull()).select(
        "run_id", "model", "y_true", "proba", F.explode(F.array(*[F.lit(c) for c in presets.LABEL_CODES])).alias("class"))
    scored = rows.select(*keys, nan_to_null(F.try_element_at("proba", F.col("class"))).alias("score"),
                         (F.col("y_true") == F.col("class")).alias("positive"))
    used = F.col("score").isNotNull()
    counts = scored.groupBy(*keys, "score").agg(F.count_if(F.col("positive") & used).alias("pos"),
                                                F.count_if(~F.col("positive") & used).alias("neg"))
    counts = counts.withColumn("part", F.greatest(F.lit(0.0), F.least(
        F.lit(SCORE_RANGES - 1.0), F.floor(F.col("score") * SCORE_RANGES).cast("double"))))
    below = Window.partitionBy(*keys, "part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.withColumn("lower", F.coalesce(F.sum("neg").over(below), F.lit(0)))
             .groupBy(*keys, "part").agg(
                 F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                 F.sum(F.col("pos") * (F.col("lower") + F.col("neg") / 2.0)).alias("wins")))
    # rows without a score hold no counts, wherever they sort; at most SCORE_RANGES rows per key
    lower = F.coalesce(F.sum("neg").over(Window.partitionBy(*keys).orderBy("part")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = parts.withColumn("wins", F.col("wins") + F.col("pos") * lower.cast("double")).groupBy(*keys).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum("wins").alias("wins"))
    pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return total.select(*keys, "n_pos", "n_neg", F.when(pairs > 0, F.col("wins") / pairs).alias("auc"))


ROC_AUC_BY_CLASS_SQL = """WITH preds AS (SELECT DISTINCT ON (pred_id) * FROM holdout_predictions),
s AS (SELECT run_id, model, c.class, y_true = c.class AS pos, CASE WHEN NOT isnan(proba[c.class]) THEN proba[c.class] END AS score
  FROM preds, (VALUES (1), (2), (3)) c(class) WHERE proba IS NOT NULL),
r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_id, model, class, score) - 1) / 2 AS rk
  FROM s WHERE score IS NOT NULL WINDOW w AS (PARTITION BY run_id, model, class ORDER BY score)),
t AS (SELECT run_id, model, class, count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg,
  sum(rk) FILTER (WHERE pos) AS ranks FROM r GROUP BY ALL)
SELECT k.run_id, k.model, k.class, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN (ranks - n_pos * (n_pos + 1) / 2) / (n_pos::DOUBLE * n_neg) END AS auc
FROM (SELECT DISTINCT run_id, model, class FROM s) k LEFT JOIN t USING (run_id, model, class)"""
