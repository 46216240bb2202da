"""Classification metrics from one confusion aggregate.

Predictions are reduced once to confusion counts per (keys, truth, pred) with a
partial-aggregated groupBy; every metric is then computed on that tiny table
(keys x classes^2 rows), so the cost is a single pass over the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocoflow import presets


def confusion_counts(df: DataFrame, keys: list[str], truth: str = "y_true", pred: str = "y_pred") -> DataFrame:
    """(keys, y_true, y_pred, n) for the pairs that occur."""
    return (df.groupBy(*keys, F.col(truth).alias("y_true"), F.col(pred).alias("y_pred"))
            .agg(F.count(F.lit(1)).alias("n")))


def class_totals(cm: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, label): tp, support (true count) and predicted count, for labels in truth or prediction."""
    t = cm.groupBy(*keys, F.col("y_true").alias("label")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("y_true") == F.col("y_pred"), F.col("n"))).alias("tp"))
    p = cm.groupBy(*keys, F.col("y_pred").alias("label")).agg(F.sum("n").alias("predicted"))
    return (t.join(p, [*keys, "label"], "full")
            .select(*keys, "label", F.coalesce("tp", F.lit(0)).alias("tp"),
                    F.coalesce("support", F.lit(0)).alias("support"),
                    F.coalesce("predicted", F.lit(0)).alias("predicted")))


def accuracy(cm: DataFrame, keys: list[str]) -> DataFrame:
    g = cm.groupBy(*keys).agg(F.sum("n").alias("n_total"),
                              F.sum(F.when(F.col("y_true") == F.col("y_pred"), F.col("n")).otherwise(0)).alias("n_correct"))
    return g.select(*keys, F.col("n_total").cast("bigint").alias("n_total"),
                    F.col("n_correct").cast("bigint").alias("n_correct"),
                    (F.col("n_total") - F.col("n_correct")).cast("bigint").alias("n_wrong"),
                    (F.col("n_correct") / F.col("n_total")).alias("accuracy"))


def balanced_accuracy(cm: DataFrame, keys: list[str]) -> DataFrame:
    """Mean recall over the classes present in the truth."""
    ct = class_totals(cm, keys).where(F.col("support") > 0)
    return ct.groupBy(*keys).agg(F.avg(F.col("tp") / F.col("support")).alias("balanced_accuracy"))


def f1_column():
    return F.when((F.col("support") + F.col("predicted")) > 0,
                  2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(F.lit(0.0))


def macro_f1(cm: DataFrame, keys: list[str]) -> DataFrame:
    """Unweighted mean F1 over the labels present in truth or prediction."""
    return class_totals(cm, keys).groupBy(*keys).agg(F.avg(f1_column()).alias("macro_f1"))


def with_all_labels(cm: DataFrame, keys: list[str], labels: list[int]) -> DataFrame:
    """Class totals for a fixed label list, zeros for labels that never occur."""
    ct = class_totals(cm, keys)
    grid = cm.select(*keys).distinct().withColumn("label", F.explode(F.array(*[F.lit(x) for x in labels])))
    return (grid.join(ct, [*keys, "label"], "left")
            .select(*keys, "label", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tp", "support", "predicted")]))


def class_report(cm: DataFrame, keys: list[str], labels: list[int] = presets.LABEL_CODES) -> DataFrame:
    """Precision, recall, F1 and support per label, plus accuracy, macro and weighted average rows; 0/0 gives 0."""
    ct = with_all_labels(cm, keys, labels)
    zero = F.lit(0.0)
    per = ct.select(*keys, F.col("label").cast("string").alias("label"),
                    F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), zero).alias("precision"),
                    F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), zero).alias("recall"),
                    f1_column().alias("f1"), F.col("support").cast("bigint").alias("support"))
    tot = per.groupBy(*keys).agg(F.sum("support").alias("rows"))
    acc = accuracy(cm, keys).select(*keys, "accuracy")
    avg = per.groupBy(*keys).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"), F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    s = avg.join(tot, keys).join(acc, keys)
    rows = s.select(*keys, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"),
                 F.col("accuracy").alias("f1"), F.col("rows").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("rows").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), (F.col("wp") / F.col("rows")).alias("precision"),
                 (F.col("wr") / F.col("rows")).alias("recall"), (F.col("wf") / F.col("rows")).alias("f1"),
                 F.col("rows").alias("support")))).alias("t")).select(*keys, "t.*")
    return per.unionByName(rows.withColumn("support", F.col("support").cast("bigint")))


def confusion_dense(cm: DataFrame, keys: list[str], labels: list[int] = presets.LABEL_CODES) -> DataFrame:
    """Every (y_true, y_pred) pair of the label list, with 0 where a pair never occurs."""
    arr = F.array(*[F.lit(x) for x in labels])
    grid = (cm.select(*keys).distinct()
            .withColumn("y_true", F.explode(arr)).withColumn("y_pred", F.explode(arr)))
    return (grid.join(cm, [*keys, "y_true", "y_pred"], "left")
            .select(*keys, F.col("y_true").cast("int"), F.col("y_pred").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def confusion_normalized(cm: DataFrame, keys: list[str], labels: list[int] = presets.LABEL_CODES) -> DataFrame:
    """Each cell over its truth-row total; NULL for a truth row without records."""
    dense = confusion_dense(cm, keys, labels)
    # window over one truth row of the dense matrix: len(labels) rows
    row_total = F.sum("n").over(Window.partitionBy(*keys, "y_true"))
    return dense.select(*keys, "y_true", "y_pred", F.try_divide(F.col("n").cast("double"), row_total).alias("share"))


def per_class_accuracy(cm: DataFrame, keys: list[str]) -> DataFrame:
    ct = class_totals(cm, keys).where(F.col("support") > 0)
    return ct.select(*keys, F.col("label").cast("int").alias("y_true"), F.col("tp").cast("bigint").alias("n_correct"),
                     F.col("support").cast("bigint").alias("n_total"),
                     (F.col("tp") / F.col("support")).alias("accuracy"))


def confidence(proba: str = "proba", pred: str = "y_pred"):
    """Probability of the predicted class (class c at position c)."""
    return F.try_element_at(F.col(proba), F.col(pred).cast("int"))


def mean_confidence(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.where(F.col("proba").isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(confidence()).alias("mean_confidence")))


def confident_accuracy(df: DataFrame, keys: list[str], threshold: float = 0.8) -> DataFrame:
    sure = df.where(F.col("proba").isNotNull() & (confidence() > threshold))
    g = sure.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_total"),
                                F.count_if(F.col("y_true") == F.col("y_pred")).alias("n_correct"))
    return g.select(*keys, "n_total", "n_correct", (F.col("n_correct") / F.col("n_total")).alias("accuracy"))


def labels_present(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sorted distinct labels of truth or prediction per key, with their 1-based position."""
    labels = (df.select(*keys, F.explode(F.array("y_true", "y_pred")).alias("label")).distinct())
    # per key at most the number of classes after distinct
    return labels.select(*keys, F.col("label").cast("int"),
                         F.row_number().over(Window.partitionBy(*keys).orderBy("label")).cast("int").alias("seq"))


def scores(cm: DataFrame, keys: list[str]) -> DataFrame:
    """balanced_accuracy, macro_f1 and accuracy per key."""
    return (balanced_accuracy(cm, keys).join(macro_f1(cm, keys), keys)
            .join(accuracy(cm, keys).select(*keys, "accuracy"), keys))
