"""Fitted preprocessing as Spark ML Estimator / Model pairs.

Each estimator learns feature-sized statistics from the rows it is fitted on
(training rows only) and its model applies them as literal expressions, so
transform is a narrow, shuffle-free projection. Models keep their statistics in
a JSON ``Param`` and persist with ``DefaultParamsWritable``, alone or inside a
``PipelineModel``.
"""

from __future__ import annotations

import json
import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoflow.functions.columns import clip_keep_null
from tocoflow.operators import cleaning


class _HasStats(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON text", typeConverter=TypeConverters.toString)

    def get_stats(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))


class _ColumnsModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """A model that rewrites each input column from its fitted statistics."""

    @keyword_only
    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def column(self, name: str, stat) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = self.get_stats()
        return dataset.withColumns({c: self.column(c, stats[c]) for c in self.getInputCols() if c in stats})


class _ColumnsEstimator(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    model_class: type = _ColumnsModel

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fit_stats(self, dataset: DataFrame, cols: list[str]) -> dict:
        raise NotImplementedError

    def _fit(self, dataset: DataFrame):
        cols = self.getInputCols()
        return self._copyValues(self.model_class(inputCols=cols, stats=json.dumps(self.fit_stats(dataset, cols))))


# ---------------------------------------------------------------- standardizer

class StandardizerModel(_ColumnsModel):
    def column(self, name, stat):
        mean, std = stat
        if mean is None:
            return F.col(name)
        return (F.col(name) - F.lit(mean)) / F.lit(std)


class Standardizer(_ColumnsEstimator):
    """(x - mean) / population std over non-null values; a zero std divides by 1."""
    model_class = StandardizerModel

    def fit_stats(self, dataset, cols):
        row = dataset.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                          *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).collect()[0]
        out = {}
        for c in cols:
            s = row[f"s_{c}"]
            out[c] = [row[f"m_{c}"], s if s not in (None, 0.0) else 1.0]
        return out


# ---------------------------------------------------------------- imputers

class FillModel(_ColumnsModel):
    def column(self, name, stat):
        return F.col(name) if stat is None else F.coalesce(F.col(name), F.lit(stat).cast("double"))


class MedianImputer(_ColumnsEstimator):
    """Fills NULLs with the exact interpolated median of the fitted rows."""
    model_class = FillModel

    def fit_stats(self, dataset, cols):
        return cleaning.medians(dataset, cols)


class ModeImputer(_ColumnsEstimator):
    """Fills NULLs with the most frequent fitted value, the smallest on ties."""
    model_class = FillModel

    def fit_stats(self, dataset, cols):
        return {c: cleaning.mode_of(dataset, c) for c in cols}


# ---------------------------------------------------------------- IQR clipper

class ClipModel(_ColumnsModel):
    def column(self, name, stat):
        return F.col(name) if stat is None else clip_keep_null(F.col(name), F.lit(stat[0]), F.lit(stat[1]))


class IQRClipper(_ColumnsEstimator):
    """Learns [Q1 - k IQR, Q3 + k IQR] per column (interpolated quartiles) and clips to it."""
    model_class = ClipModel
    k = Param(Params._dummy(), "k", "fence width in IQRs", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, k=1.5):
        super(_ColumnsEstimator, self).__init__()
        self._setDefault(k=1.5)
        self._set(**self._input_kwargs)

    def fit_stats(self, dataset, cols):
        fences = cleaning.iqr_fences(dataset, cols, self.getOrDefault(self.k), 0)
        return {c: list(fences[c]) if c in fences else None for c in cols}


# ---------------------------------------------------------------- Yeo-Johnson

def yeo_johnson(x: Column, lam) -> Column:
    """The Yeo-Johnson transform of x for a lambda (number or column), with the log limits at 0 and 2."""
    lam = F.lit(float(lam)) if isinstance(lam, (int, float)) else lam
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x >= 0, pos).otherwise(neg)


def _shifted(x: Column, mean: Column, lam: Column) -> Column:
    """yeo_johnson(x) - yeo_johnson(mean) over exp(lam * log1p(mean)), without subtracting nearly equal numbers.

    At extreme lambdas all transformed values agree to their last digits, and only this
    form keeps their differences. A negative mean mirrors the transform: -x with 2 - lam.
    """
    def ratio(k: Column, u: Column) -> Column:
        return F.when(F.abs(k) < 1e-12, u).otherwise(F.expm1(k * u) / k)

    x, lam = F.when(mean < 0, -x).otherwise(x), F.when(mean < 0, 2 - lam).otherwise(lam)
    size, centre = F.log1p(F.abs(x)), F.log1p(F.abs(mean))
    return F.when(x >= 0, ratio(lam, size - centre)).otherwise(
        -ratio(2 - lam, size) * F.exp(-lam * centre) - ratio(-lam, centre))


def yeo_johnson_fit(dataset: DataFrame, cols: list[str], lo: float = -10.0, hi: float = 10.0, grid: int = 81,
                    zoom: int = 11, tol: float = 1e-7) -> dict[str, tuple[float, float | None]]:
    """Maximum-likelihood lambda per column: a grid over [lo, hi], then zoom passes around the best.

    The data is first reduced to weighted distinct (column, value) pairs. Each
    pass explodes every column's candidate lambdas over those pairs and sums
    weighted transformed values in one groupBy(column, lambda); values are taken
    relative to the transform of the column mean so the variance does not cancel.
    A constant column gets lambda 1. Returns {col: (lambda, loglik)}.
    """
    long = (dataset.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, "feature", "x").where(F.col("x").isNotNull()))
    distinct = long.groupBy("feature", "x").agg(F.count(F.lit(1)).cast("double").alias("w")).cache()
    base = {r["feature"]: r for r in distinct.groupBy("feature").agg(
        F.sum("w").alias("n"), (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mean"),
        F.count(F.lit(1)).alias("levels"),
        F.sum(F.col("w") * F.signum("x") * F.log1p(F.abs("x"))).alias("s")).collect()}
    live = [c for c in cols if c in base and base[c]["n"] > 1 and base[c]["levels"] > 1]
    result: dict[str, tuple[float, float | None]] = {c: (1.0, None) for c in cols if c not in live}
    step = (hi - lo) / (grid - 1)
    cands = {c: [lo + i * step for i in range(grid)] for c in live}
    best: dict[str, tuple[float, float]] = {}
    mean_map = F.create_map(*[x for c in live for x in (F.lit(c), F.lit(float(base[c]["mean"])))])
    while live:
        cand_map = F.create_map(*[x for c in live for x in (F.lit(c), F.array(*[F.lit(float(v)) for v in cands[c]]))])
        t = (distinct.where(F.col("feature").isin(*live))
             .withColumn("lam", F.explode(F.element_at(cand_map, F.col("feature"))))
             .withColumn("d", _shifted(F.col("x"), F.element_at(mean_map, F.col("feature")), F.col("lam"))))
        rows = t.groupBy("feature", "lam").agg(
            F.sum("w").alias("n"), F.sum(F.col("w") * F.col("d")).alias("s1"),
            F.sum(F.col("w") * F.col("d") * F.col("d")).alias("s2")).collect()
        for r in rows:
            c, lam = r["feature"], r["lam"]
            n, m = r["n"], r["s1"] / r["n"]
            v = r["s2"] / n - m * m
            if not (v > 0) or math.isinf(v) or math.isnan(v):
                continue
            mean = base[c]["mean"]
            scale = (lam if mean >= 0 else 2 - lam) * math.log1p(abs(mean))
            ll = -n / 2.0 * (math.log(v) + 2 * scale) + (lam - 1.0) * base[c]["s"]
            if c not in best or ll > best[c][1]:
                best[c] = (lam, ll)
        if step < tol:
            break
        new_step = 2.0 * step / (zoom - 1)
        for c in live:
            centre = best.get(c, (1.0, None))[0]
            cands[c] = sorted({max(lo, min(hi, centre - step + i * new_step)) for i in range(zoom)})
        step = new_step
    distinct.unpersist()
    for c in live:
        result[c] = best.get(c, (1.0, None))
    return result


class YeoJohnsonModel(_ColumnsModel):
    def column(self, name, stat):
        return yeo_johnson(F.col(name).cast("double"), float(stat[0]))


class YeoJohnson(_ColumnsEstimator):
    """Yeo-Johnson power transform with a maximum-likelihood lambda per column, no standardizing."""
    model_class = YeoJohnsonModel

    def fit_stats(self, dataset, cols):
        return {c: list(v) for c, v in yeo_johnson_fit(dataset, cols).items()}


# ---------------------------------------------------------------- categories and labels

def category_text(x: Column) -> Column:
    """A numeric category as text: whole numbers without a fraction ('-1', '0', '1')."""
    return F.when(x.isNull(), F.lit(None).cast("string")) \
        .when(x == F.floor(x), x.cast("bigint").cast("string")).otherwise(x.cast("string"))


class OneHotModel(_ColumnsModel):
    """Adds one 0/1 indicator column ``{col}__{level}`` per fitted level; unseen values give all zeros."""

    def column(self, name, stat):
        raise NotImplementedError

    def levels(self) -> dict[str, list[str]]:
        return self.get_stats()

    def _transform(self, dataset):
        out = {}
        for c, levels in self.levels().items():
            for lv in levels:
                out[f"{c}__{lv}"] = F.coalesce((F.col(c).cast("string") == F.lit(lv)).cast("int"), F.lit(0))
        return dataset.withColumns(out)


class OneHot(_ColumnsEstimator):
    """One indicator per distinct fitted category, in ascending text order."""
    model_class = OneHotModel

    def fit_stats(self, dataset, cols):
        # distinct levels are sized by the category vocabulary, so they are collected
        return {c: sorted(r[0] for r in dataset.select(F.col(c).cast("string")).where(F.col(c).isNotNull())
                          .distinct().collect()) for c in cols}


class LabelIndexerModel(_ColumnsModel):
    """Maps labels to 0..K-1 in sorted order (``{col}_index``), and back with ``labels()``."""

    def labels(self, col: str) -> list:
        return self.get_stats()[col]

    def _transform(self, dataset):
        out = {}
        for c, labels in self.get_stats().items():
            m = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
            out[f"{c}_index"] = F.try_element_at(m, F.col(c))
        return dataset.withColumns(out)


class LabelIndexer(_ColumnsEstimator):
    """Sorted distinct labels (numerically for numbers, unlike StringIndexer's text order)."""
    model_class = LabelIndexerModel

    def fit_stats(self, dataset, cols):
        return {c: sorted(r[0] for r in dataset.select(c).where(F.col(c).isNotNull()).distinct().collect())
                for c in cols}


# ---------------------------------------------------------------- numeric and categorical columns together

class RequiredInputs(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Passes a table on unchanged if it has all input columns as numbers; else names the first that fails."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        kinds = {f.name: f.dataType for f in dataset.schema.fields}
        for c in self.getInputCols():
            if c not in kinds:
                raise ValueError(f"input column {c} is missing")
            if not isinstance(kinds[c], T.NumericType):
                raise ValueError(f"input column {c} is not numeric but {kinds[c].simpleString()}")
        return dataset


class FeatureArrayModel(_ColumnsModel):
    """Adds ``features``: the numeric columns, then an indicator for every fitted level of each category."""

    def output_names(self) -> list[str]:
        stats = self.get_stats()
        return [*stats["numeric"], *(f"{c}={level:g}" for c, levels in stats["levels"].items() for level in levels)]

    def bundle(self) -> dict:
        """Input names, output names, target name and classes, as a training script needs them."""
        stats = self.get_stats()
        return {"inputs": self.getInputCols(), "outputs": self.output_names(), "target": stats["target"], "classes": stats["classes"]}

    def _transform(self, dataset):
        stats = self.get_stats()
        numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if known else F.lit(0.0) for c, known in stats["numeric"].items()]
        levels = [F.coalesce((F.col(c) == F.lit(level)).cast("double"), F.lit(0.0))
                  for c, found in stats["levels"].items() for level in found]
        return dataset.withColumn("features", F.array(*numbers, *levels))


class FeatureArray(_ColumnsEstimator):
    """Learns which numeric columns have values, the levels of the categories and the classes of the target."""
    model_class = FeatureArrayModel
    categories = Param(Params._dummy(), "categories", "input columns that are categories", typeConverter=TypeConverters.toListString)
    target = Param(Params._dummy(), "target", "label column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, categories=None, target=None):
        super(_ColumnsEstimator, self).__init__()
        self._set(**self._input_kwargs)

    def fit_stats(self, dataset, cols):
        categories, target = self.getOrDefault(self.categories), self.getOrDefault(self.target)
        numeric = [c for c in cols if c not in categories]
        counts = dataset.agg(*[F.count(c).alias(c) for c in numeric]).first()

        def distinct(c: str) -> list:
            # sized by the vocabulary
            return sorted(r[0] for r in dataset.select(c).where(F.col(c).isNotNull()).distinct().collect())

        return {"numeric": {c: counts[c] > 0 for c in numeric}, "levels": {c: distinct(c) for c in categories},
                "target": target, "classes": distinct(target)}


def mixed_preprocessor(numeric: list[str], categories: list[str], target: str) -> Pipeline:
    """Routes columns by role into one array ``features``, all learned from the rows it is fitted on.

    Numbers: gaps to the median, then standardized. Categories: gaps to the mode, then one
    indicator per fitted level in ascending order; a level unseen in fitting gives zeros.
    """
    return Pipeline(stages=[RequiredInputs(inputCols=[*numeric, *categories]), MedianImputer(inputCols=numeric),
                            Standardizer(inputCols=numeric), ModeImputer(inputCols=categories),
                            FeatureArray(inputCols=[*numeric, *categories], categories=categories, target=target)])
