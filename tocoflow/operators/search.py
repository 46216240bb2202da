"""Cross-validated search over the settings of a classifier family, which goes on where it was stopped.

Each fit is a Spark job of its own and several run side by side. Its score is written as
soon as it ends, under a key made of the rows, the fold and the setting. A later search
reads these scores and fits only what is missing.
"""

from __future__ import annotations

import hashlib
import json
import logging
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import keyword_only
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.operators import sampling
from tocoflow.operators.models import ModelSpec, fit_model, predict, preprocess_stages
from tocoflow.sources.workspace import read_json_if_written

log = logging.getLogger("tocoflow")

#: Fits that run at the same time. Each keeps only a few tasks busy.
PARALLEL_FITS = 8
_SCORES = "key string, family string, params string, fold int, score double"


class BalancedAccuracy(Evaluator, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Mean recall over the classes that occur as label; also for Spark ML's own tuning tools. NaN without labelled rows."""

    @keyword_only
    def __init__(self, labelCol="label", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _evaluate(self, dataset: DataFrame) -> float:
        label = F.col(self.getLabelCol())
        recalls = dataset.where(label.isNotNull()).groupBy(label).agg(
            F.avg(label.eqNullSafe(F.col(self.getPredictionCol())).cast("double")).alias("recall"))
        score = recalls.agg(F.avg("recall")).collect()[0][0]
        return float("nan") if score is None else score


def rows_fingerprint(df: DataFrame) -> str:
    """Changes when a row of df changes, whatever their order."""
    n, total = df.select(F.xxhash64(*df.columns).alias("h")).agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)"))).collect()[0]
    return f"{n}-{total}"


def fit_key(*parts) -> str:
    return hashlib.sha1(json.dumps(parts, sort_keys=True).encode()).hexdigest()


def search(train: DataFrame, specs: list[ModelSpec], k: int, results_dir: str, seed: int = presets.SPLIT_SEED,
           features: list[str] = presets.FEATURES) -> list[float | None]:
    """Mean balanced accuracy of each spec over k stratified folds of ``train``, in the order of ``specs``.

    Preprocessing is fitted once a fold and shared by all specs; class weights come from the
    rows of each fit. A failed fit is logged, left out of the mean and tried again by the next
    search; a spec without any score has None. Equal specs are fitted once.
    """
    spark = train.sparkSession
    rows = sampling.stratified_folds(train, presets.LABEL, presets.ID, k, seed).cache()
    try:
        data = rows_fingerprint(rows.select(presets.ID, presets.LABEL, "fold", *features))
        keys = {(i, fold): fit_key(data, spec.family, spec.params, fold)
                for i, spec in enumerate(specs) for fold in range(k)}
        written = read_json_if_written(spark, results_dir, _SCORES)
        scores = {} if written is None else {
            r["key"]: r["score"] for r in written.where(F.col("key").isin(*keys.values())).select("key", "score").collect()}
        missing = {key: (specs[i], fold) for (i, fold), key in keys.items() if key not in scores}
        folds = sorted({fold for _, fold in missing.values()})
        evaluator = BalancedAccuracy(labelCol=presets.LABEL, predictionCol="pred_class")

        def run(spec: ModelSpec, fold: int) -> float:
            model = fit_model(spec, rows.where(F.col("fold") != fold), features, prep=preps[fold])
            return evaluator.evaluate(predict(model, rows.where(F.col("fold") == fold), [presets.LABEL]))

        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            preps = dict(zip(folds, pool.map(
                lambda fold: preprocess_stages(features).fit(rows.where(F.col("fold") != fold)), folds)))
            running = {pool.submit(run, *job): key for key, job in missing.items()}
            for done in as_completed(running):
                key = running[done]
                spec, fold = missing[key]
                if done.exception():
                    log.warning("%s %s, fold %d failed: %s", spec.family, spec.params, fold, done.exception())
                    continue
                scores[key] = done.result()
                entry = (key, spec.family, json.dumps(spec.params), fold, scores[key])
                spark.createDataFrame([entry], _SCORES).coalesce(1).write.mode("append").json(results_dir)
    finally:
        rows.unpersist()
    found = [[scores[keys[i, fold]] for fold in range(k) if keys[i, fold] in scores] for i in range(len(specs))]
    return [sum(s) / len(s) if s else None for s in found]
