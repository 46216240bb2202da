"""Reproducible splits, folds, class weights and resampling.

Randomness comes from a seeded hash of each row's id (see
``functions.columns.stable_hash_key``), so results do not depend on how the
data is partitioned. Ranks within a class are taken slice by slice, so a large
class is not sorted in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.functions.columns import stable_hash_key
from tocoflow.operators import ranking

#: Bits of the seeded hash, and the leading ones that cut a class into slices to sort.
HASH_BITS, SLICE_BITS = 60, 14


def seeded_rank(df: DataFrame, keys: list[str], id_col: str, seed: int, rank_col: str = "rank") -> DataFrame:
    """Adds a 0-based rank within ``keys`` (few values each) in the order of (seeded hash of id, id).

    The hash is uniform, so its leading bits cut every class into even slices. Each
    slice is sorted on its own and starts where the smaller ones end.
    """
    t = df.withColumn("_h", stable_hash_key(seed, id_col)).withColumn("_slice", F.shiftright("_h", HASH_BITS - SLICE_BITS))
    sizes = t.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy("_h", id_col)) - 1
    # at most 2 ** SLICE_BITS rows a class
    return (t.withColumn("_within", within).join(F.broadcast(starts), [*keys, "_slice"])
            .withColumn(rank_col, (F.col("_start") + F.col("_within")).cast("bigint"))
            .drop("_h", "_slice", "_within", "_start"))


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class; sized by classes, so collected."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_quotas(counts: dict, test_share: float) -> dict:
    """ceil(share n) test rows: floor(share n_c) per class, the rest one each by largest remainder.

    Exact rational arithmetic; remainder ties go to the smaller label.
    """
    share = Fraction(test_share).limit_denominator(10 ** 9)
    n = sum(counts.values())
    total = math.ceil(share * n)
    base = {c: math.floor(share * k) for c, k in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(share * counts[c] - base[c]), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str, id_col: str, test_share: float = 0.2,
                     seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Adds ``split`` ('train' / 'test') with exact per-class test counts."""
    quotas = holdout_quotas(class_counts(df, label), test_share)
    qmap = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = seeded_rank(df, [label], id_col, seed, "_rank")
    return (ranked.withColumn("split", F.when(F.col("_rank") < F.element_at(qmap, F.col(label)), F.lit("test"))
                              .otherwise(F.lit("train"))).drop("_rank"))


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int = 5, seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Adds ``fold`` 0..k-1: seeded rank within class modulo k, so class fold sizes differ by at most one."""
    return seeded_rank(df, [label], id_col, seed, "_rank").withColumn(
        "fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def group_folds(df: DataFrame, group_col: str, id_col: str, k: int = 5) -> DataFrame:
    """Adds ``fold``: every group in one fold, groups dealt largest first in snake order.

    A NULL group makes each such row its own group. Snake dealing keeps every
    fold within one largest group of the mean, and fills all folds when there
    are at least k groups. Group ranks come from CDFs over group sizes and group
    ids, so no step sorts all groups in one task.
    """
    gkey = F.when(F.col(group_col).isNull(), F.concat(F.lit("\u0000"), F.col(id_col).cast("string"))) \
        .otherwise(F.concat(F.lit("f"), F.col(group_col).cast("string")))
    rows = df.withColumn("_g", gkey)
    groups = rows.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_gid"))
    by_size = ranking.value_cdf(groups.select(F.lit(0).alias("_all"), (-F.col("_n")).alias("_neg")), ["_all"], "_neg")
    larger = by_size.select((-F.col("_neg")).alias("_n"), F.col("n_below").alias("_larger"))
    within = ranking.value_cdf(groups, ["_n"], "_gid").select("_n", "_gid", F.col("n_below").alias("_within"))
    ranked = (groups.join(larger, "_n").join(within, ["_n", "_gid"])
              .withColumn("_r", (F.col("_larger") + F.col("_within")) % (2 * k)))
    folds = ranked.select("_g", F.when(F.col("_r") < k, F.col("_r")).otherwise(2 * k - 1 - F.col("_r")).cast("int").alias("fold"))
    return rows.join(folds, "_g").drop("_g")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (K n_c) for the classes present."""
    g = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    # one row per class
    w = Window.partitionBy()
    return g.select(label, "n_c", (F.sum("n_c").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_c"))).alias("weight"))


def with_class_weight(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Each row gets the balanced weight of its class (broadcast join of a K-row table)."""
    w = class_weights(df, label).select(label, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), label)


def upsample(df: DataFrame, label: str, id_col: str, seed: int = presets.RESAMPLE_SEED) -> DataFrame:
    """Every class drawn uniformly with replacement to the majority size m.

    Output (draw_id, id, label) with draw ids 0..K m - 1 (class by class in label
    order). Draw j of class c picks the row ranked hash(seed, c, j) mod n_c, so
    draws are reproducible and spread over tasks with spark.range.
    """
    counts = class_counts(df, label)
    labels = sorted(counts)
    m = max(counts.values())
    ranked = seeded_rank(df, [label], id_col, seed, "_rank").select(label, id_col, "_rank")
    lab_arr = F.array(*[F.lit(c) for c in labels])
    n_arr = F.array(*[F.lit(counts[c]).cast("long") for c in labels])
    draws = df.sparkSession.range(0, m * len(labels)).select(
        F.col("id").alias("draw_id"), (F.col("id") / m).cast("int").alias("_ci"), (F.col("id") % m).alias("_j"))
    draws = draws.select("draw_id", F.element_at(lab_arr, F.col("_ci") + 1).alias(label),
                         F.pmod(F.xxhash64(F.lit(seed), F.col("_ci"), F.col("_j")),
                                F.element_at(n_arr, F.col("_ci") + 1)).alias("_rank"))
    return draws.join(ranked, [label, "_rank"]).select("draw_id", id_col, label)


def shuffle_positions(df: DataFrame, id_col: str, seed: int = presets.RESAMPLE_SEED) -> DataFrame:
    """Adds ``position`` 0..n-1: a reproducible permutation by seeded hash."""
    return seeded_rank(df, [], id_col, seed, "position")
