"""Exact order statistics at scale: value CDFs, average ranks and interpolated quantiles.

Spark's exact ``percentile`` keeps every value of a group in one task, and a window
ordered within a group sorts the whole group in one task. Both break when one
feature or class holds billions of rows. Here every order statistic comes from a
distributed CDF over *distinct* values:

1. ``groupBy(keys, value).count()`` - partial aggregation collapses repeats map-side.
2. Distinct values are cut into value-range buckets from an approximate quantile
   sketch per key, so each window task holds about 1/buckets of a key's values.
3. Bucket totals (keys x buckets rows) are prefix-summed and broadcast back.
4. A window inside each (key, bucket) finishes the running count.

The result is exact; only the bucket boundaries are approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def value_cdf(df: DataFrame, keys: list[str], value: str = "value", weight: str | None = None,
              buckets: int = DEFAULT_BUCKETS, few_keys: bool = True) -> DataFrame:
    """One row per distinct non-null (keys, value): n_eq, n_below (strictly smaller) and n_total.

    ``few_keys`` says that the number of keys does not grow with the data; without it the
    per-key tables are joined as Spark sees fit by their size instead of being broadcast.
    With ``weight`` the counts are sums of that column instead of row counts.
    """
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    small = F.broadcast if few_keys else (lambda table: table)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(w.alias("n_eq")))
    if buckets <= 1:
        bucketed = counts.withColumn("_bucket", F.lit(0))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        edges = counts.groupBy(*keys).agg(
            F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), 10 * buckets).alias("_edges"))
        # one row per key
        bucketed = (counts.join(small(edges), keys, "left")
                    .withColumn("_bucket", F.size(F.filter("_edges", lambda e: e < F.col(value))))
                    .drop("_edges"))
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum("n_eq").alias("_bn"))
    offsets = totals.select(
        *keys, "_bucket",
        (F.sum("_bn").over(Window.partitionBy(*keys).orderBy("_bucket")
                           .rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(*keys)).alias("n_total"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    # at most keys x buckets rows
    return (bucketed.join(small(offsets), [*keys, "_bucket"], "inner")
            .select(*keys, value, "n_eq",
                    (F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.sum("n_eq").over(within), F.lit(0)))
                    .cast("bigint").alias("n_below"),
                    F.col("n_total").cast("bigint").alias("n_total"),
                    F.col("n_eq").cast("bigint").alias("n_eq_")).drop("n_eq")
            .withColumnRenamed("n_eq_", "n_eq"))


def average_rank_column(cdf_n_below: Column, cdf_n_eq: Column) -> Column:
    """1-based rank with ties averaged: smaller values + (equal values + 1) / 2."""
    return cdf_n_below + (cdf_n_eq + F.lit(1.0)) / F.lit(2.0)


def with_average_rank(df: DataFrame, keys: list[str], value: str = "value", rank: str = "rank",
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds the tie-averaged rank of ``value`` within ``keys``; NULL values get a NULL rank."""
    cdf = value_cdf(df, keys, value, buckets=buckets)
    ranks = cdf.select(*keys, value, average_rank_column(F.col("n_below"), F.col("n_eq")).alias(rank))
    # row-sized side joins the distinct-value side; AQE splits a hot value's partition
    return df.join(ranks, [*keys, value], "left")


def quantiles_from_cdf(cdf: DataFrame, keys: list[str], probs: list[float], value: str = "value") -> DataFrame:
    """Linearly interpolated quantiles (numpy 'linear', DuckDB quantile_cont) per key and p.

    Position p (n - 1) falls between 0-based order statistics lo and hi; the distinct
    value whose [n_below, n_below + n_eq) covers a position is that order statistic.
    """
    pos = F.col("p") * (F.col("n_total") - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    covers = lambda i: (F.col("n_below") <= i) & (i < F.col("n_below") + F.col("n_eq"))
    t = (cdf.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
         .where(covers(lo) | covers(hi))
         .groupBy(*keys, "p")
         .agg(F.max(F.when(covers(lo), F.col(value))).alias("_vlo"),
              F.max(F.when(covers(hi), F.col(value))).alias("_vhi"),
              F.max(pos - lo).alias("_frac")))
    return t.select(*keys, "p", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("q"))


def exact_quantiles(df: DataFrame, keys: list[str], probs: list[float], value: str = "value",
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Long form (keys, p, q) of exact interpolated quantiles over non-null values."""
    return quantiles_from_cdf(value_cdf(df, keys, value, buckets=buckets), keys, probs, value)


def quantiles_wide(df: DataFrame, keys: list[str], probs: dict[str, float], value: str = "value",
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles pivoted to one column per name in ``probs``, one row per key."""
    q = exact_quantiles(df, keys, list(probs.values()), value, buckets)
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(name)
                                  for name, p in probs.items()])
