"""Profiling operators: counts, moments, summaries, histograms, box statistics.

Most take a long-form frame (group keys, ``feature``, ``value``) so one
aggregate serves every feature; quantiles come from the exact distributed CDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoflow.operators import ranking

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def non_null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, n_rows, n_non_null) for every column, from a single aggregate pass."""
    columns = columns or df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__n_rows"),
                  *[F.count(F.col(c)).alias(c) for c in columns])
    return (wide.unpivot(["__n_rows"], columns, "column_name", "n_non_null")
            .withColumnRenamed("__n_rows", "n_rows"))


def null_counts(df: DataFrame, only_affected: bool = True) -> DataFrame:
    """(column_name, n_null, share) per column; optionally only columns with a null."""
    t = non_null_counts(df).select(
        "column_name", (F.col("n_rows") - F.col("n_non_null")).alias("n_null"), "n_rows")
    if only_affected:
        t = t.where(F.col("n_null") > 0)
    return t.select("column_name", "n_null", F.try_divide(F.col("n_null"), F.col("n_rows")).alias("share"))


def top_missing(df: DataFrame, n: int = 10) -> DataFrame:
    """The n columns with most nulls, ties by name; rank 1..n."""
    counts = null_counts(df, only_affected=False)
    top = counts.orderBy(F.desc("n_null"), F.asc("column_name")).limit(n)
    return top.select(
        F.row_number().over(_w_order(F.desc("n_null"), F.asc("column_name"))).cast("int").alias("rank"),
        "column_name", "n_null")


def _w_order(*cols):
    from pyspark.sql import Window
    # at most n rows reach this window (after limit), so a global order is cheap
    return Window.orderBy(*cols)


def describe_long(long: DataFrame, keys: list[str], value: str = "value",
                  buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """count, mean, sample std (NULL below 2 values), min, interpolated quartiles, max per key."""
    nn = long.where(F.col(value).isNotNull())
    base = long.groupBy(*keys).agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"),
        F.when(F.count(value) >= 2, F.stddev_samp(value)).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    q = ranking.quantiles_wide(nn, keys, {"q25": 0.25, "q50": 0.5, "q75": 0.75}, value, buckets)
    return base.join(q, keys, "left").select(*keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def moments_long(long: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """n, bias-corrected skewness G1 and excess kurtosis G2 per key.

    Spark's skewness/kurtosis are the population ratios g1 and g2; the sample
    corrections follow. NULL for zero variance, or n below 3 (G1) or 4 (G2); a key
    without any value has a row with n = 0.
    """
    g = long.groupBy(*keys).agg(
        F.count(value).alias("n"), F.var_pop(value).alias("_v"),
        F.skewness(value).alias("_g1"), F.kurtosis(value).alias("_g2"))
    n = F.col("n").cast("double")
    ok = F.col("_v") > 0
    g1 = F.when(ok & (F.col("n") >= 3), F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    g2 = F.when(ok & (F.col("n") >= 4), ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return g.select(*keys, "n", g1.alias("skewness"), g2.alias("kurtosis"))


def fd_histogram_stats(long: DataFrame, keys: list[str], value: str = "value",
                       buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """Per key: n, min, max and the Freedman-Diaconis bin count and outer edges."""
    nn = long.where(F.col(value).isNotNull())
    base = nn.groupBy(*keys).agg(F.count(value).alias("n"), F.min(value).alias("mn"), F.max(value).alias("mx"))
    q = ranking.quantiles_wide(nn, keys, {"q1": 0.25, "q3": 0.75}, value, buckets)
    t = base.join(q, keys, "left")
    iqr = F.col("q3") - F.col("q1")
    h = 2 * iqr / F.pow(F.col("n").cast("double"), F.lit(1.0 / 3.0))
    bins = (F.when(F.col("mx") == F.col("mn"), F.lit(1))
            .when(iqr == 0, F.lit(1))
            .otherwise(F.greatest(F.lit(1), F.ceil((F.col("mx") - F.col("mn")) / h).cast("int"))))
    lo = F.when(F.col("mx") == F.col("mn"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi = F.when(F.col("mx") == F.col("mn"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    return t.select(*keys, "n", lo.alias("lo"), hi.alias("hi"), bins.cast("int").alias("bins"))


def fixed_histogram_stats(long: DataFrame, keys: list[str], bins: int, value: str = "value") -> DataFrame:
    """Per key: outer edges min..max (a constant spans v +- 0.5) and a fixed bin count."""
    t = long.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"), F.min(value).alias("mn"), F.max(value).alias("mx"))
    const = F.col("mx") == F.col("mn")
    return t.select(*keys, "n",
                    F.when(const, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                    F.when(const, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
                    F.lit(bins).cast("int").alias("bins"))


def edge(lo, hi, i, bins):
    """i-th of bins + 1 equal-width edges from lo to hi."""
    return lo + i * (hi - lo) / bins


def bin_index(v, lo, hi, bins):
    """1-based bin of v in [lo, hi] with bins equal-width bins; the last bin includes hi.

    Follows the edge-corrected rule of numpy.histogram so that a value lying on
    a computed edge falls in the bin that starts there.
    """
    b0 = F.floor((v - lo) * bins / (hi - lo)).cast("int")
    b0 = F.least(F.greatest(b0, F.lit(0)), bins - 1)
    b1 = F.when(v < edge(lo, hi, b0, bins), b0 - 1).otherwise(b0)
    b2 = F.when((v >= edge(lo, hi, b1 + 1, bins)) & (b1 != bins - 1), b1 + 1).otherwise(b1)
    return F.least(F.greatest(b2, F.lit(0)), bins - 1) + 1


def histogram(long: DataFrame, stats: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """(keys, bin, lo, hi, n) for every bin, empty bins included.

    ``stats`` has one row per key with lo, hi and bins. It is sized by features
    and classes, so it is collected to lay out the bin grid with spark.range,
    which spreads any number of bins over tasks.
    """
    spark: SparkSession = long.sparkSession
    srows = stats.select(*keys, "lo", "hi", "bins").collect()
    srows = [r for r in srows if r["bins"] is not None]
    counts = (long.where(F.col(value).isNotNull())
              .join(F.broadcast(stats.select(*keys, "lo", "hi", "bins")), keys, "inner")
              .select(*keys, bin_index(F.col(value), F.col("lo"), F.col("hi"), F.col("bins")).alias("bin"))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n")))
    # bin grid: ids 0..total-1 mapped to (key row, bin) through cumulative offsets
    offsets, total = [], 0
    for r in srows:
        offsets.append(total)
        total += int(r["bins"])
    key_schema = stats.select(*keys).schema
    kt = spark.createDataFrame([(i, off, *[r[k] for k in keys], float(r["lo"]), float(r["hi"]), int(r["bins"]))
                                for i, (r, off) in enumerate(zip(srows, offsets))],
                               T.StructType([T.StructField("_k", T.IntegerType()), T.StructField("_off", T.LongType()),
                                             *key_schema.fields,
                                             T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
                                             T.StructField("bins", T.IntegerType())]))
    off_arr = F.array(*[F.lit(o).cast("long") for o in offsets]) if offsets else F.array().cast("array<long>")
    ids = spark.range(0, total).select(F.col("id"))
    k_idx = F.size(F.filter(off_arr, lambda o: o <= F.col("id"))) - 1
    grid = (ids.select("id", k_idx.cast("int").alias("_k"))
            # one row per key: sized by features and classes
            .join(F.broadcast(kt), "_k")
            .select(*keys, (F.col("id") - F.col("_off") + 1).cast("int").alias("bin"), "lo", "hi", "bins"))
    grid = grid.select(*keys, "bin",
                       edge(F.col("lo"), F.col("hi"), F.col("bin") - 1, F.col("bins")).alias("lo"),
                       F.when(F.col("bin") == F.col("bins"), F.col("hi"))
                       .otherwise(edge(F.col("lo"), F.col("hi"), F.col("bin"), F.col("bins"))).alias("hi"))
    return (grid.join(counts, [*keys, "bin"], "left")
            .select(*keys, "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def box_stats(long: DataFrame, keys: list[str], value: str = "value", k: float = 1.5,
              buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """Quartiles, whiskers at the last values inside k IQR, and the outlier count, per key."""
    nn = long.where(F.col(value).isNotNull())
    q = ranking.quantiles_wide(nn, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}, value, buckets)
    lo_f = F.col("q1") - k * (F.col("q3") - F.col("q1"))
    hi_f = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    # one row per key: sized by classes x features
    j = nn.join(F.broadcast(q.select(*keys, "q1", "median", "q3", lo_f.alias("_lo"), hi_f.alias("_hi"))), keys)
    v = F.col(value)
    return j.groupBy(*keys).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"))
