"""Pearson and Spearman correlation over pairwise-complete rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocoflow.operators import ranking
from tocoflow.sources.workspace import checkpoint_dir


def _pair_moments(columns: list[str], centres: list[float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over the pairwise-complete rows of each task, one row per unordered pair of columns.

    A product of the value matrix and the mask of present values gives all pairs at
    once. Values are taken relative to the column means, so the sums do not cancel.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(columns)
        n, sums, squares, products = (np.zeros((k, k)) for _ in range(4))
        for batch in batches:
            values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(k)], axis=1) - centres
            present = ~np.isnan(values)
            values, mask = np.where(present, values, 0.0), present.astype(float)
            n += mask.T @ mask
            sums += values.T @ mask
            squares += (values * values).T @ mask
            products += values.T @ values
        a, b = np.triu_indices(k)
        yield pa.RecordBatch.from_arrays(
            [pa.array([columns[i] for i in a]), pa.array([columns[i] for i in b]),
             *(pa.array(x) for x in (n[a, b], sums[a, b], sums[b, a], squares[a, b], squares[b, a], products[a, b]))],
            ["a", "b", "n", "sa", "sb", "saa", "sbb", "sab"])

    return run


def _both_orders(pairs: DataFrame, value: str) -> DataFrame:
    """(a, b, value) per unordered pair -> both orders, from one pass over the pair results.

    A union of the frame with its mirror would plan the pair computation twice.
    """
    fwd = F.struct(F.col("a").alias("a"), F.col("b").alias("b"), F.col(value).alias(value))
    rev = F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col(value).alias(value))
    orders = F.when(F.col("a") == F.col("b"), F.array(fwd)).otherwise(F.array(fwd, rev))
    return pairs.select(F.explode(orders).alias("t")).select("t.*")


def pearson_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature_a, feature_b, r) for every ordered pair, diagonal included.

    Each task reduces its rows to one small row of sums per pair, so only those are
    shuffled, however large the table. NULL when either side is constant on the
    complete rows or fewer than 2 remain.
    """
    columns = sorted(set(features))
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    means = values.agg(*[F.avg(c).alias(c) for c in columns]).first()
    sums = "sa double, sb double, saa double, sbb double, sab double"
    moments = values.mapInArrow(_pair_moments(columns, [means[c] or 0.0 for c in columns]), f"a string, b string, n double, {sums}")
    g = moments.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    va, vb = F.col("saa") - F.col("sa") * F.col("sa") / n, F.col("sbb") - F.col("sb") * F.col("sb") / n
    # a constant side leaves only rounding errors
    valid = (n >= 2) & (va > 1e-13 * F.col("saa")) & (vb > 1e-13 * F.col("sbb"))
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(
        F.lit(-1.0), (F.col("sab") - F.col("sa") * F.col("sb") / n) / F.sqrt(va * vb))))
    both = _both_orders(g.select("a", "b", F.when(valid, r).alias("r")), "r")
    # pairs without any complete row still appear, with a NULL r
    names = F.array(*[F.lit(f) for f in features])
    grid = (df.sparkSession.range(1).select(F.explode(names).alias("feature_a"))
            .select("feature_a", F.explode(names).alias("feature_b")))
    return (grid.join(both.withColumnRenamed("a", "feature_a").withColumnRenamed("b", "feature_b"),
                      ["feature_a", "feature_b"], "left")
            .select("feature_a", "feature_b", "r"))


#: Most distinct values of a column whose ranks are sent to every task.
SENT_RANKS = 20_000


def _centred_ranks(values: DataFrame, partners: dict[str, list[str]], buckets: int) -> DataFrame:
    """(a, x, ranks, counts): per distinct value x of column a, its rank among the rows where each partner is present.

    Both arrays follow the order of ``values.columns``, with NULL for columns that are no
    partners. Ties share their average rank, less (n + 1) / 2, so the ranks of a column sum to 0.
    """
    columns = values.columns
    at = {c: i for i, c in enumerate(columns)}
    others = F.create_map(*[x for a, found in partners.items() for x in (F.lit(a), F.array(*[F.lit(at[b]) for b in found]))])
    cells = F.array(*[F.struct(F.lit(a).alias("a"), F.col(a).alias("x")) for a in partners])
    # rows with the same gaps count together, so few records are left for each value
    counts = (values.select(F.array(*[F.col(c).isNotNull() for c in columns]).alias("present"), F.explode(cells).alias("t"))
              .select("t.*", "present").where(F.col("x").isNotNull()).groupBy("a", "x", "present").agg(F.count(F.lit(1)).alias("w")))
    each = counts.select("a", "x", "w", "present", F.explode(F.element_at(others, F.col("a"))).alias("b")).where(F.get("present", F.col("b")))
    cdf = ranking.value_cdf(each, ["a", "b"], "x", weight="w", buckets=buckets)
    centred = ranking.average_rank_column(F.col("n_below"), F.col("n_eq")) - (F.col("n_total") + 1) / 2
    return cdf.withColumn("c", centred).groupBy("a", "x").agg(
        F.array(*[F.max(F.when(F.col("b") == i, F.col("c"))) for i in at.values()]).alias("ranks"),
        F.array(*[F.max(F.when(F.col("b") == i, F.col("n_eq"))) for i in at.values()]).alias("counts"))


def spearman_pairs(df: DataFrame, pairs: list[tuple[str, str]], buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """(a, b, rho) for the given column pairs over pairwise-complete rows, ties averaged.

    The distinct values of each column are ranked once for every partner. Every row then looks
    up its ranks and only adds to one sum per pair, so no record per row and pair is shuffled.
    """
    spark = df.sparkSession
    columns = sorted({c for pair in pairs for c in pair})
    partners = {c: sorted({b if a == c else a for a, b in pairs if c in (a, b)}) for c in columns}
    # a table in one piece would otherwise be read by one task
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    checkpoint_dir(spark)
    table = _centred_ranks(values, partners, buckets).checkpoint()
    sizes = {r["a"]: r["count"] for r in table.groupBy("a").count().collect()}

    ranked = values
    for i, c in enumerate(columns):
        own = table.where(F.col("a") == c).select(F.col("x").alias(c), F.col("ranks").alias(f"_{i}"))
        ranked = ranked.join(F.broadcast(own) if sizes.get(c, 0) <= SENT_RANKS else own, c, "left").drop(c)
    at = {c: i for i, c in enumerate(columns)}
    sums = ranked.agg(*[F.sum(F.get(f"_{at[a]}", F.lit(at[b])) * F.get(f"_{at[b]}", F.lit(at[a]))).alias(f"s{k}")
                        for k, (a, b) in enumerate(pairs)])
    products = sums.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"s{k}").alias("sab")) for k, (a, b) in enumerate(pairs)])).alias("t")).select("t.*")
    names = F.array(*map(F.lit, columns))
    spread = (table.select("a", F.posexplode(F.arrays_zip("ranks", "counts")).alias("at", "t")).where("t.ranks IS NOT NULL")
              .groupBy("a", F.get(names, F.col("at")).alias("b")).agg(F.sum(F.col("t.counts") * F.col("t.ranks") * F.col("t.ranks")).alias("s")))
    both = (products.join(spread.withColumnRenamed("s", "saa"), ["a", "b"])
            .join(spread.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("s").alias("sbb")), ["a", "b"]))
    # a column of equal values has no spread, nor has a single row
    rho = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb"))))
    return both.select("a", "b", F.when((F.col("saa") > 0) & (F.col("sbb") > 0), rho).alias("rho"))


def spearman_matrix(df: DataFrame, features: list[str], buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """(feature_a, feature_b, rho) for every ordered pair, diagonal included."""
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    full = _both_orders(spearman_pairs(df, pairs, buckets), "rho")
    # pairs without any complete row still appear, with a NULL rho
    names = F.array(*[F.lit(f) for f in features])
    grid = (df.sparkSession.range(1).select(F.explode(names).alias("feature_a"))
            .select("feature_a", F.explode(names).alias("feature_b")))
    return (grid.join(full.withColumnRenamed("a", "feature_a").withColumnRenamed("b", "feature_b"),
                      ["feature_a", "feature_b"], "left")
            .select("feature_a", "feature_b", "rho"))
