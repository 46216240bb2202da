"""Value cleaning: ranges, IQR capping, imputation, label naming, de-duplication, gap filling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.functions.columns import clip_keep_null, null_outside, unpivot_features
from tocoflow.operators import ranking


# ---------------------------------------------------------------- ranges and capping

def apply_bounds(df: DataFrame, bounds: dict[str, tuple[float, float]] = presets.BOUNDS) -> DataFrame:
    """Values outside their inclusive range become NULL; rows stay. One projection."""
    return df.withColumns({c: null_outside(F.col(c), lo, hi) for c, (lo, hi) in bounds.items() if c in df.columns})


def bound_violations(df: DataFrame, bounds: dict[str, tuple[float, float]] = presets.BOUNDS) -> DataFrame:
    """(column_name, n_nulled): values the ranges would null, from one aggregate."""
    cols = [c for c in bounds if c in df.columns]
    wide = df.agg(*[F.count_if(F.col(c).isNotNull() & ~F.col(c).between(bounds[c][0], bounds[c][1])).alias(c)
                    for c in cols])
    return wide.unpivot([], cols, "column_name", "n_nulled")


def iqr_fences(df: DataFrame, columns: list[str], k: float = 1.5, min_count: int = 0,
               buckets: int = ranking.DEFAULT_BUCKETS) -> dict[str, tuple[float, float]]:
    """Fits [Q1 - k IQR, Q3 + k IQR] per column (interpolated quartiles over non-null values).

    Columns with fewer than min_count values, or no values, get no fence. The
    result is sized by columns, so it is collected.
    """
    long = unpivot_features(df, [], columns, "feature", "value").where(F.col("value").isNotNull())
    q = ranking.quantiles_wide(long, ["feature"], {"q1": 0.25, "q3": 0.75}, "value", buckets)
    n = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    fences = {}
    for r in q.join(n, "feature").collect():
        if r["n"] >= min_count and r["q1"] is not None:
            iqr = r["q3"] - r["q1"]
            fences[r["feature"]] = (r["q1"] - k * iqr, r["q3"] + k * iqr)
    return fences


def clip_to(df: DataFrame, fences: dict[str, tuple[float, float]]) -> DataFrame:
    """Clips each fenced column into its fences; NULL stays NULL; the column type is kept."""
    out = {}
    for c, (lo, hi) in fences.items():
        dt = df.schema[c].dataType.simpleString()
        clipped = clip_keep_null(F.col(c).cast("double"), F.lit(lo), F.lit(hi))
        out[c] = clipped.cast(dt) if dt != "double" else clipped
    return df.withColumns(out) if out else df


def winsorize(df: DataFrame, columns: list[str], k: float = 1.5, min_count: int = 20) -> DataFrame:
    """Caps each column with at least min_count values to its k IQR fences."""
    return clip_to(df, iqr_fences(df, columns, k, min_count))


# ---------------------------------------------------------------- imputation

def medians(df: DataFrame, columns: list[str], buckets: int = ranking.DEFAULT_BUCKETS) -> dict[str, float | None]:
    """Exact interpolated median of each column over non-null values (None when empty)."""
    long = unpivot_features(df, [], columns, "feature", "value").where(F.col("value").isNotNull())
    got = {r["feature"]: r["q"] for r in ranking.exact_quantiles(long, ["feature"], [0.5], "value", buckets).collect()}
    return {c: got.get(c) for c in columns}


def mode_of(df: DataFrame, column: str):
    """Most frequent non-null value, smallest on ties; None when all are NULL.

    Counts per value are partial-aggregated; the top-1 is a distributed top-k.
    """
    top = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.desc("_n"), F.asc(column)).limit(1).collect())
    return top[0][column] if top else None


def fill_values(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """coalesce(column, value) for each column with a non-None fill value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items() if v is not None})


# ---------------------------------------------------------------- labels

def name_labels(label: Column, names: dict[int, str] = presets.LABEL_NAMES, default: str | None = "Unknown") -> Column:
    """Label codes to names; anything else (NULL too) becomes the default."""
    m = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    named = F.try_element_at(m, label.cast("int"))
    return F.coalesce(named, F.lit(default)) if default is not None else named


def label_code(label: Column, shift: int = 1) -> Column:
    """Labels 1..K to training codes 0..K-1 (and back with a negative shift)."""
    return (label - shift).cast("int")


# ---------------------------------------------------------------- duplicates

def copy_columns(df: DataFrame, load_columns: list[str] = presets.LOAD_COLUMNS) -> list[str]:
    """Columns that define a copy: all but those that identify the load."""
    return [c for c in df.columns if c not in load_columns]


def deduplicate(df: DataFrame, id_col: str = presets.ID, load_columns: list[str] = presets.LOAD_COLUMNS) -> DataFrame:
    """Keeps the lowest-id row of each group of copies (NULLs compare equal).

    An exact groupBy over the copy columns; the kept row's own load columns are
    recovered with min_by, so no join back to the rows is needed.
    """
    keys = copy_columns(df, load_columns)
    extra = [c for c in load_columns if c != id_col and c in df.columns]
    g = df.groupBy(*keys).agg(F.min(id_col).alias(id_col), *[F.min_by(c, F.col(id_col)).alias(c) for c in extra])
    return g.select(*df.columns)


def copy_counts(df: DataFrame, load_columns: list[str] = presets.LOAD_COLUMNS) -> DataFrame:
    """One row: n_rows, n_kept (groups of copies) and n_removed, from one partial-aggregated pass."""
    g = df.groupBy(*copy_columns(df, load_columns)).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_kept")).select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_kept",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_kept")).cast("bigint").alias("n_removed"))


def duplicate_copies(df: DataFrame, id_col: str = presets.ID, load_columns: list[str] = presets.LOAD_COLUMNS,
                     buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """Every copy after the first: (id, first_id, copy_no 2, 3, ... in id order).

    Groups are found by an exact groupBy; rows are matched to their group with a
    null-safe equi-join (AQE splits a hot group's partition), and copy numbers
    come from the bucketed CDF keyed by first_id, so no group sorts in one task.
    """
    keys = copy_columns(df, load_columns)
    groups = (df.groupBy(*keys).agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1))
    rows = df.select(*keys, id_col).alias("r")
    g = groups.alias("g")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in keys]
    members = rows.join(g, cond, "inner").select(F.col(f"r.{id_col}").alias(id_col), "first_id")
    cdf = ranking.value_cdf(members, ["first_id"], id_col, buckets=buckets, few_keys=False)
    return (cdf.where(F.col("n_below") > 0)
            .select(F.col(id_col), "first_id", (F.col("n_below") + 1).cast("int").alias("copy_no")))


# ---------------------------------------------------------------- gap filling

#: Rows of a group, about, that are filled in one task.
FILL_ROWS = 100_000


def fill_forward_backward(df: DataFrame, group_col: str, order_col: str, id_col: str, fill_cols: list[str],
                          buckets: int | None = None) -> DataFrame:
    """Within each group ordered by (order_col nulls last, id), carries the last non-null value
    forward, then fills leading gaps from the first non-null value after.

    A NULL group is one group. A group of more than FILL_ROWS is cut into ordered chunks by
    value-range edges of order_col (rows without an order value form trailing chunks by id),
    so it spreads over tasks; values carry across chunk borders through a small per-chunk
    table. ``buckets`` cuts every group into so many chunks instead. A row with nothing before
    it takes the first value of its group, as no earlier one exists, so no row looks ahead.
    """
    gnull, gkey = "_gnull", "_gkey"
    base = df.withColumns({gnull: F.col(group_col).isNull(), gkey: F.coalesce(F.col(group_col).cast("string"), F.lit(""))})
    ordkey = F.struct(F.col(order_col).isNull().alias("a"), F.col(order_col).alias("b"), F.col(id_col).alias("c"))
    wc = Window.partitionBy(gnull, gkey, "_chunk").orderBy("_ord")
    before = {c: F.last(c, ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, 0)) for c in fill_cols}
    first = {c: F.first(c, ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
             for c in fill_cols}
    small = F.broadcast if buckets is None else (lambda table: table)
    sizes = base.groupBy(gnull, gkey).agg(F.count(F.lit(1)).alias("_n"))
    if buckets is None:
        buckets = math.ceil((sizes.agg(F.max("_n")).first()[0] or 0) / FILL_ROWS)
        sizes = sizes.where(F.col("_n") > FILL_ROWS)
    if buckets <= 1:
        whole = base.withColumns({"_chunk": F.lit(0), "_ord": ordkey})
        return whole.withColumns({c: F.coalesce(before[c], first[c]) for c in fill_cols}).select(*df.columns)

    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    # at most one group for each FILL_ROWS rows
    edges = base.join(small(sizes), [gnull, gkey]).groupBy(gnull, gkey).agg(
        F.percentile_approx(order_col, probs, 10 * buckets).alias("_eo"),
        F.percentile_approx(F.when(F.col(order_col).isNull(), F.col(id_col)), probs, 10 * buckets).alias("_ei"),
        F.lit(True).alias("_cut"))
    chunked = base.join(small(edges), [gnull, gkey], "left").withColumn(
        "_chunk",
        F.when(F.col("_cut").isNull(), 0)
        .when(F.col(order_col).isNotNull(),
              F.size(F.filter(F.coalesce("_eo", F.array().cast("array<double>")), lambda e: e < F.col(order_col))))
        .otherwise(F.lit(buckets) + F.size(F.filter(F.coalesce("_ei", F.array().cast("array<bigint>")),
                                                    lambda e: e < F.col(id_col))))).drop("_eo", "_ei")
    chunked = chunked.withColumn("_ord", ordkey)
    stats = chunked.where("_cut").groupBy(gnull, gkey, "_chunk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_ord"))).alias(f"_last_{c}") for c in fill_cols],
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_ord"))).alias(f"_first_{c}") for c in fill_cols])
    # the window per group covers only its chunks
    wg = Window.partitionBy(gnull, gkey).orderBy("_chunk")
    carry = stats.select(
        gnull, gkey, "_chunk",
        *[F.last(f"_last_{c}", ignorenulls=True).over(wg.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_cf_{c}")
          for c in fill_cols],
        *[F.first(f"_first_{c}", ignorenulls=True).over(wg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
          .alias(f"_cb_{c}") for c in fill_cols])
    filled = {c: F.coalesce(before[c], F.col(f"_cf_{c}"), F.col(f"_cb_{c}"), first[c]) for c in fill_cols}
    return chunked.join(small(carry), [gnull, gkey, "_chunk"], "left").withColumns(filled).select(*df.columns)
