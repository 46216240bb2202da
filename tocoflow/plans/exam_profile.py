"""Profiling jobs over the exam segment table.

Each job takes (spark, data_dir), reads ``exam_segments`` from that folder and
returns a long-form report. NaN is read as NULL throughout. Reference SQL
constants beside each job state the same result in DuckDB SQL over the raw
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.functions.columns import is_labelled, unpivot_features
from tocoflow.operators import correlation, information, profiling, ranking
from tocoflow.plans.exam_sql import EXAMS_CTE, FEATURES_LONG_CTE, LABELLED, with_ctes
from tocoflow.sources.tables import read_exams

FEATURES = presets.FEATURES


def _long(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    return unpivot_features(df, keys or ["segment_id", "nsp"], FEATURES)


# ---------------------------------------------------------------- table shape

def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, Spark type, row count and non-null count of every column."""
    df = read_exams(spark, data_dir)
    meta = spark.createDataFrame([(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
                                 "position int, column_name string, data_type string")
    counts = profiling.non_null_counts(df)
    # one row per column: schema-sized
    return (counts.join(F.broadcast(meta), "column_name")
            .select("position", "column_name", "data_type", "n_rows", "n_non_null"))


TABLE_INFO_SQL = with_ctes(EXAMS_CTE) + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, count({c}) AS n_non_null FROM exams"
    for i, (c, t) in enumerate(presets.EXAM_COLUMNS))

_NULLS_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null, count(*) AS n_rows FROM exams"
    for c, _ in presets.EXAM_COLUMNS)
_NULLS_CTE = f"nulls AS (\n  {_NULLS_UNION}\n)"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with at least one null: count and share of rows."""
    return profiling.null_counts(read_exams(spark, data_dir))


NULL_COUNTS_SQL = with_ctes(EXAMS_CTE, _NULLS_CTE) + """SELECT column_name, n_null, n_null::DOUBLE / n_rows AS share
FROM nulls WHERE n_null > 0"""


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten columns with the most nulls, ties by name."""
    return profiling.top_missing(read_exams(spark, data_dir), 10)


TOP_MISSING_COLUMNS_SQL = with_ctes(EXAMS_CTE, _NULLS_CTE) + """SELECT rank::INT AS rank, column_name, n_null FROM (
  SELECT row_number() OVER (ORDER BY n_null DESC, column_name) AS rank, column_name, n_null FROM nulls)
WHERE rank <= 10"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five segments with the smallest ids, all columns (top-k per task, then merged)."""
    return read_exams(spark, data_dir).orderBy("segment_id").limit(5)


PREVIEW_ROWS_SQL = with_ctes(EXAMS_CTE) + "SELECT * FROM exams ORDER BY segment_id LIMIT 5"


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric or categorical role per column; text with at most 20 levels is categorical on export."""
    df = read_exams(spark, data_dir)
    cols = [f for f in df.schema.fields if f.name not in (presets.LABEL, presets.ID)]
    text = [f.name for f in cols if not profiling.is_numeric_type(f.dataType)]
    distinct = df.agg(*[F.count_distinct(c).alias(c) for c in text]) if text else None
    meta = spark.createDataFrame(
        [(f.name, "numeric" if profiling.is_numeric_type(f.dataType) else "categorical") for f in cols],
        "column_name string, role string")
    if distinct is None:
        return meta.withColumn("export_categorical", F.lit(False))
    levels = distinct.unpivot([], text, "column_name", "n_levels")
    return (meta.join(F.broadcast(levels), "column_name", "left")
            .select("column_name", "role",
                    (F.coalesce(F.col("role") == "categorical", F.lit(False)) &
                     F.coalesce(F.col("n_levels") <= 20, F.lit(False))).alias("export_categorical")))


COLUMN_ROLES_SQL = with_ctes(EXAMS_CTE) + "\nUNION ALL\n".join(
    (f"SELECT '{c}' AS column_name, 'numeric' AS role, false AS export_categorical"
     if t in ("double", "int", "bigint") else
     f"SELECT '{c}' AS column_name, 'categorical' AS role, count(DISTINCT {c}) <= 20 AS export_categorical FROM exams")
    for c, t in presets.EXAM_COLUMNS if c not in (presets.LABEL, presets.ID))


# ---------------------------------------------------------------- classes and levels

def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label class among labelled segments."""
    df = read_exams(spark, data_dir).where(is_labelled())
    g = df.groupBy("nsp").agg(F.count(F.lit(1)).alias("n"))
    # three rows at most: the window over them is trivial
    return g.select("nsp", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


CLASS_DISTRIBUTION_SQL = with_ctes(EXAMS_CTE) + f"""SELECT nsp, count(*) AS n, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM exams WHERE {LABELLED} GROUP BY nsp"""


def value_counts_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels and counts of the discrete columns, null as its own level."""
    df = read_exams(spark, data_dir)
    long = df.select(*[F.col(c).cast("double").alias(c) for c in presets.DISCRETE_LEVELS]).unpivot(
        [], presets.DISCRETE_LEVELS, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


VALUE_COUNTS_DISCRETE_SQL = with_ctes(EXAMS_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value, count(*) AS n FROM exams GROUP BY 2"
    for c in presets.DISCRETE_LEVELS)


def count_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count of every column within each label class."""
    df = read_exams(spark, data_dir).where(is_labelled())
    cols = [c for c in df.columns if c != presets.LABEL]
    wide = df.groupBy("nsp").agg(*[F.count(F.col(c)).alias(c) for c in cols])
    return wide.unpivot(["nsp"], cols, "column_name", "n_non_null")


COUNT_BY_CLASS_SQL = with_ctes(EXAMS_CTE) + "\nUNION ALL\n".join(
    f"SELECT nsp, '{c}' AS column_name, count({c}) AS n_non_null FROM exams WHERE {LABELLED} GROUP BY nsp"
    for c, _ in presets.EXAM_COLUMNS if c != presets.LABEL)


def crosstab_class_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class x level counts of the discrete features, zeros filled."""
    df = read_exams(spark, data_dir).where(is_labelled())
    long = (df.select("nsp", *[F.col(c).cast("double").alias(c) for c in presets.CROSSTAB_COLUMNS])
            .unpivot(["nsp"], presets.CROSSTAB_COLUMNS, "column_name", "level")
            .where(F.col("level").isNotNull()))
    counts = long.groupBy("column_name", "level", "nsp").agg(F.count(F.lit(1)).alias("n"))
    grid = (counts.select("column_name", "level").distinct()
            .select("column_name", "level", F.explode(F.array(*[F.lit(c) for c in presets.LABEL_CODES])).alias("nsp")))
    return (grid.join(counts, ["column_name", "level", "nsp"], "left")
            .select("column_name", "level", F.col("nsp").cast("int").alias("nsp"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


CROSSTAB_CLASS_LEVELS_SQL = with_ctes(EXAMS_CTE, "xl AS (\n  {}\n)".format("\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS level, nsp FROM exams WHERE {LABELLED} AND {c} IS NOT NULL"
    for c in presets.CROSSTAB_COLUMNS))) + """SELECT lv.column_name, lv.level, c.nsp, count(x.nsp) AS n
FROM (SELECT DISTINCT column_name, level FROM xl) lv
CROSS JOIN (VALUES (1), (2), (3)) c(nsp)
LEFT JOIN xl x ON x.column_name = lv.column_name AND x.level = lv.level AND x.nsp = c.nsp
GROUP BY lv.column_name, lv.level, c.nsp"""


# ---------------------------------------------------------------- per-feature summaries

def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each feature."""
    return profiling.describe_long(_long(read_exams(spark, data_dir)), ["feature"])


_DESCRIBE_AGGS = """count(value) AS count, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  max(value) AS max"""

DESCRIBE_FEATURES_SQL = with_ctes(EXAMS_CTE, FEATURES_LONG_CTE) + f"""SELECT feature, {_DESCRIBE_AGGS}
FROM long GROUP BY feature"""


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_features per labelled class."""
    df = read_exams(spark, data_dir).where(is_labelled())
    return profiling.describe_long(_long(df), ["nsp", "feature"])


DESCRIBE_BY_CLASS_SQL = with_ctes(EXAMS_CTE, FEATURES_LONG_CTE) + f"""SELECT nsp, feature, {_DESCRIBE_AGGS}
FROM long WHERE {LABELLED} GROUP BY nsp, feature"""


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of each feature."""
    return profiling.moments_long(_long(read_exams(spark, data_dir)), ["feature"])


SHAPE_MOMENTS_SQL = with_ctes(EXAMS_CTE, FEATURES_LONG_CTE) + """SELECT feature, count(value) AS n,
  CASE WHEN var_pop(value) > 0 AND count(value) >= 3 THEN skewness(value) END AS skewness,
  CASE WHEN var_pop(value) > 0 AND count(value) >= 4 THEN kurtosis(value) END AS kurtosis
FROM long GROUP BY feature"""


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, mean, sample std and exact distinct count over rows with feature and label."""
    long = _long(read_exams(spark, data_dir).where(is_labelled()))
    return long.groupBy("feature").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.count_distinct("value").alias("n_distinct"))


FEATURE_SUMMARY_SQL = with_ctes(EXAMS_CTE, FEATURES_LONG_CTE) + f"""SELECT feature, count(value) AS n, min(value) AS min,
  max(value) AS max, avg(value) AS mean, stddev_samp(value) AS std, count(DISTINCT value) AS n_distinct
FROM long WHERE {LABELLED} GROUP BY feature"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str, rank_error: float = 1e-4) -> DataFrame:
    """Approximate percentiles of every feature from mergeable sketches (rank error 1e-4 n by default).

    One pass, no shuffle of rows: each task builds a sketch per feature and the
    sketches merge. The returned values occur in the data.
    """
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    long = _long(read_exams(spark, data_dir), ["segment_id"])
    accuracy = int(round(1.0 / rank_error))
    q = long.groupBy("feature").agg(
        F.percentile_approx("value", F.array(*[F.lit(p) for p in probs]), accuracy).alias("qs"))
    return q.select("feature", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "p"), "qs").select(
        "feature", "p", F.col("qs")[F.col("i")].alias("value"))


# ---------------------------------------------------------------- histograms and box plots

def histogram_fd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram per feature with Freedman-Diaconis width, empty bins kept."""
    long = _long(read_exams(spark, data_dir), ["segment_id"])
    stats = profiling.fd_histogram_stats(long, ["feature"])
    return profiling.histogram(long, stats, ["feature"])


_BIN_SQL = """least(greatest(CASE WHEN v >= lo + (b1 + 1) * (hi - lo) / bins AND b1 != bins - 1 THEN b1 + 1 ELSE b1 END, 0), bins - 1) + 1"""


def _histogram_sql(keys: str, stats_select: str, where: str) -> str:
    return f"""st AS ({stats_select}),
b0 AS (SELECT {keys}, value AS v, lo, hi, bins,
  least(greatest(floor((value - lo) * bins / (hi - lo))::INT, 0), bins - 1) AS b0
  FROM long JOIN st USING ({keys}) WHERE value IS NOT NULL {where}),
b1 AS (SELECT *, CASE WHEN v < lo + b0 * (hi - lo) / bins THEN b0 - 1 ELSE b0 END AS b1 FROM b0),
cnt AS (SELECT {keys}, {_BIN_SQL} AS bin, count(*) AS n FROM b1 GROUP BY ALL),
grid AS (SELECT {keys}, unnest(range(1, bins + 1)) AS bin, lo, hi, bins FROM st)
SELECT {keys}, g.bin::INT AS bin, lo + (g.bin - 1) * (hi - lo) / bins AS lo,
  CASE WHEN g.bin = bins THEN hi ELSE lo + g.bin * (hi - lo) / bins END AS hi, coalesce(cnt.n, 0) AS n
FROM grid g LEFT JOIN cnt USING ({keys}, bin)"""


HISTOGRAM_FD_SQL = with_ctes(EXAMS_CTE, FEATURES_LONG_CTE).rstrip() + ",\n" + _histogram_sql("feature", """
  SELECT feature, CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mx = mn THEN mx + 0.5 ELSE mx END AS hi,
    (CASE WHEN mx = mn OR q3 - q1 = 0 THEN 1
     ELSE greatest(1, ceil((mx - mn) / (2 * (q3 - q1) / pow(n::DOUBLE, 1.0 / 3.0)))) END)::INT AS bins
  FROM (SELECT feature, count(value) AS n, min(value) AS mn, max(value) AS mx,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long WHERE value IS NOT NULL GROUP BY feature)""", "")


def histogram_by_class(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of each feature per class over that class's own range."""
    long = _long(read_exams(spark, data_dir).where(is_labelled()))
    stats = profiling.fixed_histogram_stats(long, ["nsp", "feature"], bins)
    return profiling.histogram(long, stats, ["nsp", "feature"])


HISTOGRAM_BY_CLASS_SQL = with_ctes(EXAMS_CTE, FEATURES_LONG_CTE).rstrip() + ",\n" + _histogram_sql("nsp, feature", f"""
  SELECT nsp, feature, CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mx = mn THEN mx + 0.5 ELSE mx END AS hi,
    30 AS bins
  FROM (SELECT nsp, feature, min(value) AS mn, max(value) AS mx FROM long
        WHERE value IS NOT NULL AND {LABELLED} GROUP BY nsp, feature)""", f"AND {LABELLED}")


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per class and feature."""
    long = _long(read_exams(spark, data_dir).where(is_labelled()))
    return profiling.box_stats(long, ["nsp", "feature"]).select(
        F.col("nsp").cast("int").alias("nsp"), "feature", "q1", "median", "q3",
        "lower_whisker", "upper_whisker", F.col("n_outliers").cast("bigint").alias("n_outliers"))


BOX_STATS_BY_CLASS_SQL = with_ctes(EXAMS_CTE, FEATURES_LONG_CTE) + f"""SELECT l.nsp, l.feature, any_value(q1) AS q1,
  any_value(med) AS median, any_value(q3) AS q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM long l JOIN (SELECT nsp, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS med,
  quantile_cont(value, 0.75) AS q3 FROM long WHERE value IS NOT NULL AND {LABELLED} GROUP BY nsp, feature) q
  ON l.nsp = q.nsp AND l.feature = q.feature
WHERE l.value IS NOT NULL AND l.{LABELLED}
GROUP BY l.nsp, l.feature"""


# ---------------------------------------------------------------- ranks and correlation

def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie-averaged rank of every non-null feature value among that feature's values."""
    long = _long(read_exams(spark, data_dir), ["segment_id"]).where(F.col("value").isNotNull())
    return ranking.with_average_rank(long, ["feature"], "value", "rank").select("segment_id", "feature", "value", "rank")


AVERAGE_RANK_SQL = with_ctes(EXAMS_CTE, FEATURES_LONG_CTE) + """SELECT segment_id, feature, value,
  (count(*) OVER (PARTITION BY feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
   - count(*) OVER (PARTITION BY feature, value)) + (count(*) OVER (PARTITION BY feature, value) + 1) / 2.0 AS rank
FROM long WHERE value IS NOT NULL"""


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered feature pair over pairwise-complete rows."""
    return correlation.pearson_matrix(read_exams(spark, data_dir), FEATURES)


def _pearson_pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    val = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({a}, {b})))"
    return (f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop({a}) FILTER (WHERE {both}) > 0 AND var_pop({b}) FILTER (WHERE {both}) > 0 "
            f"THEN {val} END AS r FROM exams")


PEARSON_MATRIX_SQL = with_ctes(EXAMS_CTE) + "\nUNION ALL\n".join(
    _pearson_pair_sql(a, b) for a in FEATURES for b in FEATURES)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rho of every ordered feature pair, ties averaged, pairwise-complete rows."""
    return correlation.spearman_matrix(read_exams(spark, data_dir), FEATURES)


def _avg_rank_sql(c: str) -> str:
    return f"(rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0)"


def _spearman_pair_sql(a: str, b: str, name_a: str, name_b: str, where: str = "") -> str:
    sub = (f"SELECT {_avg_rank_sql(a)} AS ra, {_avg_rank_sql(b)} AS rb FROM exams "
           f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL {where}")
    return (f"SELECT '{name_a}' AS feature_a, '{name_b}' AS feature_b, CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 "
            f"AND var_pop(rb) > 0 THEN greatest(-1.0, least(1.0, corr(ra, rb))) END AS rho FROM ({sub})")


SPEARMAN_MATRIX_SQL = with_ctes(EXAMS_CTE) + "\nUNION ALL\n".join(
    _spearman_pair_sql(a, b, a, b) for a in FEATURES for b in FEATURES)


def target_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rho of each feature with the ordinal label; position 1 is the largest rho."""
    df = read_exams(spark, data_dir).where(is_labelled())
    rho = correlation.spearman_pairs(df, [(f, presets.LABEL) for f in FEATURES])
    # one row per feature: the global order is over 17 rows
    return rho.select(F.col("a").alias("feature"), "rho",
                      F.row_number().over(Window.orderBy(F.desc_nulls_last("rho"), "a")).cast("int").alias("position"))


TARGET_SPEARMAN_SQL = with_ctes(EXAMS_CTE) + "SELECT feature, rho, row_number() OVER (ORDER BY rho DESC NULLS LAST, feature)::INT AS position FROM (\n" + "\nUNION ALL\n".join(
    _spearman_pair_sql(f, "nsp", f, "nsp", f"AND {LABELLED}").replace("feature_a", "feature", 1) for f in FEATURES) + ")"


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature tells about the label, in nats, by its values' neighbours; the most telling first."""
    rows = read_exams(spark, data_dir).where(is_labelled()).select(presets.ID, presets.LABEL, *presets.FEATURES)
    found = information.mutual_information(rows, presets.FEATURES, presets.LABEL, presets.ID)
    # one row per feature
    order = Window.orderBy(F.desc("mutual_information"), "feature")
    return found.withColumn("position", F.row_number().over(order)).orderBy("position")
