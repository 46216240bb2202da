"""Cleaning jobs over the exam segment table.

Each job takes (spark, data_dir) and reads ``exam_segments`` there; NaN is read
as NULL. Jobs that hand data on write versioned tables to the workspace (see
``tocoflow.sources.workspace``) and return the written table read back, which
also cuts the lineage for whatever runs next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.functions.columns import is_labelled
from tocoflow.operators import cleaning, profiling
from tocoflow.plans.exam_sql import EXAMS_CTE, LABELLED, with_ctes
from tocoflow.sources.reports import output_dir, save_report
from tocoflow.sources.tables import read_exams
from tocoflow.sources.workspace import read_current, write_versioned

FEATURES = presets.FEATURES
COPY_COLS = [c for c, _ in presets.EXAM_COLUMNS if c not in presets.LOAD_COLUMNS]
_COPY_PARTITION = ", ".join(COPY_COLS)


def duration():
    """Segment duration in seconds."""
    return F.col("end_s") - F.col("start_s")


# ---------------------------------------------------------------- duplicates

def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated copy of a segment after its first, with the first's id and the copy number."""
    return cleaning.duplicate_copies(read_exams(spark, data_dir))


DUPLICATE_ROWS_REPORT_SQL = with_ctes(EXAMS_CTE) + f"""SELECT segment_id, first_id, copy_no::INT AS copy_no FROM (
  SELECT segment_id, min(segment_id) OVER (PARTITION BY {_COPY_PARTITION}) AS first_id,
    row_number() OVER (PARTITION BY {_COPY_PARTITION} ORDER BY segment_id) AS copy_no FROM exams)
WHERE copy_no > 1"""


def deduplicate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first (lowest id) copy of each segment; reports how many rows went."""
    df = read_exams(spark, data_dir)
    save_report(cleaning.copy_counts(df), "deduplicate_segments", "rows_removed", data_dir)
    return cleaning.deduplicate(df)


DEDUPLICATE_SEGMENTS_SQL = with_ctes(EXAMS_CTE) + f"""SELECT * FROM exams
QUALIFY row_number() OVER (PARTITION BY {_COPY_PARTITION} ORDER BY segment_id) = 1"""


# ---------------------------------------------------------------- duration rule

def class_retention(df: DataFrame, keep: "F.Column", classes: int = 3) -> DataFrame:
    """Per labelled class: rows before and after a filter, and the balanced weight of the kept rows."""
    g = df.where(is_labelled()).groupBy("nsp").agg(
        F.count(F.lit(1)).alias("n_original"), F.count_if(F.coalesce(keep, F.lit(False))).alias("n_kept"))
    # one row per class: the window spans at most three rows
    total = F.sum("n_kept").over(Window.partitionBy())
    return g.select("nsp", "n_original", (F.col("n_original") - F.col("n_kept")).alias("n_removed"), "n_kept",
                    F.when(F.col("n_kept") > 0, total / (F.lit(classes) * F.col("n_kept"))).alias("weight"))


def class_retention_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: segments before and after the ten-minute rule, and the class weight of the kept rows."""
    return class_retention(read_exams(spark, data_dir), duration() > presets.MIN_DURATION_S)


CLASS_RETENTION_DURATION_SQL = with_ctes(EXAMS_CTE) + f"""SELECT nsp, n_original, n_original - n_kept AS n_removed, n_kept,
  CASE WHEN n_kept > 0 THEN sum(n_kept) OVER () / (3.0 * n_kept) END AS weight
FROM (SELECT nsp, count(*) AS n_original, count(*) FILTER (WHERE end_s - start_s > 600) AS n_kept
      FROM exams WHERE {LABELLED} GROUP BY nsp)"""


def short_exam_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments shorter than ten minutes, negative durations included."""
    return (read_exams(spark, data_dir).where(duration() < presets.MIN_DURATION_S)
            .select("segment_id", "file_name", duration().alias("duration_s")))


SHORT_EXAM_LIST_SQL = with_ctes(EXAMS_CTE) + """SELECT segment_id, file_name, end_s - start_s AS duration_s
FROM exams WHERE end_s - start_s < 600"""


# ---------------------------------------------------------------- row filters and subsets

def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with the label and all 17 features present."""
    return read_exams(spark, data_dir).select("segment_id", "nsp", *FEATURES).dropna("any", subset=["nsp", *FEATURES])


DROP_INCOMPLETE_ROWS_SQL = with_ctes(EXAMS_CTE) + f"""SELECT segment_id, nsp, {", ".join(FEATURES)} FROM exams
WHERE nsp IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}"""


def class_subset(spark: SparkSession, data_dir: str, value: int = 3) -> DataFrame:
    """All segments of one class (default: Pathologic)."""
    return read_exams(spark, data_dir).where(F.col("nsp") == value)


CLASS_SUBSET_SQL = with_ctes(EXAMS_CTE) + "SELECT * FROM exams WHERE nsp = 3"


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels 1..3 as training codes 0..2 and as names."""
    df = read_exams(spark, data_dir).where(is_labelled())
    return df.select("segment_id", "nsp", cleaning.label_code(F.col("nsp")).alias("code"),
                     cleaning.name_labels(F.col("nsp"), default=None).alias("name"))


LABEL_CODES_SQL = with_ctes(EXAMS_CTE) + f"""SELECT segment_id, nsp, (nsp - 1)::INT AS code,
  CASE nsp WHEN 1 THEN 'Normal' WHEN 2 THEN 'Suspect' WHEN 3 THEN 'Pathologic' END AS name
FROM exams WHERE {LABELLED}"""


def label_indexer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct labels mapped to 0..K-1."""
    labels = read_exams(spark, data_dir).where(is_labelled()).select("nsp").distinct()
    # after distinct there are at most K rows, so a global window is cheap
    return labels.select("nsp", (F.row_number().over(Window.orderBy("nsp")) - 1).cast("int").alias("index"))


LABEL_INDEXER_SQL = with_ctes(EXAMS_CTE) + f"""SELECT nsp, (row_number() OVER (ORDER BY nsp) - 1)::INT AS index
FROM (SELECT DISTINCT nsp FROM exams WHERE {LABELLED})"""


# ---------------------------------------------------------------- gaps, ranges, capping, imputation

def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature gaps filled from the previous segment of the same file, then leading gaps from the next."""
    df = read_exams(spark, data_dir).select("segment_id", "file_name", "start_s", "nsp", *FEATURES)
    filled = cleaning.fill_forward_backward(df, "file_name", "start_s", "segment_id", FEATURES)
    return filled.select("segment_id", "nsp", *FEATURES)


_FFILL_WINDOW = "PARTITION BY file_name ORDER BY start_s ASC NULLS LAST, segment_id"
FILL_FORWARD_BACKWARD_SQL = with_ctes(EXAMS_CTE) + "SELECT segment_id, nsp, " + ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    f"first_value({c} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in FEATURES) + f"\nFROM exams WINDOW w AS ({_FFILL_WINDOW})"


_BOUND_COLS = ["lb", "ac", "fm", "uc", "astv", "mstv", "mltv", "dl", "ds", "dp", "width", "mode", "mean", "median",
               "variance", "tendency", "min", "max", "nmax", "nzeros"]


def apply_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside their plausible physiological range become NULL; rows stay."""
    return cleaning.apply_bounds(read_exams(spark, data_dir)).select("segment_id", *_BOUND_COLS)


def _bound_sql(c: str) -> str:
    lo, hi = presets.BOUNDS[c]
    return f"CASE WHEN {c} BETWEEN {lo} AND {hi} THEN {c} END AS {c}"


APPLY_BOUNDS_SQL = with_ctes(EXAMS_CTE) + "SELECT segment_id, " + ", ".join(
    _bound_sql(c) for c in _BOUND_COLS) + " FROM exams"


def winsorize_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature with at least 20 values capped to its 1.5 IQR fences; nulls stay."""
    df = read_exams(spark, data_dir).select("segment_id", *FEATURES)
    return cleaning.winsorize(df, FEATURES, 1.5, 20)


def _clip_sql(c: str, src: str = "", min_count: int = 20, cast: str | None = None) -> str:
    lo = f"{c}_q1 - 1.5 * ({c}_q3 - {c}_q1)"
    hi = f"{c}_q3 + 1.5 * ({c}_q3 - {c}_q1)"
    clipped = f"least(greatest({src}{c}, {lo}), {hi})"
    if cast:
        clipped = f"CAST(trunc({clipped}) AS {cast})"
    return f"CASE WHEN {src}{c} IS NULL THEN NULL WHEN {c}_n >= {min_count} THEN {clipped} ELSE {src}{c} END AS {c}"


def _quartile_stats_sql(cols: list[str], table: str) -> str:
    return "stats AS (SELECT " + ", ".join(
        f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3, count({c}) AS {c}_n"
        for c in cols) + f" FROM {table})"


WINSORIZE_IQR_SQL = with_ctes(EXAMS_CTE, _quartile_stats_sql(FEATURES, "exams")) + "SELECT segment_id, " + ", ".join(
    _clip_sql(c, "e.") for c in FEATURES) + " FROM exams e, stats"


def fill_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feature gaps filled with whole-table medians; tendency gaps with its mode."""
    df = read_exams(spark, data_dir).select("segment_id", *FEATURES)
    numeric = [c for c in FEATURES if c != "tendency"]
    fills = dict(cleaning.medians(df, numeric))
    fills["tendency"] = cleaning.mode_of(df, "tendency")
    return cleaning.fill_values(df, fills)


FILL_MEDIAN_MODE_SQL = with_ctes(EXAMS_CTE, "med AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.5) AS {c}_m" for c in FEATURES if c != "tendency") + " FROM exams)",
    "md AS (SELECT tendency AS tendency_m FROM exams WHERE tendency IS NOT NULL GROUP BY tendency "
    "ORDER BY count(*) DESC, tendency LIMIT 1)") + "SELECT segment_id, " + ", ".join(
    f"coalesce(e.{c}, {c}_m) AS {c}" for c in FEATURES) + " FROM exams e, med, md"


# ---------------------------------------------------------------- training table

TRAINING_DROP = presets.METADATA + ["dr"] + presets.LEAKAGE


def training_rows(df: DataFrame, min_duration: float = presets.MIN_DURATION_S) -> DataFrame:
    """Labelled rows longer than the duration rule, as segment_id, nsp and the 17 features."""
    return (df.where(is_labelled() & (duration() > min_duration))
            .select("segment_id", "nsp", *FEATURES))


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled segments longer than ten minutes, without metadata or leaking columns, written for training.

    Reports null counts of the labelled rows, the number of repeated segments and
    the rows each class keeps and loses under the duration rule. A rerun writes a
    new version that replaces the earlier one for readers.
    """
    df = read_exams(spark, data_dir)
    labelled = df.where(is_labelled())
    save_report(profiling.null_counts(labelled, only_affected=False), "prepare_training_table", "null_counts", data_dir)
    save_report(cleaning.copy_counts(df).select(F.col("n_removed").alias("n_repeated")),
                "prepare_training_table", "repeated_segments", data_dir)
    save_report(class_retention(df, duration() > presets.MIN_DURATION_S), "prepare_training_table",
                "duration_rule", data_dir)
    base = output_dir(spark, data_dir, "training_table")
    write_versioned(training_rows(df), base)
    return read_current(spark, base)


PREPARE_TRAINING_TABLE_SQL = with_ctes(EXAMS_CTE) + f"""SELECT segment_id, nsp, {", ".join(FEATURES)} FROM exams
WHERE {LABELLED} AND end_s - start_s > 600"""


# ---------------------------------------------------------------- robust cleaning

def distinct_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam segments with named labels and without copies, written once for all the steps that read them."""
    named = read_exams(spark, data_dir).withColumn("nsp", cleaning.name_labels(F.col("nsp")))
    return spark.read.schema(named.schema).parquet(
        write_versioned(cleaning.deduplicate(named), output_dir(spark, data_dir, "distinct_exams")))


def robust_model_view(kept: DataFrame, k: float = 1.5, min_count: int = 20) -> DataFrame:
    """``distinct_exams`` with impossible values nulled and outliers capped; nulls kept.

    Columns that end up entirely NULL are dropped.
    """
    bounded = cleaning.apply_bounds(kept)
    numeric = [f.name for f in bounded.schema.fields
               if profiling.is_numeric_type(f.dataType) and f.name not in (presets.ID, presets.LABEL)]
    capped = cleaning.winsorize(bounded, numeric, k, min_count)
    counts = capped.agg(*[F.count(F.col(c)).alias(c) for c in capped.columns]).collect()[0]
    return capped.select(*[c for c in capped.columns if counts[c] > 0])


def robust_clean_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model view of the robust cleaning, written with its nulls kept for later imputation."""
    kept = distinct_exams(spark, data_dir)
    removed = read_exams(spark, data_dir).count() - kept.count()
    save_report(spark.createDataFrame([(removed,)], "n_removed_repeats long"), "robust_clean_exams", "repeats_removed", data_dir)
    save_report(cleaning.bound_violations(kept), "robust_clean_exams", "values_nulled_by_range", data_dir)
    base = output_dir(spark, data_dir, "robust_model_view")
    write_versioned(robust_model_view(kept), base)
    return read_current(spark, base)


_NUMERIC_EXAM = [c for c, t in presets.EXAM_COLUMNS if t in ("double", "int", "bigint") and c not in ("segment_id", "nsp")]
_INT_EXAM = {c for c, t in presets.EXAM_COLUMNS if t == "int"}

_ROBUST_CTES = [
    EXAMS_CTE,
    "named AS (SELECT * REPLACE (CASE nsp WHEN 1 THEN 'Normal' WHEN 2 THEN 'Suspect' WHEN 3 THEN 'Pathologic' "
    "ELSE 'Unknown' END AS nsp) FROM exams)",
    f"kept AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY {_COPY_PARTITION} ORDER BY segment_id) = 1)",
    "bounded AS (SELECT * REPLACE (" + ", ".join(_bound_sql(c) for c in presets.BOUNDS) + ") FROM kept)",
    _quartile_stats_sql(_NUMERIC_EXAM, "bounded"),
    "robust AS (SELECT b.* REPLACE (" + ", ".join(
        _clip_sql(c, "b.", cast="INTEGER" if c in _INT_EXAM else None) for c in _NUMERIC_EXAM)
    + ") FROM bounded b, stats)",
]

ROBUST_CLEAN_EXAMS_SQL = with_ctes(*_ROBUST_CTES) + "SELECT * FROM robust"


def robust_imputed_export(model_view: DataFrame, max_levels: int = 20) -> DataFrame:
    """Numeric NULLs to column medians; NULLs of text columns with few levels (not the label) to their mode."""
    numeric = [f.name for f in model_view.schema.fields
               if profiling.is_numeric_type(f.dataType) and f.name != presets.ID]
    text = [f.name for f in model_view.schema.fields
            if f.dataType.simpleString() == "string" and f.name != presets.LABEL]
    fills: dict[str, object] = dict(cleaning.medians(model_view, numeric))
    if text:
        levels = model_view.agg(*[F.count_distinct(c).alias(c) for c in text]).collect()[0]
        for c in text:
            if levels[c] <= max_levels:
                m = cleaning.mode_of(model_view, c)
                fills[c] = m if m is not None else "Unknown"
    return cleaning.fill_values(model_view, fills)


def robust_clean_imputed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export view: the model view with gaps imputed, written as CSV and Parquet for hand-off."""
    view = robust_model_view(distinct_exams(spark, data_dir))
    export = robust_imputed_export(view)
    base = output_dir(spark, data_dir, "robust_export")
    path = write_versioned(export, base + "/parquet")
    written = spark.read.parquet(path)
    write_versioned(written, base + "/csv", "csv", header="true")
    save_report(profiling.top_missing(written, 10), "robust_clean_imputed_export", "top_missing", data_dir)
    dist = written.groupBy("nsp").agg(F.count(F.lit(1)).alias("n"))
    save_report(dist.select("nsp", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share")),
                "robust_clean_imputed_export", "class_distribution", data_dir)
    return written


_TEXT_EXAM = [c for c, t in presets.EXAM_COLUMNS if t == "string"]
ROBUST_CLEAN_IMPUTED_EXPORT_SQL = with_ctes(
    *_ROBUST_CTES,
    "med AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS {c}_m" for c in _NUMERIC_EXAM) + " FROM robust)",
    *[f"lv_{c} AS (SELECT count(DISTINCT {c}) AS n, (SELECT {c} FROM robust WHERE {c} IS NOT NULL GROUP BY {c} "
      f"ORDER BY count(*) DESC, {c} LIMIT 1) AS m FROM robust)" for c in _TEXT_EXAM],
) + "SELECT r.* REPLACE (" + ", ".join(
    [f"coalesce(r.{c}, {'trunc(' if c in _INT_EXAM else ''}{c}_m{')::INTEGER' if c in _INT_EXAM else ''}) AS {c}"
     for c in _NUMERIC_EXAM]
    + [f"CASE WHEN lv_{c}.n <= 20 THEN coalesce(r.{c}, lv_{c}.m, 'Unknown') ELSE r.{c} END AS {c}" for c in _TEXT_EXAM]
) + ") FROM robust r, med, " + ", ".join(f"lv_{c}" for c in _TEXT_EXAM)
