"""Watching the exam table over time: load quality, class balance, exam files and feature drift.

Dates are UTC whatever the session's time zone. Each job reduces the rows to one record per
date, month or file before anything else happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocoflow import presets
from tocoflow.functions.columns import is_labelled, utc_date
from tocoflow.operators import cleaning
from tocoflow.plans.exam_cleaning import COPY_COLS
from tocoflow.plans.exam_sql import EXAMS_CTE, LABELLED, with_ctes
from tocoflow.sources.tables import read_exams

FEATURES = presets.FEATURES


def class_share_by_exam_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of recording and class: labelled segments and their share, to see the class balance move."""
    months = (read_exams(spark, data_dir).where(is_labelled())
              .groupBy(F.trunc(utc_date("recorded_at"), "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("total"),
                   *[F.count_if(F.col("nsp") == c).alias(f"n{c}") for c in presets.LABEL_CODES]))
    classes = F.array(*[F.struct(F.lit(c).alias("nsp"), F.col(f"n{c}").alias("n")) for c in presets.LABEL_CODES])
    return (months.select("month", "total", F.explode(classes).alias("c"))
            .select("month", "c.nsp", "c.n", (F.col("c.n") / F.col("total")).alias("share")))


CLASS_SHARE_BY_EXAM_MONTH_SQL = with_ctes(
    EXAMS_CTE, f"lab AS (SELECT date_trunc('month', recorded_at)::DATE AS month, nsp FROM exams WHERE {LABELLED})") + """SELECT
  m.month, c.nsp::INT AS nsp, count(l.nsp) AS n, count(l.nsp) / m.total AS share
FROM (SELECT month, count(*) AS total FROM lab GROUP BY month) m CROSS JOIN (VALUES (1), (2), (3)) c(nsp)
LEFT JOIN lab l ON l.month = m.month AND l.nsp = c.nsp GROUP BY m.month, c.nsp, m.total"""


def file_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exam file: segments, labelled share and total duration; rows without a file name form one row."""
    length = F.col("end_s") - F.col("start_s")
    files = read_exams(spark, data_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_segments"), F.count_if(is_labelled()).alias("n_labelled"),
        F.sum(F.when(length >= 0, length)).alias("duration_s"))
    return files.select("file_name", "n_segments", "n_labelled",
                        (F.col("n_labelled") / F.col("n_segments")).alias("labelled_share"), "duration_s")


FILE_LEVEL_SUMMARY_SQL = with_ctes(EXAMS_CTE) + f"""SELECT file_name, count(*) AS n_segments,
  count(*) FILTER (WHERE {LABELLED}) AS n_labelled, count(*) FILTER (WHERE {LABELLED}) / count(*) AS labelled_share,
  sum(end_s - start_s) FILTER (WHERE end_s >= start_s) AS duration_s FROM exams GROUP BY file_name"""


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: rows, and how many lack a label or a feature, repeat, are short or out of range.

    A date's repeats are its rows less the first copies loaded that day, so no row is joined to its group.
    """
    exams = read_exams(spark, data_dir)
    outside = [~F.col(c).between(lo, hi) for c, (lo, hi) in presets.BOUNDS.items()]
    days = exams.groupBy(utc_date("received_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.coalesce(is_labelled(), F.lit(False))).alias("n_unlabelled"),
        F.count_if(F.array_contains(F.array(*[F.col(c).isNull() for c in FEATURES]), True)).alias("n_incomplete"),
        F.count_if(F.col("end_s") - F.col("start_s") < presets.MIN_DURATION_S).alias("n_short"),
        F.count_if(F.array_contains(F.array(*[F.coalesce(o, F.lit(False)) for o in outside]), True)).alias("n_out_of_range"))
    firsts = (cleaning.deduplicate(exams).groupBy(utc_date("received_at").alias("load_date"))
              .agg(F.count(F.lit(1)).alias("n_first")))
    return days.join(firsts, "load_date", "left").select(
        "load_date", "n_rows", "n_unlabelled", "n_incomplete",
        (F.col("n_rows") - F.coalesce("n_first", F.lit(0))).alias("n_repeats"), "n_short", "n_out_of_range")


LOAD_QUALITY_REPORT_SQL = with_ctes(
    EXAMS_CTE, f"""numbered AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(COPY_COLS)} ORDER BY segment_id) AS copy
  FROM exams)""") + f"""SELECT received_at::DATE AS load_date, count(*) AS n_rows,
  count(*) FILTER (WHERE nsp IS NULL OR nsp NOT IN (1, 2, 3)) AS n_unlabelled,
  count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in FEATURES)}) AS n_incomplete,
  count(*) FILTER (WHERE copy > 1) AS n_repeats, count(*) FILTER (WHERE end_s - start_s < 600) AS n_short,
  count(*) FILTER (WHERE {" OR ".join(f"{c} NOT BETWEEN {lo} AND {hi}" for c, (lo, hi) in presets.BOUNDS.items())})
    AS n_out_of_range FROM numbered GROUP BY load_date"""


#: Entries of a quantile sketch: its rank error stays well below one percent.
SKETCH_SIZE = 1600
DRIFT_QUANTILES = [0.25, 0.5, 0.75]


def feature_drift_by_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date and feature: quartiles of the day, of all earlier loads, and their difference.

    Each day is reduced to one mergeable quantile sketch per feature; the earlier loads are the
    merged sketches of the days before, so the rows are read once however long the history.
    """
    days = read_exams(spark, data_dir).groupBy(utc_date("received_at").alias("load_date")).agg(
        *[F.struct(F.count(c).alias("n"), F.expr(f"kll_sketch_agg_double(cast({c} AS double), {SKETCH_SIZE})").alias("sketch"))
          .alias(c) for c in FEATURES])
    long = days.select("load_date", F.explode(F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(f"{c}.n").alias("n_day"), F.col(f"{c}.sketch").alias("day"))
          for c in FEATURES])).alias("f")).select("load_date", "f.*")
    # one row per load date in each partition
    before = Window.partitionBy("feature").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    both = long.withColumns({
        "n_before": F.coalesce(F.sum("n_day").over(before), F.lit(0)),
        "earlier": F.expr(f"kll_merge_agg_double(day, {SKETCH_SIZE})").over(before)})

    ranks = "array({})".format(", ".join(f"{p}D" for p in DRIFT_QUANTILES))

    def quantiles(n: str, sketch: str) -> Column:
        return F.when(F.col(n) > 0, F.expr(f"kll_sketch_get_quantile_double({sketch}, {ranks})"))

    wide = both.select("load_date", "feature", "n_day", "n_before", quantiles("n_day", "day").alias("q_day"),
                       quantiles("n_before", "earlier").alias("q_before"))
    each = F.array(*[F.struct(F.lit(p).alias("p"), F.col("q_day")[i].alias("value_day"),
                              F.col("q_before")[i].alias("value_before")) for i, p in enumerate(DRIFT_QUANTILES)])
    return (wide.select("load_date", "feature", "n_day", "n_before", F.explode(each).alias("q"))
            .select("load_date", "feature", "q.p", "n_day", "n_before", "q.value_day", "q.value_before",
                    (F.col("q.value_day") - F.col("q.value_before")).alias("shift")))
