"""Exam segments as a stream: a clean segment table and running counts per day and class.

Both jobs take in what has arrived since their last run and stop. Files must arrive in
the order in which their segments were received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tocoflow import presets
from tocoflow.functions.columns import is_labelled, nans_to_nulls, utc_date
from tocoflow.operators.cleaning import copy_columns
from tocoflow.plans.exam_sql import EXAMS_CTE, LABELLED, with_ctes
from tocoflow.sources.tables import read_table, table_path
from tocoflow.sources.workspace import dataset_tag, workspace
from tocoflow.streaming.batches import BatchTable, drain

#: Files that one micro-batch takes in at most; the rest follow in the next batches.
FILES_PER_BATCH = 1000

#: A segment received later than this after its recording is late.
LATE_AFTER = "INTERVAL 48 HOURS"


def segment_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """exam_segments, a folder of Parquet files or a single one, as a stream."""
    schema = read_table(spark, data_dir, "exam_segments").schema
    # as a pattern, since Spark streams a plain path only if it is a folder
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(table_path(data_dir, "{exam_segments}")))


def content_key(df: DataFrame) -> Column:
    """SHA-256 of all columns but those of the load: equal for re-entries of a segment, nulls being equal."""
    def text(name: str) -> Column:
        kind = df.schema[name].dataType
        if isinstance(kind, T.TimestampType):  # as text, an hour would repeat when summer time ends
            return F.unix_micros(name).cast("string")
        if isinstance(kind, (T.DoubleType, T.FloatType)):  # -0.0 equals 0.0 but reads differently
            return (F.col(name) + F.lit(0.0)).cast("string")
        return F.col(name).cast("string")

    # a null leaves its name out of the JSON text, so it differs from every value
    return F.unhex(F.sha2(F.to_json(F.struct(*[text(c).alias(c) for c in copy_columns(df)])), 256))


def invalid_reason() -> Column:
    """Why a row cannot enter the segment table; null for valid rows."""
    return (F.when(F.col(presets.LABEL).isNotNull() & ~is_labelled(), "unknown label")
            .when(F.col("end_s") < F.col("start_s"), "ends before it starts"))


def ingest_tables(spark: SparkSession, data_dir: str) -> tuple[BatchTable, BatchTable]:
    """The segment table and the quarantine that ``ingest_exam_segments`` fills."""
    base = workspace(spark, dataset_tag(data_dir), "segment_stream")
    columns = read_table(spark, data_dir, "exam_segments").schema.fields
    dated = [*columns, T.StructField("load_date", T.DateType())]
    return (BatchTable(f"{base}/segments", T.StructType([*dated, T.StructField("content_key", T.BinaryType())])),
            BatchTable(f"{base}/quarantine", T.StructType([*dated, T.StructField("reason", T.StringType())])))


def ingest_exam_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads newly arrived segments into a table partitioned by load date and returns that table.

    Rows with an unknown label or an end before their start go to the quarantine with
    the reason. A row that repeats an earlier-received one in all but its load columns
    is skipped. Each batch is compared with earlier ones by a 32-byte key only.
    """
    segments, quarantine = ingest_tables(spark, data_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = nans_to_nulls(batch)
        rows = rows.withColumns({"content_key": content_key(rows), "load_date": utc_date("received_at"),
                                 "reason": invalid_reason()})
        quarantine.write(rows.where(F.col("reason").isNotNull()), batch_id)
        # each task drops the copies that it holds before rows are moved
        order = Window.partitionBy("content_key").orderBy("received_at", presets.ID)
        first = rows.where(F.col("reason").isNull()).withColumn("_copy", F.row_number().over(order)).where("_copy = 1")
        known = segments.before(batch.sparkSession, batch_id).select("content_key")
        # rows of one date go to few tasks, or every task would write a file for every date
        segments.write(first.join(known, "content_key", "left_anti").hint("rebalance", "load_date"), batch_id, ("load_date",))

    drain(segment_source(spark, data_dir), load, f"{segments.base}-progress")
    return segments.read(spark).select("segment_id", "file_name", "nsp", "lb", "start_s", "end_s", "recorded_at",
                                       "received_at", "load_date")



_COPY_KEYS = ", ".join(c for c, _ in presets.EXAM_COLUMNS if c not in presets.LOAD_COLUMNS)
INGEST_EXAM_SEGMENTS_SQL = with_ctes(EXAMS_CTE) + f"""SELECT segment_id, file_name, nsp::INT AS nsp, lb, start_s, end_s,
  recorded_at, received_at, received_at::DATE AS load_date
FROM exams WHERE (nsp IS NULL OR {LABELLED}) AND coalesce(end_s >= start_s, true)
QUALIFY row_number() OVER (PARTITION BY {_COPY_KEYS} ORDER BY received_at, segment_id) = 1"""

_FIRST = (T.StructType().add("content_key", T.BinaryType()).add("segment_id", T.LongType()).add("day", T.DateType())
          .add("nsp", T.IntegerType()).add("late", T.BooleanType()).add("replaced_late", T.BooleanType()))
_COUNTS = (T.StructType().add("day", T.DateType()).add("nsp", T.IntegerType())
           .add("n_segments", T.LongType()).add("n_late", T.LongType()))


def stream_daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, nsp, n_segments, n_late): labelled segments per day of recording, late ones counted apart.

    Copies of a segment count once, as the copy with the lowest id. Every batch writes
    the counts as they stand after it: where a copy with a lower id arrives later, it
    takes the place of the one counted before.
    """
    base = workspace(spark, dataset_tag(data_dir), "daily_counts")
    firsts, counts = BatchTable(f"{base}/firsts", _FIRST), BatchTable(f"{base}/counts", _COUNTS)

    def count(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = nans_to_nulls(batch)
        late = F.col("received_at") > F.col("recorded_at") + F.expr(LATE_AFTER)
        new = (rows.where(is_labelled()).select(content_key(rows).alias("content_key"), presets.ID, late.alias("late"),
                                                utc_date("recorded_at").alias("day"), F.col("nsp").cast("int").alias("nsp"))
               .groupBy("content_key", "day", "nsp")
               .agg(F.min_by("late", presets.ID).alias("late"), F.min(presets.ID).alias(presets.ID)))
        known = firsts.before(session, batch_id).groupBy("content_key").agg(
            F.min(presets.ID).alias("known_id"), F.min_by("late", presets.ID).alias("replaced_late"))
        firsts.write(new.join(known, "content_key", "left")
                     .where(F.col("known_id").isNull() | (F.col(presets.ID) < F.col("known_id"))), batch_id)
        one = lambda condition: F.coalesce(condition.cast("long"), F.lit(0))
        changes = firsts.newest(session).select(
            "day", "nsp", (one(~F.col("late")) - one(~F.col("replaced_late"))).alias("n_segments"),
            (one(F.col("late")) - one(F.col("replaced_late"))).alias("n_late"))
        counts.write(counts.newest(session, before=batch_id).unionByName(changes).groupBy("day", "nsp")
                     .agg(F.sum("n_segments").alias("n_segments"), F.sum("n_late").alias("n_late")), batch_id)

    drain(segment_source(spark, data_dir), count, f"{base}/progress")
    return counts.newest(spark)


STREAM_DAILY_CLASS_COUNTS_SQL = with_ctes(EXAMS_CTE, f"""firsts AS (SELECT recorded_at::DATE AS day, nsp::INT AS nsp,
  received_at > recorded_at + INTERVAL 48 HOURS AS late FROM exams WHERE {LABELLED}
  QUALIFY row_number() OVER (PARTITION BY {_COPY_KEYS} ORDER BY segment_id) = 1)""") + """SELECT day, nsp,
  count(*) FILTER (NOT late) AS n_segments, count(*) FILTER (late) AS n_late FROM firsts GROUP BY day, nsp"""
