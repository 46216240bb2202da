"""Streams against reference SQL, in one go and stopped between files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from tocoflow import presets
from tocoflow.sources.tables import read_table
from tocoflow.sources.workspace import read_json_if_written
from tocoflow.streaming import exam_stream as s
from tocoflow.streaming.batches import BatchTable

JOBS = [(s.ingest_exam_segments, s.INGEST_EXAM_SEGMENTS_SQL, ["segment_id"]),
        (s.stream_daily_class_counts, s.STREAM_DAILY_CLASS_COUNTS_SQL, ["day", "nsp"])]


def same(got, data, sql, keys):
    dates = [c for c, kind in got.dtypes if kind in ("date", "timestamp")]
    got = got.withColumns({c: F.col(c).cast("date").cast("string") for c in dates})
    assert_same(got, duck(data, f"SELECT * REPLACE ({', '.join(f'{c}::DATE::VARCHAR AS {c}' for c in dates)}) FROM ({sql})"), keys)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql, keys", JOBS, ids=lambda x: getattr(x, "__name__", None))
def test_matches_sql_and_reruns_agree(spark, request, folder, job, sql, keys):
    data = request.getfixturevalue(folder)
    same(job(spark, data), data, sql, keys)
    same(job(spark, data), data, sql, keys)


@pytest.mark.parametrize("job, sql, keys", JOBS, ids=lambda x: getattr(x, "__name__", None))
def test_stopped_and_restarted(spark, small_dir, tmp_path, job, sql, keys):
    exams = read_table(spark, small_dir, "exam_segments")
    edges = exams.select(F.unix_micros("received_at").cast("double").alias("t")).approxQuantile("t", [0.3, 0.6], 0.0)
    part = sum((F.unix_micros("received_at") > e).cast("int") for e in edges)
    for i in range(3):
        exams.where(part == i).coalesce(1).write.mode("append").parquet(os.path.join(tmp_path, "exam_segments.parquet"))
        found = job(spark, str(tmp_path))
    same(found, small_dir, sql, keys)


def test_quarantine_names_the_reason(spark, small_dir):
    s.ingest_exam_segments(spark, small_dir)
    _, quarantine = s.ingest_tables(spark, small_dir)
    found = {r["reason"]: r["count"] for r in quarantine.read(spark).groupBy("reason").count().collect()}
    want = duck(small_dir, """SELECT count(*) FILTER (nsp NOT IN (1, 2, 3)) AS label,
      count(*) FILTER (coalesce(nsp IN (1, 2, 3), true) AND end_s < start_s AND NOT isnan(end_s)) AS ends FROM exam_segments""")
    assert (found.get("unknown label", 0), found.get("ends before it starts", 0)) == (want["label"][0], want["ends"][0])


def test_tasks_share_the_file_of_a_load_date(spark, tmp_path):
    own = {"segment_id": F.col("id"), "start_s": F.col("id").cast("double"),
           "received_at": F.timestamp_seconds((F.col("id") % 3) * 86400), "recorded_at": F.timestamp_seconds(F.lit(0))}
    data = str(tmp_path)
    spark.range(400).select(*[own.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in presets.EXAM_COLUMNS]).write.parquet(
        f"{data}/exam_segments.parquet")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        assert s.ingest_exam_segments(spark, data).count() == 400
    finally:
        spark.conf.unset(key)
    segments, _ = s.ingest_tables(spark, data)
    assert segments.read(spark).select(F.input_file_name()).distinct().count() == 3


def test_repeated_batch_replaces_its_first_attempt(spark, tmp_path):
    table = BatchTable(str(tmp_path), spark.range(1).schema)
    assert table.read(spark).count() == 0
    for batch_id, rows in [(0, 2), (1, 5), (1, 3)]:
        table.write(spark.range(rows), batch_id)
    assert table.read(spark).count() == 5 and table.before(spark, 1).count() == 2 and table.newest(spark).count() == 3


def test_only_a_missing_path_counts_as_nothing_written(spark, tmp_path):
    assert read_json_if_written(spark, str(tmp_path / "none"), "a int") is None
    with pytest.raises(Exception, match="nostore"):
        read_json_if_written(spark, "nostore://bucket/manifest", "a int")
