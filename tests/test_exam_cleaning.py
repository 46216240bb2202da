"""Cleaning jobs against their reference SQL, plus the fill and dedup edge cases."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from tocoflow.operators import cleaning
from tocoflow.plans import exam_cleaning as ec

CASES = [
    (ec.duplicate_rows_report, ec.DUPLICATE_ROWS_REPORT_SQL, ["segment_id"]),
    (ec.deduplicate_segments, ec.DEDUPLICATE_SEGMENTS_SQL, ["segment_id"]),
    (ec.class_retention_duration, ec.CLASS_RETENTION_DURATION_SQL, ["nsp"]),
    (ec.short_exam_list, ec.SHORT_EXAM_LIST_SQL, ["segment_id"]),
    (ec.drop_incomplete_rows, ec.DROP_INCOMPLETE_ROWS_SQL, ["segment_id"]),
    (ec.class_subset, ec.CLASS_SUBSET_SQL, ["segment_id"]),
    (ec.label_codes, ec.LABEL_CODES_SQL, ["segment_id"]),
    (ec.label_indexer, ec.LABEL_INDEXER_SQL, ["nsp"]),
    (ec.fill_forward_backward, ec.FILL_FORWARD_BACKWARD_SQL, ["segment_id"]),
    (ec.apply_bounds, ec.APPLY_BOUNDS_SQL, ["segment_id"]),
    (ec.winsorize_iqr, ec.WINSORIZE_IQR_SQL, ["segment_id"]),
    (ec.fill_median_mode, ec.FILL_MEDIAN_MODE_SQL, ["segment_id"]),
    (ec.prepare_training_table, ec.PREPARE_TRAINING_TABLE_SQL, ["segment_id"]),
    (ec.robust_clean_exams, ec.ROBUST_CLEAN_EXAMS_SQL, ["segment_id"]),
    (ec.robust_clean_imputed_export, ec.ROBUST_CLEAN_IMPUTED_EXPORT_SQL, ["segment_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql), keys, tol=1e-9)


def test_fill_forward_backward_example(spark):
    df = spark.createDataFrame([(i, "f", float(i), v) for i, v in enumerate([None, 1.0, None, 3.0, None])],
                               "id long, g string, t double, x double")
    out = cleaning.fill_forward_backward(df, "g", "t", "id", ["x"], buckets=2).orderBy("id").toPandas()
    assert out["x"].tolist() == [1.0, 1.0, 1.0, 3.0, 3.0]


def test_fill_forward_backward_spans_chunks(spark):
    # one hot group spread over many chunks, with NULL order values ordered by id at the end
    rows = [(i, "hot", float(i % 50) if i % 7 else None, float(i) if i % 3 == 0 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, g string, t double, x double")
    got = {r["id"]: r["x"] for r in cleaning.fill_forward_backward(df, "g", "t", "id", ["x"], buckets=8).collect()}
    ordered = sorted(rows, key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[0]))
    last, expect = None, {}
    for r in ordered:
        last = r[3] if r[3] is not None else last
        expect[r[0]] = last
    first_value = next(r[3] for r in ordered if r[3] is not None)
    expect = {k: (v if v is not None else first_value) for k, v in expect.items()}
    assert got == expect


def test_filling_a_large_group_never_looks_ahead_of_each_row(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "FILL_ROWS", 100, raising=False)
    # one large group and small ones; the first value of the large one comes in its third chunk
    rows = [(i, "large" if i < 350 else f"s{i % 20}", float(i), float(i) if i % 5 == 0 and i not in range(230) else None) for i in range(450)]
    out = cleaning.fill_forward_backward(spark.createDataFrame(rows, "id long, g string, t double, x double"), "g", "t", "id", ["x"])
    # a frame from the row to the end is read again for every row
    assert "currentrow$(), unboundedfollowing$()" not in out._jdf.queryExecution().analyzed().toString().lower()
    got = {r["id"]: r["x"] for r in out.collect()}
    for group in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == group]
        last = next((r[3] for r in own if r[3] is not None), None)
        for i, _, _, x in own:
            last = last if x is None else x
            assert got[i] == last


def test_dedup_is_idempotent(spark, odd_dir):
    df = ec.read_exams(spark, odd_dir)
    once = cleaning.deduplicate(df)
    assert cleaning.deduplicate(once).count() == once.count()


def test_copy_numbers_in_hot_group(spark):
    # a third of the rows are copies of one segment
    rows = [(i, "same", 1.0) for i in range(0, 300, 1)] + [(1000 + i, f"u{i}", 2.0) for i in range(600)]
    df = spark.createDataFrame(rows, "segment_id long, file_name string, lb double")
    got = cleaning.duplicate_copies(df, "segment_id", ["segment_id"], buckets=8).toPandas()
    assert len(got) == 299
    assert sorted(got["copy_no"]) == list(range(2, 301))
    assert set(got["first_id"]) == {0}
