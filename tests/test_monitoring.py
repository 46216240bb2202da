"""Monitoring jobs against reference SQL; drift quantiles against the sorted values they stand for."""

from __future__ import annotations

import bisect

import pytest

from conftest import assert_same, duck
from tocoflow.plans import monitoring as m
from tocoflow.plans.exam_sql import EXAMS_CTE, with_ctes

JOBS = [(m.class_share_by_exam_month, m.CLASS_SHARE_BY_EXAM_MONTH_SQL, ["month", "nsp"]),
        (m.file_level_summary, m.FILE_LEVEL_SUMMARY_SQL, ["file_name"]),
        (m.load_quality_report, m.LOAD_QUALITY_REPORT_SQL, ["load_date"])]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql, keys", JOBS, ids=lambda x: getattr(x, "__name__", None))
def test_matches_sql(spark, request, folder, job, sql, keys):
    data = request.getfixturevalue(folder)
    got = job(spark, data)
    for key in keys:
        got = got.withColumn(key, got[key].cast("string"))
    want = duck(data, "SELECT * REPLACE (" + ", ".join(f"{k}::VARCHAR AS {k}" for k in keys) + f") FROM ({sql})")
    assert_same(got, want, keys)


def test_drift_quantiles_lie_within_one_percent(spark, small_dir):
    rows = m.feature_drift_by_load_date(spark, small_dir).where("feature IN ('lb', 'variance')").collect()
    exams = duck(small_dir, with_ctes(EXAMS_CTE) + "SELECT received_at::DATE AS day, lb, variance FROM exams")
    values = {f: sorted((d.date(), v) for d, v in zip(exams["day"], exams[f]) if v == v) for f in ("lb", "variance")}
    assert len(rows) == exams["day"].nunique() * 2 * 3
    for r in rows:
        dated = values[r["feature"]]
        start, end = (bisect.bisect_left([d for d, _ in dated], r["load_date"]),
                      bisect.bisect_right([d for d, _ in dated], r["load_date"]))
        for part, n, value in ((dated[start:end], r["n_day"], r["value_day"]), (dated[:start], r["n_before"], r["value_before"])):
            assert len(part) == n and (value is None) == (n == 0)
            if n:
                found = sorted(v for _, v in part)
                assert value in found
                assert bisect.bisect_left(found, value) / n <= r["p"] + 0.01
                assert bisect.bisect_right(found, value) / n >= r["p"] - 0.01
