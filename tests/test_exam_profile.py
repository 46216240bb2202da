"""Profiling jobs against their reference SQL, on the small tables and the odd rows."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from tocoflow.plans import exam_profile as ep

CASES = [
    (ep.table_info, ep.TABLE_INFO_SQL, ["column_name"]),
    (ep.null_counts, ep.NULL_COUNTS_SQL, ["column_name"]),
    (ep.top_missing_columns, ep.TOP_MISSING_COLUMNS_SQL, ["rank"]),
    (ep.preview_rows, ep.PREVIEW_ROWS_SQL, ["segment_id"]),
    (ep.column_roles, ep.COLUMN_ROLES_SQL, ["column_name"]),
    (ep.class_distribution, ep.CLASS_DISTRIBUTION_SQL, ["nsp"]),
    (ep.value_counts_discrete, ep.VALUE_COUNTS_DISCRETE_SQL, ["column_name", "value"]),
    (ep.count_by_class, ep.COUNT_BY_CLASS_SQL, ["nsp", "column_name"]),
    (ep.crosstab_class_levels, ep.CROSSTAB_CLASS_LEVELS_SQL, ["column_name", "level", "nsp"]),
    (ep.describe_features, ep.DESCRIBE_FEATURES_SQL, ["feature"]),
    (ep.describe_by_class, ep.DESCRIBE_BY_CLASS_SQL, ["nsp", "feature"]),
    (ep.shape_moments, ep.SHAPE_MOMENTS_SQL, ["feature"]),
    (ep.feature_summary, ep.FEATURE_SUMMARY_SQL, ["feature"]),
    (ep.histogram_fd, ep.HISTOGRAM_FD_SQL, ["feature", "bin"]),
    (ep.histogram_by_class, ep.HISTOGRAM_BY_CLASS_SQL, ["nsp", "feature", "bin"]),
    (ep.box_stats_by_class, ep.BOX_STATS_BY_CLASS_SQL, ["nsp", "feature"]),
    (ep.average_rank, ep.AVERAGE_RANK_SQL, ["segment_id", "feature"]),
    (ep.pearson_matrix, ep.PEARSON_MATRIX_SQL, ["feature_a", "feature_b"]),
    (ep.spearman_matrix, ep.SPEARMAN_MATRIX_SQL, ["feature_a", "feature_b"]),
    (ep.target_spearman, ep.TARGET_SPEARMAN_SQL, ["feature"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql), keys, tol=1e-7)


def test_approx_quantiles_within_rank_error(spark, small_dir):
    import duckdb
    got = ep.approx_feature_quantiles(spark, small_dir).toPandas()
    assert len(got) == 17 * 7
    path = f"{small_dir}/exam_segments.parquet"
    for rec in got.itertuples():
        vals = duckdb.sql(f"SELECT {rec.feature} AS v FROM '{path}' WHERE {rec.feature} IS NOT NULL "
                          f"AND NOT isnan({rec.feature})").df()["v"]
        n = len(vals)
        below = (vals < rec.value).sum()
        upto = (vals <= rec.value).sum()
        target = rec.p * n
        assert rec.value in set(vals)
        assert below - 0.001 * n - 1 <= target <= upto + 0.001 * n + 1
