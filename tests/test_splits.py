"""Splits, folds, weights and resampling: reference SQL where the result is fixed, properties otherwise."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from tocoflow.operators import sampling
from tocoflow.plans import splits as sp

CASES = [
    (sp.stratified_split, sp.STRATIFIED_SPLIT_SQL, ["segment_id"]),
    (sp.stratified_folds, sp.STRATIFIED_FOLDS_SQL, ["segment_id"]),
    (sp.group_folds, sp.GROUP_FOLDS_SQL, ["segment_id"]),
    (sp.class_weights, sp.CLASS_WEIGHTS_SQL, ["nsp"]),
    (sp.sample_weights, sp.SAMPLE_WEIGHTS_SQL, ["segment_id"]),
    (sp.shuffle_rows, sp.SHUFFLE_ROWS_SQL, ["segment_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql), keys, tol=1e-12)


def test_quotas_largest_remainder():
    # 1,640 cleaned rows give the published 328-row hold-out of 259, 43 and 26
    assert sampling.holdout_quotas({1: 1296, 2: 214, 3: 130}, 0.2) == {1: 259, 2: 43, 3: 26}
    q = sampling.holdout_quotas({1: 7, 2: 7, 3: 1}, 0.2)
    assert q == {1: 2, 2: 1, 3: 0}


def test_split_ignores_partitioning(spark, small_dir):
    df = sp.labelled_rows(spark, small_dir).select("segment_id", "nsp")
    a = {r[0]: r[1] for r in sampling.stratified_split(df, "nsp", "segment_id").select("segment_id", "split").collect()}
    b = {r[0]: r[1] for r in sampling.stratified_split(df.repartition(7), "nsp", "segment_id")
         .select("segment_id", "split").collect()}
    c = {r[0]: r[1] for r in sampling.stratified_split(df, "nsp", "segment_id", seed=41)
         .select("segment_id", "split").collect()}
    assert a == b and a != c


def test_upsample_properties(spark, small_dir):
    df = sp.labelled_rows(spark, small_dir).select("segment_id", "nsp")
    counts = sampling.class_counts(df, "nsp")
    m = max(counts.values())
    out = sp.upsample_classes(spark, small_dir).toPandas()
    assert sorted(out["draw_id"]) == list(range(3 * m))
    assert out.groupby("nsp").size().to_dict() == {c: m for c in counts}
    members = {r[0]: r[1] for r in df.collect()}
    assert all(members[s] == c for s, c in zip(out["segment_id"], out["nsp"]))
    again = sp.upsample_classes(spark, small_dir).toPandas().sort_values("draw_id")
    assert again["segment_id"].tolist() == out.sort_values("draw_id")["segment_id"].tolist()


def test_group_folds_bound(spark, small_dir):
    out = sp.group_folds(spark, small_dir).toPandas()
    g = out.assign(g=out["file_name"].fillna("#" + out["segment_id"].astype(str)))
    assert (g.groupby("g")["fold"].nunique() == 1).all()
    sizes = g.groupby("fold").size()
    assert len(sizes) == 5 and sizes.max() <= len(g) / 5 + g.groupby("g").size().max()
