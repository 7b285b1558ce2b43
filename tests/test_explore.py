"""Exploratory statistics against SQL, plus properties where no SQL states the result."""

from __future__ import annotations

import numpy as np
import pytest

from churnlift.plans import explore as jobs
from churnlift.plans.features import member_features
from tests.compare import assert_same_rows
from tests.conftest import duck_views

CASES = [
    ("correlation_matrix", jobs.correlation_matrix, jobs.CORRELATION_MATRIX_SQL),
    ("target_correlation", jobs.target_correlation, jobs.TARGET_CORRELATION_SQL),
    ("top_correlated_features", jobs.top_correlated_features, jobs.TOP_CORRELATED_FEATURES_SQL),
    ("class_means", jobs.class_means, jobs.CLASS_MEANS_SQL),
    ("class_density", jobs.class_density, jobs.CLASS_DENSITY_SQL),
    ("standardize_features", jobs.standardize_features, jobs.STANDARDIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), duck_views(small_dir), sql, digits=5)


def test_sample_is_exact_and_stable(spark, small_dir):
    a = jobs.sample_members(spark, small_dir)
    rows = a.collect()
    assert len(rows) == 3000
    assert len({r["member_id"] for r in rows}) == 3000
    full = {r["member_id"]: r for r in jobs.member_table(spark, small_dir).collect()}
    assert all(full[r["member_id"]] == r for r in rows)
    again = jobs.sample_members(spark, small_dir).repartition(7)
    assert {r["member_id"] for r in again.collect()} == {r["member_id"] for r in rows}


def test_sample_takes_all_of_a_small_table(spark, tiny_dir):
    n = jobs.member_table(spark, tiny_dir).count()
    assert n < 3000
    assert jobs.sample_members(spark, tiny_dir).count() == n


def test_project_2d_matches_numpy(spark, small_dir):
    z, cols = jobs.standardized(spark, small_dir)
    zp = z.toPandas()
    m = zp[cols].to_numpy()
    cov = np.cov(m, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:2]
    axes = []
    for i in order:
        v = vecs[:, i]
        axes.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    want = {mid: (row @ axes[0], row @ axes[1]) for mid, row in zip(zp["member_id"], m)}
    got = {r["member_id"]: (r["x"], r["y"]) for r in jobs.project_2d(spark, small_dir).collect()}
    assert set(got) == set(want)
    for mid, (x, y) in got.items():
        assert x == pytest.approx(want[mid][0], rel=1e-4, abs=1e-6)
        assert y == pytest.approx(want[mid][1], rel=1e-4, abs=1e-6)


def test_exploration_covers_the_full_feature_table(spark, tiny_dir):
    found = {r["feature"]: r["r"] for r in jobs.exploration_job(spark, tiny_dir).collect()}
    members = member_features(spark, tiny_dir)
    assert set(found) == set(jobs.numeric_columns(members)) - {"churn"}
    assert len(found) > len(jobs.NUMERIC_SQL_COLUMNS)
    assert all(r is None or -1 <= r <= 1 for r in found.values())
