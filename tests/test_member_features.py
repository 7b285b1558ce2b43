"""The full feature table: one complete row per member, and the same columns for every split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlift.operators.features import MemberFeaturizer, MemberFeaturizerModel
from churnlift.sources.tables import read_tables, split_members
from tests.conftest import duck_views

ALL = ("churn_labels", "app_usage", "web_visits", "claims", "page_vectors", "anchor_vectors")


def test_one_complete_row_per_member(spark, odd_dir):
    tables = read_tables(spark, odd_dir, ALL)
    model = MemberFeaturizer().fit(tables, split_members(tables["churn_labels"], "train"))
    names = model.feature_names()
    table = model.transform(tables)
    assert table.columns == ["member_id", "churn", "outreach", *names, "split"]
    rows = table.collect()
    members = {r[0] for r in duck_views(odd_dir).execute("SELECT DISTINCT member_id FROM churn_labels").fetchall()}
    assert len(rows) == len(members) and {r["member_id"] for r in rows} == members
    assert all(r[n] is not None for r in rows for n in names)
    train_categories = {r[0] for r in duck_views(odd_dir).execute(
        "SELECT DISTINCT coalesce(upper(substr(icd_code, 1, 1)), 'N') FROM claims "
        "WHERE member_id IN (SELECT member_id FROM churn_labels WHERE split = 'train')").fetchall()}
    assert [n for n in names if n.startswith("claim_cat_")] == \
        [f"claim_cat_{c}" for c in sorted(train_categories, key=lambda c: c.encode())]
    for r in rows:
        assert (r["app_days_since"] == 999) == (r["app_total_events"] == 0)


def test_test_members_get_the_training_columns(spark, small_dir):
    tables = read_tables(spark, small_dir, ALL)
    model = MemberFeaturizer().fit(tables, split_members(tables["churn_labels"], "train"))
    restored = MemberFeaturizerModel.from_json(model.to_json())
    test_only = dict(tables, churn_labels=tables["churn_labels"].where(F.col("split") == "test"))
    a = model.transform(tables).where(F.col("split") == "test")
    b = restored.transform(test_only)
    assert a.columns == b.columns
    names = model.feature_names()
    got = {r["member_id"]: tuple(round(r[n], 9) for n in names) for r in b.collect()}
    want = {r["member_id"]: tuple(round(r[n], 9) for n in names) for r in a.collect()}
    assert got == want


def test_shared_page_counts_give_the_same_table(spark, small_dir):
    from churnlift.operators.features import fit_and_transform
    tables = read_tables(spark, small_dir, ALL)
    train = split_members(tables["churn_labels"], "train")
    plain_model = MemberFeaturizer().fit(tables, train)
    plain = {r["member_id"]: r for r in plain_model.transform(tables).collect()}
    captured = []
    shared_model = fit_and_transform(tables, train, lambda table: captured.extend(table.collect()))
    assert shared_model.feature_names() == plain_model.feature_names()
    assert len(captured) == len(plain)
    for r in captured:
        for name in shared_model.feature_names():
            assert r[name] == pytest.approx(plain[r["member_id"]][name], rel=1e-9, abs=1e-12)


def test_top_pages_are_found_once_for_fitting_and_scoring(spark, tiny_dir, monkeypatch):
    from churnlift.operators import features, text
    found = []

    def counted(counts, find=text.top_page_from_counts):
        found.append(1)
        return find(counts)

    monkeypatch.setattr(features, "top_page_from_counts", counted)
    monkeypatch.setattr(text, "top_page_from_counts", counted)
    tables = read_tables(spark, tiny_dir, ALL)
    rows = []
    model = features.fit_and_transform(tables, split_members(tables["churn_labels"], "train"),
                                       lambda table: rows.extend(table.collect()))
    assert len(found) == 1 and rows and model.basis is not None
