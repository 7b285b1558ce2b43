"""Saved models and feature set comparison over the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnlift.plans import outreach
from churnlift.plans.models import job_folder
from churnlift.sources.tables import load_split, read_tables


def test_saved_state_scores_like_the_fitted_one(spark, tiny_dir):
    found = {r["member_id"]: r for r in outreach.saved_model_scoring_job(spark, tiny_dir).collect()}
    delivery = load_split(spark, tiny_dir, "test") | read_tables(spark, tiny_dir, ["page_vectors"])
    assert len(found) == delivery["churn_labels"].select("member_id").distinct().count() > 0
    assert all(abs(r["fitted_uplift"] - r["loaded_uplift"]) < 1e-9 and -1 <= r["loaded_uplift"] <= 1 for r in found.values())
    half = delivery | {"churn_labels": delivery["churn_labels"].where(F.col("member_id") % 2 == 0)}
    folder = job_folder(spark, "saved_model_scoring_job", tiny_dir)
    scored = outreach.score_delivery(spark, half, folder).collect()
    assert 0 < len(scored) < len(found)
    assert all(r["uplift_score"] == pytest.approx(found[r["member_id"]]["loaded_uplift"], abs=1e-12) for r in scored)
