"""Forest, uplift and tuning mechanics on small tables built here with a planted effect."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlift.operators.models import ChurnForestModel, ForestParams, fit_forest, fit_t_learner, TLearnerModel

FEATURES = ["tenure_days", "noise", "constant"]
SMALL = ForestParams(num_trees=20, max_depth=4)


@pytest.fixture(scope="module")
def members(spark):
    """Made-up members: short tenure churns at 52% if ignored and 27% if contacted, others at 12%."""
    rng = np.random.default_rng(7)
    rows = []
    for m in range(1, 2401):
        tenure = int(rng.integers(30, 730))
        treated = int(rng.random() < 0.4)
        p = 0.12 + (0.40 - 0.25 * treated if tenure < 180 else 0.0)
        rows.append((m, int(rng.random() < p), treated, tenure, float(rng.random()), 1.0))
    return spark.createDataFrame(rows, "member_id long, churn int, outreach int, tenure_days int, "
                                       "noise double, constant double").cache()


def test_saved_forest_scores_the_same(spark, members):
    model = fit_forest(members, FEATURES, "churn", SMALL)
    path = tempfile.mkdtemp(prefix="churnlift-model-")
    model.save(path)
    again = ChurnForestModel.load(spark, path)
    a = {r["member_id"]: r["probability"] for r in model.scores(members).collect()}
    b = {r["member_id"]: r["probability"] for r in again.scores(members).collect()}
    assert a == b


def test_uplift_finds_the_planted_effect(spark, members):
    learner = fit_t_learner(members, FEATURES + ["outreach"], "churn", "outreach", SMALL)
    assert "outreach" not in learner.feature_cols
    up = learner.predict_uplift(members.select("member_id", *FEATURES), keep=("member_id", "tenure_days"))
    rows = up.collect()
    assert all(r["uplift_score"] == r["prob_if_ignored"] - r["prob_if_called"] for r in rows)
    short = np.mean([r["uplift_score"] for r in rows if r["tenure_days"] < 180])
    long = np.mean([r["uplift_score"] for r in rows if r["tenure_days"] >= 180])
    assert short > long
    flipped = fit_t_learner(members.withColumn("outreach", 1 - F.col("outreach")), FEATURES, "churn",
                            "outreach", SMALL)
    back = {r["member_id"]: r["uplift_score"] for r in flipped.predict_uplift(members).collect()}
    assert all(back[r["member_id"]] == pytest.approx(-r["uplift_score"]) for r in rows)
    path = tempfile.mkdtemp(prefix="churnlift-tlearner-")
    learner.save(path)
    loaded = TLearnerModel.load(spark, path)
    assert {r["member_id"]: r["uplift_score"] for r in loaded.predict_uplift(members).collect()} == \
        {r["member_id"]: r["uplift_score"] for r in rows}


def test_empty_or_single_class_arm_fails_clearly(spark, members):
    with pytest.raises(ValueError, match="treated arm"):
        fit_t_learner(members.where(F.col("outreach") == 0), FEATURES, params=SMALL)
    with pytest.raises(ValueError, match="both classes"):
        fit_forest(members.where(F.col("churn") == 0), FEATURES, params=SMALL)


def test_a_forest_does_not_depend_on_how_its_rows_arrive(spark):
    rows = spark.range(400).select(F.col("id").alias("member_id"), F.rand(1).alias("a"), F.rand(2).alias("b"),
                                   (F.rand(3) > 0.5).cast("int").alias("churn")).persist()
    params = ForestParams(num_trees=5, max_depth=4)
    found = [fit_forest(part, ["a", "b"], params=params).scores(rows).orderBy("member_id").collect()
             for part in (rows.repartition(3), rows.orderBy(F.desc("a")).coalesce(1))]
    assert found[0] == found[1]
