"""Page text jobs against SQL; personas against a NumPy eigen-decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from churnlift.plans import text as jobs
from tests.compare import assert_same_rows
from tests.conftest import duck_views

CASES = [
    ("distinct_pages", jobs.distinct_pages, jobs.DISTINCT_PAGES_SQL),
    ("page_visit_counts", jobs.page_visit_counts, jobs.PAGE_VISIT_COUNTS_SQL),
    ("top_page_per_member", jobs.top_page_per_member, jobs.TOP_PAGE_PER_MEMBER_SQL),
    ("embed_pages", jobs.embed_pages, jobs.EMBED_PAGES_SQL),
    ("anchor_similarity", jobs.anchor_similarity, jobs.ANCHOR_SIMILARITY_SQL),
    ("enrich_visits", jobs.enrich_visits, jobs.ENRICH_VISITS_SQL),
    ("member_anchor_scores", jobs.member_anchor_scores, jobs.MEMBER_ANCHOR_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql, digits=5)


def _numpy_personas(con):
    top = con.execute(f"SELECT t.member_id, v.embedding FROM ({jobs.TOP_PAGE_PER_MEMBER_SQL}) t "
                      "JOIN page_vectors v ON v.title = t.title AND v.description = t.description").fetchall()
    train = {r[0] for r in con.execute("SELECT member_id FROM churn_labels WHERE split = 'train'").fetchall()}
    vec = {m: np.asarray(e, dtype=np.float32).astype(np.float64) for m, e in top}
    fit = np.stack([v for m, v in vec.items() if m in train])
    mean = fit.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(fit - mean, rowvar=False))
    axes = []
    for i in np.argsort(vals)[::-1][:3]:
        a = vecs[:, i]
        axes.append(a if a[np.argmax(np.abs(a))] > 0 else -a)
    members = [r[0] for r in con.execute("SELECT DISTINCT member_id FROM churn_labels").fetchall()]
    out = {}
    for m in members:
        out[m] = tuple(float((vec[m] - mean) @ a) for a in axes) if m in vec else (0.0, 0.0, 0.0)
    return out


def test_persona_pca_matches_numpy(spark, small_dir):
    want = _numpy_personas(duck_views(small_dir))
    got = {r["member_id"]: (r["deep_persona_0"], r["deep_persona_1"], r["deep_persona_2"])
           for r in jobs.persona_pca(spark, small_dir).collect()}
    assert set(got) == set(want)
    for m, values in got.items():
        assert values == pytest.approx(want[m], rel=1e-4, abs=1e-6)


def test_text_features_join_scores_and_personas(spark, small_dir):
    tf = {r["member_id"]: r for r in jobs.text_features(spark, small_dir).collect()}
    scores = {r["member_id"]: r for r in jobs.member_anchor_scores(spark, small_dir).collect()}
    members = {r[0] for r in duck_views(small_dir).execute("SELECT DISTINCT member_id FROM churn_labels").fetchall()}
    assert set(tf) == members
    for m, row in tf.items():
        if m in scores:
            assert row["score_risk_mean"] == pytest.approx(scores[m]["score_risk_mean"], rel=1e-9)
        else:
            assert row["score_risk_mean"] == 0.0 and row["score_fitness_max"] == 0.0


def test_hashed_encoder_scores_shared_words(spark):
    from churnlift.operators import text as ops
    texts = spark.createDataFrame([("a", "Sleep well tonight"), ("b", "sleep WELL, tonight!"), ("c", "gym workout")],
                                  "anchor string, phrase string")
    vecs = ops.anchor_vectors_from_encoder(texts, lambda df: ops.hashed_text_vectors(df, width=64))
    rows = {r["anchor"]: r["embedding"] for r in vecs.collect()}
    assert all(len(v) == 64 for v in rows.values())
    anchors = {"a": [float(x) for x in rows["a"]]}
    pages = spark.createDataFrame([("b", None, rows["b"]), ("c", None, rows["c"])], "title string, description string, embedding array<float>")
    scores = {r["title"]: r["score_a"] for r in ops.anchor_similarity(pages, anchors).collect()}
    assert scores["b"] == pytest.approx(1.0) and scores["c"] < 0.5


def test_model_encoder_hook(spark):
    from churnlift.operators import text as ops

    def make_predict_fn():
        def predict(values):
            return np.stack([[float(len(v)), 1.0] for v in values]).astype(np.float32)
        return predict

    pages = spark.createDataFrame([("ab", "c")], "title string, description string")
    vecs = ops.page_vectors_from_encoder(pages, lambda df: ops.model_text_vectors(df, make_predict_fn)).collect()
    assert [list(v["embedding"]) for v in vecs] == [[4.0, 1.0]]
