"""Small hand-built tables with worked-out answers, including awkward rows; all rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnlift.operators import behavior, claims, cohorts, explore, features, targeting, text
from churnlift.sources import schemas

D = dt.date
T = dt.datetime


def test_tenure_and_behaviour(spark):
    labels = spark.createDataFrame([
        (1, D(2025, 7, 5), 0, 1, "train"), (2, D(2024, 7, 15), 1, 0, "train"),
        (3, None, 0, 0, "test"), (4, D(2025, 7, 17), None, None, "test"),
        (4, D(2025, 7, 17), None, None, "test")], schemas.CHURN_LABELS)
    app = spark.createDataFrame([
        (1, "session", T(2025, 7, 14, 23)), (1, "Session", T(2025, 7, 14, 8)), (1, None, T(2025, 7, 10, 12)),
        (2, "session", T(2025, 7, 11, 0, 0, 1)), (3, " session", T(2025, 7, 15)), (3, "session", None),
        (4, "session", T(2025, 7, 11)), (5, "session", T(2025, 7, 1))], schemas.APP_USAGE)
    spine = features.member_spine(labels)
    out = {r["member_id"]: r for r in behavior.activity_block(
        features.base_block(spine, "2025-07-15 00:00:00", False), app, "app").collect()}
    assert sorted(out) == [1, 2, 3, 4]
    want = {1: (10, 0, 3, 2, 1.5, 1), 2: (365, 3, 1, 1, 1.0, 1), 3: (0, 999, 0, 0, 0.0, 0), 4: (-2, 4, 1, 1, 1.0, 0)}
    for m, (tenure, days, events, unique, intensity, late) in want.items():
        r = out[m]
        assert (r["tenure_days"], r["app_days_since"], r["app_total_events"], r["app_unique_days"],
                r["app_intensity"], r["app_is_active_late"]) == (tenure, days, events, unique, intensity, late)
    tenure = {r["member_id"]: r["tenure_days"] for r in features.member_tenure(labels).collect()}
    assert tenure[3] is None and tenure[4] == -2


def test_claim_summary_and_flags(spark):
    rows = spark.createDataFrame([
        (1, "E11.9", D(2025, 7, 2)), (1, "e78.5", None), (1, "Z71.3", D(2025, 8, 1)),
        (2, None, D(2025, 7, 3)), (2, "R51", D(2025, 7, 3)), (3, "Z71.3", D(2025, 7, 3)),
        (5, " E11.9", D(2025, 7, 3))], schemas.CLAIMS)
    summary = {r["member_id"]: (r["total_claims"], r["max_severity"], r["unique_conditions"])
               for r in claims.claim_summary(rows).collect()}
    assert summary == {1: (3, 3, 2), 2: (1, 1, 2), 3: (1, 0, 1), 5: (1, 1, 1)}
    assert claims.category_list(rows) == [" ", "E", "N", "R", "Z"]
    flags = {(r["member_id"], r["category"]): r["flag"] for r in claims.claim_category_flags(rows).collect()}
    assert len(flags) == 4 * 5
    assert {c for (m, c), f in flags.items() if m == 1 and f} == {"E", "Z"}
    assert {c for (m, c), f in flags.items() if m == 2 and f} == {"N", "R"}
    spine = spark.createDataFrame([(1,), (4,)], "member_id long")
    block = {r["member_id"]: r for r in claims.claim_block(spine, rows, ["E", "Z"]).collect()}
    assert block[4]["total_claims"] == 0 and block[4]["claim_cat_E"] == 0
    assert block[1]["claim_cat_E"] == 1 and block[1]["claim_cat_Z"] == 1


def test_pages_scores_and_top_page(spark):
    anchors = {"risk": [1.0, 0.0]}
    vectors = spark.createDataFrame([("A", "y", [1.0, 0.0]), ("B", "x", [0.0, 1.0]), ("A", None, [3.0, 4.0]),
                                     ("Z", "zero", [0.0, 0.0])], schemas.PAGE_VECTORS)
    ts = T(2025, 7, 1)
    visits = spark.createDataFrame(
        [(1, "u", "B", "x", ts)] * 2 + [(1, "u", "A", "y", ts)] * 2 + [(2, "u", "A", None, ts)] * 3
        + [(2, "u", "B", "x", ts), (3, "u", "A", None, ts), (None, "u", "A", "y", ts),
           (4, "u", "A ", "y", ts), (5, "u", "Z", "zero", ts)], schemas.WEB_VISITS)
    scores = text.anchor_similarity(vectors, anchors)
    by_page = {(r["title"], r["description"]): r["score_risk"] for r in scores.collect()}
    assert by_page[("A", "y")] == pytest.approx(1.0)
    assert by_page[("A", None)] == pytest.approx(0.6)
    assert by_page[("Z", "zero")] == 0.0
    member = {r["member_id"]: (r["score_risk_mean"], r["score_risk_max"])
              for r in text.member_anchor_scores(visits, scores, ["risk"]).collect()}
    assert member[1] == pytest.approx((0.5, 1.0))
    assert member[2] == pytest.approx((0.45, 0.6))
    assert member[3] == pytest.approx((0.6, 0.6))
    assert 4 not in member and None not in member
    top = {r["member_id"]: (r["title"], r["description"]) for r in text.top_page_per_member(visits).collect()}
    assert top[1] == ("A", "y") and top[2] == ("B", "x") and 3 not in top
    enriched = text.enrich_visits(visits, scores)
    assert enriched.count() == visits.count()
    pages = {(r["title"], r["description"]): r["text"] for r in text.distinct_pages(visits).collect()}
    assert pages[("A", None)] == "A "


def _uplift(spark, scores):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(scores)], "member_id long, uplift_score double")


def test_profit_and_sensitivity(spark):
    scored = _uplift(spark, [0.25, 0.125, 0.0625, 0.0, -0.125])
    costs = (0.0, 1.0, 5.0, 10.0, 20.0, 25.0)
    table = {r["cost"]: (r["best_n"], r["max_profit"]) for r in targeting.cost_sensitivity(scored, costs).collect()}
    assert table == {0.0: (3, 43.75), 1.0: (3, 40.75), 5.0: (3, 28.75), 10.0: (2, 17.5), 20.0: (1, 5.0),
                     25.0: (0, 0.0)}
    curve = targeting.profit_curve(scored, cost=10.0).orderBy("rank").collect()
    peak = max(curve, key=lambda r: (r["roi_profit"], -r["rank"]))
    assert peak["rank"] == 2 and peak["roi_profit"] == pytest.approx(17.5)
    listed = targeting.outreach_list(scored, cost=10.0).orderBy("rank").collect()
    assert [(r["member_id"], r["rank"]) for r in listed] == [(1, 1), (2, 2)]
    empty = targeting.optimal_outreach_size(scored.limit(0)).first()
    assert (empty["best_n"], empty["max_profit"]) == (0, 0.0)


def test_ranks_survive_heavy_ties_and_repartitioning(spark):
    rows = [(i, 0.5 if i % 3 else float(i % 7) / 10) for i in range(1, 3001)]
    scored = spark.createDataFrame(rows, "member_id long, uplift_score double").repartition(5)
    got = {r["member_id"]: r["rank"] for r in targeting.rank_by_uplift(scored).collect()}
    want = {m: i + 1 for i, (m, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_realized_uplift(spark):
    cohort = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 0, 0), (4, 0, 0), (5, 1, 1), (6, 0, 1), (7, 0, 1),
                                    (8, 0, 1), (9, None, 1)], "member_id long, churn int, outreach int")
    r = targeting.realized_uplift(cohort).first()
    assert r["realized_uplift"] == pytest.approx(0.25) and r["success"] is True
    assert (r["cohort_size"], r["n_control"], r["n_treated"]) == (9, 4, 5)
    none = targeting.realized_uplift(cohort.where(F.col("outreach") == 0)).first()
    assert none["realized_uplift"] is None and none["success"] is None


def test_histogram_edges(spark):
    scored = _uplift(spark, [0.0, 0.5, 1.0, 1.0])
    bins = targeting.uplift_histogram(scored, bins=2).orderBy("bin").collect()
    assert [(b["bin"], b["members"]) for b in bins] == [(1, 1), (2, 3)]
    flat = targeting.uplift_histogram(_uplift(spark, [0.2, 0.2]), bins=50).collect()
    assert [(b["bin"], b["members"]) for b in flat] == [(1, 2)]


def test_strict_cutoff_filters_claims_too(spark):
    labels = spark.createDataFrame([(1, D(2025, 1, 1), 0, 0, "train")], schemas.CHURN_LABELS)
    rows = spark.createDataFrame([(1, "E11.9", D(2025, 7, 1)), (1, "C50.9", D(2025, 7, 20)), (1, "Z71.3", None)],
                                 schemas.CLAIMS)
    tables = {"churn_labels": labels, "claims": rows}
    members = labels.select("member_id")
    loose = features.MemberFeaturizer().fit(tables, members).transform(tables).first()
    strict = features.MemberFeaturizer(strict_cutoff=True).fit(tables, members).transform(tables).first()
    assert (loose["total_claims"], loose["claim_cat_C"]) == (3, 1)
    assert (strict["total_claims"], strict["max_severity"]) == (1, 3)
    assert "claim_cat_C" not in strict.asDict()


def test_drift_counts_ties_together_and_survives_empty_sides(spark):
    rows = spark.createDataFrame([("a", 1, 5.0), ("a", 1, 6.0), ("a", 2, 7.0), ("a", 3, None), ("b", 1, 8.0), ("b", 2, 9.0)],
                                 "side string, x int, y double")
    found = {r["feature"]: tuple(r)[1:] for r in explore.distribution_drift(rows, ["x", "y"], F.col("side") == "a").collect()}
    assert found["x"] == (1.75, 1.5, 0.25)      # at most 2: three of four against both
    assert found["y"] == (6.0, 8.5, 1.0)
    alone = explore.distribution_drift(rows.where(F.col("side") == "a"), ["x"], F.col("side") == "a").first()
    assert tuple(alone) == ("x", 1.75, None, None)
    assert tuple(explore.distribution_drift(rows.limit(0), ["x"], F.col("side") == "a").first()) == ("x", None, None, None)


def test_select_features_keeps_numeric_columns_in_order(spark):
    table = spark.createDataFrame([], "tenure_days int, churn int, name string, score double, member_id long, day date")
    assert features.select_features(table) == ["tenure_days", "score"]


def test_cohorts_overlap_and_codes_are_compared_whole(spark):
    members = spark.createDataFrame([(1, 1, 1, 0, 1), (2, None, 0, 0, 0), (3, 0, None, 1, 1)],
                                    "member_id long, churn int, outreach int, app_is_active_late int, web_is_active_late int")
    rows = spark.createDataFrame([(1, " e119", None), (1, "i10", None), (1, "I10", None), (2, "E11.90", None), (3, None, None),
                                  (9, "I10", None), (None, "I10", None)], schemas.CLAIMS)
    found = {r["cohort"]: tuple(r)[1:] for r in cohorts.cohort_report(members, rows).collect()}
    assert found == {"E11.9": (1, 1, 1, 1.0, 1, 1), "I10": (1, 1, 1, 1.0, 1, 1), "Z71.3": (0, 0, 0, None, 0, 0),
                     "other": (2, 1, 0, 0.0, 0, 1)}


def test_uplift_by_tenure_always_has_three_groups(spark):
    rows = spark.createDataFrame([(0.1, 10, 1, 0), (0.2, 10, 0, 1), (0.01, 10, 1, 1), (None, 10, None, None)],
                                 "uplift_score double, tenure_days int, churn int, outreach int")
    found = {r["tenure_group"]: tuple(r)[1:] for r in targeting.uplift_by_tenure(rows).collect()}
    assert found["new"] == found["all"] == (4, pytest.approx(0.31 / 3), 2, 1, 1, 1.0, 0.0, 1.0)
    assert found["established"] == (0, None, 0, 0, 0, None, None, None)


def test_qini_curve_of_few_or_no_members(spark):
    scored = spark.createDataFrame([(1, 0.5, 1, 0), (2, 0.5, 0, 1), (3, 0.1, 1, 1), (4, 0.0, None, 1)],
                                   "member_id long, uplift_score double, churn int, outreach int")
    curve = {r["percent"]: r for r in targeting.qini_curve(scored).collect()}
    assert len(curve) == 100 and curve[33]["members"] == 1 and curve[34]["members"] == 2
    assert curve[34]["prevented"] == 1.0 and curve[100]["prevented"] == curve[100]["prevented_random"] == 1.0
    assert targeting.qini_curve(scored.limit(0)).count() == 0


def test_misspelt_pages_find_the_closest_text(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(2)
    known = [("Sleep well", "Rest é"), ("Sleep well", None), ("", ""), ("Ab", None), ("Aa", None), ("Long " * 30, "tail 𝔸")]
    vectors = spark.createDataFrame([(*page, [float(i)]) for i, page in enumerate(known)], schemas.PAGE_VECTORS)
    pages = {(None, None), ("A", None), ("SLEEP WELL", None), ("Sleep well", "Rest e"), *known[:2]}
    for title, description in known * 12:
        letters = list(f"{title} {description or ''}")
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "É"])
        pages.add(("".join(letters), None))
    visits = spark.createDataFrame([(1, "u", *page, None) for page in pages] * 2, schemas.WEB_VISITS)

    def folded(page):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in f"{page[0] or ''} {page[1] or ''}")

    expected = {}
    for page in pages - set(known):
        edits, _, i = min((distance(folded(page), folded(k)), (k[0], k[1] is not None, k[1] or ""), i) for i, k in enumerate(known))
        expected[page] = (edits, *known[i], [float(i)]) if edits <= 2 else (None,) * 4
    assert {tuple(r)[:2]: tuple(r)[2:] for r in text.nearly_equal_pages(visits, vectors).collect()} == expected
