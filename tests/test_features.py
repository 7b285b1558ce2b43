"""Feature blocks against independent SQL over the same tables."""

from __future__ import annotations

import pytest

from churnlift.plans import features as jobs
from tests.conftest import duck_views
from tests.compare import assert_same_rows

CASES = [
    ("events_before_cutoff", jobs.events_before_cutoff, jobs.EVENTS_BEFORE_CUTOFF_SQL),
    ("member_tenure", jobs.member_tenure, jobs.MEMBER_TENURE_SQL),
    ("claim_severity", jobs.claim_severity, jobs.CLAIM_SEVERITY_SQL),
    ("event_recency", jobs.event_recency, jobs.EVENT_RECENCY_SQL),
    ("event_intensity", jobs.event_intensity, jobs.EVENT_INTENSITY_SQL),
    ("active_late_flag", jobs.active_late_flag, jobs.ACTIVE_LATE_FLAG_SQL),
    ("impute_features", jobs.impute_features, jobs.IMPUTE_FEATURES_SQL),
    ("behavior_features", jobs.behavior_features, jobs.BEHAVIOR_FEATURES_SQL),
    ("claim_summary", jobs.claim_summary, jobs.CLAIM_SUMMARY_SQL),
    ("claim_category_flags", jobs.claim_category_flags, jobs.CLAIM_CATEGORY_FLAGS_SQL),
    ("claim_category_list", jobs.claim_category_list, jobs.CLAIM_CATEGORY_LIST_SQL),
    ("claim_features", jobs.claim_features, jobs.CLAIM_FEATURES_SQL),
    ("simple_member_features", jobs.simple_member_features, jobs.SIMPLE_MEMBER_FEATURES_SQL),
    ("align_features", jobs.align_features, jobs.ALIGN_FEATURES_SQL),
    ("split_arms", jobs.split_arms, jobs.SPLIT_ARMS_SQL),
    ("feature_drift", jobs.feature_drift, jobs.FEATURE_DRIFT_SQL),
    ("care_cohort_report", jobs.care_cohort_report, jobs.CARE_COHORT_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql)
