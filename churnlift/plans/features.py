"""Jobs over the behaviour, tenure and claim blocks of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.operators import behavior, claims as claim_ops, cohorts, explore, features as feat
from churnlift.sources.schemas import RAW_TABLES
from churnlift.sources.tables import read_table, read_tables, split_members

T_SQL = "TIMESTAMP '2025-07-15 00:00:00'"
DAYS_SQL = f"CAST(floor(date_diff('microsecond', max(timestamp), {T_SQL}) / 86400000000.0) AS INTEGER)"
CATEGORY_SQL = "coalesce(upper(substr(icd_code, 1, 1)), 'N')"
SEVERITY_SQL = (f"CASE WHEN {CATEGORY_SQL} IN ('C', 'E', 'I') THEN 3 WHEN {CATEGORY_SQL} IN ('M', 'K') THEN 2 "
                f"WHEN {CATEGORY_SQL} IN ('J', 'H') THEN 1 WHEN {CATEGORY_SQL} = 'Z' THEN 0 ELSE 1 END")


def _activity_sql(table: str, p: str) -> str:
    return f"""SELECT member_id, {DAYS_SQL} AS {p}_days_since, count(*)::BIGINT AS {p}_total_events,
       count(DISTINCT CAST(timestamp AS DATE))::BIGINT AS {p}_unique_days,
       count(*) / count(DISTINCT CAST(timestamp AS DATE)) AS {p}_intensity,
       CAST({DAYS_SQL} <= 3 AS INTEGER) AS {p}_is_active_late
FROM {table} WHERE timestamp < {T_SQL} AND member_id IS NOT NULL GROUP BY member_id"""


def events_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """App session events strictly before the cutoff, columns unchanged."""
    return behavior.events_before_cutoff(read_table(spark, data_dir, "app_usage"))


EVENTS_BEFORE_CUTOFF_SQL = f"SELECT member_id, event_type, timestamp FROM app_usage WHERE timestamp < {T_SQL}"


def member_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from signup to the cutoff date per member."""
    return feat.member_tenure(read_table(spark, data_dir, "churn_labels"))


MEMBER_TENURE_SQL = """SELECT member_id, CAST(date_diff('day', signup_date, DATE '2025-07-15') AS INTEGER) AS tenure_days
FROM (SELECT DISTINCT member_id, signup_date FROM churn_labels)"""


def claim_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim row with its category letter and severity score."""
    return claim_ops.claim_severity(read_table(spark, data_dir, "claims"))


CLAIM_SEVERITY_SQL = f"""SELECT member_id, icd_code, {CATEGORY_SQL} AS icd_category,
       CAST({SEVERITY_SQL} AS INTEGER) AS severity_score FROM claims"""


def event_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each member's last app event before the cutoff to the cutoff."""
    return behavior.event_recency(read_table(spark, data_dir, "app_usage"))


EVENT_RECENCY_SQL = f"""SELECT member_id, {DAYS_SQL} AS app_days_since
FROM app_usage WHERE timestamp < {T_SQL} GROUP BY member_id"""


def event_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """App event count, distinct active dates and events per active date before the cutoff."""
    return behavior.event_intensity(read_table(spark, data_dir, "app_usage"))


EVENT_INTENSITY_SQL = f"""SELECT member_id, count(*)::BIGINT AS app_total_events,
       count(DISTINCT CAST(timestamp AS DATE))::BIGINT AS app_unique_days,
       count(*) / count(DISTINCT CAST(timestamp AS DATE)) AS app_intensity
FROM app_usage WHERE timestamp < {T_SQL} GROUP BY member_id"""


def active_late_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose last app event before the cutoff is at most three whole days old."""
    return behavior.active_late_flag(read_table(spark, data_dir, "app_usage"))


ACTIVE_LATE_FLAG_SQL = f"""SELECT member_id, {DAYS_SQL} AS app_days_since, CAST({DAYS_SQL} <= 3 AS INTEGER) AS app_is_active_late
FROM app_usage WHERE timestamp < {T_SQL} GROUP BY member_id"""


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """App behaviour of every labelled member with gaps filled: zeros, and 999 days
    since the last event for members with none."""
    labels = read_table(spark, data_dir, "churn_labels")
    spine = feat.member_spine(labels).select("member_id")
    stats = behavior.activity_stats(read_table(spark, data_dir, "app_usage"), "app")
    return feat.impute_features(spine.join(stats, "member_id", "left"))


IMPUTE_FEATURES_SQL = f"""WITH a AS ({_activity_sql('app_usage', 'app')})
SELECT m.member_id,
       CASE WHEN coalesce(a.app_intensity, 0) = 0 THEN 999 ELSE a.app_days_since END AS app_days_since,
       coalesce(a.app_total_events, 0) AS app_total_events, coalesce(a.app_unique_days, 0) AS app_unique_days,
       coalesce(a.app_intensity, 0) AS app_intensity, coalesce(a.app_is_active_late, 0) AS app_is_active_late
FROM (SELECT DISTINCT member_id FROM churn_labels) m LEFT JOIN a USING (member_id)"""


def behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, active days, intensity and late flag from app and web logs."""
    spine = feat.member_spine(read_table(spark, data_dir, "churn_labels")).select("member_id")
    out = behavior.activity_block(spine, read_table(spark, data_dir, "app_usage"), "app")
    return behavior.activity_block(out, read_table(spark, data_dir, "web_visits"), "web")


def _filled_activity_sql(p: str) -> str:
    return (f"CASE WHEN {p}.{p}_total_events IS NULL THEN 999 ELSE {p}.{p}_days_since END AS {p}_days_since, "
            f"coalesce({p}.{p}_total_events, 0) AS {p}_total_events, coalesce({p}.{p}_unique_days, 0) AS {p}_unique_days, "
            f"coalesce({p}.{p}_intensity, 0) AS {p}_intensity, coalesce({p}.{p}_is_active_late, 0) AS {p}_is_active_late")


BEHAVIOR_FEATURES_SQL = f"""WITH app AS ({_activity_sql('app_usage', 'app')}),
web AS ({_activity_sql('web_visits', 'web')})
SELECT m.member_id, {_filled_activity_sql('app')}, {_filled_activity_sql('web')}
FROM (SELECT DISTINCT member_id FROM churn_labels) m
LEFT JOIN app ON app.member_id = m.member_id LEFT JOIN web ON web.member_id = m.member_id"""


def claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: coded claims, highest severity and distinct categories."""
    return claim_ops.claim_summary(read_table(spark, data_dir, "claims"))


CLAIM_SUMMARY_SQL = f"""SELECT member_id, count(icd_code)::BIGINT AS total_claims, max({SEVERITY_SQL})::INTEGER AS max_severity,
       count(DISTINCT {CATEGORY_SQL})::BIGINT AS unique_conditions
FROM claims WHERE member_id IS NOT NULL GROUP BY member_id"""


def claim_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claims member and category seen anywhere: whether the member has such a claim."""
    return claim_ops.claim_category_flags(read_table(spark, data_dir, "claims"))


CLAIM_CATEGORY_FLAGS_SQL = f"""WITH mc AS (SELECT DISTINCT member_id, {CATEGORY_SQL} AS category FROM claims WHERE member_id IS NOT NULL)
SELECT m.member_id, c.category, CAST(EXISTS (SELECT 1 FROM mc WHERE mc.member_id = m.member_id AND mc.category = c.category) AS INTEGER) AS flag
FROM (SELECT DISTINCT member_id FROM mc) m, (SELECT DISTINCT category FROM mc) c"""


def claim_category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted category list learned on train members, numbered from 1."""
    labels = read_table(spark, data_dir, "churn_labels")
    return claim_ops.category_list_table(read_table(spark, data_dir, "claims"), split_members(labels, "train"))


CLAIM_CATEGORY_LIST_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position, category
FROM (SELECT DISTINCT {CATEGORY_SQL} AS category FROM claims
      WHERE member_id IN (SELECT member_id FROM churn_labels WHERE split = 'train'))"""


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim count, highest severity, distinct categories and the category list per member."""
    spine = feat.member_spine(read_table(spark, data_dir, "churn_labels"))
    return claim_ops.claim_features(spine, read_table(spark, data_dir, "claims"))


CLAIM_FEATURES_SQL = f"""WITH s AS (SELECT member_id, count(icd_code)::BIGINT AS total_claims, max({SEVERITY_SQL})::INTEGER AS max_severity,
       count(DISTINCT {CATEGORY_SQL})::BIGINT AS unique_conditions, list_sort(list(DISTINCT {CATEGORY_SQL})) AS claim_categories
  FROM claims WHERE member_id IS NOT NULL GROUP BY member_id)
SELECT m.member_id, coalesce(total_claims, 0) AS total_claims, coalesce(max_severity, 0) AS max_severity,
       coalesce(unique_conditions, 0) AS unique_conditions, coalesce(claim_categories, []::VARCHAR[]) AS claim_categories
FROM (SELECT DISTINCT member_id FROM churn_labels) m LEFT JOIN s USING (member_id)"""


def simple_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member: labels, tenure, app and web behaviour, claim summary."""
    return feat.simple_member_features(read_tables(spark, data_dir, RAW_TABLES))


SIMPLE_MEMBER_FEATURES_SQL = f"""WITH app AS ({_activity_sql('app_usage', 'app')}),
web AS ({_activity_sql('web_visits', 'web')}),
cl AS ({CLAIM_SUMMARY_SQL}),
m AS (SELECT DISTINCT member_id, signup_date, churn, outreach FROM churn_labels)
SELECT m.member_id, m.churn, m.outreach,
       CAST(coalesce(date_diff('day', m.signup_date, DATE '2025-07-15'), 0) AS INTEGER) AS tenure_days,
       {_filled_activity_sql('app')}, {_filled_activity_sql('web')},
       coalesce(cl.total_claims, 0) AS total_claims, coalesce(cl.max_severity, 0) AS max_severity,
       coalesce(cl.unique_conditions, 0) AS unique_conditions
FROM m LEFT JOIN app ON app.member_id = m.member_id LEFT JOIN web ON web.member_id = m.member_id
LEFT JOIN cl ON cl.member_id = m.member_id"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature columns of the simple member table, numbered in table order."""
    table = feat.simple_member_features(read_tables(spark, data_dir, RAW_TABLES))
    return feat.select_features_table(spark, table)


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test members' claim category flags, conformed to the train category list."""
    labels = read_table(spark, data_dir, "churn_labels")
    claims = read_table(spark, data_dir, "claims")
    categories = claim_ops.category_list(claims, split_members(labels, "train"))
    return claim_ops.category_flags_long(split_members(labels, "test"), claims, categories)


ALIGN_FEATURES_SQL = f"""WITH mc AS (SELECT DISTINCT member_id, {CATEGORY_SQL} AS category FROM claims WHERE member_id IS NOT NULL),
cats AS (SELECT DISTINCT category FROM mc WHERE member_id IN (SELECT member_id FROM churn_labels WHERE split = 'train')),
t AS (SELECT DISTINCT member_id FROM churn_labels WHERE split = 'test')
SELECT t.member_id, cats.category,
       CAST(EXISTS (SELECT 1 FROM mc WHERE mc.member_id = t.member_id AND mc.category = cats.category) AS INTEGER) AS flag
FROM t, cats"""


def split_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members in the control (no outreach) and treated (outreach) arms."""
    return feat.split_arms(read_table(spark, data_dir, "churn_labels"))


SPLIT_ARMS_SQL = """SELECT DISTINCT member_id, CASE outreach WHEN 0 THEN 'control' ELSE 'treated' END AS arm
FROM churn_labels WHERE outreach IN (0, 1)"""


def fit_featurizer(tables: dict[str, DataFrame]) -> feat.MemberFeaturizerModel:
    return feat.MemberFeaturizer().fit(tables, split_members(tables["churn_labels"], "train"))


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table of every member, featurizer fitted on train members."""
    tables = read_tables(spark, data_dir, RAW_TABLES + ("page_vectors", "anchor_vectors"))
    return fit_featurizer(tables).transform(tables)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each member feature has moved from the train delivery to the test delivery."""
    table = feat.simple_member_features(read_tables(spark, data_dir, RAW_TABLES), keep_split=True)
    side = F.when(F.col("split") == "train", True).when(F.col("split") == "test", False)
    return explore.distribution_drift(table, feat.select_features(table), side).select(
        "feature", F.col("mean_a").alias("train_mean"), F.col("mean_b").alias("test_mean"), "drift")


FEATURE_NAMES = ("tenure_days", *(f"{p}_{c}" for p in ("app", "web") for c in behavior.ACTIVITY_COLUMNS),
                 "total_claims", "max_severity", "unique_conditions")
FEATURE_DRIFT_SQL = f"""WITH f AS ({SIMPLE_MEMBER_FEATURES_SQL}),
s AS (SELECT DISTINCT member_id, split FROM churn_labels),
v AS (UNPIVOT (SELECT split, {", ".join(f"{c}::DOUBLE AS {c}" for c in FEATURE_NAMES)} FROM f JOIN s USING (member_id))
      ON {", ".join(FEATURE_NAMES)} INTO NAME feature VALUE x),
n AS (SELECT feature, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b,
             avg(x) FILTER (split = 'train') AS train_mean, avg(x) FILTER (split = 'test') AS test_mean FROM v GROUP BY feature),
c AS (SELECT feature, x, sum(count(*) FILTER (split = 'train')) OVER w AS a, sum(count(*) FILTER (split = 'test')) OVER w AS b
      FROM v GROUP BY feature, x WINDOW w AS (PARTITION BY feature ORDER BY x))
SELECT feature, any_value(train_mean) AS train_mean, any_value(test_mean) AS test_mean,
       max(abs(c.a / nullif(n.a, 0) - c.b / nullif(n.b, 0))) AS drift FROM c JOIN n USING (feature) GROUP BY feature"""


def care_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priority diagnosis cohorts beside all other members."""
    tables = read_tables(spark, data_dir, RAW_TABLES)
    members = feat.member_spine(tables["churn_labels"]).select("member_id", "churn", "outreach")
    for table, prefix in (("app_usage", "app"), ("web_visits", "web")):
        members = members.join(behavior.active_late_flag(tables[table], prefix), "member_id", "left")
    return cohorts.cohort_report(members, tables["claims"])


CARE_COHORT_REPORT_SQL = f"""WITH b AS ({BEHAVIOR_FEATURES_SQL}),
m AS (SELECT * FROM (SELECT DISTINCT member_id, churn, outreach FROM churn_labels) JOIN b USING (member_id)),
k AS (SELECT DISTINCT member_id, upper(replace(replace(icd_code, ' ', ''), '.', '')) AS code FROM claims),
g AS (SELECT cohort, m.* FROM (VALUES ('E11.9', 'E119'), ('I10', 'I10'), ('Z71.3', 'Z713')) t(cohort, code)
        JOIN k USING (code) JOIN m USING (member_id)
      UNION ALL SELECT 'other', m.* FROM m WHERE member_id NOT IN
        (SELECT member_id FROM k WHERE code IN ('E119', 'I10', 'Z713') AND member_id IS NOT NULL))
SELECT t.cohort, count(member_id) AS members, count(churn) AS labelled, count(*) FILTER (churn = 1) AS churned,
       count(*) FILTER (churn = 1) / nullif(count(churn), 0) AS churn_rate, count(*) FILTER (outreach = 1) AS contacted,
       count(*) FILTER (app_is_active_late = 1 OR web_is_active_late = 1) AS active_late
FROM (VALUES ('E11.9'), ('I10'), ('Z71.3'), ('other')) t(cohort) LEFT JOIN g USING (cohort) GROUP BY t.cohort"""
