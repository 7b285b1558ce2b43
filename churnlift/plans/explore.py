"""Exploratory statistics over the member feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlift.operators import explore
from churnlift.operators.features import simple_member_features as build_simple
from churnlift.operators.neighbours import neighbour_map
from churnlift.plans.features import SIMPLE_MEMBER_FEATURES_SQL, member_features
from churnlift.plans.models import job_folder
from churnlift.session import checkpoint_root, join_path
from churnlift.sources.schemas import RAW_TABLES
from churnlift.sources.tables import read_tables


def member_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simple member feature table, checkpointed: the statistics below make
    several passes over it, and each pass then reads the member-sized table
    instead of re-aggregating the logs."""
    checkpoint_root(spark)
    return build_simple(read_tables(spark, data_dir, RAW_TABLES)).checkpoint(eager=True)


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns other than member_id (labels included)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != "member_id"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric member columns."""
    x = member_table(spark, data_dir)
    return explore.correlation_matrix(x, numeric_columns(x))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric member column's correlation with churn, descending."""
    x = member_table(spark, data_dir)
    return explore.target_correlation(x, numeric_columns(x), "churn")


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve columns of largest absolute correlation with churn."""
    x = member_table(spark, data_dir)
    return explore.top_correlated_features(x, numeric_columns(x), "churn", 12)


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each top churn-correlated feature for retained and churned members."""
    x = member_table(spark, data_dir)
    return explore.class_means(x, explore.top_feature_names(x, numeric_columns(x)), "churn")


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of each top churn-correlated feature per churn class."""
    x = member_table(spark, data_dir)
    return explore.class_density(x, explore.top_feature_names(x, numeric_columns(x)), "churn")


def sample_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded uniform sample of exactly 3,000 member rows, or all of them."""
    return explore.sample_members(member_table(spark, data_dir), 3000, seed=42)


def standardized(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    x = member_table(spark, data_dir)
    cols = [c for c in numeric_columns(x) if c != "churn"]
    return explore.standardize_features(x, cols), cols


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores (population deviation) of every numeric member column except churn."""
    return standardized(spark, data_dir)[0]


def project_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member on the first two principal axes of the standardised features, with churn."""
    x = member_table(spark, data_dir)
    cols = [c for c in numeric_columns(x) if c != "churn"]
    z = explore.standardize_features(x, cols, keep=("member_id", "churn"))
    return explore.project_2d(z, cols, keep=("member_id", "churn")).select("member_id", "x", "y", "churn")


def member_neighbour_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member on a map where members with similar standardised features are neighbours, with churn."""
    x = member_table(spark, data_dir)
    cols = [c for c in numeric_columns(x) if c != "churn"]
    z = explore.standardize_features(x, cols, keep=("member_id", "churn"))
    return neighbour_map(z, cols, keep=("member_id", "churn")).select("member_id", "x", "y", "churn")


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the correlation matrix, target correlations, class means and densities of
    the top features, and the 2-D member map; returns the target correlations.

    Covers the full feature table, with anchor scores, personas and claim flags."""
    x = member_features(spark, data_dir)
    out = job_folder(spark, "exploration_job", data_dir)
    path = join_path(out, "members")
    x.write.mode("overwrite").parquet(path)
    x = spark.read.parquet(path)
    cols = numeric_columns(x)
    top = explore.top_feature_names(x, cols)
    explore.correlation_matrix(x, cols).write.mode("overwrite").parquet(join_path(out, "correlation_matrix"))
    explore.class_means(x, top).write.mode("overwrite").parquet(join_path(out, "class_means"))
    explore.class_density(x, top).write.mode("overwrite").parquet(join_path(out, "class_density"))
    feats = [c for c in cols if c != "churn"]
    z = explore.standardize_features(x, feats, keep=("member_id", "churn"))
    explore.project_2d(z, feats, keep=("member_id", "churn")).write.mode("overwrite").parquet(
        join_path(out, "project_2d"))
    target = explore.target_correlation(x, cols)
    target.write.mode("overwrite").parquet(join_path(out, "target_correlation"))
    return spark.read.parquet(join_path(out, "target_correlation"))


NUMERIC_SQL_COLUMNS = ("churn", "outreach", "tenure_days", "app_days_since", "app_total_events", "app_unique_days",
                       "app_intensity", "app_is_active_late", "web_days_since", "web_total_events",
                       "web_unique_days", "web_intensity", "web_is_active_late", "total_claims", "max_severity",
                       "unique_conditions")
FEATURE_SQL_COLUMNS = tuple(c for c in NUMERIC_SQL_COLUMNS if c != "churn")
X_CTE = f"x AS ({SIMPLE_MEMBER_FEATURES_SQL})"


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0 "
            f"OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL ELSE corr({a}, {b}) END")


CORRELATION_MATRIX_SQL = f"WITH {X_CTE} " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS r FROM x"
    for a in NUMERIC_SQL_COLUMNS for b in NUMERIC_SQL_COLUMNS)

TARGET_CTE = X_CTE + ", t AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {_corr_sql(c, 'churn')} AS r FROM x" for c in FEATURE_SQL_COLUMNS) + ")"

TARGET_CORRELATION_SQL = f"""WITH {TARGET_CTE}
SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS position, feature, r FROM t"""

TOP_CTE = TARGET_CTE + """, top AS (SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS position,
  feature, r FROM t QUALIFY position <= 12)"""

TOP_CORRELATED_FEATURES_SQL = f"WITH {TOP_CTE} SELECT position, feature, r FROM top"

CLASS_MEANS_SQL = f"WITH {TOP_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, churn, avg({c})::DOUBLE AS mean FROM x WHERE churn IN (0, 1) "
    f"AND '{c}' IN (SELECT feature FROM top) GROUP BY churn" for c in FEATURE_SQL_COLUMNS)

LONG_CTE = TOP_CTE + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, churn, CAST({c} AS DOUBLE) AS value FROM x WHERE churn IN (0, 1) "
    f"AND {c} IS NOT NULL AND '{c}' IN (SELECT feature FROM top)" for c in FEATURE_SQL_COLUMNS) + ")"

CLASS_DENSITY_SQL = f"""WITH {LONG_CTE},
st AS (SELECT feature, churn, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi,
              stddev_samp(value) * pow(count(*), -0.2) AS h FROM long GROUP BY feature, churn
       HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT feature, churn, n, h, CAST(i + 1 AS INTEGER) AS point,
             lo - 3 * h + i * (hi - lo + 6 * h) / 199 AS x FROM st, range(0, 200) r(i))
SELECT g.feature, g.churn, g.point, g.x,
       sum(exp(-0.5 * pow((g.x - l.value) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM g JOIN long l ON l.feature = g.feature AND l.churn = g.churn
GROUP BY g.feature, g.churn, g.point, g.x, g.n, g.h"""

STANDARDIZE_FEATURES_SQL = f"WITH {X_CTE}, f AS (SELECT member_id, " + ", ".join(
    f"coalesce({c}, 0)::DOUBLE AS {c}" for c in FEATURE_SQL_COLUMNS) + " FROM x) SELECT member_id, " + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in FEATURE_SQL_COLUMNS) + " FROM f"
