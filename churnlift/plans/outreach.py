"""End-to-end jobs: feature build, outreach list, and the uplift audit.

Each job writes its outputs under its work folder, replacing earlier runs, and
reads intermediate tables back instead of recomputing them: features once for
all members, uplift scores once for all test members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.config import CALL_COST, COST_SCENARIOS, CUSTOMER_VALUE
from churnlift.operators import metrics, targeting
from churnlift.operators.features import MemberFeaturizerModel, fit_and_transform
from churnlift.operators.models import ForestParams, TLearnerModel, fit_t_learner
from churnlift.plans.models import ALL_TABLES, job_folder, test_rows, train_rows
from churnlift.session import join_path
from churnlift.sources.tables import load_split, read_tables, split_members


def write_features(spark: SparkSession, data_dir: str, folder: str):
    """Fits the featurizer on train members; writes features (by split), the
    feature list and the fitted state; returns the feature table read back."""
    tables = read_tables(spark, data_dir, ALL_TABLES)
    path = join_path(folder, "features")
    featurizer = fit_and_transform(tables, split_members(tables["churn_labels"], "train"),
                                   lambda table: table.write.mode("overwrite").partitionBy("split").parquet(path))
    names = featurizer.feature_names()
    spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string") \
        .write.mode("overwrite").parquet(join_path(folder, "feature_list"))
    spark.createDataFrame([(featurizer.to_json(),)], "state string").write.mode("overwrite").json(
        join_path(folder, "featurizer"))
    return spark.read.parquet(path), featurizer


def feature_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and writes the train and test feature tables and the fitted feature list;
    returns the written table."""
    features, _ = write_features(spark, data_dir, job_folder(spark, "feature_build_job", data_dir))
    return features


def score_uplift(spark: SparkSession, data_dir: str, folder: str, params: ForestParams = ForestParams()):
    features, featurizer = write_features(spark, data_dir, folder)
    learner = fit_t_learner(train_rows(features), featurizer.feature_names(), "churn", "outreach", params)
    learner.save(join_path(folder, "t_learner"))
    path = join_path(folder, "uplift")
    learner.predict_uplift(test_rows(features).dropDuplicates(["member_id"])).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), features, learner


def outreach_job(spark: SparkSession, data_dir: str, cost: float = CALL_COST,
                 value: float = CUSTOMER_VALUE) -> DataFrame:
    """Raw logs to the ranked outreach list; also writes the cost sensitivity table,
    the list as CSV, and the realised uplift of the listed cohort."""
    folder = job_folder(spark, "outreach_job", data_dir)
    uplift, features, _ = score_uplift(spark, data_dir, folder)
    targeting.cost_sensitivity(uplift, COST_SCENARIOS, value).write.mode("overwrite").parquet(
        join_path(folder, "cost_sensitivity"))
    listed = targeting.write_outreach_list(spark, targeting.outreach_list(uplift, cost, value),
                                           join_path(folder, "outreach_list.csv"))
    labels = read_tables(spark, data_dir, ["churn_labels"])["churn_labels"]
    targeting.realized_uplift(targeting.target_cohort(listed, labels)).write.mode("overwrite").parquet(
        join_path(folder, "realized_uplift"))
    return listed


def uplift_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm's forest on that arm's own labelled test members; also writes the
    test uplift histogram and segment counts."""
    folder = job_folder(spark, "uplift_audit_job", data_dir)
    uplift, features, learner = score_uplift(spark, data_dir, folder)
    test = test_rows(features).where(F.col("churn").isNotNull()).dropDuplicates(["member_id"])
    control = learner.control.scores(test.where(F.col("outreach") == 0), keep=("member_id", "churn")) \
        .withColumn("arm", F.lit("control"))
    treated = learner.treated.scores(test.where(F.col("outreach") == 1), keep=("member_id", "churn")) \
        .withColumn("arm", F.lit("treated"))
    # The audit takes several passes; written scores keep the forests out of them.
    control.unionByName(treated).write.mode("overwrite").parquet(join_path(folder, "arm_scores"))
    audit = metrics.arm_audit(spark.read.parquet(join_path(folder, "arm_scores")), "probability", "churn", "arm")
    audit.write.mode("overwrite").parquet(join_path(folder, "arm_audit"))
    targeting.uplift_histogram(uplift).write.mode("overwrite").parquet(join_path(folder, "uplift_histogram"))
    targeting.uplift_segments(uplift).write.mode("overwrite").parquet(join_path(folder, "uplift_segments"))
    return spark.read.parquet(join_path(folder, "arm_audit"))


def load_featurizer(spark: SparkSession, folder: str) -> MemberFeaturizerModel:
    return MemberFeaturizerModel.from_json(spark.read.json(join_path(folder, "featurizer")).first()["state"])


def score_delivery(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Uplift of every member in tables["churn_labels"], from the state saved in folder alone.

    Nothing is fitted, so a member's scores depend only on its own rows and that state.
    """
    features = load_featurizer(spark, folder).transform(tables)
    return TLearnerModel.load(spark, join_path(folder, "t_learner")).predict_uplift(features)


def saved_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and saves the featurizer and both arm forests, then scores the test delivery from the saved state.

    Returns each test member's uplift from the fitted and from the loaded state.
    """
    folder = job_folder(spark, "saved_model_scoring_job", data_dir)
    fitted, _, _ = score_uplift(spark, data_dir, folder)
    delivery = load_split(spark, data_dir, "test") | read_tables(spark, data_dir, ["page_vectors"])
    path = join_path(folder, "scores")
    score_delivery(spark, delivery, folder).write.mode("overwrite").parquet(path)
    return fitted.select("member_id", F.col("uplift_score").alias("fitted_uplift")).join(
        spark.read.parquet(path).select("member_id", F.col("uplift_score").alias("loaded_uplift")), "member_id")


def model_uplift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and realised uplift of the fitted forests' own outreach list, for new and established members."""
    uplift, features, _ = score_uplift(spark, data_dir, job_folder(spark, "model_uplift_report", data_dir))
    members = features.select("member_id", "tenure_days", "churn", "outreach")
    return targeting.uplift_by_tenure(uplift.join(members, "member_id"))
