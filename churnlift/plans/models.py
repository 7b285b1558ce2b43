"""Jobs that fit and apply the churn forest and the two-arm uplift estimator.

Features for every member are built once per job by the featurizer fitted on
train members, written to the job's work folder and read back, so model fits
read a short, durable lineage instead of recomputing the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.operators import metrics
from churnlift.operators.claims import flag_column
from churnlift.operators.features import MemberFeaturizerModel, fit_and_transform, member_spine
from churnlift.operators.text import anchor_feature_columns, persona_columns
from churnlift.operators.models import (ForestParams, balanced_class_weights as class_weights,
                                        compare_feature_sets, fit_forest, fit_t_learner)
from churnlift.session import job_folder, join_path
from churnlift.sources.schemas import RAW_TABLES, VECTOR_TABLES
from churnlift.sources.tables import read_table, read_tables, split_members

ALL_TABLES = RAW_TABLES + VECTOR_TABLES


def build_features(spark: SparkSession, data_dir: str, job: str
                   ) -> tuple[DataFrame, MemberFeaturizerModel]:
    """Fits the featurizer on train members, writes every member's features and reads them back."""
    tables = read_tables(spark, data_dir, ALL_TABLES)
    path = join_path(job_folder(spark, job, data_dir), "features")
    featurizer = fit_and_transform(tables, split_members(tables["churn_labels"], "train"),
                                   lambda table: table.write.mode("overwrite").parquet(path))
    return spark.read.parquet(path), featurizer


def train_rows(features: DataFrame) -> DataFrame:
    return features.where((F.col("split") == "train") & F.col("churn").isNotNull())


def test_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == "test")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-arm weights of the train members that give each churn class equal total weight."""
    labels = member_spine(read_table(spark, data_dir, "churn_labels"))
    rows = labels.where((F.col("split") == "train") & F.col("churn").isNotNull() & F.col("outreach").isin(0, 1))
    rows = rows.withColumn("arm", F.when(F.col("outreach") == 0, "control").otherwise("treated"))
    return class_weights(rows, "churn", ["arm"])


BALANCED_CLASS_WEIGHTS_SQL = """WITH t AS (SELECT DISTINCT member_id, churn, CASE outreach WHEN 0 THEN 'control' ELSE 'treated' END AS arm
  FROM churn_labels WHERE split = 'train' AND churn IS NOT NULL AND outreach IN (0, 1)),
c AS (SELECT arm, churn, count(*) AS members FROM t GROUP BY arm, churn)
SELECT arm, churn, members::BIGINT AS members,
       sum(members) OVER (PARTITION BY arm) / (count(*) OVER (PARTITION BY arm) * members) AS weight FROM c"""


def fit_default_forest(spark: SparkSession, data_dir: str, job: str):
    features, featurizer = build_features(spark, data_dir, job)
    model = fit_forest(train_rows(features), featurizer.feature_names(), "churn", ForestParams())
    return features, featurizer, model


def churn_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the default forest on train members; returns the feature order it remembers."""
    _, _, model = fit_default_forest(spark, data_dir, "churn_model_fit")
    model.save(join_path(job_folder(spark, "churn_model_fit", data_dir), "model"))
    rows = [(i + 1, name) for i, name in enumerate(model.feature_cols)]
    return spark.createDataFrame(rows, "position int, feature string")


def churn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and hard label (probability > 0.5) of every test member."""
    features, _, model = fit_default_forest(spark, data_dir, "churn_predict")
    return model.predict(test_rows(features))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of each feature of the default forest."""
    _, _, model = fit_default_forest(spark, data_dir, "feature_importances")
    return model.importances(spark)


def churn_diagnostic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out AUC of the default forest on labelled test members."""
    features, _, model = fit_default_forest(spark, data_dir, "churn_diagnostic_auc")
    # The area takes several passes; written scores keep the forest out of them.
    path = join_path(job_folder(spark, "churn_diagnostic_auc", data_dir), "scores")
    model.scores(test_rows(features).where(F.col("churn").isNotNull()), keep=("member_id", "churn")).write.mode(
        "overwrite").parquet(path)
    return metrics.roc_auc(spark.read.parquet(path), "probability", "churn").select(
        (F.col("positives") + F.col("negatives")).alias("test_rows"), "auc")


def fit_uplift(spark: SparkSession, data_dir: str, job: str, params: ForestParams = ForestParams()):
    features, featurizer = build_features(spark, data_dir, job)
    learner = fit_t_learner(train_rows(features), featurizer.feature_names(), "churn", "outreach", params)
    return features, featurizer, learner


def t_learner_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits one forest per outreach arm; returns each arm's training rows and forest size."""
    features, _, learner = fit_uplift(spark, data_dir, "t_learner_fit")
    learner.save(join_path(job_folder(spark, "t_learner_fit", data_dir), "model"))
    train = train_rows(features).where(F.col("outreach").isin(0, 1))
    per_arm = train.groupBy(F.when(F.col("outreach") == 0, "control").otherwise("treated").alias("arm")).agg(
        F.count(F.lit(1)).alias("train_rows"), F.count_if(F.col("churn") == 1).alias("churned"))
    return per_arm.select("arm", "train_rows", "churned",
                          F.lit(len(learner.feature_cols)).alias("features"),
                          F.lit(learner.control.model.getNumTrees).alias("num_trees"))


def predict_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both arm forests' churn probabilities and their difference for every test member."""
    features, _, learner = fit_uplift(spark, data_dir, "predict_uplift")
    return learner.predict_uplift(test_rows(features))


def feature_sets(names: list[str]) -> dict[str, list[str]]:
    """The generations of member features: behaviour and claims, page anchors, both, and both with personas."""
    anchors, personas = anchor_feature_columns(), persona_columns()
    short = [n for n in names if n not in anchors + personas and not n.startswith(flag_column(""))]
    return {"short_window": short, "anchors": anchors, "short_window_anchors": short + anchors,
            "short_window_anchors_personas": short + anchors + personas}


def feature_set_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrains the default forest on each generation of features and compares them on test members."""
    job = "feature_set_comparison_job"
    features, featurizer = build_features(spark, data_dir, job)
    sets = feature_sets(featurizer.feature_names())
    path = join_path(job_folder(spark, job, data_dir), "scores")
    labelled = test_rows(features).where(F.col("churn").isNotNull())
    compare_feature_sets(train_rows(features), labelled, sets).write.mode("overwrite").parquet(path)
    return metrics.feature_set_report(spark.read.parquet(path), sets)
