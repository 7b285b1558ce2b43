"""Churn forests and the two-arm uplift estimator on Spark MLlib.

Class balance is a row weight: each class of a fit gets equal total weight
(n / (classes * class size)), computed per fit, so per arm for the uplift
estimator.  The small weight table is broadcast back onto the rows.  Feature
order is fixed at fit time, and scoring tables are conformed to it.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.storagelevel import StorageLevel

from churnlift.config import FOREST_DEFAULTS
from churnlift.operators.features import align_features

# Rows of one partition of a training set.  The number of partitions follows from the rows
# alone, because the learner draws its samples by partition and position.
TRAINING_ROWS = 10_000

WEIGHT = "_weight"
FEATURES = "_features"


@dataclass(frozen=True)
class ForestParams:
    """Forest settings; ``balanced_subsample`` is applied as ``balanced`` (Spark
    has no per-tree reweighting hook)."""

    num_trees: int = FOREST_DEFAULTS["num_trees"]
    max_depth: int = FOREST_DEFAULTS["max_depth"]
    min_leaf: int = FOREST_DEFAULTS["min_leaf"]
    max_features: str = FOREST_DEFAULTS["max_features"]
    class_weight: str | None = FOREST_DEFAULTS["class_weight"]
    seed: int = FOREST_DEFAULTS["seed"]
    max_bins: int = 32
    # Split statistics grown per pass; it decides which nodes share a pass, and so the trees.
    memory_mb: int = 256

    def estimator(self, label: str) -> RandomForestClassifier:
        rf = RandomForestClassifier(
            featuresCol=FEATURES, labelCol=label, numTrees=self.num_trees, maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf, featureSubsetStrategy=self.max_features,
            seed=self.seed, maxBins=self.max_bins,
            maxMemoryInMB=self.memory_mb, cacheNodeIds=True)
        if self.class_weight in ("balanced", "balanced_subsample"):
            rf = rf.setWeightCol(WEIGHT)
        return rf


def class_counts(df: DataFrame, label: str, group_cols: Sequence[str] = ()) -> DataFrame:
    return (df.where(F.col(label).isNotNull()).groupBy(*group_cols, label)
            .agg(F.count(F.lit(1)).alias("members")))


def balanced_class_weights(df: DataFrame, label: str = "churn", group_cols: Sequence[str] = ()) -> DataFrame:
    """(groups, label, members, weight) with weight = group size / (classes * members)."""
    counts = class_counts(df, label, group_cols)
    # The counts table has one row per (group, class), so a window over it is tiny.
    w = Window.partitionBy(*group_cols)
    n, k = F.sum("members").over(w), F.count(F.lit(1)).over(w)
    return counts.select(*group_cols, label, F.col("members").cast("bigint"),
                         (n / (k * F.col("members"))).alias("weight"))


def with_class_weights(df: DataFrame, label: str, group_cols: Sequence[str] = ()) -> DataFrame:
    weights = balanced_class_weights(df, label, group_cols).select(*group_cols, label, F.col("weight").alias(WEIGHT))
    return df.join(weights, list(group_cols) + [label], "inner")


def check_fit_rows(df: DataFrame, label: str, what: str) -> int:
    """The number of rows to fit; fails with a clear message when there is nothing to fit or only one class."""
    counts = {r[label]: r["members"] for r in class_counts(df, label).collect()}
    if not counts:
        raise ValueError(f"{what}: no training rows")
    if len(counts) < 2:
        only = next(iter(counts))
        raise ValueError(f"{what}: every training row has {label} = {only}; a classifier needs both classes")
    return sum(counts.values())


def assemble(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    aligned_names = [f"_f{i}" for i in range(len(feature_cols))]
    renamed = df.select("*", *[F.col(f"`{c}`").cast("double").alias(a) for c, a in zip(feature_cols, aligned_names)])
    return VectorAssembler(inputCols=aligned_names, outputCol=FEATURES).transform(renamed).drop(*aligned_names)


class ChurnForestModel:
    """A fitted forest and the feature order it was fitted on."""

    def __init__(self, model: RandomForestClassificationModel, feature_cols: list[str], label: str = "churn"):
        self.model = model
        self.feature_cols = feature_cols
        self.label = label

    def scores(self, df: DataFrame, keep: Sequence[str] = ("member_id",), prob_col: str = "probability") -> DataFrame:
        """Churn probability of each row, features conformed to the training order."""
        aligned = align_features(df, self.feature_cols, keep)
        tag = prob_col
        m = self.model.copy()
        m.setFeaturesCol(FEATURES).setProbabilityCol(f"_p_{tag}").setRawPredictionCol(f"_r_{tag}") \
            .setPredictionCol(f"_y_{tag}")
        out = m.transform(assemble(aligned, self.feature_cols))
        return out.select(*keep, vector_to_array(F.col(f"_p_{tag}"))[1].alias(prob_col))

    def scores_assembled(self, data: DataFrame, keep: Sequence[str], prob_col: str = "probability") -> DataFrame:
        """Churn probability of rows that already carry the assembled feature vector."""
        m = self.model.copy()
        m.setFeaturesCol(FEATURES).setProbabilityCol("_p").setRawPredictionCol("_r").setPredictionCol("_y")
        return m.transform(data).select(*keep, vector_to_array(F.col("_p"))[1].alias(prob_col))

    def predict(self, df: DataFrame, keep: Sequence[str] = ("member_id",), threshold: float = 0.5) -> DataFrame:
        """(keep..., probability, prediction) with prediction = probability > threshold."""
        s = self.scores(df, keep)
        return s.withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("int"))

    def importances(self, spark: SparkSession) -> DataFrame:
        values = self.model.featureImportances.toArray()
        rows = [(name, float(values[i])) for i, name in enumerate(self.feature_cols)]
        return spark.createDataFrame(rows, "feature string, importance double")

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/forest")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps({"features": self.feature_cols, "label": self.label}),)], "meta string") \
            .write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnForestModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return cls(RandomForestClassificationModel.load(f"{path}/forest"), meta["features"], meta["label"])


def prepare_training(train: DataFrame, feature_cols: Sequence[str], label: str = "churn",
                     weighted: bool = True, what: str = "churn forest") -> DataFrame:
    """Assembled (features, label[, weight]) rows with a label, cached for repeated passes."""
    rows = train.where(F.col(label).isNotNull())
    partitions = -(-check_fit_rows(rows, label, what) // TRAINING_ROWS)
    if weighted:
        rows = with_class_weights(rows, label)
    # The same members always lie in the same partitions in the same order, so a seed gives one forest.
    rows = rows.repartition(partitions, "member_id").sortWithinPartitions("member_id", *feature_cols)
    data = assemble(rows.withColumn(label, F.col(label).cast("double")), list(feature_cols))
    data = data.select(FEATURES, label, *([WEIGHT] if weighted else []))
    return data.persist(StorageLevel.MEMORY_AND_DISK)


def fit_prepared(data: DataFrame, feature_cols: Sequence[str], label: str = "churn",
                 params: ForestParams = ForestParams()) -> ChurnForestModel:
    """Fits a forest on rows from ``prepare_training``."""
    return ChurnForestModel(params.estimator(label).fit(data), list(feature_cols), label)


def fit_forest(train: DataFrame, feature_cols: Sequence[str], label: str = "churn",
               params: ForestParams = ForestParams(), what: str = "churn forest") -> ChurnForestModel:
    """Fits one forest on rows with a non-null label; the assembled rows are cached for the fit."""
    weighted = params.class_weight in ("balanced", "balanced_subsample")
    data = prepare_training(train, feature_cols, label, weighted, what)
    try:
        return fit_prepared(data, feature_cols, label, params)
    finally:
        data.unpersist()


def compare_feature_sets(train: DataFrame, test: DataFrame, feature_sets: dict[str, Sequence[str]],
                         label: str = "churn", params: ForestParams = ForestParams()) -> DataFrame:
    """(feature_set, member_id, label, probability): test rows scored by one forest per feature set.

    All features are assembled and cached once; each forest sees its own slice of the vector.
    The fits run side by side.
    """
    cols = list(dict.fromkeys(c for names in feature_sets.values() for c in names))
    weighted = params.class_weight in ("balanced", "balanced_subsample")
    data = prepare_training(train, cols, label, weighted, "feature set comparison")
    rows = assemble(test, cols).select("member_id", label, FEATURES)

    def scores(item: tuple[str, Sequence[str]]) -> DataFrame:
        name, names = item
        slicer = VectorSlicer(inputCol=FEATURES, outputCol="_slice", indices=[cols.index(c) for c in names])

        def sliced(df: DataFrame) -> DataFrame:
            return slicer.transform(df).drop(FEATURES).withColumnRenamed("_slice", FEATURES)

        model = fit_prepared(sliced(data), names, label, params)
        return model.scores_assembled(sliced(rows), keep=("member_id", label)).select(F.lit(name).alias("feature_set"), "*")

    try:
        with ThreadPoolExecutor(max_workers=len(feature_sets)) as pool:
            parts = list(pool.map(scores, feature_sets.items()))
    finally:
        data.unpersist()
    return reduce(DataFrame.unionByName, parts)


class TLearnerModel:
    """Two forests: one fitted on uncontacted (control) rows, one on contacted rows."""

    def __init__(self, control: ChurnForestModel, treated: ChurnForestModel):
        self.control = control
        self.treated = treated

    @property
    def feature_cols(self) -> list[str]:
        return self.control.feature_cols

    def predict_uplift(self, df: DataFrame, keep: Sequence[str] = ("member_id",)) -> DataFrame:
        """(keep..., prob_if_ignored, prob_if_called, uplift_score) for every row.

        Both forests score the same rows through two chained transforms with
        distinct output columns, so no join is needed.
        """
        aligned = align_features(df, self.feature_cols, keep)
        data = assemble(aligned, self.feature_cols)
        c = self.control.model.copy().setFeaturesCol(FEATURES).setProbabilityCol("_pc") \
            .setRawPredictionCol("_rc").setPredictionCol("_yc")
        t = self.treated.model.copy().setFeaturesCol(FEATURES).setProbabilityCol("_pt") \
            .setRawPredictionCol("_rt").setPredictionCol("_yt")
        scored = t.transform(c.transform(data))
        p0 = vector_to_array(F.col("_pc"))[1]
        p1 = vector_to_array(F.col("_pt"))[1]
        return scored.select(*keep, p0.alias("prob_if_ignored"), p1.alias("prob_if_called")).withColumn(
            "uplift_score", F.col("prob_if_ignored") - F.col("prob_if_called"))

    def save(self, path: str) -> None:
        self.control.save(f"{path}/control")
        self.treated.save(f"{path}/treated")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TLearnerModel":
        return cls(ChurnForestModel.load(spark, f"{path}/control"), ChurnForestModel.load(spark, f"{path}/treated"))


def fit_t_learner(train: DataFrame, feature_cols: Sequence[str], label: str = "churn",
                  treatment: str = "outreach", params: ForestParams = ForestParams()) -> TLearnerModel:
    """One independent forest per arm; the treatment column is never a feature.

    The two fits are submitted from two driver threads, so their many small
    tree-growing stages share the cluster instead of queueing.
    """
    cols = [c for c in feature_cols if c != treatment]
    arms = [(0, "control arm (outreach = 0)"), (1, "treated arm (outreach = 1)")]
    with ThreadPoolExecutor(max_workers=2) as pool:
        control, treated = pool.map(
            lambda arm: fit_forest(train.where(F.col(treatment) == arm[0]), cols, label, params, arm[1]), arms)
    return TLearnerModel(control, treated)


def params_dict(p: ForestParams) -> dict:
    return asdict(p)
