"""Exploratory statistics of the member feature table, as DataFrames.

Pairwise correlations come from one aggregation with one guarded ratio per pair.
Densities are evaluated at a fixed grid: each distinct value contributes a
vector of kernel values, and vectors are summed per group by MLlib's
``Summarizer``, so the work is linear in the rows and no pairs are formed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlift.functions.keys import seeded_hash
from churnlift.operators.ordering import ordered_prefix


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def pearson(a: str, b: str) -> Column:
    """Pearson r over rows where both are non-null; null for a zero deviation or under two rows."""
    x = F.when(_q(b).isNotNull(), _q(a).cast("double"))
    y = F.when(_q(a).isNotNull(), _q(b).cast("double"))
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _mllib_pearson(df: DataFrame, cols: Sequence[str], rows: int) -> dict[tuple[str, str], float | None]:
    """Pearson matrix of null-free columns via MLlib (one distributed covariance pass);
    a constant column, or fewer than two rows, gives None."""
    if not cols:
        return {}
    if rows < 2:
        return {(a, b): None for a in cols for b in cols}
    vec = df.select(array_to_vector(F.array(*[_q(c).cast("double") for c in cols])).alias("v"))
    matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    spread = vec.select(Summarizer.variance(F.col("v"))).first()[0]
    out = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = float(matrix[i, j])
            out[(a, b)] = None if math.isnan(v) or not spread[i] or not spread[j] else v
    return out


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair of ``cols``; each pair over the rows
    where both are non-null.

    Columns without nulls share one MLlib covariance pass over all rows; each
    column with nulls gets one pass over its non-null rows together with the
    null-free columns; pairs of two columns with nulls use the guarded
    expression of ``pearson``.  Only the k x k result reaches the driver.
    """
    cols = list(cols)
    nulls = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(_q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]).first()
    missing = {c: nulls[f"_n{i}"] for i, c in enumerate(cols)}
    nullable = [c for c in cols if missing[c] > 0]
    full = [c for c in cols if c not in nullable]
    r = _mllib_pearson(df, full, nulls["_rows"])
    for c in nullable:
        sub = _mllib_pearson(df.where(_q(c).isNotNull()), [c] + full, nulls["_rows"] - missing[c])
        for b in [c] + full:
            r[(c, b)] = r[(b, c)] = sub[(c, b)]
    pairs = [(a, b) for i, a in enumerate(nullable) for b in nullable[i + 1:]]
    if pairs:
        row = df.agg(*[pearson(a, b).alias(f"_p{i}") for i, (a, b) in enumerate(pairs)]).first()
        for i, (a, b) in enumerate(pairs):
            r[(a, b)] = r[(b, a)] = row[f"_p{i}"]
    rows = [(a, b, r[(a, b)]) for a in cols for b in cols]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def target_correlations(df: DataFrame, cols: Sequence[str], target: str = "churn") -> DataFrame:
    """(feature, r) of each column other than the target with the target."""
    cols = [c for c in cols if c != target]
    wide = df.agg(*[pearson(c, target).alias(f"_r{i}") for i, c in enumerate(cols)])
    entries = ", ".join(f"'{c}', `_r{i}`" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {entries}) AS (feature, r)")


def target_correlation(df: DataFrame, cols: Sequence[str], target: str = "churn") -> DataFrame:
    """(position, feature, r) by r descending, ties by name, null r last."""
    corr = target_correlations(df, cols, target)
    w = Window.orderBy(F.desc_nulls_last("r"), "feature")
    return corr.select(F.row_number().over(w).cast("int").alias("position"), "feature", "r")


def top_correlated_features(df: DataFrame, cols: Sequence[str], target: str = "churn", n: int = 12) -> DataFrame:
    """(position, feature, r) of the n columns of largest |r| with the target, ties by name."""
    corr = target_correlations(df, cols, target)
    w = Window.orderBy(F.desc_nulls_last(F.abs("r")), "feature")
    ranked = corr.select(F.row_number().over(w).cast("int").alias("position"), "feature", "r")
    return ranked.where(F.col("position") <= n)


def top_feature_names(df: DataFrame, cols: Sequence[str], target: str = "churn", n: int = 12) -> list[str]:
    return [r["feature"] for r in top_correlated_features(df, cols, target, n).orderBy("position").collect()]


def _long(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), _q(f).cast("double").alias("value")) for f in features])
    return (df.where(F.col(target).isin(0, 1))
            .select(F.col(target).cast("int").alias(target), F.explode(pairs).alias("_p"))
            .select("_p.feature", target, "_p.value"))


def class_means(df: DataFrame, features: Sequence[str], target: str = "churn") -> DataFrame:
    """(feature, class, mean) for each feature and each target value 0 or 1 present."""
    means = df.where(F.col(target).isin(0, 1)).groupBy(F.col(target).cast("int").alias(target)).agg(
        *[F.avg(_q(f)).alias(f"_m{i}") for i, f in enumerate(features)])
    entries = ", ".join(f"'{f}', `_m{i}`" for i, f in enumerate(features))
    return means.selectExpr("*", f"stack({len(features)}, {entries}) AS (feature, mean)").select(
        "feature", target, F.col("mean").cast("double"))


def class_density(df: DataFrame, features: Sequence[str], target: str = "churn", points: int = 200) -> DataFrame:
    """Gaussian kernel density per (feature, class) on ``points`` grid points from
    min - 3h to max + 3h, Scott's bandwidth h = s * n^(-1/5); constant groups give no rows."""
    long = _long(df, features, target).where(F.col("value").isNotNull())
    values = long.groupBy("feature", target, "value").agg(F.count(F.lit(1)).alias("c"))
    stats = (long.groupBy("feature", target)
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                  F.min("value").alias("lo"), F.max("value").alias("hi"))
             .where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("x0", F.col("lo") - 3 * F.col("h"))
             .withColumn("dx", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(points - 1)))
    joined = values.join(stats, ["feature", target], "inner")
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    kernel = F.transform(grid, lambda i: F.col("c") * F.lit(norm) * F.exp(
        -0.5 * F.pow((F.col("x0") + i * F.col("dx") - F.col("value")) / F.col("h"), 2)))
    sums = (joined.select("feature", target, array_to_vector(kernel).alias("k"))
            .groupBy("feature", target).agg(Summarizer.sum(F.col("k")).alias("k")))
    dens = sums.join(stats, ["feature", target], "inner")
    exploded = dens.select("feature", target, "n", "h", "x0", "dx",
                           F.posexplode(vector_to_array("k")).alias("i", "ksum"))
    return exploded.select(
        "feature", target, (F.col("i") + 1).cast("int").alias("point"),
        (F.col("x0") + F.col("i") * F.col("dx")).alias("x"),
        (F.col("ksum") / (F.col("n") * F.col("h"))).alias("density"))


def sample_members(df: DataFrame, n: int = 3000, seed: int = 42) -> DataFrame:
    """Exactly min(N, n) distinct rows chosen by a seeded hash of member_id.

    Every member is equally likely, and the choice does not depend on partitioning.
    """
    order = seeded_hash(seed, F.col("member_id"))
    return df.dropDuplicates(["member_id"]).orderBy(order, "member_id").limit(n)


def standardize_features(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("member_id",)) -> DataFrame:
    """Nulls to 0, then z = (v - mean) / population deviation; a constant column gives 0."""
    filled = df.select(*keep, *[F.coalesce(_q(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    stats = filled.agg(*[F.avg(_q(c)).alias(f"_m{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(_q(c)).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    out = []
    for i, c in enumerate(cols):
        m, s = stats[f"_m{i}"] or 0.0, stats[f"_s{i}"] or 0.0
        z = (_q(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
        out.append(z.alias(c))
    return filled.select(*keep, *out)


def principal_axes(df: DataFrame, cols: Sequence[str], k: int = 2) -> list[list[float]]:
    """Top-k eigenvectors of the covariance of ``cols`` (distributed), each signed
    so that its entry of largest magnitude is positive."""
    vecs = df.select(array_to_vector(F.array(*[_q(c).cast("double") for c in cols])).alias("v"))
    pc = PCA(k=k, inputCol="v").fit(vecs).pc.toArray()
    axes = []
    for i in range(k):
        axis = [float(x) for x in pc[:, i]]
        j = max(range(len(axis)), key=lambda t: abs(axis[t]))
        axes.append([-x for x in axis] if axis[j] < 0 else axis)
    return axes


def project_2d(standardized: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("member_id",)) -> DataFrame:
    """(keep..., x, y): each row dotted with the first two principal axes."""
    ax, ay = principal_axes(standardized, cols, 2)
    dot = lambda axis: sum((_q(c) * F.lit(w) for c, w in zip(cols, axis)), F.lit(0.0))
    return standardized.select(*keep, dot(ax).alias("x"), dot(ay).alias("y"))


def distribution_drift(df: DataFrame, features: Sequence[str], side: Column) -> DataFrame:
    """(feature, mean_a, mean_b, drift) between the rows where side is true and where it is false.

    drift is the largest gap between the shares of both sides with a value of at most x,
    over all x: 0 for equal distributions, 1 for ranges that do not overlap.  Nulls are
    left out; a side without values gives a null mean and drift.  All features share one
    pass: rows are counted per value first, and running counts are built over those.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), _q(f).cast("double").alias("value")) for f in features])
    long = df.where(side.isNotNull()).select(side.alias("side"), F.inline(pairs)).where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count_if("side").alias("a"), F.count_if(~F.col("side")).alias("b"))
    totals = long.groupBy("feature").agg(F.count_if("side").alias("n_a"), F.count_if(~F.col("side")).alias("n_b"),
                                         F.avg(F.when(F.col("side"), F.col("value"))).alias("mean_a"),
                                         F.avg(F.when(~F.col("side"), F.col("value"))).alias("mean_b"))
    running = ordered_prefix(counts, "value", descending=False, group_cols=["feature"], sums=["a", "b"])
    gap = F.abs(F.try_divide(F.col("cum_a"), F.col("n_a")) - F.try_divide(F.col("cum_b"), F.col("n_b")))
    drift = running.join(totals, "feature").groupBy("feature").agg(F.max(gap).alias("drift"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(totals, "feature", "left").join(drift, "feature", "left").select("feature", "mean_a", "mean_b", "drift")
