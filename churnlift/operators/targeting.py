"""Ranking members by uplift and sizing the outreach list.

Contacting the member at rank i adds ``value * uplift_i - cost`` to profit, and
that margin never rises with rank.  So the first list size of peak profit is
simply the number of members whose margin is positive, and the peak is the
sum of those margins: one aggregation, no sort.  The full ranked curve is only
built when it is itself the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from churnlift.config import CALL_COST, COST_SCENARIOS, CUSTOMER_VALUE, NEW_MEMBER_DAYS, SEGMENT_MARGIN
from churnlift.operators.features import member_spine
from churnlift.operators.ordering import ordered_prefix
from churnlift.sources.tables import read_csv, write_csv

OUTREACH_LIST_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("uplift_score", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])


def rank_by_uplift(scored: DataFrame, score: str = "uplift_score") -> DataFrame:
    """(member_id, uplift_score, rank): 1..N by score descending, then member_id ascending."""
    ranked = ordered_prefix(scored.select("member_id", score), score, key="member_id", descending=True)
    return ranked.select("member_id", score, "rank")


def profit_curve(scored: DataFrame, cost: float = CALL_COST, value: float = CUSTOMER_VALUE) -> DataFrame:
    """Running revenue, cost and profit of contacting the top n, for every n."""
    base = scored.select("member_id", "uplift_score",
                         (F.col("uplift_score") * F.lit(float(value))).alias("expected_revenue"))
    ranked = ordered_prefix(base, "uplift_score", key="member_id", sums=["expected_revenue"])
    return ranked.select(
        "member_id", "uplift_score", "rank", "expected_revenue",
        (F.col("rank") * F.lit(float(cost))).alias("cumulative_cost"),
        F.col("cum_expected_revenue").alias("cumulative_revenue"),
        (F.col("cum_expected_revenue") - F.col("rank") * F.lit(float(cost))).alias("roi_profit"))


def _best(scored: DataFrame, cost: float, value: float, suffix: str = "") -> list:
    margin = F.col("uplift_score") * F.lit(float(value))
    take = margin > F.lit(float(cost))
    n = F.count_if(take)
    revenue = F.coalesce(F.sum(F.when(take, margin)), F.lit(0.0))
    profit = revenue - n * F.lit(float(cost))
    return [n.cast("bigint").alias(f"best_n{suffix}"),
            F.when(n > 0, profit).otherwise(F.lit(0.0)).alias(f"max_profit{suffix}")]


def optimal_outreach_size(scored: DataFrame, cost: float = CALL_COST,
                          value: float = CUSTOMER_VALUE) -> DataFrame:
    """(cost, customer_value, best_n, max_profit): the first list size of peak profit."""
    return scored.where(F.col("uplift_score").isNotNull()).agg(*_best(scored, cost, value)).select(
        F.lit(float(cost)).alias("cost"), F.lit(float(value)).alias("customer_value"), "best_n", "max_profit")


def cost_sensitivity(scored: DataFrame, costs: Sequence[float] = COST_SCENARIOS,
                     value: float = CUSTOMER_VALUE) -> DataFrame:
    """(cost, best_n, max_profit) for each cost, all from one pass over the scores."""
    aggs = []
    for i, c in enumerate(costs):
        aggs += _best(scored, c, value, f"_{i}")
    wide = scored.where(F.col("uplift_score").isNotNull()).agg(*aggs)
    pairs = ", ".join(f"CAST({float(c)!r} AS DOUBLE), best_n_{i}, max_profit_{i}" for i, c in enumerate(costs))
    return wide.selectExpr(f"stack({len(costs)}, {pairs}) AS (cost, best_n, max_profit)")


def worth_a_call(scored: DataFrame, cost: float = CALL_COST, value: float = CUSTOMER_VALUE) -> DataFrame:
    """The scored rows of positive margin, which are the outreach list without its ranks."""
    return scored.where(F.col("uplift_score") * F.lit(float(value)) > F.lit(float(cost)))


def outreach_list(scored: DataFrame, cost: float = CALL_COST, value: float = CUSTOMER_VALUE) -> DataFrame:
    """(member_id, uplift_score, rank) of the first best_n ranks.

    Members of positive margin are exactly the first best_n ranks, so only they
    are ranked: their ranks among themselves equal their global ranks.
    """
    return rank_by_uplift(worth_a_call(scored, cost, value))


def target_cohort(listed: DataFrame, labels: DataFrame) -> DataFrame:
    """Label rows (member_id, churn, outreach) of the listed members, once each."""
    return (member_spine(labels).select("member_id", "churn", "outreach")
            .join(listed.select("member_id"), "member_id", "left_semi"))


def realized_uplift(cohort: DataFrame) -> DataFrame:
    """Observed churn of uncontacted minus contacted members within the cohort."""
    control = F.avg(F.when(F.col("outreach") == 0, F.col("churn")))
    treated = F.avg(F.when(F.col("outreach") == 1, F.col("churn")))
    out = cohort.agg(F.count(F.lit(1)).alias("cohort_size"),
                     F.count_if(F.col("outreach") == 0).alias("n_control"),
                     F.count_if(F.col("outreach") == 1).alias("n_treated"),
                     control.cast("double").alias("churn_rate_control"),
                     treated.cast("double").alias("churn_rate_treated"))
    gap = F.col("churn_rate_control") - F.col("churn_rate_treated")
    return out.select("*", gap.alias("realized_uplift"), (gap > 0).alias("success"))


def uplift_segments(scored: DataFrame, margin: float = SEGMENT_MARGIN) -> DataFrame:
    """Counts of scored members, persuadables (uplift > margin) and sleeping dogs (< -margin)."""
    u = F.col("uplift_score")
    return scored.where(u.isNotNull()).agg(
        F.count(F.lit(1)).alias("total_members"),
        F.count_if(u > F.lit(margin)).alias("persuadables"),
        F.count_if(u < F.lit(-margin)).alias("sleeping_dogs"))


def uplift_histogram(scored: DataFrame, bins: int = 50, col: str = "uplift_score") -> DataFrame:
    """(bin, bin_start, bin_end, members) over equal-width bins from min to max.

    Bins are half-open [start, end), the last one also holding the maximum;
    empty bins are kept.  When all scores are equal one bin holds them all.
    """
    spark = scored.sparkSession
    values = scored.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("u"))
    lo, hi = values.agg(F.min("u"), F.max("u")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_start double, bin_end double, members bigint")
    if lo == hi:
        return values.agg(F.count(F.lit(1)).alias("members")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("bin_start"), F.lit(hi).alias("bin_end"), "members")
    width = (hi - lo) / bins
    lo_c, w_c = F.lit(lo), F.lit(width)
    guess = F.least(F.greatest(F.floor((F.col("u") - lo_c) / w_c).cast("int") + 1, F.lit(1)), F.lit(bins))
    start = lambda b: lo_c + (b - 1).cast("double") * w_c
    fixed = (F.when(F.col("u") < start(guess), guess - 1)
             .when((guess < bins) & (F.col("u") >= start(guess + 1)), guess + 1)
             .otherwise(guess))
    counts = values.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("members"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", start(F.col("bin")).alias("bin_start"),
                    (lo_c + F.col("bin").cast("double") * w_c).alias("bin_end"),
                    F.coalesce("members", F.lit(0)).cast("bigint").alias("members")))


def write_outreach_list(spark: SparkSession, listed: DataFrame, path: str) -> DataFrame:
    """Writes the list as CSV with a header, rows in rank order, replacing earlier
    output; returns the file read back."""
    write_csv(listed.select("member_id", "uplift_score", "rank"), path, order_by="rank")
    return read_csv(spark, path, OUTREACH_LIST_SCHEMA)


def sensitivity_curves(scored: DataFrame, costs: Sequence[float] = COST_SCENARIOS,
                       value: float = CUSTOMER_VALUE) -> DataFrame:
    """(cost, member_id, rank, roi_profit): the profit curve of every cost scenario.

    Members are ranked once; each scenario's profit is the shared running
    revenue minus its cost times the rank.
    """
    base = scored.select("member_id", "uplift_score",
                         (F.col("uplift_score") * F.lit(float(value))).alias("expected_revenue"))
    ranked = ordered_prefix(base, "uplift_score", key="member_id", sums=["expected_revenue"])
    curves = F.array(*[F.struct(F.lit(float(c)).alias("cost"),
                                (F.col("cum_expected_revenue") - F.col("rank") * F.lit(float(c))).alias("roi_profit"))
                       for c in costs])
    return ranked.select("member_id", "rank", F.explode(curves).alias("_c")).select(
        "_c.cost", "member_id", "rank", "_c.roi_profit")


def uplift_density(scored: DataFrame, points: int = 200, bins: int = 50, col: str = "uplift_score") -> DataFrame:
    """(point, x, density, expected_members): Gaussian kernel density of the scores on
    ``points`` evenly spaced points from the lowest to the highest score, Scott's
    bandwidth, also scaled to members per histogram bin of ``bins`` equal widths.

    Each distinct score contributes one vector of kernel values, summed by
    ``Summarizer``; there is no join of scores with grid points.
    """
    spark = scored.sparkSession
    values = scored.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                       F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    if not n or n < 2 or not s or s <= 0 or lo == hi:
        return spark.createDataFrame([], "point int, x double, density double, expected_members double")
    h = s * n ** -0.2
    dx = (hi - lo) / (points - 1)
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    kernel = F.transform(grid, lambda i: F.col("c") * F.lit(norm) * F.exp(
        -0.5 * F.pow((F.lit(lo) + i * F.lit(dx) - F.col("v")) / F.lit(h), 2)))
    summed = counts.select(array_to_vector(kernel).alias("k")).agg(Summarizer.sum(F.col("k")).alias("k"))
    width = (hi - lo) / bins
    return summed.select(F.posexplode(vector_to_array("k")).alias("i", "ksum")).select(
        (F.col("i") + 1).cast("int").alias("point"), (F.lit(lo) + F.col("i") * F.lit(dx)).alias("x"),
        (F.col("ksum") / F.lit(n * h)).alias("density"),
        (F.col("ksum") / F.lit(n * h) * F.lit(n * width)).alias("expected_members"))


def qini_curve(scored: DataFrame, points: int = 100) -> DataFrame:
    """Churn that contact prevented among the best-ranked members, at even cuts of the ranking.

    scored has member_id, uplift_score, churn and outreach; rows without a churn label or
    outreach 0 or 1 are left out.  Running counts of both arms come from one pass over the
    ranking.  prevented scales the churn of uncontacted members to the contacted ones and
    subtracts what was seen; prevented_random is the straight line to the last point.
    """
    spark = scored.sparkSession
    control, churned = F.col("outreach") == 0, F.col("churn") == 1
    rows = scored.where(F.col("churn").isNotNull() & F.col("outreach").isin(0, 1)).select(
        "member_id", "uplift_score", control.cast("bigint").alias("n_control"), (~control).cast("bigint").alias("n_treated"),
        (control & churned).cast("bigint").alias("churned_control"), (~control & churned).cast("bigint").alias("churned_treated"))
    counts = ["n_control", "n_treated", "churned_control", "churned_treated"]
    total = F.lit(rows.count())
    ranked = ordered_prefix(rows, "uplift_score", key="member_id", sums=counts).select(
        F.col("rank").cast("bigint").alias("members"), *[F.col(f"cum_{c}").alias(c) for c in counts])
    cuts = spark.range(1, points + 1).select(
        F.col("id").cast("int").alias("percent"), F.ceil(F.col("id") * total / points).alias("members"))
    prevented = F.try_divide(F.col("churned_control") * F.col("n_treated") - F.col("churned_treated") * F.col("n_control"),
                             F.col("n_control"))
    curve = cuts.join(ranked, "members").withColumn("prevented", prevented)
    # One row per cut, so a window over them is tiny.
    last = F.last("prevented").over(Window.orderBy("percent").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return curve.select("percent", "members", *counts, "prevented", (F.col("members") / total * last).alias("prevented_random"))


def uplift_by_tenure(scored: DataFrame, cost: float = CALL_COST, value: float = CUSTOMER_VALUE,
                     new_days: int = NEW_MEMBER_DAYS) -> DataFrame:
    """Expected and realised uplift of new and established members, and of all.

    scored has uplift_score, tenure_days, churn and outreach.  The realised part covers the
    listed members, those worth a call at this cost and value.  All three rows are always
    there; means without values are null.
    """
    listed = F.col("uplift_score") * F.lit(float(value)) > F.lit(float(cost))
    control, treated = listed & (F.col("outreach") == 0), listed & (F.col("outreach") == 1)
    group = F.when(F.col("tenure_days") < new_days, "new").otherwise("established")
    stats = scored.withColumn("tenure_group", F.explode(F.array(group, F.lit("all")))).groupBy("tenure_group").agg(
        F.count(F.lit(1)).alias("members"), F.avg("uplift_score").alias("mean_uplift"), F.count_if(listed).alias("listed"),
        F.count_if(control).alias("n_control"), F.count_if(treated).alias("n_treated"),
        F.avg(F.when(control, F.col("churn"))).alias("churn_rate_control"),
        F.avg(F.when(treated, F.col("churn"))).alias("churn_rate_treated"))
    groups = scored.sparkSession.createDataFrame([("new",), ("established",), ("all",)], "tenure_group string")
    return groups.join(stats, "tenure_group", "left").fillna(
        0, subset=["members", "listed", "n_control", "n_treated"]).withColumn(
        "realized_uplift", F.col("churn_rate_control") - F.col("churn_rate_treated"))
