"""Global ranks and running sums without a single-partition window.

``Window.orderBy`` with no partition key sends every row to one task.  Instead,
rows are cut into buckets by approximate quantiles of the sort value, frozen as
literals so every evaluation buckets a row the same way.  Each bucket is ranked
by its own window, and a small table of per-bucket counts and sums supplies
the offsets.  A value frequent enough to fill a bucket on its own gets a bucket
of its own, split further by the tie-break key, so one heavy value never lands
in one task.  The quantile bounds only affect balance, never the ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


ORDER = "_ord"
BUCKET = "_bucket"
SUB = "_sub"


def default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(8, min(100_000, 4 * parts))


def quantile_splits(values: Sequence[float]) -> tuple[list[float], dict[float, int]]:
    """Bucketizer splits from sorted quantiles, plus the values that fill a bucket alone
    with the number of quantiles that each spans."""
    counts: dict[float, int] = {}
    for v in values:
        if v is not None and not math.isnan(v):
            counts[v] = counts.get(v, 0) + 1
    heavy = {v: c for v, c in sorted(counts.items()) if c > 1}
    points = set(counts)
    for v in heavy:
        points.add(math.nextafter(v, math.inf))
    splits = [-math.inf] + sorted(p for p in points if math.isfinite(p)) + [math.inf]
    return splits, heavy


def _bucketize(df: DataFrame, col: str, out: str, splits: list[float]) -> DataFrame:
    if len(splits) <= 2:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df)


def ordered_prefix(df: DataFrame, score: str, key: str | None = None, descending: bool = True,
                   group_cols: Sequence[str] = (), sums: Sequence[str] = (),
                   rank_col: str = "rank", n_buckets: int | None = None) -> DataFrame:
    """Adds the 1-based position of each row in (score, key) order within its group,
    and the running sum of each column in ``sums`` up to and including the row.

    The order is ``score`` descending (or ascending) and then ``key`` ascending;
    rows with a null score are dropped.  Running sums are named ``cum_<col>``.
    """
    group_cols = list(group_cols)
    n_buckets = n_buckets or default_buckets(df)
    sign = -1.0 if descending else 1.0
    base = df.where(F.col(score).isNotNull()).withColumn(ORDER, F.col(score).cast("double") * F.lit(sign))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    err = min(0.001, 0.25 / n_buckets)
    quantiles = base.approxQuantile(ORDER, probs, err) if probs else []
    splits, heavy = quantile_splits(quantiles)
    with_b = _bucketize(base, ORDER, BUCKET, splits)
    if key is not None and heavy:
        heavy_rows = with_b.where(F.col(ORDER).isin(list(heavy)))
        key_q = heavy_rows.select(F.col(key).cast("double").alias("_k")).approxQuantile("_k", probs, err)
        key_splits, _ = quantile_splits(sorted(set(key_q)))
        with_k = with_b.withColumn("_key_d", F.col(key).cast("double"))
        with_k = _bucketize(with_k, "_key_d", "_key_b", key_splits)
        # A value that spans c quantiles is split c ways, so all buckets together stay near n_buckets.
        ways = F.array(*(F.lit(heavy.get(split, 1)) for split in splits))[F.col(BUCKET).cast("int")]
        with_b = with_k.withColumn(SUB, F.floor(F.col("_key_b") * ways / F.lit(len(key_splits)))
                                   ).drop("_key_d", "_key_b")
    else:
        with_b = with_b.withColumn(SUB, F.lit(0).cast("bigint"))
    part = group_cols + [BUCKET, SUB]
    order = [F.col(ORDER)] + ([F.col(key)] if key is not None else [])

    totals = with_b.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"),
                                       *[F.sum(c).alias(f"_s_{c}") for c in sums])
    before = Window.partitionBy(*group_cols).orderBy(BUCKET, SUB).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
                            *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                              for c in sums])

    w = Window.partitionBy(*part).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = with_b.select("*", F.row_number().over(w).alias("_rn"),
                          *[F.sum(c).over(running).alias(f"_run_{c}") for c in sums])
    joined = local.join(offsets, part, "inner")
    out = joined.select(
        *[c for c in df.columns],
        (F.col("_rn") + F.col("_off_n")).cast("int").alias(rank_col),
        *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums])
    return out
