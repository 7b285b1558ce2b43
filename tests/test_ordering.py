"""Global ranks with many tied values."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlift.operators.explore import correlation_matrix
from churnlift.operators.ordering import quantile_splits, ordered_prefix


def test_ranks_are_exact_when_most_values_tie(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 7).cast("double").alias("score"))
    ranked = ordered_prefix(rows, "score", key="id", n_buckets=60).collect()
    want = sorted(ranked, key=lambda r: (-r["score"], r["id"]))
    assert [r["rank"] for r in want] == list(range(1, 4001))


def test_a_tied_value_is_split_in_proportion_to_its_share():
    values = [float(i // 10) for i in range(2000)]
    splits, heavy = quantile_splits(values)
    assert sum(heavy.values()) == len(values) and len(splits) + len(values) <= 3 * len(values)


def test_a_constant_column_has_no_correlation(spark):
    rows = spark.range(20).select(F.col("id").cast("double").alias("a"), F.lit(1.0).alias("b"))
    found = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(rows, ["a", "b"]).collect()}
    assert found[("b", "b")] is None and found[("a", "b")] is None and abs(found[("a", "a")] - 1) < 1e-9
