"""The neighbour-preserving member map against brute-force neighbours."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from churnlift.operators import neighbours
from churnlift.plans import explore as jobs


def _nearest(points, k=30):
    """The k nearest other rows of each row; ties go to the first rows."""
    gaps = np.sqrt(sum((c[:, None] - c) ** 2 for c in points.T))
    np.fill_diagonal(gaps, np.inf)
    return np.argsort(gaps, axis=1, kind="stable")[:, :k]


def _overlap(a, b):
    return np.mean([len(set(x) & set(y)) / len(x) for x, y in zip(a, b)])


def test_map_keeps_more_neighbours_than_two_axes(spark, small_dir):
    z, cols = jobs.standardized(spark, small_dir)
    features = _nearest(z.toPandas().sort_values("member_id")[cols].to_numpy())
    placed = jobs.member_neighbour_map(spark, small_dir).toPandas().sort_values("member_id")
    flat = jobs.project_2d(spark, small_dir).toPandas().sort_values("member_id")
    assert list(placed["member_id"]) == list(flat["member_id"])
    assert np.isfinite(placed[["x", "y"]]).all(axis=None)
    kept = _overlap(features, _nearest(placed[["x", "y"]].to_numpy()))
    assert kept >= 1.5 * _overlap(features, _nearest(flat[["x", "y"]].to_numpy()))


def test_equal_members_share_a_place(spark):
    rows = [(i, 0.0, 0.0) for i in range(40)] + [(100 + i, float(i), 1.0) for i in range(5)]
    table = spark.createDataFrame(rows, "member_id bigint, a double, b double")
    found = {r["member_id"]: (r["x"], r["y"]) for r in neighbours.neighbour_map(table, ["a", "b"]).collect()}
    assert len(found) == 45 and len(set(found.values())) == 6
    assert len({found[i] for i in range(40)}) == 1
    one = neighbours.neighbour_map(table.where("member_id < 100"), ["a", "b"])
    assert one.count() == 40 and one.select("x", "y").distinct().count() == 1
    assert neighbours.neighbour_map(table.where("false"), ["a", "b"]).count() == 0


def test_embedding_reuses_its_tables_of_pairs():
    points = np.random.default_rng(5).normal(size=(neighbours.CELL, 12))
    near = neighbours._affinities(points)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neighbours, "_affinities", lambda _: near)
        tracemalloc.start()
        neighbours.embed(points, points[:, :2])
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert peak < 5 * 4 * neighbours.CELL ** 2      # at most four such tables of floats, and small change
