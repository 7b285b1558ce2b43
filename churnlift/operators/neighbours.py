"""A map of members that keeps neighbours together (t-distributed stochastic neighbour embedding).

The embedding compares all pairs of its points, so it can't run over a whole table.  The
feature space is cut in halves along its widest direction instead, and the map is cut the
same way, until a cell holds at most ``CELL`` points.  Each cell is embedded on its own and
fills its own rectangle of the map.

The first cuts are learned on a sample of about 64 rows per part, for at most 4,096 parts.
Spark deals all rows to those parts, and every part makes its remaining cuts itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlift.functions.keys import seeded_uniform

CELL = 512
MAX_DEPTH = 12
SAMPLE_PER_PART = 64
NEIGHBOURS = 30
STEPS = 300


def _widest(points: np.ndarray, k: int = 1) -> np.ndarray:
    """The k orthogonal directions in which the points spread most, one per column."""
    centred = points - points.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :k]


def learn_cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions and thresholds of a binary tree of median cuts; node n has the children 2n and 2n+1."""
    directions, thresholds = np.zeros((2 ** depth, sample.shape[1])), np.zeros(2 ** depth)
    members = {1: sample}
    for node in range(1, 2 ** depth):
        points = members.pop(node)
        if len(points):
            directions[node] = _widest(points)[:, 0]
            along = points @ directions[node]
            thresholds[node] = np.median(along)
            above = along > thresholds[node]
        else:
            above = np.zeros(0, bool)
        members[2 * node], members[2 * node + 1] = points[~above], points[above]
    return directions, thresholds


def part_of(points: np.ndarray, cuts: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
    """The tree's leaf for each point."""
    directions, thresholds = cuts
    node = np.ones(len(points), dtype=np.int64)
    for _ in range(depth):
        node = 2 * node + (np.einsum("ij,ij->i", points, directions[node]) > thresholds[node])
    return node


def _half(box: np.ndarray, level: int, upper: int) -> np.ndarray:
    """One half of a rectangle [[x0, y0], [x1, y1]], cut across x and y in turn."""
    box, axis = box.copy(), level % 2
    box[1 - upper, axis] = box[:, axis].mean()
    return box


def _affinities(points: np.ndarray) -> np.ndarray:
    """Symmetric neighbour probabilities; each point's kernel width gives it about NEIGHBOURS neighbours."""
    n = len(points)
    norms = (points ** 2).sum(axis=1)
    gaps = np.maximum(norms[:, None] + norms - 2 * points @ points.T, 0)
    gaps -= np.where(np.eye(n, dtype=bool), np.inf, gaps).min(axis=1, keepdims=True)
    np.fill_diagonal(gaps, 0)
    wanted = np.log(min(NEIGHBOURS, (n - 1) / 3 + 1))
    low, high = np.full(n, -30.0), np.full(n, 30.0)      # log of the inverse width
    kernel = np.empty_like(gaps)
    for _ in range(40):
        middle = (low + high) / 2
        np.exp(np.multiply(gaps, -np.exp(middle)[:, None], out=kernel), out=kernel)
        np.fill_diagonal(kernel, 0)
        total = kernel.sum(axis=1)
        entropy = np.log(total) + np.exp(middle) * np.einsum("ij,ij->i", kernel, gaps) / total
        low, high = np.where(entropy > wanted, middle, low), np.where(entropy > wanted, high, middle)
    kernel /= total[:, None]
    return (kernel + kernel.T) / (2 * n)


def embed(points: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Places the points of one cell on a plane by gradient descent from ``start``.

    All steps write to the same two tables of pairs, which then stay in the processor's cache.
    """
    n = len(points)
    if n < 4:
        return start
    near = _affinities(points).astype(np.float32)
    place = (1e-2 * (start - start.mean(axis=0)) / max(start.std(), 1e-12)).astype(np.float32)
    speed, gain = np.zeros_like(place), np.ones_like(place)
    closeness, pull, zeros = np.empty_like(near), np.empty_like(near), np.zeros(n, np.float32)
    wanted = 12 * near      # neighbours attract more at first, so that groups can form
    for step in range(STEPS):
        early = step < STEPS // 4
        if step == STEPS // 4:
            wanted = near
        norms = (place ** 2).sum(axis=1)
        np.add(norms[:, None], norms, out=closeness)
        closeness -= np.matmul(2 * place, place.T, out=pull)
        np.maximum(closeness, zeros, out=closeness)
        closeness += 1
        np.reciprocal(closeness, out=closeness)
        np.fill_diagonal(closeness, 0)
        np.subtract(wanted, np.divide(closeness, closeness.sum(), out=pull), out=pull)
        pull *= closeness
        slope = 4 * (pull.sum(axis=1)[:, None] * place - pull @ place)
        gain = np.maximum(np.where(slope * speed < 0, gain + 0.2, gain * 0.8), 0.01)
        speed = (0.5 if early else 0.8) * speed - max(n / 48, 50) * gain * slope
        place = place + speed
    return place.astype(np.float64)


def _fill(points: np.ndarray, rows: np.ndarray, box: np.ndarray, level: int, axes: np.ndarray, out: np.ndarray) -> None:
    """Cuts ``rows`` into cells and writes their places inside ``box`` to ``out``."""
    if len(rows) > CELL:
        order = rows[np.argsort(points[rows] @ _widest(points[rows])[:, 0], kind="stable")]
        for upper, half in enumerate(np.array_split(order, 2)):
            _fill(points, half, _half(box, level, upper), level + 1, axes, out)
        return
    place = embed(points[rows], points[rows] @ axes)
    spread = np.ptp(place, axis=0)
    inside = np.where(spread > 0, (place - place.min(axis=0)) / np.where(spread > 0, spread, 1), 0.5)
    out[rows] = box[0] + (0.03 + 0.94 * inside) * (box[1] - box[0])


def neighbour_map(standardized: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("member_id",)) -> DataFrame:
    """(keep..., x, y): places in the unit square where members with similar features lie close together.

    Members with equal features share one place, however many they are.  ``cols`` must be free
    of nulls, as ``standardize_features`` leaves them.
    """
    vector = F.array(*[F.col(f"`{c}`").cast("double") for c in cols])
    members = standardized.select(*keep, vector.alias("_features"))
    points = members.select("_features").distinct()
    count = points.count()
    depth = min(MAX_DEPTH, max(0, (count - 1) // (2 * CELL)).bit_length())
    share = min(1.0, SAMPLE_PER_PART * 2 ** depth / max(count, 1))
    drawn = points.where(seeded_uniform(7, F.col("_features")) < share)
    sample = np.array([r[0] for r in drawn.collect()], dtype=float).reshape(-1, len(cols))
    cuts = learn_cuts(sample, depth)
    axes = _widest(sample, 2) if len(sample) else np.eye(len(cols), 2)

    @F.pandas_udf("long")
    def part(features: pd.Series) -> pd.Series:
        return pd.Series(part_of(np.stack(features), cuts, depth))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        features = np.stack(group["_features"])
        order = np.lexsort(features.T)       # the same places in whatever order the rows arrive
        box, leaf = np.array([[0.0, 0.0], [1.0, 1.0]]), int(group["_part"].iloc[0])
        for level in range(depth):
            box = _half(box, level, leaf >> (depth - 1 - level) & 1)
        out = np.zeros((len(features), 2))
        _fill(features, order, box, depth, axes, out)
        return pd.DataFrame({"_features": group["_features"], "x": out[:, 0], "y": out[:, 1]})

    placed = points.withColumn("_part", part("_features")).groupBy("_part").applyInPandas(
        place, "_features array<double>, x double, y double")
    return members.join(placed, "_features").select(*keep, "x", "y")
