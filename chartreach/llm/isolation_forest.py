"""An isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Each tree is an array in which node n has children 2n and 2n + 1. ``low`` and ``high`` bound the split feature
# over the node's training points. ``remaining`` is the expected number of further splits at a leaf.
_NODE_DTYPE = np.dtype(
    [
        ("inner", bool),
        ("feature", int),
        ("split", float),
        ("low", float),
        ("high", float),
        ("remaining", float),
    ]
)


@dataclass(frozen=True)
class IsolationForest:
    trees: np.ndarray
    points_per_tree: int
    resolution: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        num_trees: int = 100,
        points_per_tree: int = 256,
        resolution: float = 0.0,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on its own random subsample of ``points``.

        ``resolution`` is the minimum width of a feature range for both splitting and scoring, so that a small
        deviation in a near-constant feature is not treated as an anomaly.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        forest = np.zeros(
            (num_trees, 2 << math.ceil(math.log2(max(sample_size, 1)))), _NODE_DTYPE
        )
        for tree in forest:
            _grow_tree(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                resolution,
                rng,
            )
        return cls(forest, sample_size, resolution)

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the mean number of splits to isolate each point, as if it were in each tree's training sample.

        A point outside a node's range would have widened that range, and a split in the added interval would have
        isolated it. Accounting for that probability lets a forest trained on normal points detect unseen outliers.
        """
        total_lengths = np.zeros(len(points))
        rows = np.arange(len(points))
        for tree in self.trees:
            is_internal, feature, split, low, high, remaining = (
                tree[field].copy() for field in _NODE_DTYPE.names
            )
            width = np.maximum(high - low, max(self.resolution, np.finfo(float).tiny))
            node = np.ones(len(points), int)
            reach_prob = np.ones(len(points))
            for _ in range(len(tree).bit_length() - 1):
                total_lengths += reach_prob * (is_internal[node] + remaining[node])
                value = points[rows, feature[node]]
                distance_to_range = np.maximum(
                    0, np.maximum(low[node] - value, value - high[node])
                )
                reach_prob *= (
                    is_internal[node] * width[node] / (width[node] + distance_to_range)
                )
                node = 2 * node + (value.clip(low[node], high[node]) > split[node])
        return total_lengths / len(self.trees)

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Score anomalies near 1 and normal points at 0.5 or less. Return 0.5 if trees have fewer than two points."""
        if self.points_per_tree < 2:
            return np.full(len(points), 0.5)
        return 2 ** (
            -self.path_lengths(points) / expected_path_length(self.points_per_tree)
        )


def expected_path_length(num_points: int) -> float:
    """Return the mean leaf depth of a random binary tree over ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))


def _grow_tree(
    tree: np.ndarray,
    node: int,
    points: np.ndarray,
    resolution: float,
    rng: np.random.Generator,
) -> None:
    if len(points) < 2 or 2 * node >= len(tree):
        tree["remaining"][node] = expected_path_length(len(points))
        return
    feature = rng.integers(points.shape[1])
    values = points[:, feature]
    split = values.min() + rng.uniform(0, max(np.ptp(values), resolution))
    tree[node] = (True, feature, split, values.min(), values.max(), 0.0)
    _grow_tree(tree, 2 * node, points[values <= split], resolution, rng)
    _grow_tree(tree, 2 * node + 1, points[values > split], resolution, rng)
