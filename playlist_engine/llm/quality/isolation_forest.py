"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 128
ROWS_PER_TREE = 256
DEPTH = 8


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees as arrays, one row per tree. Node n has children 2n and 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(cls, points: np.ndarray, margin: float, seed: int = 0) -> IsolationForest:
        """Fit each tree on its own small random subsample of the points.

        Split thresholds are drawn from the range of a node's points, extended by `margin` on both
        sides. This lets a tree isolate a new point on a feature that was constant in training,
        with shorter paths for more distant points, and makes differences far below the margin
        negligible.
        """
        rng = np.random.default_rng(seed)
        features = np.zeros((TREES, 2**DEPTH), np.intp)
        thresholds = np.full((TREES, 2**DEPTH), np.inf)
        path_lengths = np.zeros((TREES, 2**DEPTH))

        def build_subtree(
            tree: int, node: int, depth: int, samples: np.ndarray
        ) -> None:
            if depth == DEPTH or len(samples) <= 1:
                # Thresholds in this subtree stay infinite, so points reach its leftmost leaf.
                leaf = (node << (DEPTH - depth)) - 2**DEPTH
                path_lengths[tree, leaf] = depth + _mean_path_length(len(samples))
                return
            feature = features[tree, node] = rng.integers(samples.shape[1])
            values = samples[:, feature]
            threshold = thresholds[tree, node] = rng.uniform(
                values.min() - margin, values.max() + margin
            )
            build_subtree(tree, 2 * node, depth + 1, samples[values < threshold])
            build_subtree(tree, 2 * node + 1, depth + 1, samples[values >= threshold])

        sample_size = min(ROWS_PER_TREE, len(points))
        for tree in range(TREES):
            build_subtree(
                tree, 1, 0, points[rng.permutation(len(points))[:sample_size]]
            )
        return cls(
            features, thresholds, path_lengths, DEPTH + _mean_path_length(sample_size)
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores, from about 0.5 for inliers to 1 for points isolated immediately."""
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(DEPTH):
                node = 2 * node + (points[rows, features[node]] >= thresholds[node])
            total_path_length += path_lengths[node - 2**DEPTH]
        return 2 ** (-total_path_length / TREES / self.usual_length)


def _mean_path_length(num_points: int) -> float:
    """Return the expected number of splits needed to isolate one of `num_points` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))
