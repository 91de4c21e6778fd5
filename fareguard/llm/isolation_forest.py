"""Isolation forest (Liu, Ting and Zhou, 2008): anomalous rows take fewer random splits to isolate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def expected_path_length(n_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """Trees stored in heap order, one per row of each array. A leaf above the last level routes all rows left."""

    columns: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        n_trees: int,
        rows_per_tree: int,
        seed: int,
        max_depth: int = 8,
        weights: np.ndarray | None = None,
        anomalies: np.ndarray | None = None,
        anomalies_per_tree: int = 1,
    ) -> IsolationForest:
        """Fit each tree on its own subsample of ``sample``. Split features are drawn according to ``weights``.

        Shallow trees isolate distant clusters and single outliers; deep trees also isolate the edge of the main cluster.
        Known ``anomalies`` widen the range that split thresholds are drawn from, but many in one tree would mask each
        other. They are therefore passed separately from ``sample``, and each tree gets only ``anomalies_per_tree``.
        """
        weights = np.ones(sample.shape[1]) if weights is None else weights
        pools = [
            (sample, rows_per_tree),
            (sample[:0] if anomalies is None else anomalies, anomalies_per_tree),
        ]
        pools = [(pool, min(count, len(pool))) for pool, count in pools]
        rng = np.random.default_rng(seed)
        rows_per_tree = sum(count for _, count in pools)
        shape = (n_trees, 2 ** (max_depth + 1) - 1)
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            rows_per_tree,
        )
        for tree in range(n_trees):
            subsamples = [
                pool[rng.choice(len(pool), count, replace=False)]
                for pool, count in pools
            ]
            stack = [(0, 0, np.vstack(subsamples))]
            while stack:
                node, depth, rows = stack.pop()
                varying_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
                if depth == max_depth or not len(varying_features):
                    leftmost_leaf = ((node + 1) << (max_depth - depth)) - 1
                    forest.path_lengths[tree, leftmost_leaf] = (
                        depth + expected_path_length(len(rows))
                    )
                    continue
                probs = weights[varying_features] / weights[varying_features].sum()
                feature = forest.columns[tree, node] = rng.choice(
                    varying_features, p=probs
                )
                threshold = forest.cuts[tree, node] = rng.uniform(
                    rows[:, feature].min(), rows[:, feature].max()
                )
                goes_right = rows[:, feature] > threshold
                stack += [
                    (2 * node + 1, depth + 1, rows[~goes_right]),
                    (2 * node + 2, depth + 1, rows[goes_right]),
                ]
        return forest

    def anomaly_scores(self, rows: np.ndarray) -> np.ndarray:
        """Score each row from 0 to 1. Normal rows score about 0.5 or less, and shorter paths score higher."""
        if self.rows_per_tree < 2:
            return np.full(len(rows), 0.5)
        total_path_length = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, path_lengths in zip(
            self.columns, self.cuts, self.path_lengths
        ):
            nodes = np.zeros(len(rows), np.int64)
            for _ in range(len(features).bit_length() - 1):
                nodes = (
                    2 * nodes
                    + 1
                    + (rows[row_indices, features[nodes]] > thresholds[nodes])
                )
            total_path_length += path_lengths[nodes]
        return 2 ** (
            -total_path_length
            / len(self.columns)
            / expected_path_length(self.rows_per_tree)
        )
