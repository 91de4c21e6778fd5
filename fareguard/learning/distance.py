"""Mahalanobis distance as a fitted feature, measuring how far a row lies from the training distribution."""

from __future__ import annotations

import numpy as np

from fareguard.learning.array_stages import Arrays, ArrayTransformer, ArrayEstimator

# A covariance matrix is treated as singular if the ratio of its smallest to largest eigenvalue is at most this value.
SINGULARITY_TOLERANCE = 1e-12


class MahalanobisModel(ArrayTransformer):
    """Computes the whitened distance from the fitted mean; null if the row has missing values or the fit is degenerate."""

    def apply(
        self, values: np.ndarray, mean: np.ndarray, whitening: np.ndarray
    ) -> np.ndarray:
        return np.hypot.reduce((values - mean) @ whitening, axis=1, initial=0.0)


class MahalanobisDistance(ArrayEstimator):
    """Fits the mean and population covariance of rows with no missing values. A singular covariance gives null distances.

    Each batch is centred on its own mean, and summaries are merged with the pairwise update of Chan, Golub and LeVeque
    (1979). This stays numerically stable when values are far from zero.
    """

    fitted_class = MahalanobisModel

    def summarize(self, values: np.ndarray) -> Arrays:
        complete = values[~np.isnan(values).any(axis=1)]
        shift = complete[:1].sum(axis=0)
        mean = shift + (complete - shift).sum(axis=0) / max(len(complete), 1)
        return {
            "count": np.array(len(complete)),
            "mean": mean,
            "scatter": (complete - mean).T @ (complete - mean),
        }

    def merge(self, left: Arrays, right: Arrays) -> Arrays:
        count = left["count"] + right["count"]
        delta = right["mean"] - left["mean"]
        right_weight = right["count"] / max(count, 1)
        scatter = (
            left["scatter"]
            + right["scatter"]
            + np.outer(delta, left["count"] * right_weight * delta)
        )
        return {
            "count": count,
            "mean": left["mean"] + right_weight * delta,
            "scatter": scatter,
        }

    def finish(self, summary: Arrays) -> Arrays:
        whitening = np.full_like(summary["scatter"], np.nan)
        if summary["count"] and np.isfinite(summary["scatter"]).all():
            eigenvalues, eigenvectors = np.linalg.eigh(
                summary["scatter"] / summary["count"]
            )
            if eigenvalues[0] > SINGULARITY_TOLERANCE * eigenvalues[-1]:
                whitening = eigenvectors / np.sqrt(eigenvalues)
        return {"mean": summary["mean"], "whitening": whitening}
