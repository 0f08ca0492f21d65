"""Minimum covariance determinant (MCD) estimator (Rousseeuw and Van Driessen, 1999) for one block of points.

Points are scaled so that 1 is the smallest meaningful spread in each dimension, and every covariance is regularized
by adding the identity matrix. This handles features that are constant in clean data, as symbol counts often are.
"""

from __future__ import annotations

from math import ceil, sqrt
from statistics import NormalDist

import numpy as np

# The raw estimate is refined on the points inside the ellipsoid covering this fraction of a normal distribution.
_REWEIGHTING_QUANTILE = 0.975


def find_inliers(points: np.ndarray, support_fraction: float) -> np.ndarray:
    """Return the points near the MCD subset: the ``support_fraction`` with the smallest covariance determinant."""
    n_support = ceil(support_fraction * len(points))
    _, subset = min(
        (
            _run_concentration_steps(points, initial_subset, n_support)
            for initial_subset in _initial_subsets(points)
        ),
        key=lambda result: result[0],
    )
    center, covariance = _moments(points[subset])
    distances = _squared_distances(
        points,
        center,
        covariance * _consistency_factor(support_fraction, points.shape[1]),
    )
    is_inlier = distances <= _chi_square_quantile(
        _REWEIGHTING_QUANTILE, points.shape[1]
    )
    is_inlier[subset] = True
    return points[is_inlier]


def whitening(inlier_covariance: np.ndarray) -> np.ndarray:
    """Return the whitening matrix, which maps a centered point to a vector whose norm is its Mahalanobis distance."""
    return _inverse_cholesky(
        inlier_covariance
        * _consistency_factor(_REWEIGHTING_QUANTILE, len(inlier_covariance))
    )


def _initial_subsets(points: np.ndarray) -> list[np.ndarray]:
    """Return the indices of the most central half of the points under each of three robust scatter estimates.

    These deterministic starts replace random restarts (Hubert et al., 2012).
    """
    scaled = _robust_standardise(points)
    spatial_signs = scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12
    )
    bases = [
        np.eye(points.shape[1]),
        *(
            np.linalg.eigh(x.T @ x).eigenvectors
            for x in (spatial_signs, np.tanh(scaled))
        ),
    ]
    half = (len(points) + 1) // 2
    return [
        np.argsort((_robust_standardise(scaled @ basis) ** 2).sum(axis=1), stable=True)[
            :half
        ]
        for basis in bases
    ]


def _robust_standardise(points: np.ndarray) -> np.ndarray:
    centered = points - np.median(points, axis=0)
    return centered / np.hypot(
        np.median(np.abs(centered), axis=0) / NormalDist().inv_cdf(0.75), 1
    )


def _run_concentration_steps(
    points: np.ndarray, subset: np.ndarray, n_support: int
) -> tuple[float, np.ndarray]:
    """Replace the subset with its ``n_support`` nearest points until the log determinant stops decreasing."""
    best_log_det, (center, covariance) = np.inf, _moments(points[subset])
    while True:
        nearest = np.argpartition(
            _squared_distances(points, center, covariance), n_support - 1
        )[:n_support]
        center, covariance = _moments(points[nearest])
        log_det = np.linalg.slogdet(covariance + np.eye(len(center))).logabsdet
        if not log_det < best_log_det - 1e-9:
            return best_log_det, subset
        best_log_det, subset = log_det, nearest


def _moments(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    center = points.mean(axis=0)
    centered = points - center
    return center, centered.T @ centered / len(points)


def _inverse_cholesky(covariance: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(covariance + np.eye(len(covariance))))


def _squared_distances(
    points: np.ndarray, center: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    whitened = (points - center) @ _inverse_cholesky(covariance).T
    return np.einsum("ij,ij->i", whitened, whitened)


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the distribution of ``(chi_square / dof) ** (1 / 3)``."""
    return NormalDist(1 - 2 / (9 * dof), sqrt(2 / (9 * dof)))


def _chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _consistency_factor(fraction: float, dof: int) -> float:
    """Return the factor that corrects a covariance estimated from the central ``fraction`` of a normal distribution."""
    return fraction / _wilson_hilferty_distribution(dof + 2).cdf(
        (_chi_square_quantile(fraction, dof) / (dof + 2)) ** (1 / 3)
    )
