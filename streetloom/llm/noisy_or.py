"""Multiple-instance learning with a leaky noisy-OR model: a bag is positive if any of its instances is.

An instance's probability is a logistic function of its summed feature weights, rescaled to be 0 when it has no
features, so bag size alone does not raise the score. The leak is the background probability that a bag is positive
without any evidence, and absorbs label noise. Probabilities ``p`` are represented as hazards ``-log(1 - p)``, which
are additive under noisy-OR.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BIAS = -3.0
_STEPS = 400
_LEARNING_RATE = 0.3
# Bound the leak so that it cannot make a bag positive on its own, however noisy the labels are.
_LEAK_RANGE = (1e-4, 0.1)


@dataclass(frozen=True)
class Bags:
    """Sparse training data: ``feature[i]`` occurs in ``instance[i]``, and instance ``j`` belongs to ``bag[j]``."""

    feature: np.ndarray
    instance: np.ndarray
    bag: np.ndarray
    is_positive: np.ndarray


def hazard(scores: np.ndarray) -> np.ndarray:
    """Convert instance ``scores`` (summed feature weights) to hazards."""
    return np.logaddexp(0, _BIAS + scores) - np.logaddexp(0, _BIAS)


def probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def fit(
    bags: Bags, n_features: int, lasso: float, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit the non-negative feature weights and the leak hazard using projected Adam with an elastic net penalty.

    The penalty on a weight ``w`` is ``lasso * w + ridge * w**2 / 2``. The L1 term keeps uninformative features at 0.
    The L2 term spreads weight across co-occurring features, so that each is also predictive on its own.
    """
    params = np.append(np.zeros(n_features), np.log(0.05))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        gradient = _gradient(bags, params[:-1], np.exp(params[-1]))
        gradient[:-1] += lasso + ridge * params[:-1]
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-12)
        )
        params -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        params[:-1], params[-1] = np.maximum(params[:-1], 0), np.clip(
            params[-1], *np.log(_LEAK_RANGE)
        )
    return params[:-1], float(np.exp(params[-1]))


def _gradient(bags: Bags, weights: np.ndarray, leak: float) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the weights, followed by ``log(leak)``."""
    scores = np.bincount(bags.instance, weights[bags.feature], len(bags.bag))
    bag_hazards = leak + np.bincount(bags.bag, hazard(scores), len(bags.is_positive))
    grad_hazards = np.where(
        bags.is_positive, -np.exp(-bag_hazards) / probability(bag_hazards), 1.0
    )
    grad_scores = grad_hazards[bags.bag] / (1 + np.exp(-_BIAS - scores))
    return np.append(
        np.bincount(bags.feature, grad_scores[bags.instance], len(weights)),
        grad_hazards.sum() * leak,
    )
