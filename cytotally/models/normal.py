"""A multivariate normal distribution for partially observed vectors.

Several distributions are handled at once, stacked along the first axis of every array. Missing entries are stored
as 0, and a Boolean mask marks the observed ones.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cytotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_STEPS = 100_000
_EM_TOLERANCE = 1e-4
_ROUNDING_TOLERANCE = 1e-9
_MIN_VARIANCE = 1e-6


class MissingnessPattern(NamedTuple):
    """Weighted sums of the cross ``products`` of ``[1, vector]`` over all vectors with the same ``seen`` mask."""

    seen: np.ndarray
    products: np.ndarray


class Normal(NamedTuple):
    """Stacked means and covariance matrices."""

    mean: np.ndarray
    covariance: np.ndarray

    def given(self, observed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the linear map from ``[1, vector]`` to the conditional mean, and the conditional covariance."""
        slopes = np.zeros_like(self.covariance)
        slopes[:, observed] = np.linalg.solve(
            self.covariance[:, observed][:, :, observed], self.covariance[:, observed]
        )
        intercepts = self.mean[:, None] - self.mean[:, None] @ slopes
        return (
            np.concatenate([intercepts, slopes], axis=1),
            self.covariance - self.covariance @ slopes,
        )

    def complete(
        self, vectors: np.ndarray, observed: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return a copy of ``vectors`` per distribution, imputing missing entries using standard normal ``noise``."""
        missing = ~observed
        coefficients, conditional_cov = self.given(observed)
        expected = coefficients[:, :1, missing] + vectors @ coefficients[:, 1:, missing]
        completed = np.tile(vectors, (len(self.mean), 1, 1))
        completed[:, :, missing] = (
            expected
            + noise @ np.linalg.cholesky(conditional_cov[:, missing][:, :, missing]).mT
        )
        return completed


def _fit_diagonal_normal(patterns: Sequence[MissingnessPattern]) -> Normal:
    """Estimate each entry's mean and variance from the vectors in which it was observed."""
    pooled = sum(pattern.products for pattern in patterns)
    weights = sum(pattern.products[:, 0, :1] * pattern.seen for pattern in patterns)
    weights = np.where(weights > 0, weights, 1)
    mean = pooled[:, 0, 1:] / weights
    variance = np.diagonal(pooled, axis1=1, axis2=2)[:, 1:] / weights - mean**2
    return Normal(
        mean, np.maximum(variance, _MIN_VARIANCE)[:, None] * np.eye(mean.shape[1])
    )


def _em_step(
    model: Normal, patterns: Sequence[MissingnessPattern], prior: np.ndarray
) -> Normal:
    weight = sums = squares = 0.0
    for observed, products in patterns:
        coefficients, conditional_cov = model.given(observed)
        completed = products @ coefficients
        weight += products[:, 0, :1]
        sums += completed[:, 0]
        squares += coefficients.mT @ completed + products[:, :1, :1] * conditional_cov
    mean = sums / weight
    scatter = (squares + squares.mT) / 2 - sums[:, :, None] * mean[:, None]
    return Normal(mean, (scatter + prior) / (weight[:, None] + 1))


def fit_normal(
    patterns: Sequence[MissingnessPattern], max_steps: int = _MAX_STEPS
) -> Normal:
    """Fit by expectation maximisation. A prior of one pseudo-observation keeps small-group covariances invertible."""
    model = initial = _fit_diagonal_normal(patterns)
    for _ in range(max_steps):
        previous, model = model, _em_step(model, patterns, prior=initial.covariance)
        changes = (
            np.abs(new - old).max() - _ROUNDING_TOLERANCE * np.abs(new).max()
            for new, old in zip(model, previous)
        )
        if max(changes) < _EM_TOLERANCE:
            return model
    raise ArithmeticError(f"The normal model did not converge in {max_steps} steps.")
