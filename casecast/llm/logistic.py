"""Penalised logistic regression on a bounded, sparse sample, inside one task.

A chain needs a model per category and fold. Each is small, so fitting them side by side in one job
is far quicker than a distributed solver, which starts a job for every step of every model.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The probabilities that these log odds stand for."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """One weight per column of a matrix given by its entries, by truncated Newton steps."""

    def margins(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels))

    def per_column(per_row: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * per_row[rows])

    def loss(weights: np.ndarray) -> float:
        against = margins(weights) * np.where(labels, -1, 1)
        return np.logaddexp(0, against).sum() + ridge / 2 * weights @ weights

    weights = np.zeros(columns.max() + 1)
    for _ in range(_MAX_ITERATIONS):
        chances = sigmoid(margins(weights))
        before = loss(weights)
        curvature = chances * (1 - chances)
        step = _solve_conjugate_gradient(
            lambda along: per_column(curvature * margins(along)) + ridge * along,
            per_column(labels - chances) - ridge * weights,
        )
        while (after := loss(weights + step)) > before:
            step /= 2
        weights += step
        if before - after <= _TOLERANCE * before:
            break
    return weights


def _solve_conjugate_gradient(
    times: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Roughly the ``x`` with ``times(x) = target``, by conjugate gradients."""
    solution = np.zeros_like(target)
    left = target
    direction = target
    for _ in range(_MAX_ITERATIONS):
        if (size := left @ left) <= 0.01 * (target @ target):
            break
        moved = times(direction)
        length = size / (direction @ moved)
        solution = solution + length * direction
        left = left - length * moved
        direction = left + (left @ left) / size * direction
    return solution
