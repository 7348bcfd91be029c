"""NumPy solvers that fit small per-city models inside a Spark task.

Both take a feature matrix without a constant column and return the intercept followed by the coefficients.
"""

import sys

import numpy as np
from pyspark import cloudpickle

MAX_NEWTON_STEPS = 200
RANK_TOLERANCE = 1e-10

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ConvergenceError(ArithmeticError):
    """Raised when a solver does not converge within its iteration limit."""


def _centre_features(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred features and their means.

    Subtracting the first row beforehand makes a constant feature exactly 0, with no floating-point noise.
    """
    shifted = features - features[0]
    shifted_means = shifted.mean(axis=0)
    return shifted - shifted_means, features[0] + shifted_means


def ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression using damped Newton steps.

    The objective is the total log loss plus half the sum of squared coefficients.
    """
    centred, means = _centre_features(features)
    design = np.column_stack([np.ones(len(labels)), centred])
    penalty_mask = np.r_[0.0, np.ones(len(means))]

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalty_mask @ weights**2 / 2

    weights = np.r_[np.log(labels.mean() / (1 - labels.mean())), np.zeros(len(means))]
    for _ in range(MAX_NEWTON_STEPS):
        prob = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (prob - labels) + penalty_mask * weights
        curvature = np.maximum(prob * (1 - prob), 1e-300)
        step = np.linalg.solve(
            (design.T * curvature) @ design + np.diag(penalty_mask), gradient
        )
        if gradient @ step < 1e-10:
            weights -= step
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    else:
        raise ConvergenceError(f"No optimum after {MAX_NEWTON_STEPS} Newton steps.")
    return np.r_[weights[0] - weights[1:] @ means, weights[1:]]


def least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares, using the minimum-norm coefficients if the features are rank-deficient."""
    centred, means = _centre_features(features)
    slopes = np.linalg.lstsq(centred, target - target.mean(), rcond=RANK_TOLERANCE)[0]
    return np.r_[target.mean() - slopes @ means, slopes]
