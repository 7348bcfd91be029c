"""Linear support vector machine trained with a distributed Newton method.

Quasi-Newton methods stall where the hinge loss is non-differentiable, so the loss is smoothed and the
smoothing is reduced until the duality gap is within tolerance. Each task aggregates a fixed partition of
the examples and the partial sums are added exactly, so the fit does not depend on task completion order.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from airshed.models.solvers import ConvergenceError

MAX_PASSES = 500
RELATIVE_GAP = 1e-3
SMOOTHING_REDUCTION_FACTOR = 4

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _ObjectiveEvaluation(NamedTuple):
    """The exact and smoothed objectives, duality gap and smoothed objective's derivatives at given weights."""

    objective: float
    smoothed: float
    gap: float
    gradient: np.ndarray
    hessian: np.ndarray


def _compute_partition_sums(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, width: float
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(3 + len(weights) + len(weights) ** 2)
    for batch in batches:
        cost, sign, *features = (
            column.to_numpy().astype(float) for column in batch.columns
        )
        signed_design = np.vstack([np.ones(len(sign)), *features]) * sign
        violation = 1 - weights @ signed_design
        hinge = np.maximum(violation, 0)
        slope = (1 + np.tanh(violation / width / 2)) / 2
        losses = (
            np.vstack(
                [
                    hinge,
                    width * np.logaddexp(0, violation / width),
                    hinge - slope * violation,
                ]
            )
            @ cost
        )
        curvature = cost * np.maximum(slope * (1 - slope), 1e-30) / width
        sums += np.r_[
            losses,
            -signed_design @ (cost * slope),
            ((signed_design * curvature) @ signed_design.T).ravel(),
        ]
    yield pa.record_batch([pa.array([sums])], ["sums"])


def _evaluate_objective(
    examples: DataFrame, weights: np.ndarray, width: float
) -> _ObjectiveEvaluation:
    partial_sums = examples.mapInArrow(
        partial(_compute_partition_sums, weights=weights, width=width),
        "sums array<double>",
    ).collect()
    hinge, smoothed, gap, *derivatives = map(
        math.fsum, zip(*(row.sums for row in partial_sums))
    )
    gradient, *hessian = np.reshape(derivatives, (-1, len(weights)))
    penalty_mask = np.r_[0.0, np.ones(len(weights) - 1)]
    penalty = penalty_mask @ weights**2 / 2
    return _ObjectiveEvaluation(
        hinge + penalty,
        smoothed + penalty,
        gap,
        gradient + penalty_mask * weights,
        hessian + np.diag(penalty_mask),
    )


def fit_linear_svm(examples: DataFrame) -> np.ndarray:
    """Fit a linear SVM and return the intercept followed by the coefficients.

    The objective is the total cost-weighted hinge loss plus half the sum of squared coefficients.
    The columns of ``examples`` are, in order, a cost, a label of 1 or -1, and the features.
    """
    weights = np.zeros(len(examples.columns) - 1)
    width = 1.0
    current = step = None
    for _ in range(MAX_PASSES):
        if current is None:
            current = _evaluate_objective(examples, weights, width)
        elif (
            trial := _evaluate_objective(examples, weights - step, width)
        ).smoothed <= current.smoothed - current.gradient @ step / 4:
            weights, current = weights - step, trial
        else:
            step /= 4
            continue
        step = np.linalg.solve(current.hessian, current.gradient)
        if current.gradient @ step <= RELATIVE_GAP * current.objective / 100:
            if current.gap <= RELATIVE_GAP * current.objective:
                return weights
            width = width / SMOOTHING_REDUCTION_FACTOR
            current = None
    raise ConvergenceError(f"The SVM did not reach its optimum in {MAX_PASSES} passes.")
