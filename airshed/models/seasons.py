"""Seasonal-trend decomposition by weighted local regression, with a linear trend and an annual harmonic.

The weights depend only on the offset in days, so every sum in the normal equations is a cross-correlation of the
city's daily series with a fixed kernel. A self-join would shuffle each row about a thousand times; here it is
shuffled once, by city, and task memory is bounded by the date range.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY
from airshed.functions.numeric import is_finite
from airshed.runtime import ensure_partitioned_by_city

YEAR_DAYS = 365.25
BANDWIDTH_DAYS = 548
MIN_WINDOW_DAYS = 365

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_local_regressions(
    day_numbers: np.ndarray, values: np.ndarray, bandwidth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's window count and local level, slope, cosine and sine coefficients.

    ``day_numbers`` must be ascending. Coefficients are NaN for windows with fewer than ``MIN_WINDOW_DAYS`` values.
    """
    offsets = np.arange(1 - bandwidth, bandwidth)
    angles = 2 * np.pi * offsets / YEAR_DAYS
    basis = np.stack(
        [np.ones(len(offsets)), offsets / bandwidth, np.cos(angles), np.sin(angles)]
    )
    kernels = basis * (1 - np.abs(offsets / bandwidth) ** 3) ** 3

    # Cap gaps at the bandwidth, since no window spans a gap that long.
    indices = np.r_[0, np.cumsum(np.minimum(np.diff(day_numbers), bandwidth))]
    mask, dense_values = daily_grid = np.zeros((2, indices[-1] + len(offsets)))
    daily_grid[:, indices + bandwidth - 1] = np.ones(len(values)), values

    counts = np.correlate(mask, basis[0])[indices].astype(np.int64)
    is_valid = counts >= MIN_WINDOW_DAYS
    gram = np.array(
        [
            [np.correlate(mask, kernel * term)[indices[is_valid]] for term in basis]
            for kernel in kernels
        ]
    )
    rhs = np.array(
        [[np.correlate(dense_values, kernel)[indices[is_valid]] for kernel in kernels]]
    )
    coefficients = np.full((len(values), len(basis)), np.nan)
    coefficients[is_valid] = np.linalg.solve(gram.T, rhs.T)[..., 0]
    return counts, coefficients


def decompose(
    days: DataFrame, measure: str = "pm10_mean", bandwidth_days: int = BANDWIDTH_DAYS
) -> DataFrame:
    """Decompose each finite value into additive ``trend``, ``seasonal`` and ``remainder`` components.

    Each day's window contains the ``n_days`` values less than ``bandwidth_days`` away, with tricube weights. Missing
    days are not imputed. The components are null where the window has less than a year of values.
    """
    if 2 * bandwidth_days <= MIN_WINDOW_DAYS:
        raise ValueError("The window must be able to hold a year.")

    def decompose_city(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        day_numbers = series["date"].to_numpy().astype(np.int64)
        counts, coefficients = fit_local_regressions(
            day_numbers, series[measure].to_numpy(), bandwidth_days
        )
        trend, _, seasonal, _ = (
            pa.array(term, from_pandas=True) for term in coefficients.T
        )
        return pa.table(
            [*series.columns, counts, trend, seasonal],
            [*CITY_DAY, measure, "n_days", "trend", "seasonal"],
        )

    finite_df = days.where(is_finite(F.col(measure))).select(*CITY_DAY, measure)
    schema = f"city string, date date, {measure} double, n_days bigint, trend double, seasonal double"
    components = (
        ensure_partitioned_by_city(finite_df)
        .groupBy("city")
        .applyInArrow(decompose_city, schema)
    )
    return components.withColumn(
        "remainder", F.col(measure) - F.col("trend") - F.col("seasonal")
    )
