"""Percentile bootstrap confidence bands for weather trends, without assuming homoscedastic or normal residuals.

Each resample is a vector of per-day counts, and its regression line is computed from count-weighted moments. A city
has at most one row per calendar day, so it is resampled within one task and no replicated rows are shuffled.

When a few outliers dominate a fit, the bounds depend on how many resamples draw them three or four times, which
is noisy under simple random sampling. Counts for the most influential days are therefore stratified over evenly
spaced quantiles of their binomial distributions. Each resample is still a uniform draw of all days with replacement.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.numeric import is_finite
from airshed.operators.trends import RELATIONS

RESAMPLES = 1_000
GRID_POINTS = 100
COUNTS_PER_BATCH = 2**17
# Incommensurate steps, one per stratified day, whose multiples form a low-discrepancy sequence in the unit cube.
STRATIFICATION_STEPS = np.sqrt([2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31])

BANDS_SCHEMA = (
    "city string, relation string, point_no int, n_days bigint, "
    "x double, fitted double, band_low double, band_high double"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _binomial_quantiles(
    levels: np.ndarray, trials: np.ndarray, probability: float
) -> np.ndarray:
    counts = np.zeros_like(trials)
    pmf = (1 - probability) ** trials
    cdf = 0
    for successes in itertools.count(1):
        cdf = cdf + pmf
        below_level = (cdf < levels) & (successes <= trials)
        if not below_level.any():
            return counts
        counts += below_level
        pmf = (
            pmf * (trials - successes + 1) / successes * probability / (1 - probability)
        )


def generate_resample_counts(
    size: int, n_resamples: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield batches of draw counts for ``size`` items, one row per resample. The leading items are stratified."""
    leading_counts = []
    remaining = np.full(n_resamples, size)
    for i, step in enumerate([1 / n_resamples, *STRATIFICATION_STEPS][: size - 1]):
        levels = (np.arange(n_resamples) * step + rng.random()) % 1
        leading_counts.append(_binomial_quantiles(levels, remaining, 1 / (size - i)))
        remaining = remaining - leading_counts[-1]
    stratified_counts = np.column_stack(leading_counts)
    for rows in np.array_split(
        np.arange(n_resamples),
        min(n_resamples * size // COUNTS_PER_BATCH + 1, n_resamples),
    ):
        row_offsets = np.repeat(np.arange(len(rows)) * size, remaining[rows])
        draws = row_offsets + rng.integers(len(leading_counts), size, len(row_offsets))
        counts = np.bincount(draws, minlength=len(rows) * size).reshape(-1, size)
        counts[:, : len(leading_counts)] = stratified_counts[rows]
        yield counts


def _predict_from_sums(sums: np.ndarray, size: int, x_eval: np.ndarray) -> np.ndarray:
    """Evaluate a least-squares line at ``x_eval`` for each row of sums of x, y, x^2 and xy."""
    x, y, xx, xy = sums.T[..., None] / size
    return y + (xy - x * y) / (xx - x * x) * (x_eval - x)


def compute_confidence_band(
    x: np.ndarray,
    y: np.ndarray,
    grid: np.ndarray,
    n_resamples: int,
    confidence: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the fitted line and its lower and upper bounds on a grid. Resamples with constant x are excluded."""
    x_centre, y_centre = np.median(x), np.median(y)
    x_scale = np.abs(x - x_centre).max()
    y_scale = np.abs(y - y_centre).max() or 1
    x, y, grid = (
        (x - x_centre) / x_scale,
        (y - y_centre) / y_scale,
        (grid - x_centre) / x_scale,
    )
    ranks = np.unique(x, return_inverse=True)[1]
    moments = np.column_stack([x, y, x * x, x * y, ranks, ranks**2])
    fitted, y_pred = (
        _predict_from_sums(moments[:, :4].sum(axis=0, keepdims=True), len(x), x_eval)[0]
        for x_eval in (grid, x)
    )

    squared_effects = (
        (y - y_pred)[:, None] * (1 + np.outer(x - x.mean(), grid - x.mean()) / x.var())
    ) ** 2
    influence = (
        squared_effects / np.maximum(squared_effects.sum(axis=0), np.finfo(float).tiny)
    ).max(axis=1)
    moments = moments[np.argsort(-influence, kind="stable")]
    sums = np.vstack(
        [
            counts @ moments
            for counts in generate_resample_counts(len(x), n_resamples, rng)
        ]
    )

    # Integer ranks have exactly zero variance when x is constant, whereas the variance of x may be rounding error.
    has_variance = (len(x) * sums[:, 5] > sums[:, 4] ** 2) & (
        sums[:, 2] / len(x) > (sums[:, 0] / len(x)) ** 2
    )
    bootstrap_fits = (
        _predict_from_sums(sums[has_variance, :4], len(x), grid)
        if has_variance.any()
        else fitted[None]
    )
    bounds = np.quantile(
        bootstrap_fits, [(1 - confidence) / 2, (1 + confidence) / 2], axis=0
    )
    return y_centre + y_scale * np.vstack([fitted, bounds])


def bootstrap_trend_bands(
    daily_df: DataFrame,
    n_resamples: int = RESAMPLES,
    confidence: float = 0.95,
    points: int = GRID_POINTS,
    seed: int = 0,
) -> DataFrame:
    """Compute each city's three trends and confidence bands on an evenly spaced x grid, using days with finite x and y.

    A trend requires at least three such days and two distinct x values. Sampling is seeded by city, relation
    and ``seed``, so reruns and task retries produce the same bounds.
    """
    if n_resamples < 1 or points < 2 or not 0 < confidence < 1:
        raise ValueError(
            "A band takes a resample, two points and a confidence between 0 and 1."
        )

    def bootstrap_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("date")
        x = group["x"].to_numpy()
        y = group["y"].to_numpy()
        curves = np.empty((4, 0))
        if len(x) >= 3 and x.min() < x.max():
            fractions = np.linspace(0, 1, points)
            grid = x.min() * (1 - fractions) + x.max() * fractions
            rng = np.random.default_rng(group["seed"][0].as_py() % 2**64)
            curves = np.vstack(
                [
                    grid,
                    compute_confidence_band(x, y, grid, n_resamples, confidence, rng),
                ]
            )
        point_indices = np.arange(curves.shape[1], dtype=np.int32)
        group_keys = group.select(["city", "relation"]).take(
            np.zeros_like(point_indices)
        )
        columns = [
            *group_keys.columns,
            point_indices,
            np.full(len(point_indices), len(x)),
            *curves,
        ]
        return pa.table(
            columns, [field.split()[0] for field in BANDS_SCHEMA.split(", ")]
        )

    structs_sql = ", ".join(
        f"struct('{name}' AS relation, {x} AS x, {y} AS y)"
        for name, (x, y) in RELATIONS.items()
    )
    return (
        daily_df.selectExpr("city", "date", f"inline(array({structs_sql}))")
        .filter(is_finite(F.col("x")) & is_finite(F.col("y")))
        .withColumn("seed", F.xxhash64("city", "relation", F.lit(seed)))
        .groupBy("city", "relation")
        .applyInArrow(bootstrap_group, BANDS_SCHEMA)
    )
