"""Iterative sigma clipping of each station's series.

Each pass removes values more than ``sigmas`` standard deviations from the mean of the remaining values,
until a pass removes nothing. The retained values always form an interval, so ``kept_min`` and
``kept_max`` describe the result and the readings themselves are never rewritten.
"""

import itertools
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.numeric import clamp
from airshed.operators.skew import (
    MAX_GROUP_ROWS,
    LookupTable,
    join_groups,
    summarise_values,
)
from airshed.runtime import checkpoint

SERIES_KEY = ["station_id", "parameter"]
SUMMARY_FIELDS = {
    "n_readings": "bigint",
    "n_kept": "bigint",
    "n_rounds": "int",
    "kept_mean": "double",
    "kept_min": "double",
    "kept_max": "double",
}


def clip_series(
    readings: DataFrame, sigmas: float = 4.0, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Sigma-clip valid readings until convergence and summarise the retained values per station and parameter."""
    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or a pass could remove every value."
        )
    clip_small, clip_large = (
        partial(clip_fn, sigmas=sigmas)
        for clip_fn in (_clip_single_task, _clip_distributed)
    )
    return summarise_values(
        readings, SERIES_KEY, clip_small, clip_large, max_group_rows
    )


def with_clip_outcome(readings: DataFrame, summary: DataFrame) -> DataFrame:
    """Add an ``outcome`` column (``kept`` or ``removed``) to the readings that ``summary`` was computed from."""
    in_bounds = F.col("value").between(F.col("kept_min"), F.col("kept_max"))
    bounds = LookupTable(
        summary.selectExpr(*SERIES_KEY, "kept_min", "kept_max", "n_readings AS size")
    )
    joined = (
        bounds.join(readings, SERIES_KEY)
        if bounds.is_broadcast
        else join_groups(readings, bounds.table, SERIES_KEY)
    )
    return joined.withColumn(
        "outcome", F.when(in_bounds, "kept").otherwise("removed")
    ).drop("kept_min", "kept_max", "size")


def _clip_single_task(counts: DataFrame, sigmas: float) -> DataFrame:
    def sigma_clip(values: np.ndarray, weights: np.ndarray) -> tuple:
        order = np.argsort(values)
        n_readings = weights.sum()
        values, weights = values[order], weights[order]
        for n_rounds in itertools.count():
            n_kept = weights.sum()
            mean = min(max(values @ weights / n_kept, values[0]), values[-1])
            squared_deviations = (values - mean) ** 2
            is_outlier = squared_deviations * (n_kept - 1) > sigmas**2 * (
                squared_deviations @ weights
            )
            if not is_outlier.any():
                return n_readings, n_kept, n_rounds, mean, values[0], values[-1]
            values = values[~is_outlier]
            weights = weights[~is_outlier]

    @F.pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in SUMMARY_FIELDS.items())
    )
    def sigma_clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(sigma_clip, values, weights), columns=list(SUMMARY_FIELDS)
        )

    return (
        counts.groupBy(SERIES_KEY)
        .agg(F.collect_list(F.struct("value", "count")).alias("series"))
        .select(
            *SERIES_KEY, sigma_clip_udf("series.value", "series.count").alias("summary")
        )
        .select(*SERIES_KEY, "summary.*")
    )


def _clip_distributed(counts: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip with one distributed aggregation per pass over the series that have not yet converged."""
    counts = checkpoint(counts)
    value = F.col("value")
    mean = F.col("kept_mean")
    threshold = sigmas * F.col("deviation")
    max_deviation = F.greatest(F.col("kept_max") - mean, mean - F.col("kept_min"))
    has_outlier = F.coalesce(max_deviation > threshold, F.lit(False))
    is_inlier = value.between(F.col("kept_min"), F.col("kept_max")) & (
        F.abs(value - mean) <= threshold
    )

    remaining, converged = counts, []
    for n_rounds in itertools.count():
        moments = checkpoint(_compute_moments(remaining))
        converged.append(
            moments.where(~has_outlier).withColumn("n_rounds", F.lit(n_rounds))
        )
        unconverged = LookupTable(moments.where(has_outlier))
        if unconverged.is_empty:
            break
        remaining = (
            unconverged.join(counts, SERIES_KEY).where(is_inlier).select(counts.columns)
        )
    totals = counts.groupBy(SERIES_KEY).agg(F.sum("count").alias("n_readings"))
    return (
        reduce(DataFrame.unionByName, converged)
        .join(totals, SERIES_KEY)
        .select(*SERIES_KEY, *SUMMARY_FIELDS)
    )


def _compute_moments(counts: DataFrame) -> DataFrame:
    """Compute each series' size, mean, bounds and sample standard deviation from its value counts.

    Spark's numerically stable variance does not support weights, so values are aggregated by count
    and the partial statistics are then merged.
    """
    series_window = Window.partitionBy(SERIES_KEY)
    n, mean = F.col("n"), F.col("mean")
    overall_mean = F.sum(n * mean).over(series_window) / F.sum(n).over(series_window)
    sum_of_squares = F.sum(n * (F.col("variance") + (mean - F.col("kept_mean")) ** 2))
    return (
        counts.groupBy(*SERIES_KEY, "count")
        .agg(
            F.sum("count").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "kept_mean",
            clamp(
                overall_mean,
                F.min("low").over(series_window),
                F.max("high").over(series_window),
            ),
        )
        .groupBy(*SERIES_KEY, "kept_mean")
        .agg(
            F.sum(n).alias("n_kept"),
            F.min("low").alias("kept_min"),
            F.max("high").alias("kept_max"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("deviation"),
        )
    )
