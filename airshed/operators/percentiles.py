"""Exact and approximate percentiles of ``value`` per group, returned as ``n_readings``, ``p50`` and so on."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.numeric import clamp
from airshed.operators.skew import MAX_GROUP_ROWS, with_running_totals, summarise_values


def exact_percentiles(
    readings: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute exact percentiles with linear interpolation, for groups of any size."""
    small_group_fn = partial(
        _percentiles_single_task, keys=keys, percents=sorted(percents)
    )
    large_group_fn = partial(
        _percentiles_distributed, keys=keys, percents=sorted(percents)
    )
    return summarise_values(
        readings, keys, small_group_fn, large_group_fn, max_group_rows
    )


def approximate_percentiles(
    readings: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles from mergeable sketches, with a relative rank error of at most ``rank_error``."""
    percentiles = F.percentile_approx(
        "value", [percent / 100 for percent in percents], round(1 / rank_error)
    )
    return _expand_percentile_columns(
        readings.groupBy(*keys).agg(F.count("*"), percentiles), keys, percents
    )


def _expand_percentile_columns(
    summary: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    columns = (
        f"found[{index}] AS p{percent}" for index, percent in enumerate(percents)
    )
    return summary.toDF(*keys, "n_readings", "found").selectExpr(
        *keys, "n_readings", *columns
    )


def _percentiles_single_task(
    counts: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    percentiles = F.percentile(
        "value", [percent / 100 for percent in percents], F.col("count")
    )
    return _expand_percentile_columns(
        counts.groupBy(*keys).agg(F.sum("count"), F.sort_array(percentiles)),
        keys,
        percents,
    )


def _percentiles_distributed(
    counts: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Rank the distinct values across the cluster and interpolate between those at each percentile's position."""
    ranked = with_running_totals(counts, keys, F.col("value"), {"n": F.col("count")})

    def interpolate_percentile(percent: int) -> Column:
        position = (F.col("n_total") - 1) * (percent / 100)
        lower, upper = (
            F.min(F.when(F.col("n_so_far") > index, F.col("value")))
            for index in (F.floor(position), F.ceil(position))
        )
        fraction = F.max(position - F.floor(position))
        return clamp(lower + (upper - lower) * fraction, lower, upper).alias(
            f"p{percent}"
        )

    return ranked.groupBy(*keys).agg(
        F.max("n_total").alias("n_readings"), *map(interpolate_percentile, percents)
    )
