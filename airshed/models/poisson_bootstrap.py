"""Poisson block bootstrap confidence bands for multi-city trends whose data is too large for a single task.

Each resample weights every block of a city's days by a Poisson(1) count (Hanley and MacGibbon, 2006). The counts
are independent and seeded by the block's hash, so each task weights its blocks' moments locally and only partial
sums are shuffled. Blocks keep consecutive days together because they are strongly autocorrelated.

Both axes are quantised to about a million steps. The moments are then integers, so their sums are exact
and deterministic regardless of partitioning or task retries.
"""

import math
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions.numeric import is_finite
from airshed.models.bootstrap import GRID_POINTS, RESAMPLES
from airshed.operators.skew import LookupTable, sort_merge_join
from airshed.operators.trends import RELATIONS
from airshed.runtime import checkpoint

BLOCK_DAYS = 14
# These three limits, with Poisson counts below 16, prevent 64-bit overflow in a task's partial sums.
AXIS_STEPS = 2**20
MAX_BLOCK_DAYS = 366
BLOCKS_PER_BATCH = 2**10

MOMENTS = {"n": "1", "sx": "x", "sy": "y", "sxx": "x * x", "sxy": "x * y"}
POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(15)])
BAND_SCHEMA = "point_no int, n_days bigint, x double, fitted double, band_low double, band_high double"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def generate_poisson_counts(hashes: np.ndarray, n_resamples: int) -> np.ndarray:
    """Generate Poisson(1) counts using SplitMix64, with one row per resample and one column per block."""
    states = (
        hashes.view(np.uint64)
        + np.arange(1, n_resamples + 1, dtype=np.uint64)[:, None] * 0x9E3779B97F4A7C15
    )
    states = (states ^ states >> 30) * 0xBF58476D1CE4E5B9
    states = (states ^ states >> 27) * 0x94D049BB133111EB
    return np.searchsorted(POISSON_CDF, (states ^ states >> 31) / 2.0**64)


def _quantize_axis(axis: str) -> Column:
    """Min-max scale an axis to integers in [0, ``AXIS_STEPS``]. Values are halved so subtraction cannot overflow."""
    value, low, high = (
        F.col(name) / 2 for name in (axis, f"{axis}_min", f"{axis}_max")
    )
    return (
        F.rint(F.zeroifnull(F.try_divide(value - low, high - low)) * AXIS_STEPS)
        .cast("long")
        .alias(axis)
    )


def _compute_resample_moments(blocks: DataFrame, n_resamples: int) -> DataFrame:
    """Compute the moments per ``trend`` and ``resample``. Resample 0 is the original data."""

    def sum_weighted_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trend_ids, hashes, *moments = (
                column.to_numpy() for column in batch.columns
            )
            moments = np.column_stack(moments)
            starts = np.union1d(
                np.flatnonzero(np.diff(trend_ids)) + 1,
                np.arange(0, len(trend_ids), BLOCKS_PER_BATCH),
            )
            for start, end in pairwise([*starts, len(trend_ids)]):
                chunk = moments[start:end]
                sums = np.vstack(
                    [
                        chunk.sum(axis=0),
                        generate_poisson_counts(hashes[start:end], n_resamples) @ chunk,
                    ]
                )
                keys = np.full(len(sums), trend_ids[start]), np.arange(len(sums))
                yield pa.record_batch([*keys, *sums.T], output_cols)

    output_cols = ["trend", "resample", *MOMENTS]
    sorted_blocks = blocks.select("trend", "block", *MOMENTS).sortWithinPartitions(
        "trend"
    )
    partial_sums = sorted_blocks.mapInArrow(
        sum_weighted_moments, ", ".join(f"{name} long" for name in output_cols)
    )
    exact_sums = (
        F.sum(F.col(name).cast("decimal(28)")).alias(name) for name in MOMENTS
    )
    return partial_sums.groupBy("trend", "resample").agg(*exact_sums)


def _fit_lines(moments: DataFrame) -> DataFrame:
    """Fit a least-squares line per resample on axes scaled to [0, 1], skipping those with constant quantised x."""
    slope = "double(n * sxy - sx * sy) / double(n * sxx - sx * sx) AS slope"
    intercept = (
        f"(double(sy) - slope * double(sx)) / double(n) / {AXIS_STEPS} AS intercept"
    )
    return moments.where("n * sxx > sx * sx").selectExpr(
        "trend", "resample", "bigint(n) AS n_days", slope, intercept
    )


def bootstrap_pooled_trend_bands(
    days: DataFrame,
    pool_col: str,
    n_resamples: int = RESAMPLES,
    block_days: int = BLOCK_DAYS,
    confidence: float = 0.95,
    points: int = GRID_POINTS,
    seed: int = 0,
) -> DataFrame:
    """Fit the three trends per ``pool_col`` value, with percentile confidence bands on an evenly spaced x grid.

    A trend requires at least three days with finite x and y, and two distinct x values. Null keys form their own
    group. The band is null when all days fall in one block, since there is nothing to resample. Set ``block_days``
    to 1 to resample individual days.
    """
    if n_resamples < 1 or points < 2 or not 0 < confidence < 1:
        raise ValueError(
            "A band takes a resample, two points and a confidence between 0 and 1."
        )
    if not 1 <= block_days <= MAX_BLOCK_DAYS:
        raise ValueError(f"A block has from 1 to {MAX_BLOCK_DAYS} days.")

    def compute_band(fits: pa.Table) -> pa.Table:
        fits = fits.sort_by("resample")
        base_fit = fits.slice(0, 1).to_pylist()[0]
        grid = np.linspace(0, 1, points)
        predictions = fits["intercept"].to_numpy()[:, None] + np.outer(
            fits["slope"], grid
        )
        bounds = np.full((2, points), np.nan)
        if base_fit["has_several_blocks"] and len(predictions) > 1:
            bounds = np.quantile(
                predictions[1:], [(1 - confidence) / 2, (1 + confidence) / 2], axis=0
            )
        scaled_curves = zip("xyyy", [grid, predictions[0], *bounds])
        curves = (
            base_fit[f"{axis}_min"] * (1 - frac) + base_fit[f"{axis}_max"] * frac
            for axis, frac in scaled_curves
        )
        *key, n_days = (
            fits.select([pool_col, "relation", "n_days"])
            .take(np.zeros(points, int))
            .columns
        )
        indices = np.arange(points, dtype=np.int32)
        return pa.table(
            [
                *key,
                indices,
                n_days,
                *(pa.array(curve, from_pandas=True) for curve in curves),
            ],
            schema.names,
        )

    structs_sql = ", ".join(
        f"struct('{name}' AS relation, {x} AS x, {y} AS y)"
        for name, (x, y) in RELATIONS.items()
    )
    block_hash = F.xxhash64(
        "city", F.floor(F.unix_date("date") / block_days), F.lit(seed)
    ).alias("block")
    xy_pairs = checkpoint(
        days.select(
            F.struct(pool_col).alias("pool"),
            block_hash,
            F.expr(f"inline(array({structs_sql}))"),
        ).where(is_finite(F.col("x")) & is_finite(F.col("y")))
    )
    axis_bounds = (
        F.expr(f"{agg}({axis}) AS {axis}_{agg}")
        for axis in "xy"
        for agg in ("min", "max")
    )
    trend_lookup = LookupTable(
        xy_pairs.groupBy("pool", "relation")
        .agg(
            F.count("*").alias("size"),
            F.expr("min(block) < max(block) AS has_several_blocks"),
            *axis_bounds,
        )
        .where("size >= 3")
        .withColumn("trend", F.monotonically_increasing_id())
    )
    blocks = (
        trend_lookup.join(xy_pairs, ["pool", "relation"])
        .select("trend", "block", _quantize_axis("x"), _quantize_axis("y"))
        .groupBy("trend", "block")
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in MOMENTS.items()))
    )
    trends_df = trend_lookup.table.withColumn(pool_col, F.col("pool")[pool_col])
    schema = StructType(
        trends_df.select(pool_col, "relation").schema.fields
        + StructType.fromDDL(BAND_SCHEMA).fields
    )
    fits_df = sort_merge_join(
        _fit_lines(_compute_resample_moments(blocks, n_resamples)), trends_df, ["trend"]
    )
    return fits_df.groupBy("trend").applyInArrow(compute_band, schema)
