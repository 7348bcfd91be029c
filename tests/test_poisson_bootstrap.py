"""Tests for pooled bootstrap confidence bands against standard resampling in NumPy, using synthetic daily data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from airshed.models import poisson_bootstrap
from airshed.models.poisson_bootstrap import (
    generate_poisson_counts,
    bootstrap_pooled_trend_bands,
)
from airshed.plans.exploration import country_trend_bootstrap
from tests.made_up import INF, NAN
from tests.support import assert_same_rows, settings, collect_sorted_tuples

SCHEMA = (
    "region string, city string, date date, wspd double, tavg double, pm10_mean double"
)
FORTNIGHT = 14
START = date(1970, 1, 1) + timedelta(days=1_400 * FORTNIGHT)


def make_block_correlated_days(n_cities: int = 12, n_blocks: int = 20) -> pd.DataFrame:
    """Generate daily records where PM10 decreases with wind speed, with a random effect per city and 14-day block."""
    rng = np.random.default_rng(0)
    n_days = n_blocks * FORTNIGHT
    wind_speeds = rng.gamma(4, 3, n_cities * n_days)
    block_effects = np.repeat(rng.normal(0, 0.4, n_cities * n_blocks), FORTNIGHT)
    columns = {
        "region": "North",
        "city": np.repeat([f"Town {i}" for i in range(n_cities)], n_days),
        "date": [START + timedelta(days=offset) for offset in range(n_days)] * n_cities,
        "wspd": wind_speeds,
        "tavg": 5.0,
        "pm10_mean": rng.lognormal(4 + block_effects - wind_speeds / 20, 0.2),
    }
    return pd.DataFrame(columns)


def reference_confidence_band(
    daily_pdf: pd.DataFrame, block_days: int, grid: np.ndarray
) -> np.ndarray:
    rng, fitted_lines = np.random.default_rng(1), []
    x, y = (
        daily_pdf[name].to_numpy().reshape(-1, block_days)
        for name in ("wspd", "pm10_mean")
    )
    for _ in range(5_000):
        block_indices = rng.integers(len(x), size=len(x))
        fitted_lines.append(
            np.polyval(
                np.polyfit(x[block_indices].ravel(), y[block_indices].ravel(), 1), grid
            )
        )
    return np.quantile(fitted_lines, [0.025, 0.975], axis=0)


def test_counts_are_independent_and_poisson_distributed_for_adjacent_hashes():
    counts = generate_poisson_counts(np.array([0, 1, 2, -1, 2**63 - 1]), 200_000)
    frequencies = np.bincount(counts.ravel())[:5] / counts.size
    np.testing.assert_allclose(
        frequencies, np.exp(-1) / np.array([1, 1, 2, 6, 24]), atol=0.002
    )
    np.testing.assert_allclose(np.cov(counts.T), np.eye(5), atol=0.02)


def test_per_task_sums_cannot_overflow_int64():
    max_days = poisson_bootstrap.BLOCKS_PER_BATCH * poisson_bootstrap.MAX_BLOCK_DAYS
    assert (
        max_days * len(poisson_bootstrap.POISSON_CDF) * poisson_bootstrap.AXIS_STEPS**2
        < 2**63
    )


def test_bands_approximate_reference_and_widen_with_block_size(spark):
    daily_pdf = make_block_correlated_days()
    widths = {}
    for block_days in (1, FORTNIGHT):
        bands_df = bootstrap_pooled_trend_bands(
            spark.createDataFrame(daily_pdf, SCHEMA), "region", 2_000, block_days
        )
        actual = (
            bands_df.where("relation = 'pm10_wspd'").toPandas().sort_values("point_no")
        )
        expected = reference_confidence_band(
            daily_pdf, block_days, actual["x"].to_numpy()
        )
        assert (
            np.abs(actual[["band_low", "band_high"]].to_numpy().T - expected)
            < 0.1 * (expected[1] - expected[0])
        ).all()
        widths[block_days] = (actual["band_high"] - actual["band_low"]).min()
    assert widths[FORTNIGHT] > 2 * widths[1]


def test_bands_depend_on_seed_but_not_on_partitioning(spark):
    daily_df = spark.createDataFrame(make_block_correlated_days(), SCHEMA)
    baseline_pdf = bootstrap_pooled_trend_bands(
        daily_df, "region", block_days=1
    ).toPandas()
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf):
        assert_same_rows(
            bootstrap_pooled_trend_bands(
                daily_df.repartition(7), "region", block_days=1
            ),
            baseline_pdf,
            atol=0,
            rtol=0,
        )
    reseeded_pdf = bootstrap_pooled_trend_bands(
        daily_df, "region", block_days=1, seed=1
    ).toPandas()
    assert set(reseeded_pdf["fitted"]) == set(baseline_pdf["fitted"]) and not set(
        reseeded_pdf["band_low"]
    ) & set(baseline_pdf["band_low"])


def test_handles_small_constant_and_extreme_inputs(spark):
    regions = {
        None: [
            (0, 1.0, 4.0),
            (20, 2.0, 4.0),
            (40, 3.0, 4.0),
            (60, INF, 4.0),
            (80, 9.0, NAN),
            (99, None, None),
        ],
        "One block": [(0, 0.0, 2.0), (1, 1.0, 4.0), (2, 2.0, 6.0)],
        "Vast": [(0, -1e308, 1.0), (20, 0.0, 2.0), (40, 1e308, 3.0)],
        "Still": [(0, 1.0, 1.0), (20, 1.0, 2.0), (40, 1.0, 3.0)],
        "Two": [(0, 1.0, 1.0), (20, 2.0, 2.0)],
    }
    rows = [
        (name, "Town", START + timedelta(days=offset), x, None, y)
        for name in regions
        for offset, x, y in regions[name]
    ]
    daily_df = spark.createDataFrame(rows, SCHEMA)
    bands_df = (
        bootstrap_pooled_trend_bands(daily_df, "region", points=2)
        .where("relation = 'pm10_wspd'")
        .drop("relation", "point_no")
    )
    assert collect_sorted_tuples(bands_df) == [
        (None, 3, 1, 4, 4, 4),
        (None, 3, 3, 4, 4, 4),
        ("One block", 3, 0, 2, None, None),
        ("One block", 3, 2, 6, None, None),
        ("Vast", 3, -1e308, 1, 1, 1),
        ("Vast", 3, 1e308, 3, 3, 3),
    ]
    assert bootstrap_pooled_trend_bands(daily_df.limit(0), "region").collect() == []
    with pytest.raises(ValueError, match="A block has"):
        bootstrap_pooled_trend_bands(daily_df, "region", block_days=0)
