"""Test change points, seasonal decomposition and bootstrap bands against brute force and synthetic series."""

import math
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.models import bootstrap, change_points, seasons
from airshed.plans import events, exploration
from tests import made_up
from tests.made_up import INF, NAN, reading, utc
from tests.support import run_statement, collect_sorted_tuples

START = date(2023, 1, 1)


def day(offset: int) -> date:
    return START + timedelta(days=int(offset))


def make_series(city: str, values, day_offsets=None) -> list[dict]:
    day_offsets = range(len(values)) if day_offsets is None else day_offsets
    return [
        {"city": city, "date": day(offset), "pm10_mean": value}
        for offset, value in zip(day_offsets, values)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0.0, 0.1, 1.0, 5.0]), min_size=1, max_size=14),
    st.sampled_from([0.1, 2.0]),
)
def test_segmentation_cost_matches_exhaustive_search(values, penalty):
    log_values = np.array(values)

    def compute_cost(starts) -> float:
        segments = [
            log_values[start:end] for start, end in pairwise([*starts, len(log_values)])
        ]
        total_penalty = (
            penalty * math.log(len(log_values)) * log_values.var() * (len(segments) - 1)
        )
        is_valid = len(segments) == 1 or min(map(len, segments)) >= 3
        return (
            sum(segment.var() * len(segment) for segment in segments) + total_penalty
            if is_valid
            else math.inf
        )

    splits = [
        (0, *breakpoints)
        for count in range(4)
        for breakpoints in combinations(range(3, len(log_values) - 2), count)
    ]
    assert compute_cost(
        change_points.find_segment_starts(log_values, penalty)
    ) == pytest.approx(min(map(compute_cost, splits)), abs=1e-9)


def test_synthetic_level_shifts_are_detected_and_matched_to_nearest_event(
    spark, tmp_path
):
    rows = make_series(
        "Shift",
        [20.0, 22.0] * 10 + [0.0, NAN, INF, -1.0] + [80.0, 82.0] * 8 + [5.0] * 10,
    )
    rows += (
        make_series("Flat", [0.1] * 30)
        + make_series("Short", [1.0, 1.0, 1.0, 99.0, 99.0])
        + make_series("Blank", [None])
    )
    event_specs = [
        (1, "Shift", 0),
        (9, "Shift", 22),
        (8, "Shift", 26),
        (2, "Shift", 27),
        (3, "Shift", 44),
        (4, "shift", 40),
    ]
    event_rows = [
        {"event_id": event_id, "city": city, "event_date": day(offset)}
        for event_id, city, offset in event_specs
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        pollution_store=rows[::-1],
        event_windows=[*event_rows, {"event_id": 0}],
    )
    assert collect_sorted_tuples(events.pollution_change_points(spark, data_dir)) == [
        ("Flat", 1, day(0), day(29), 30, pytest.approx(0.1), None),
        ("Shift", 1, day(0), day(19), 20, 21, None),
        ("Shift", 2, day(24), day(39), 16, 81, 8),
        ("Shift", 3, day(40), day(49), 10, 5, None),
        ("Short", 1, day(0), day(4), 5, 40.2, None),
    ]


def test_sample_segments_cover_each_series_without_gaps_or_overlaps(spark, sample):
    daily_pdf = (
        run_statement(sample, "stored_pollution")
        .to_pandas()
        .query("0 < pm10_mean < inf")
        .sort_values("date")
    )
    segments_pdf = (
        events.pollution_change_points(spark, sample)
        .toPandas()
        .sort_values("segment_no")
    )
    assert (
        set(segments_pdf["city"]) == set(daily_pdf["city"])
        and segments_pdf["event_id"].notna().any()
    )
    for city, city_segments in segments_pdf.groupby("city"):
        dates = daily_pdf.loc[daily_pdf["city"] == city, "date"].to_numpy()
        ends = city_segments["n_days"].cumsum().to_numpy()
        assert (
            ends[-1] == len(dates)
            and (dates[ends - 1] == city_segments["date_to"]).all()
        )
        assert (
            dates[ends - city_segments["n_days"]] == city_segments["date_from"]
        ).all()


def test_decomposition_recovers_trend_and_seasonality_despite_gaps(spark, tmp_path):
    day_offsets = np.sort(np.random.default_rng(0).choice(900, 700, replace=False))
    trend = 50 - 0.02 * day_offsets
    seasonal = 9 * np.sin(2 * np.pi * day_offsets / 365.25 + 1)
    rows = make_series("Long", trend + seasonal, day_offsets) + make_series(
        "Long", [NAN, 7.0], [901, 90_000]
    )
    rows += make_series("Brief", [3.0] * 364)
    components_df = exploration.seasonal_decomposition(
        spark, made_up.write_tables(tmp_path, pollution_store=rows)
    )
    actual_pdf = components_df.dropna().orderBy("date").toPandas()
    np.testing.assert_allclose(
        actual_pdf[["trend", "seasonal", "remainder"]].T,
        [trend, seasonal, 0 * trend],
        atol=1e-8,
    )
    assert set(
        collect_sorted_tuples(components_df.where("trend IS NULL"), "city", "n_days")
    ) == {("Long", 1), ("Brief", 364)}


def test_local_regressions_match_weighted_least_squares():
    rng = np.random.default_rng(1)
    day_offsets = np.r_[
        np.sort(rng.choice(800, 600, replace=False)), 1_346, np.arange(3_000, 3_400)
    ]
    values = rng.lognormal(3, 1, len(day_offsets))
    window_sizes, coefficients = seasons.fit_local_regressions(day_offsets, values, 548)
    for i in range(0, len(day_offsets), 25):
        in_window = np.abs(day_offsets - day_offsets[i]) < 548
        local_offsets = (day_offsets - day_offsets[i])[in_window]
        angles = 2 * np.pi * local_offsets / 365.25
        sqrt_weights = (1 - np.abs(local_offsets / 548) ** 3) ** 1.5
        design = np.column_stack(
            [local_offsets**0, local_offsets / 548, np.cos(angles), np.sin(angles)]
        )
        expected = (
            np.linalg.lstsq(
                design * sqrt_weights[:, None], values[in_window] * sqrt_weights
            )[0]
            if in_window.sum() >= 365
            else NAN
        )
        assert window_sizes[i] == in_window.sum()
        np.testing.assert_allclose(coefficients[i], expected, atol=1e-7)


@pytest.mark.parametrize("size", [3, 40])
def test_stratified_resample_counts_match_multinomial_moments(size):
    counts = np.vstack(
        list(bootstrap.generate_resample_counts(size, 40_000, np.random.default_rng(0)))
    )
    assert (
        counts.shape == (40_000, size)
        and (counts.sum(axis=1) == size).all()
        and counts.min() == 0
    )
    np.testing.assert_allclose(counts.mean(axis=0), 1, atol=0.03)
    np.testing.assert_allclose(np.cov(counts.T), np.eye(size) - 1 / size, atol=0.04)


def reference_confidence_band(
    x: np.ndarray, y: np.ndarray, grid: np.ndarray, resamples: int
) -> np.ndarray:
    indices = np.random.default_rng(99).integers(len(x), size=(resamples, len(x)))
    x, y = x[indices], y[indices]
    x_mean = x.mean(axis=1, keepdims=True)
    y_mean = y.mean(axis=1, keepdims=True)
    slopes = ((x - x_mean) * y).mean(axis=1, keepdims=True) / x.var(
        axis=1, keepdims=True
    )
    return np.quantile(y_mean + slopes * (grid - x_mean), [0.025, 0.975], axis=0)


@pytest.mark.parametrize("spikes", [0, 1, 3])
def test_confidence_band_approximates_reference_bootstrap_across_seeds(spikes):
    rng = np.random.default_rng(spikes)
    x = rng.gamma(4, 3, 150)
    y = (
        rng.lognormal(4 - x / 20, 0.4)
        + np.r_[rng.uniform(2_000, 9_000, spikes), np.zeros(150 - spikes)]
    )
    grid = np.linspace(x.min(), x.max(), 100)
    expected = reference_confidence_band(x, y, grid, 50_000)
    bands = np.array(
        [
            bootstrap.compute_confidence_band(
                x, y, grid, 1_000, 0.95, np.random.default_rng(seed)
            )
            for seed in range(40)
        ]
    )
    np.testing.assert_allclose(bands[0, 0], np.polyval(np.polyfit(x, y, 1), grid))
    assert (
        np.abs(bands[:, 1:] - expected).max(axis=1) <= 0.1 * (expected[1] - expected[0])
    ).mean() > 0.99


def test_small_sample_bands_are_finite_and_require_two_distinct_x_values(spark):
    series_by_city = {
        "Three": ([0.1, 0.1, 0.3], [5.0, 7.0, 2.0]),
        "Level": ([1.0, 2.0, 3.0, INF], [4.0, 4.0, 4.0, 4.0]),
        "Still": ([0.1] * 9, [*range(9)]),
        "Two": ([1.0, 2.0], [1.0, 2.0]),
    }
    rows = [
        {
            "city": city,
            "date": day(offset),
            "wspd": x,
            "tavg": NAN,
            "pm10_mean": float(y),
        }
        for city, series in series_by_city.items()
        for offset, (x, y) in enumerate(zip(*series))
    ]
    bands_df = bootstrap.bootstrap_trend_bands(
        spark.createDataFrame(pa.Table.from_pylist(rows)), points=2
    )
    actual = collect_sorted_tuples(
        bands_df.where("relation = 'pm10_wspd'"),
        "city",
        "n_days",
        "x",
        "fitted",
        "band_low",
        "band_high",
    )
    expected = [("Level", 3, 1, 4, 4, 4), ("Level", 3, 3, 4, 4, 4)]
    expected += [("Three", 3, 0.1, 6, 5, 7), ("Three", 3, 0.3, 2, 2, 2)]
    assert actual == list(map(pytest.approx, expected))
