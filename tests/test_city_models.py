"""Tests for the per-city models and their downstream jobs against brute-force references."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from airshed.domain import MEASURES
from airshed.models import selection, solvers
from airshed.plans import modelling, studies
from airshed.sources.outputs import Outputs
from airshed.streaming.jobs import stream_forecast_alerts
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    run_sql,
    run_statement,
    collect_sorted_tuples,
)

FORECAST_DAYS = [date(2025, 1, 31), date(2025, 2, 1)]
LINEAR_MEASURES = ["wspd", "tavg", "wpgt", "prcp"]


@pytest.fixture(scope="module")
def training(data_dir):
    return run_statement(data_dir, "training_days").to_pandas()


@pytest.fixture(scope="module")
def models(training):
    return brute_force.fit_city_classifiers(training, ["wspd"])


@pytest.fixture(scope="module")
def scored(training, models):
    return brute_force.score_days(training, models, ["wspd"])[
        ["city", "date", "is_pollution", "prob"]
    ]


@pytest.fixture(scope="module")
def forecasts(data_dir):
    sql = "SELECT DISTINCT city, time AS date, issued_at, wspd, time - issued_at::DATE AS lead_days FROM weather_feed"
    return run_sql(data_dir, sql).to_pandas().query("1 <= lead_days <= 2")


def load_forecast_weather(data_dir):
    weather_pdf = run_statement(data_dir, "newest_weather").to_pandas()
    return weather_pdf[weather_pdf["date"].isin(FORECAST_DAYS)]


def format_alert_message(row):
    return f"On {row.date} there is: {row.prob:.2%} probability of dangerous pollution in {row.city}"


def coefficients(models, measures, training):
    terms = ["intercept", *measures, *brute_force.CALENDAR_TERMS]
    day_counts = training["city"].value_counts()
    rows = [
        (city, *pair, day_counts[city])
        for city, weights in models.items()
        for pair in zip(terms, weights)
    ]
    return pd.DataFrame(rows, columns=["city", "term", "coefficient", "n_days"])


def roc_points(scored_pdf):
    counts = scored_pdf.groupby("prob")["is_pollution"].agg(
        positives="sum", negatives=lambda y: (1 - y).sum()
    )[::-1]
    positives, negatives = (
        np.r_[0, counts[name]] for name in ("positives", "negatives")
    )
    return pd.DataFrame(
        {
            "point_no": range(len(positives)),
            "threshold": np.r_[np.nan, counts.index],
            "positives": positives,
            "negatives": negatives,
            "fpr": negatives.cumsum() / negatives.sum(),
            "tpr": positives.cumsum() / positives.sum(),
        }
    )


def expected_study_summary(data_dir, cities, daily_pdf, measures, count_col):
    training = daily_pdf.dropna(subset=list(MEASURES))
    exceeds_limit = (training["pm10_mean"].round(6) > 40) | (
        training["pm25_mean"].round(6) > 30
    )
    training = training.assign(is_pollution=exceeds_limit.astype(int))
    models = brute_force.fit_city_classifiers(training, measures)
    scored_pdf = brute_force.score_days(training, models, measures)
    forecast_pdf = brute_force.score_days(
        load_forecast_weather(data_dir), models, measures
    )
    forecast_probs = dict(
        zip(zip(forecast_pdf["city"], forecast_pdf["date"]), forecast_pdf["prob"])
    )
    rows = [
        (
            city,
            (daily_pdf["city"] == city).sum(),
            (training["city"] == city).sum(),
            training["is_pollution"][training["city"] == city].sum(),
            brute_force.auc(scored_pdf[scored_pdf["city"] == city]),
            *(forecast_probs.get((city, day), np.nan) for day in FORECAST_DAYS),
        )
        for city in cities
    ]
    columns = [
        "city",
        count_col,
        "training_days",
        "polluted_days",
        "auc",
        "prob_day1",
        "prob_day2",
    ]
    return pd.DataFrame(rows, columns=columns)


def test_regression_study_from_files_matches_reference(spark, data_dir, tmp_path):
    imported_pdf = (
        run_statement(data_dir, "import_daily_files")
        .to_pandas()
        .set_index(["kind", "city", "date"])
    )
    daily_pdf = imported_pdf.loc["pollution", list(MEASURES[:6])].join(
        imported_pdf.loc["weather", list(MEASURES[6:])], how="inner"
    )
    daily_pdf = daily_pdf.reset_index()
    expected = expected_study_summary(
        data_dir, daily_pdf["city"].unique(), daily_pdf, ["wpgt", "tavg"], "joined_days"
    )
    assert_same_rows(
        studies.regression_study_from_files(spark, data_dir, str(tmp_path)),
        expected,
        1e-8,
    )

    outputs = Outputs(spark, tmp_path)
    assert outputs.read("incomplete_days").count() == daily_pdf.isna().any(axis=1).sum()
    assert (
        outputs.read("residuals").count() == (daily_pdf.dropna()["pm10_mean"] > 0).sum()
    )
    assert outputs.read("gust_coefficients").count() == 15 * expected["auc"].count()
    for name in (
        "quarantined_lines",
        "monthly_profile",
        "weekday_profile",
        "weekend_profile",
        "roc_points",
    ):
        assert not outputs.read(name).isEmpty()


def test_unmodelled_cities_are_reported_and_tied_scores_give_auc_of_half(
    spark, tmp_path, monkeypatch
):
    def make_city_rows(city, pm10_levels, wind_speed=5.0):
        dates = [date(2024, 1, i + 1) for i in range(len(pm10_levels))]
        pollution = [
            (city, day, level, 1.0, 1.0, 1.0, 1.0, 1.0)
            for day, level in zip(dates, pm10_levels)
        ]
        return pollution, [
            (city, day, 1.0, 1.0, 1.0, wind_speed, 1.0, 1.0) for day in dates
        ]

    city_rows = [
        make_city_rows("Tied", [40.0, 40.1, 10.0]),
        make_city_rows("Clean", [40.0, 1.0]),
        make_city_rows("Dirty", [41.0]),
        make_city_rows("Windless", [1.0, 99.0], wind_speed=None),
        make_city_rows("Stormy", [1.0, 99.0], wind_speed=made_up.INF),
    ]
    pollution, weather = (sum(row_lists, []) for row_lists in zip(*city_rows))
    data_dir = made_up.write_tables(
        tmp_path / "data", pollution_store=pollution, weather_store=weather
    )

    assert set(
        collect_sorted_tuples(
            modelling.fit_logistic(spark, data_dir, str(tmp_path)), "city"
        )
    ) == {("Tied",)}
    assert collect_sorted_tuples(
        Outputs(spark, tmp_path).read("wind_unmodelled_cities")
    ) == [
        ("Clean", "no_dangerous_day"),
        ("Dirty", "no_safe_day"),
        ("Stormy", "infinite_measure"),
        ("Windless", "no_complete_day"),
    ]
    assert collect_sorted_tuples(modelling.roc_auc(spark, data_dir)) == [
        ("Tied", 1, 2, 0.5)
    ]

    modelling.fit_log_linear(spark, data_dir, str(tmp_path))
    unmodelled_df = Outputs(spark, tmp_path).read("log_linear_unmodelled_cities")
    assert collect_sorted_tuples(unmodelled_df) == [
        ("Stormy", "infinite_measure"),
        ("Windless", "no_complete_day"),
    ]

    monkeypatch.setattr(solvers, "MAX_NEWTON_STEPS", 0)
    assert modelling.fit_logistic(spark, data_dir, str(tmp_path)).isEmpty()
    assert ("Tied", "not_converged") in collect_sorted_tuples(
        Outputs(spark, tmp_path).read("wind_unmodelled_cities")
    )


@pytest.mark.parametrize("scale", [1e-3, 1.0, 1e3, 1e6])
def test_ridge_logistic_converges_on_separable_data(scale):
    wind_speeds = np.random.default_rng(1).uniform(0, 40, size=(300, 1)) * scale
    labels = (wind_speeds[:, 0] < 4 * scale).astype(float)
    weights = solvers.ridge_logistic(wind_speeds, labels)
    residuals = (
        1 + np.tanh((weights[0] + wind_speeds[:, 0] * weights[1]) / 2)
    ) / 2 - labels
    assert abs(residuals.sum()) < 1e-7
    assert abs(residuals @ wind_speeds[:, 0] + weights[1]) < 1e-7 * max(1.0, scale)
