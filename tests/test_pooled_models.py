"""Tests for models pooled across all cities against brute-force references."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from airshed.domain import BAND_NAMES
from airshed.models import pooled
from airshed.models.solvers import ConvergenceError
from airshed.plans import demographics, modelling
from airshed.sources.outputs import Outputs
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    settings,
    run_statement,
    collect_sorted_tuples,
)

TERMS = ["intercept", "wspd", *brute_force.CALENDAR_TERMS]
ALTERNATE_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def training(data_dir):
    return run_statement(data_dir, "training_days").to_pandas()


def write_stores_with_levels(folder, pm10_levels):
    dates = [
        date(2024, 1, 1) + timedelta(days=offset) for offset in range(len(pm10_levels))
    ]
    return made_up.write_tables(
        folder,
        pollution_store=[
            ("A", day, level, 1.0, 1.0, 1.0, 1.0, 1.0)
            for day, level in zip(dates, pm10_levels)
        ],
        weather_store=[
            ("A", day, 1.0, 1.0, 1.0, float(day.day % 9), 1.0, 1.0) for day in dates
        ],
    )


def expected_bands(training):
    bands = np.maximum(
        sum(training["pm10_mean"] > limit for limit in (50, 75, 100)),
        sum(training["pm25_mean"] > limit for limit in (35, 53, 70)),
    ).to_numpy()
    probs = np.zeros((len(bands), 4))
    probs[:, np.unique(bands)] = brute_force.multinomial_probabilities(
        brute_force.build_design_matrix(training, ["wspd"]), bands
    )
    columns = {f"prob_{name}": probs[:, band] for band, name in enumerate(BAND_NAMES)}
    return training[["city", "date"]].assign(band=bands, **columns)


def test_svm_is_near_optimal_when_all_wind_speeds_are_distinct(spark):
    rng = np.random.default_rng(2)
    wind_speeds = rng.gamma(3, 6, 5_000)
    training_pdf = pd.DataFrame(
        {
            "date": [
                date(2024, 1, 1) + timedelta(days=i % 366)
                for i in range(len(wind_speeds))
            ],
            "wspd": wind_speeds,
            "is_pollution": (
                wind_speeds + rng.normal(0, 3, len(wind_speeds)) < 10
            ).astype(int),
        }
    )
    weights = np.array(
        list(
            pooled.fit_svm(
                pooled.build_weighted_examples(spark.createDataFrame(training_pdf))
            ).values()
        )
    )
    x = brute_force.build_design_matrix(training_pdf, ["wspd"])
    signed_labels = 2.0 * training_pdf["is_pollution"].to_numpy() - 1
    min_objective = brute_force.svm_objective(
        x, signed_labels, brute_force.fit_svm(x, signed_labels)
    )
    assert brute_force.svm_objective(x, signed_labels, weights) <= 1.002 * min_objective


def make_single_weekday_df(spark, wind_speeds, labels):
    return spark.createDataFrame(
        pd.DataFrame(
            {"date": date(2024, 1, 2), "wspd": wind_speeds, "is_pollution": labels}
        )
    )


def test_svm_separates_wind_speeds_differing_in_fourth_significant_digit(spark):
    training_df = make_single_weekday_df(spark, [100.0, 100.4] * 350, [1, 0] * 350)
    weights = np.array(
        list(pooled.fit_svm(pooled.build_weighted_examples(training_df)).values())
    )
    signed_labels = np.array([1.0, -1.0] * 350)
    assert (
        brute_force.svm_objective(
            brute_force.build_design_matrix(training_df.toPandas(), ["wspd"]),
            signed_labels,
            weights,
        )
        <= 1.002 * 12.5
    )


def test_svm_is_deterministic_when_examples_span_many_tasks(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(pooled, "EXAMPLES_PER_TASK", 150)
    baseline_rows = collect_sorted_tuples(modelling.svm_classifier(spark, awkward))
    with settings(spark, ALTERNATE_SHUFFLE_CONF):
        assert (
            collect_sorted_tuples(modelling.svm_classifier(spark, awkward))
            == baseline_rows
        )


def test_infinite_wind_speeds_count_towards_n_days_and_leaf_probabilities(spark):
    wind_speeds = [*map(float, range(58)), made_up.INF, -made_up.INF]
    training_df = make_single_weekday_df(
        spark, wind_speeds, [1] * 20 + [0] * 38 + [1, 0]
    )
    assert pooled.build_weighted_examples(training_df).n_days == 60
    scored_df = pooled.with_tree_leaves(
        training_df, pooled.fit_tree(training_df, max_depth=1)
    )
    assert sorted(
        {prob for (prob,) in collect_sorted_tuples(scored_df, "prob")}
    ) == pytest.approx([1 / 39, 20 / 21])


@pytest.mark.parametrize(
    "fit, cap",
    [
        (pooled.fit_logistic, "pooled.MAX_ITERATIONS"),
        (pooled.fit_svm, "svm.MAX_PASSES"),
    ],
)
def test_fit_raises_convergence_error_at_iteration_limit(spark, monkeypatch, fit, cap):
    monkeypatch.setattr(f"airshed.models.{cap}", 2)
    with pytest.raises(ConvergenceError):
        fit(
            pooled.build_weighted_examples(
                make_single_weekday_df(spark, [1.0, 2.0, 3.0, 9.0], [1, 0, 1, 0])
            )
        )


def test_single_class_yields_no_linear_model_and_single_leaf_tree(spark, tmp_path):
    data_dir = write_stores_with_levels(tmp_path, [60.0] * 5)
    assert modelling.fit_logistic_pooled(spark, data_dir).isEmpty()
    assert modelling.svm_classifier(spark, data_dir).isEmpty()
    assert set(
        collect_sorted_tuples(
            modelling.tree_classifier(spark, data_dir), "leaf", "prob"
        )
    ) == {(0, 1.0)}


def test_demographic_model_matches_least_squares_reference(spark, data_dir, tmp_path):
    yearly_pdf = (
        run_statement(data_dir, "pollution_vs_demographics")
        .to_pandas()
        .dropna(subset="pm10_avg")
    )
    yearly_pdf = yearly_pdf.query("population > 0 and gdp_per_head > 0 and density > 0")
    x = np.column_stack(
        [
            np.ones(len(yearly_pdf)),
            np.log(yearly_pdf[["population", "gdp_per_head", "density"]]),
        ]
    )
    fitted = x @ np.linalg.lstsq(x, yearly_pdf["pm10_avg"], rcond=None)[0]
    expected = yearly_pdf[["city", "year", "pm10_avg"]].assign(
        fitted=fitted, residual=yearly_pdf["pm10_avg"] - fitted
    )
    assert_same_rows(
        demographics.fit_demographic_model(spark, data_dir, str(tmp_path)),
        expected,
        1e-6,
    )
    terms = collect_sorted_tuples(
        Outputs(spark, tmp_path).read("demographic_coefficients"), "term"
    )
    assert terms == [
        ("intercept",),
        ("log_density",),
        ("log_gdp_per_head",),
        ("log_population",),
    ]
