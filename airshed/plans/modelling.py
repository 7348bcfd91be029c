"""Jobs that fit, evaluate and apply models on the daily stores.

Each city's classifier predicts the probability of a dangerous day from wind speed, weekend and month.
Its log-linear model predicts the PM10 level from the weather and the same calendar features.

Forecast jobs either refit their models or load them from ``models_dir``, the output directory of
earlier training runs. Every job accepts a data directory or a ``Selection`` of its cities and dates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, DEFAULT_AS_OF
from airshed.functions.air_quality import pollution_band
from airshed.functions.numeric import is_finite
from airshed.models import evaluation, features, forecast, per_city, pooled, selection
from airshed.models.features import (
    EVENT_FEATURES,
    GUST_FEATURES,
    LABEL,
    LOG_PM10,
    WEATHER_FEATURES,
    WIND_FEATURES,
)
from airshed.models.summary import summarise_classifiers
from airshed.operators import events, stores
from airshed.plans import inputs
from airshed.runtime import (
    checkpoint,
    estimate_measurement_partitions,
    repartition_if_large,
)
from airshed.sources.outputs import Outputs
from airshed.sources.tables import DataDir, Tables


def design_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the labelled, dummy-encoded design matrix shared by the classifiers and the linear model."""
    return features.build_design_matrix(inputs.training_days(Tables(spark, data_dir)))


def _write_model_outputs(
    outputs: Outputs, name: str, fit_results: DataFrame
) -> DataFrame:
    """Write ``<name>_coefficients`` and ``<name>_unmodelled_cities`` (with reasons), scanning the stores only once."""
    fit_results = checkpoint(fit_results)
    output_tables = {
        f"{name}_coefficients": per_city.to_coefficients(
            per_city.filter_successful_fits(fit_results)
        ),
        f"{name}_unmodelled_cities": fit_results.select("city", "reason").dropna(),
    }
    return outputs.write_all(**output_tables)[f"{name}_coefficients"]


def fit_logistic(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Fit a classifier per city on wind speed, weekend and month, and return the coefficients.

    Writes ``wind_coefficients``, and ``wind_unmodelled_cities`` with the reason each city has no model.
    """
    stored_df = inputs.stored_days(Tables(spark, data_dir))
    return _write_model_outputs(
        Outputs(spark, output_dir),
        "wind",
        per_city.try_fit_classifiers(stored_df, WIND_FEATURES),
    )


def fit_logistic_gust(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Fit a classifier per city on peak gust, temperature, weekend and month, and return the coefficients.

    Writes ``gust_coefficients`` and ``gust_unmodelled_cities``.
    """
    stored_df = inputs.stored_days(Tables(spark, data_dir))
    return _write_model_outputs(
        Outputs(spark, output_dir),
        "gust",
        per_city.try_fit_classifiers(stored_df, GUST_FEATURES),
    )


def gust_model_report(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    models_dir: str | None = None,
) -> DataFrame:
    """Score, evaluate and forecast with each city's saved gust and temperature classifier.

    If ``models_dir`` is omitted, the classifiers are fitted and saved first. Writes ``gust_scores``,
    ``gust_roc_points`` and ``gust_alerts/<as_of>``.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    if models_dir is None:
        fit_logistic_gust(spark, data_dir, outputs.folder)
    coefficients = Outputs(spark, models_dir or outputs.folder).read(
        "gust_coefficients"
    )
    models = per_city.from_coefficients(coefficients, GUST_FEATURES)
    predictions = per_city.with_probability(inputs.training_days(tables), models)
    scores = outputs.write("gust_scores", predictions.select(*CITY_DAY, LABEL, "prob"))
    weather = forecast.get_latest_forecasts(tables["weather_feed"], as_of).select(
        *CITY_DAY, "wpgt", "tavg"
    )
    new_alerts = forecast.build_alerts(
        weather.filter(is_finite(F.col("wpgt")) & is_finite(F.col("tavg"))), models
    )
    alerts = outputs.write(f"gust_alerts/{as_of}", new_alerts)
    roc_points = outputs.write(
        "gust_roc_points",
        evaluation.compute_roc_curves(repartition_if_large(scores, ["city"])),
    )
    return summarise_classifiers(scores, roc_points, alerts, as_of)


def model_selection(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate three feature sets per city and select the best one.

    Writes the best models, refitted on all days, to ``selected_coefficients``, and the excluded
    cities to ``unselected_cities``.
    """
    tables = Tables(spark, data_dir)
    training_df = per_city.repartition_by_city(
        inputs.training_days(tables), selection.ALL_FEATURES, LABEL
    )
    # Checkpointing loses the size statistics and the metadata that rows are partitioned by city.
    partitioned_df = repartition_if_large(
        checkpoint(training_df), ["city"], estimate_measurement_partitions(training_df)
    )
    cv_results = checkpoint(selection.cross_validate(partitioned_df))
    stored_df = stores.union_by_kind(tables.stores())
    Outputs(spark, output_dir).write_all(
        selected_coefficients=selection.fit_best_models(partitioned_df, cv_results),
        unselected_cities=per_city.find_unmodelled_cities(
            stored_df,
            cv_results,
            partitioned_df,
            selection.ALL_FEATURES,
            other_reason="no_model_without_one_fold",
        ),
    )
    return cv_results


def fit_logistic_events(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Fit a classifier per city with an event indicator, whose coefficient is the shift in log odds.

    Writes ``event_coefficients`` and ``event_unmodelled_cities``.
    """
    tables = Tables(spark, data_dir)
    stored_df = per_city.repartition_by_city(
        inputs.stored_days(tables), WIND_FEATURES, LABEL
    )
    fit_results = per_city.try_fit_classifiers(
        events.with_event_flag(stored_df, tables["event_windows"]), EVENT_FEATURES
    )
    return _write_model_outputs(Outputs(spark, output_dir), "event", fit_results).drop(
        "n_days"
    )


def fit_log_linear(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model of log PM10 per city and return the coefficients.

    Writes ``log_linear_coefficients`` and ``log_linear_unmodelled_cities``.
    """
    stored_df = inputs.stored_days(Tables(spark, data_dir))
    return _write_model_outputs(
        Outputs(spark, output_dir), "log_linear", per_city.try_fit_log_linear(stored_df)
    )


def predict_residuals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each training day's fitted PM10 and residual using its city's log-linear model."""
    training_df = inputs.training_days(Tables(spark, data_dir))
    partitioned_df = per_city.repartition_by_city(
        training_df, WEATHER_FEATURES, "pm10_mean"
    ).withColumn(LOG_PM10, F.log("pm10_mean"))
    return per_city.compute_residuals(
        partitioned_df, per_city.fit_log_linear(partitioned_df)
    )


def log_linear_fit_quality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute goodness-of-fit and error metrics for each city's log-linear PM10 model."""
    return evaluation.evaluate_regression(predict_residuals(spark, data_dir))


def score_probability(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each training day's label and the probability of dangerous pollution from its city's classifier."""
    training_df = inputs.load_wind_training_days(Tables(spark, data_dir))
    return per_city.with_probability(
        training_df, per_city.fit_classifiers(training_df)
    ).select(*CITY_DAY, LABEL, "prob")


def mean_prob_by_class(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each city's mean predicted probability on dangerous and safe days."""
    return evaluation.compute_mean_prob_by_class(score_probability(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each city's ROC curve on its training data."""
    return evaluation.compute_roc_curves(score_probability(spark, data_dir))


def roc_curve_all_cities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute a pooled ROC curve across all cities, for choosing a single alert threshold."""
    return evaluation.compute_pooled_roc_curve(score_probability(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the area under each city's ROC curve."""
    return evaluation.evaluate_classifiers(score_probability(spark, data_dir)).drop(
        "brier"
    )


def alert_thresholds(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each city's best probability threshold for alerts, with the resulting true and false positives."""
    return evaluation.find_best_thresholds(score_probability(spark, data_dir))


def calibration_curve(
    spark: SparkSession, data_dir: DataDir, bins: int = 10
) -> DataFrame:
    """Compare binned predicted probabilities with the observed frequency of dangerous days across all cities."""
    return evaluation.compute_calibration(score_probability(spark, data_dir), bins)


def holdout_evaluation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each city's Brier score and AUC on its most recent 20% of days, training on the earlier days."""
    return evaluation.evaluate_holdout(
        inputs.load_wind_training_days(Tables(spark, data_dir))
    )


def forecast_exceedance(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    models_dir: str | None = None,
) -> DataFrame:
    """Forecast each city's probability of dangerous pollution for the two days after ``as_of``.

    Writes the forecasts and their alert messages to ``alerts/<as_of>``.
    """
    tables = Tables(spark, data_dir)
    weather = forecast.get_latest_forecasts(tables["weather_feed"], as_of)
    alerts = forecast.build_alerts(
        weather.select(*CITY_DAY, "wspd"),
        inputs.load_or_fit_wind_classifiers(tables, models_dir),
    )
    return Outputs(spark, output_dir).write(f"alerts/{as_of}", alerts)


def forecast_all_cities(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    models_dir: str | None = None,
) -> DataFrame:
    """Build two-day alerts for every registered city, falling back to the pooled model if it has no per-city model."""
    tables = Tables(spark, data_dir)
    city_models = inputs.load_or_fit_wind_classifiers(tables, models_dir)
    pooled_weights = inputs.load_or_fit_pooled_classifier(tables, models_dir)
    return forecast.build_alerts_with_fallback(
        tables["cities"], tables["weather_feed"], as_of, city_models, pooled_weights
    )


def forecast_pm10_level(
    spark: SparkSession,
    data_dir: DataDir,
    as_of: date = DEFAULT_AS_OF,
    models_dir: str | None = None,
) -> DataFrame:
    """Forecast each city's PM10 for the two days after ``as_of`` using its log-linear model."""
    tables = Tables(spark, data_dir)
    weather = forecast.get_latest_forecasts(tables["weather_feed"], as_of)
    return forecast.predict_pm10(
        weather, inputs.load_or_fit_log_linear_models(tables, models_dir)
    )


def weather_forecast_error(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each city's forecast error against later observations for the weather features the models use."""
    return forecast.compute_forecast_errors(Tables(spark, data_dir)["weather_feed"])


def forecast_backtest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backtest each classifier on historical weather forecasts against out-of-sample pollution observations."""
    tables = Tables(spark, data_dir)
    holdout_df = stores.find_missing_days(
        inputs.load_feed_days(tables, "pollution"), tables["pollution_store"]
    )
    return forecast.backtest(
        tables["weather_feed"], holdout_df, inputs.load_or_fit_wind_classifiers(tables)
    )


def fit_logistic_pooled(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Fit a pooled classifier across all cities and return its coefficients. Writes ``pooled_coefficients``."""
    examples = pooled.build_weighted_examples(
        inputs.training_days(Tables(spark, data_dir))
    )
    coefficients = pooled.to_coefficients(
        spark, pooled.fit_logistic(examples), n_days=examples.n_days
    )
    return Outputs(spark, output_dir).write("pooled_coefficients", coefficients)


def svm_classifier(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit a class-balanced linear support vector machine across all cities and return its coefficients."""
    examples = pooled.build_weighted_examples(
        inputs.training_days(Tables(spark, data_dir))
    )
    return pooled.to_coefficients(
        spark, pooled.fit_svm(examples), n_days=examples.n_days
    )


def tree_classifier(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Fit a pooled decision tree and return each training day's leaf and probability. Writes ``tree_nodes``."""
    training_df = inputs.training_days(Tables(spark, data_dir))
    tree = pooled.fit_tree(training_df)
    if tree is None:
        return training_df.select(
            *CITY_DAY, LABEL, F.lit(0).alias("leaf"), F.lit(0.0).alias("prob")
        )
    Outputs(spark, output_dir).write("tree_nodes", pooled.tree_nodes(spark, tree))
    return pooled.with_tree_leaves(training_df, tree).select(
        *CITY_DAY, LABEL, "leaf", "prob"
    )


def band_classifier(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict the probability of each air-quality band for every training day using a pooled model."""
    training_df = inputs.training_days(Tables(spark, data_dir)).select(
        *CITY_DAY, "wspd", pollution_band().alias("band")
    )
    return pooled.with_band_probabilities(training_df).drop("wspd")
