"""Pollution alerts from weather forecasts, and backtesting of past alerts."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, FORECAST_DAYS
from airshed.functions.air_quality import is_dangerous
from airshed.functions.numeric import is_finite, sigmoid
from airshed.models.evaluation import brier_score
from airshed.models.features import LABEL
from airshed.models.per_city import linear_predictor, with_probability
from airshed.models.pooled import margin
from airshed.operators.daily import (
    build_daily_weather,
    get_latest_issues,
    normalize_weather_feed,
)

# Alert message template. Arguments: date, percentage and city.
ALERT_FORMAT = "On %s there is: %.2f%% probability of dangerous pollution in %s"


def get_latest_forecasts(feed: DataFrame, as_of: date) -> DataFrame:
    """Return the latest forecast per city and date for the ``FORECAST_DAYS`` days after ``as_of``."""
    start_date = as_of + timedelta(days=1)
    end_date = as_of + timedelta(days=FORECAST_DAYS)
    return build_daily_weather(feed.filter(F.col("time").between(start_date, end_date)))


def filter_forecasts(issues: DataFrame) -> DataFrame:
    """Filter weather feed records to those with a lead time within the forecast horizon."""
    return issues.filter(F.col("lead_days").between(1, FORECAST_DAYS))


def _format_alert_message() -> Column:
    message = F.format_string(
        ALERT_FORMAT, F.col("date").cast("string"), F.col("prob") * 100, "city"
    )
    return F.when(F.col("prob").isNotNull(), message)


def build_alerts(weather: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``prob`` and the alert ``message``, dropping rows with no model or with missing features."""
    return (
        with_probability(weather, models)
        .dropna(subset="prob")
        .withColumn("message", _format_alert_message())
    )


def build_alerts_with_fallback(
    cities: DataFrame,
    feed: DataFrame,
    as_of: date,
    models: DataFrame,
    pooled_weights: Mapping[str, float],
) -> DataFrame:
    """Return one row per city and forecast date, scored by the city's model or the pooled model as a fallback.

    Rows that cannot be scored have a ``reason`` instead of ``prob`` and ``message``.
    """
    dates = F.explode(
        F.array(
            *(
                F.lit(as_of + timedelta(days=offset + 1))
                for offset in range(FORECAST_DAYS)
            )
        )
    )
    days = cities.select("city", dates.alias("date")).join(
        get_latest_forecasts(feed, as_of), CITY_DAY, "left"
    )
    has_city_model = F.col("weights").isNotNull()
    has_wind = is_finite(F.col("wspd")).eqNullSafe(True)
    log_odds = F.when(has_city_model, linear_predictor(models)).otherwise(
        margin(pooled_weights)
    )
    model_type = F.when(has_city_model, "city").when(
        F.lit(bool(pooled_weights)), "pooled"
    )
    reason = F.when(F.col("model").isNull(), "no_model").when(
        ~has_wind, "no_wind_forecast"
    )
    return (
        days.join(models, "city", "left")
        .select(
            *CITY_DAY,
            "wspd",
            model_type.alias("model"),
            F.when(has_wind, sigmoid(log_odds)).alias("prob")
        )
        .withColumns({"message": _format_alert_message(), "reason": reason})
    )


def predict_pm10(weather: DataFrame, models: DataFrame) -> DataFrame:
    """Predict ``pm10_forecast`` with the log-linear models, dropping rows with no model or with missing features."""
    prediction = F.exp(linear_predictor(models)).alias("pm10_forecast")
    return weather.join(models, "city").select(*CITY_DAY, prediction).dropna()


def compute_forecast_errors(
    feed: DataFrame, measures: Sequence[str] = ("wspd", "wpgt", "tavg", "prcp")
) -> DataFrame:
    """Compute bias and MAE of the latest forecasts against the latest observations, per city, lead time and measure."""
    issues = normalize_weather_feed(feed).filter(F.col("lead_days") <= FORECAST_DAYS)
    latest_df = get_latest_issues(
        issues.withColumn("lead_days", F.greatest("lead_days", F.lit(0))), "lead_days"
    )
    day_window = Window.partitionBy(CITY_DAY)
    is_observation = F.col("lead_days") == 0
    errors = {
        name: F.col(name) - F.max(F.when(is_observation, F.col(name))).over(day_window)
        for name in measures
    }
    return (
        latest_df.withColumns(errors)
        .filter(~is_observation)
        .unpivot(["city", "lead_days"], list(measures), "measure", "error")
        .dropna()
        .groupBy("city", "lead_days", "measure")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mean_abs_error"),
        )
    )


def backtest(feed: DataFrame, measurements: DataFrame, models: DataFrame) -> DataFrame:
    """Evaluate predictions from past forecasts against measured pollution, per city and lead time."""
    labels = measurements.select(
        *CITY_DAY, is_dangerous(settle=True).cast("int").alias(LABEL)
    )
    forecasts = get_latest_issues(
        filter_forecasts(normalize_weather_feed(feed)), "lead_days"
    )
    labelled_df = forecasts.dropna(subset="wspd").join(labels, CITY_DAY)
    return (
        with_probability(labelled_df, models)
        .groupBy("city", "lead_days")
        .agg(
            F.count("*").alias("n_days"),
            F.sum(LABEL).alias("polluted_days"),
            F.avg("prob").alias("mean_prob"),
            brier_score().alias("brier"),
        )
    )
