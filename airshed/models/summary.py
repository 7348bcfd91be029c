"""Final summary tables for a study, with one row per city or request."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.domain import FORECAST_DAYS
from airshed.functions.air_quality import is_complete, is_dangerous
from airshed.models.evaluation import compute_auc
from airshed.models.features import LABEL


def _pivot_forecast_probabilities(alerts: DataFrame, as_of: date) -> DataFrame:
    return alerts.groupBy("city").agg(
        *(
            F.max(
                F.when(F.col("date") == as_of + timedelta(days=n), F.col("prob"))
            ).alias(f"prob_day{n}")
            for n in range(1, FORECAST_DAYS + 1)
        )
    )


def summarise_cities(
    cities: DataFrame,
    days: DataFrame,
    training: DataFrame,
    roc_points: DataFrame,
    alerts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return day counts per city, plus AUC and forecast probabilities for cities with a classifier."""
    joined_counts = days.groupBy("city").agg(F.count("*").alias("joined_days"))
    training_counts = training.groupBy("city").agg(
        F.count("*").alias("training_days"), F.sum(LABEL).alias("polluted_days")
    )
    summary = cities.select("city")
    for metrics in (
        joined_counts,
        training_counts,
        compute_auc(roc_points),
        _pivot_forecast_probabilities(alerts, as_of),
    ):
        summary = summary.join(metrics, "city", "left")
    return summary.fillna(0, ["joined_days", "training_days", "polluted_days"])


def summarise_classifiers(
    scored: DataFrame, roc_points: DataFrame, alerts: DataFrame, as_of: date
) -> DataFrame:
    """Return class counts, mean probability per class, AUC and forecast probabilities for each modelled city."""
    is_positive = F.col(LABEL) == 1
    class_stats = scored.groupBy("city").agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
        F.avg(F.when(is_positive, F.col("prob"))).alias("mean_prob_positive"),
        F.avg(F.when(~is_positive, F.col("prob"))).alias("mean_prob_negative"),
    )
    return class_stats.join(compute_auc(roc_points), "city").join(
        _pivot_forecast_probabilities(alerts, as_of), "city", "left"
    )


def summarise_requests(
    requests: DataFrame,
    days: DataFrame,
    trends: DataFrame,
    coefficients: DataFrame,
    roc_points: DataFrame,
) -> DataFrame:
    """Return each request's day counts, PM10 means and slopes, plus wind coefficient and AUC if it has a classifier."""
    pm10_stats = days.groupBy("request_id").agg(
        F.count("*").alias("panel_days"),
        F.avg("pm10_mean").alias("pm10_avg"),
        F.expr("avg(pm10_mean) FILTER (WHERE is_weekend = 0) AS weekday_avg"),
        F.expr("avg(pm10_mean) FILTER (WHERE is_weekend = 1) AS weekend_avg"),
    )
    slopes = trends.groupBy("request_id").agg(
        *(
            F.expr(
                f"max(slope) FILTER (WHERE relation = 'pm10_{name}') AS {name}_slope"
            )
            for name in ("wspd", "tavg")
        )
    )
    training_counts = (
        days.filter(is_complete())
        .groupBy("request_id")
        .agg(
            F.count("*").alias("training_days"),
            F.count_if(is_dangerous(settle=True)).alias("polluted_days"),
        )
    )
    wind_coefs = coefficients.filter("term = 'wspd'").selectExpr(
        "request_id", "coefficient AS wspd_coefficient"
    )
    summary = requests.select("request_id", "city")
    for metrics in (
        pm10_stats,
        slopes,
        training_counts,
        wind_coefs,
        compute_auc(roc_points, "request_id").drop("city"),
    ):
        summary = summary.join(metrics, "request_id", "left")
    return summary.fillna(0, ["panel_days", "training_days", "polluted_days"])
