"""Evaluate how well a measurement at one fixed hour approximates the daily mean."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, DANGER_THRESHOLDS, PARTICULATES
from airshed.functions.numeric import round_for_comparison
from airshed.operators.daily import SITE_DAY_KEY
from airshed.operators.places import CityRadiusIndex


def hourly_totals(readings: DataFrame, reach: CityRadiusIndex) -> DataFrame:
    """Compute the count ``n`` and sum ``total`` of usable readings per city, day, parameter and local ``hour``.

    Readings are pre-aggregated before any shuffle: first by site, if the city index is not broadcast.
    """
    sum_exprs = F.sum("n").alias("n"), F.sum("total").alias("total")
    partial_totals = readings.withColumns(
        {"hour": F.hour("ts_local"), "n": F.lit(1), "total": F.col("value")}
    )
    if not reach.cubes.is_broadcast:
        partial_totals = partial_totals.groupBy(*SITE_DAY_KEY, "parameter", "hour").agg(
            *sum_exprs
        )
    return (
        reach.match(partial_totals)
        .groupBy(*CITY_DAY, "parameter", "hour")
        .agg(*sum_exprs)
    )


def compute_hourly_sampling_errors(hourly_totals: DataFrame) -> DataFrame:
    """Compute bias, MAE, misses and false alarms of hourly versus daily means, over days with at least two hours of data."""
    day_window = Window.partitionBy("city", "parameter", "date")
    threshold = F.coalesce(
        *(
            F.when(F.col("parameter") == name, DANGER_THRESHOLDS[f"{name}_mean"])
            for name in PARTICULATES
        )
    )
    hour_mean = F.col("total") / F.col("n")
    day_mean = F.col("day_mean")
    hour_exceeds = round_for_comparison(hour_mean) > threshold
    day_exceeds = round_for_comparison(day_mean) > threshold
    return (
        hourly_totals.repartition("city", "parameter")
        .withColumns(
            {
                "day_mean": F.sum("total").over(day_window)
                / F.sum("n").over(day_window),
                "n_hours": F.count("*").over(day_window),
            }
        )
        .filter("n_hours > 1")
        .groupBy("city", "parameter", "hour")
        .agg(
            F.count("*").alias("n_days"),
            F.avg(hour_mean - day_mean).alias("bias"),
            F.avg(F.abs(hour_mean - day_mean)).alias("mae"),
            F.count_if(day_exceeds & ~hour_exceeds).alias("misses"),
            F.count_if(hour_exceeds & ~day_exceeds).alias("false_alarms"),
        )
    )
