"""Aggregation of the raw feeds to one row per city and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, PARTICULATES, POLLUTION_MEASURES, WEATHER_MEASURES
from airshed.functions.dates import utc_day
from airshed.functions.numeric import clamp, nan_to_null
from airshed.operators.places import CityRadiusIndex

SITE_DAY_KEY = ["latitude", "longitude", "date"]

# Maps each total to (function that aggregates readings, function that merges subtotals).
TOTAL_AGGREGATES = {
    "n": ("count", "sum"),
    "sum": ("sum", "sum"),
    "max": ("max", "max"),
    "min": ("min", "min"),
}


def merged_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per city and day."""
    merge_fns = {
        f"{name}_{stat}": merge_fn
        for name in PARTICULATES
        for stat, (_, merge_fn) in TOTAL_AGGREGATES.items()
    }
    agg_exprs = (
        f"{merge_fn}({column}) AS {column}" for column, merge_fn in merge_fns.items()
    )
    return totals.groupBy(CITY_DAY).agg(*map(F.expr, agg_exprs))


def daily_totals(readings: DataFrame, reach: CityRadiusIndex) -> DataFrame:
    """Compute each city's daily count, sum, maximum and minimum per particulate.

    ``readings`` must already be validated. They are pre-aggregated before the shuffle: by city and day
    if the city index is small enough to broadcast, otherwise by site and day first.
    """
    agg_exprs = [
        F.expr(f"{agg_fn}(value) FILTER (WHERE parameter = '{name}') AS {name}_{stat}")
        for name in PARTICULATES
        for stat, (agg_fn, _) in TOTAL_AGGREGATES.items()
    ]
    if reach.cubes.is_broadcast:
        return reach.match(readings).groupBy(CITY_DAY).agg(*agg_exprs)
    return merged_totals(reach.match(readings.groupBy(SITE_DAY_KEY).agg(*agg_exprs)))


def compute_stats_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the mean, maximum and minimum per particulate, and ``n_readings``, from ``daily_totals`` output."""
    means = {
        f"{name}_mean": clamp(
            F.try_divide(f"{name}_sum", f"{name}_n"),
            F.col(f"{name}_min"),
            F.col(f"{name}_max"),
        )
        for name in PARTICULATES
    }
    return totals.withColumns(means).selectExpr(
        *CITY_DAY, *POLLUTION_MEASURES, "pm10_n + pm25_n AS n_readings"
    )


def aggregate_daily_pollution(readings: DataFrame, reach: CityRadiusIndex) -> DataFrame:
    """Aggregate valid readings to each city's daily mean, maximum and minimum per particulate, and ``n_readings``."""
    return compute_stats_from_totals(daily_totals(readings, reach))


def match_readings_to_cities(readings: DataFrame, reach: CityRadiusIndex) -> DataFrame:
    """Match valid readings to every city within the radius.

    If the join needs a shuffle, identical readings are first collapsed into one row with a ``count``.
    """
    if reach.cubes.is_broadcast:
        return reach.match(readings)
    return reach.match(readings.groupBy(*SITE_DAY_KEY, "parameter", "value").count())


def compute_daily_coverage(readings: DataFrame, reach: CityRadiusIndex) -> DataFrame:
    """Count valid readings, distinct stations and distinct hours per city and day."""
    station_days = readings.groupBy(*SITE_DAY_KEY, "station_id").agg(
        F.count("*").alias("n_readings"),
        F.bit_or(F.expr("shiftleft(1, hour(ts_local))")).alias("hour_bits"),
    )
    return (
        reach.match(station_days)
        .groupBy(CITY_DAY)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.count_distinct("station_id").alias("n_stations"),
            F.bit_count(F.bit_or("hour_bits")).cast("bigint").alias("n_hours"),
        )
    )


def daily_stats(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, maximum and minimum of valid readings per city label, day and parameter."""
    min_value = F.min("value")
    max_value = F.max("value")
    return readings.groupBy(*CITY_DAY, "parameter").agg(
        F.count("*").alias("n_readings"),
        clamp(F.avg("value"), min_value, max_value).alias("value_mean"),
        max_value.alias("value_max"),
        min_value.alias("value_min"),
    )


def normalize_weather_feed(feed: DataFrame) -> DataFrame:
    """Rename ``time`` to ``date``, replace NaN with null and add ``lead_days``, which is positive for forecasts."""
    lead_days = F.datediff("time", utc_day(F.col("issued_at"))).alias("lead_days")
    day = F.col("time").alias("date")
    return nan_to_null(
        feed.select("city", day, *WEATHER_MEASURES, "issued_at", lead_days)
    )


def get_latest_issues(issues: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest issued record per city, date and ``extra_keys``. Older records never fill its nulls."""
    group_keys = [*CITY_DAY, *extra_keys]
    return (
        issues.groupBy(group_keys)
        .agg(F.max(F.struct("issued_at", *WEATHER_MEASURES)).alias("newest"))
        .select(
            *group_keys,
            *(f"newest.{name}" for name in (*WEATHER_MEASURES, "issued_at")),
        )
    )


def build_daily_weather(feed: DataFrame) -> DataFrame:
    """Deduplicate the weather feed to one row of six measures per city and day, including forecast days."""
    return get_latest_issues(normalize_weather_feed(feed)).drop("issued_at")
