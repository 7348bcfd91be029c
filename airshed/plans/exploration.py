"""Exploratory jobs that produce chart data: seasonality, weather trends, exceedance episodes and rankings.

Each takes a data directory, or a ``Selection`` that filters it by city and date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numeric import is_finite
from airshed.models import bootstrap, poisson_bootstrap, seasons
from airshed.operators import places, profiles, series, transport, trends, yearly
from airshed.plans.inputs import load_centres, load_panel_days
from airshed.runtime import checkpoint
from airshed.sources.tables import DataDir, Tables


def monthly_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each city's mean PM10 by month of the year, pooled across years."""
    return profiles.compute_calendar_profile(
        load_panel_days(Tables(spark, data_dir)), "month"
    )


def weekday_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each city's mean PM10 by day of the week (Monday is 0)."""
    return profiles.compute_calendar_profile(
        load_panel_days(Tables(spark, data_dir)), "day"
    )


def weekend_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each city's mean PM10 on weekends and on weekdays."""
    return profiles.compute_calendar_profile(
        load_panel_days(Tables(spark, data_dir)), "is_weekend"
    )


def group_mean_ci(
    spark: SparkSession, data_dir: DataDir, resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Compute reproducible 95% bootstrap confidence intervals for the monthly, weekday and weekend profiles."""
    return profiles.bootstrap_profile_intervals(
        load_panel_days(Tables(spark, data_dir)), resamples, seed=seed
    )


def city_trajectories(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return daily particulate means and maxima in long format, for comparing cities over time."""
    return series.build_trajectories(load_panel_days(Tables(spark, data_dir)))


def weather_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit each city's linear trends of PM10 on wind speed and on temperature."""
    return trends.fit_weather_trends(load_panel_days(Tables(spark, data_dir)))


def weather_trend_band(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute 95% confidence bands for each city's PM10 trends on wind speed and on temperature."""
    return trends.compute_trend_bands(load_panel_days(Tables(spark, data_dir)))


def log_pm10_wind_band(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the 95% confidence band for each city's trend of log PM10 on wind speed, on the log scale."""
    return trends.compute_log_wind_bands(load_panel_days(Tables(spark, data_dir)))


def weather_trend_bootstrap(
    spark: SparkSession,
    data_dir: DataDir,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute reproducible 95% bootstrap bands for each city's three weather trends.

    The bands do not assume normally distributed residuals or constant variance.
    """
    return bootstrap.bootstrap_trend_bands(
        load_panel_days(Tables(spark, data_dir)), resamples, seed=seed
    )


def country_trend_bootstrap(
    spark: SparkSession,
    data_dir: DataDir,
    resamples: int = bootstrap.RESAMPLES,
    block_days: int = poisson_bootstrap.BLOCK_DAYS,
    seed: int = 0,
) -> DataFrame:
    """Compute reproducible 95% bootstrap bands for the three weather trends, pooling registered cities by country.

    Each city's days are resampled in blocks, so a long smog episode is not treated as many independent observations.
    """
    tables = Tables(spark, data_dir)
    daily_df = load_panel_days(tables).join(
        tables["cities"].select("city", "country_code"), "city"
    )
    return poisson_bootstrap.bootstrap_pooled_trend_bands(
        daily_df, "country_code", resamples, block_days, seed=seed
    )


def seasonal_decomposition(
    spark: SparkSession, data_dir: DataDir, bandwidth_days: int = seasons.BANDWIDTH_DAYS
) -> DataFrame:
    """Decompose each city's daily PM10 into long-term trend, annual seasonality and remainder."""
    return seasons.decompose(
        Tables(spark, data_dir)["pollution_store"], bandwidth_days=bandwidth_days
    )


def weather_correlations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Correlate each weather measure with particulate levels in each city."""
    return trends.compute_weather_correlations(load_panel_days(Tables(spark, data_dir)))


def wind_rose(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each city's mean PM10 by wind direction, to help locate pollution sources."""
    return trends.wind_rose(load_panel_days(Tables(spark, data_dir)))


def downwind_transport(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Correlate each city's PM10 with its nearest neighbour's previous-day PM10, for downwind and other days."""
    tables = Tables(spark, data_dir)
    measured_cities_df = (
        tables.store("pollution")
        .filter(is_finite(F.col("pm10_mean")))
        .select("city")
        .distinct()
    )
    neighbours_df = places.find_nearest_neighbours(
        checkpoint(load_centres(tables).join(measured_cities_df, "city"))
    )
    return transport.compute_downwind_correlations(neighbours_df, **tables.stores())


def scatter_sample(
    spark: SparkSession, data_dir: DataDir, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of each city's days for scatter plots of pollution against weather."""
    return trends.sample_scatter_points(
        load_panel_days(Tables(spark, data_dir)), size, seed
    )


def standardise_wind(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert wind speeds to per-city z-scores so that calm and windy cities are comparable."""
    return series.standardise_measure(Tables(spark, data_dir).store("weather"), "wspd")


def moving_average(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Average each city's daily particulate means over a trailing window of 30 calendar days."""
    return series.moving_average(Tables(spark, data_dir).store("pollution"))


def monthly_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise stored pollution and weather by city and calendar month."""
    return series.summarise_by_month(**Tables(spark, data_dir).stores())


def air_quality_bands(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each city's days per year in the four air-quality bands, from low to very high."""
    return series.compute_band_shares(Tables(spark, data_dir).store("pollution"))


def exceedance_episodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each city's runs of consecutive dangerous days, with their duration and peak levels."""
    return series.exceedance_episodes(Tables(spark, data_dir).store("pollution"))


def city_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank registered cities by yearly mean PM10, worldwide and within their country."""
    tables = Tables(spark, data_dir)
    return yearly.city_ranking(tables.store("pollution"), tables["cities"])


def country_yearly_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each country's yearly trend in particulate levels and share of dangerous days."""
    tables = Tables(spark, data_dir)
    return yearly.compute_country_trend(tables.store("pollution"), tables["cities"])
