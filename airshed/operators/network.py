"""Monitoring network coverage and provider comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, GOVERNMENT, SPIKE_THRESHOLD
from airshed.functions.geo import has_valid_coordinates
from airshed.operators.readings import filter_labelled, with_local_day

# Sketches of 2^14 entries count exactly up to that size and have a standard error of 0.8% beyond.
SKETCH_LOG_ENTRIES = 14


def build_city_catalog(readings: DataFrame) -> DataFrame:
    """Return the station count, reading count and date range per country and raw city label."""
    return (
        with_local_day(filter_labelled(readings))
        .groupBy("country_code", "city")
        .agg(
            F.count_distinct("station_id").alias("n_stations"),
            F.count("*").alias("n_readings"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def search_cities(
    readings: DataFrame, country: str, prefix: str, limit: int
) -> DataFrame:
    """Return a country's first ``limit`` city labels that start with ``prefix``, sorted and numbered from 1."""
    matching = readings.filter(
        (F.col("country_code") == country) & F.col("city").startswith(prefix)
    )
    page = matching.select("city").distinct().orderBy("city").limit(limit)
    return (
        page.agg(F.sort_array(F.collect_list("city")).alias("page"))
        .select(F.posexplode("page").alias("index", "city"))
        .select((F.col("index") + 1).alias("position"), "city")
    )


def estimate_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-days per country and month from usable readings.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect the estimates.
    """

    def approx_distinct(key):
        return F.theta_sketch_estimate(F.theta_sketch_agg(key, SKETCH_LOG_ENTRIES))

    return (
        readings.filter(F.col("country_code").isNotNull())
        .groupBy("country_code", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_readings"),
            approx_distinct(F.col("station_id")).alias("approx_stations"),
            approx_distinct(F.xxhash64("station_id", "date")).alias(
                "approx_station_days"
            ),
        )
    )


def compare_entities(readings: DataFrame) -> DataFrame:
    """Compare each non-government provider's daily means with the government's, on days when both report."""
    is_government = F.col("entity") == GOVERNMENT
    day_window = Window.partitionBy(*CITY_DAY, "parameter")
    return (
        readings.filter(F.col("entity").isNotNull())
        .groupBy(*CITY_DAY, "parameter", "entity")
        .agg(F.avg("value").alias("mean"), F.max("value").alias("peak"))
        .withColumn(
            "official", F.max(F.when(is_government, F.col("mean"))).over(day_window)
        )
        .filter(~is_government & F.col("official").isNotNull())
        .groupBy("city", "parameter", "entity")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("mean").alias("entity_avg"),
            F.avg("official").alias("government_avg"),
            F.avg(F.abs(F.col("mean") - F.col("official"))).alias("mean_abs_diff"),
            F.count_if(F.col("peak") >= SPIKE_THRESHOLD).alias("spike_days"),
        )
    )


def aggregate_hourly_grid(readings: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Compute the mean value per grid cell, local hour and parameter across all days."""
    return (
        readings.filter(has_valid_coordinates())
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree)
            .try_cast("int")
            .alias("cell_y"),
            F.floor(F.col("longitude") * cells_per_degree)
            .try_cast("int")
            .alias("cell_x"),
            F.hour("ts_local").alias("hour"),
            "parameter",
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("station_id").alias("n_stations"),
            F.avg("value").alias("value_mean"),
        )
    )
