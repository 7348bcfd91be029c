"""Yearly aggregates, rankings and trends for cities and countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import PARTICULATES
from airshed.functions.air_quality import is_dangerous
from airshed.functions.numeric import round_for_comparison
from airshed.operators.skew import with_running_totals
from airshed.runtime import checkpoint


def aggregate_city_years(pollution_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Aggregate day counts and mean levels per registered city and calendar year, and join the registry columns."""
    return (
        pollution_df.groupBy("city", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_dangerous()).alias("dangerous_days"),
            *(F.count(f"{name}_mean").alias(f"{name}_days") for name in PARTICULATES),
            *(F.avg(f"{name}_mean").alias(f"{name}_avg") for name in PARTICULATES),
        )
        .join(cities_df, "city")
    )


def city_ranking(pollution_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Rank cities by mean PM10 for each year, worldwide and per country. Ties share a rank.

    Ranks use distributed running counts because a window partitioned by year would put every city in one task.
    """
    city_years_df = checkpoint(
        aggregate_city_years(pollution_df, cities_df)
        .filter(F.col("pm10_days") > 0)
        .select(
            "city",
            "year",
            "country_code",
            F.col("pm10_days").alias("n_days"),
            "pm10_avg",
        )
        .withColumn("level", round_for_comparison(F.col("pm10_avg")))
    )
    world_keys = ["year", "level"]
    country_keys = ["year", "level", "country_code"]
    tie_counts_df = city_years_df.groupingSets(
        [world_keys, country_keys], *country_keys
    ).count()
    cumulative_df = with_running_totals(
        tie_counts_df,
        ["year", "country_code"],
        F.desc("level"),
        {"cities": F.col("count")},
    )
    rank = (F.col("cities_so_far") - F.col("count") + 1).cast("int")
    is_worldwide = F.col("country_code").isNull()
    return (
        city_years_df.join(
            cumulative_df.filter(is_worldwide).select(
                *world_keys, rank.alias("world_rank")
            ),
            world_keys,
        )
        .join(
            cumulative_df.filter(~is_worldwide).select(
                *country_keys, rank.alias("country_rank")
            ),
            country_keys,
        )
        .select(
            "city",
            "year",
            "country_code",
            "n_days",
            "pm10_avg",
            "world_rank",
            "country_rank",
        )
    )


def compute_country_trend(pollution_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Compute each country's yearly mean levels, share of dangerous days and year-over-year PM10 change."""
    previous_year_window = (
        Window.partitionBy("country_code").orderBy("year").rangeBetween(-1, -1)
    )
    weighted_means = (
        F.try_divide(
            F.sum(F.col(f"{name}_avg") * F.col(f"{name}_days")), F.sum(f"{name}_days")
        ).alias(f"{name}_avg")
        for name in PARTICULATES
    )
    return (
        aggregate_city_years(pollution_df, cities_df)
        .groupBy("country_code", "year")
        .agg(
            F.count("*").alias("n_cities"),
            F.sum("n_days").alias("n_days"),
            *weighted_means,
            (F.sum("dangerous_days") / F.sum("n_days")).alias("dangerous_share"),
        )
        .withColumn(
            "pm10_change",
            F.col("pm10_avg") - F.max("pm10_avg").over(previous_year_window),
        )
    )
