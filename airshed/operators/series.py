"""Per-city daily time series operations: unpivoting, smoothing, episode detection and calendar aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import BAND_NAMES, CITY_DAY, PARTICULATES
from airshed.functions.air_quality import pollution_band, is_dangerous


def build_trajectories(
    daily_df: DataFrame,
    measures: Sequence[str] = ("pm10_mean", "pm25_mean", "pm10_max", "pm25_max"),
) -> DataFrame:
    """Unpivot non-null measures to long format. Points are numbered by date before unpivoting."""
    running_window = Window.partitionBy("city").orderBy("date")
    numbered_df = daily_df.select(
        *CITY_DAY,
        *measures,
        *(F.count(name).over(running_window).alias(f"{name}_no") for name in measures),
    )
    point_structs = (
        F.struct(
            F.lit(name).alias("measure"),
            "date",
            F.col(name).alias("value"),
            F.col(f"{name}_no").cast("int").alias("point_no"),
        )
        for name in measures
    )
    return numbered_df.select("city", F.inline(F.array(*point_structs))).filter(
        F.col("value").isNotNull()
    )


def moving_average(pollution: DataFrame, window_days: int = 30) -> DataFrame:
    """Average each particulate's daily means over a trailing window of ``window_days`` calendar days."""
    trailing_window = (
        Window.partitionBy("city")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    columns = []
    for name in PARTICULATES:
        columns.append(
            F.count(f"{name}_mean").over(trailing_window).alias(f"{name}_days")
        )
        columns.append(
            F.avg(f"{name}_mean").over(trailing_window).alias(f"{name}_ma{window_days}")
        )
    return pollution.withColumn("day_number", F.unix_date("date")).select(
        *CITY_DAY, *columns
    )


def standardise_measure(daily_df: DataFrame, measure: str) -> DataFrame:
    """Return a measure with its per-city z-score, which is null if the measure is constant in that city."""
    city_window = Window.partitionBy("city")
    value = F.col(measure)
    z_score = F.try_divide(
        value - F.avg(value).over(city_window), F.stddev_samp(value).over(city_window)
    )
    has_variance = F.min(value).over(city_window) < F.max(value).over(city_window)
    return daily_df.select(
        *CITY_DAY, measure, F.when(has_variance, z_score).alias(f"{measure}_z")
    )


def exceedance_episodes(pollution: DataFrame) -> DataFrame:
    """Find runs of consecutive dangerous days (gaps and islands: date minus row number is constant per run)."""
    row_number = F.row_number().over(Window.partitionBy("city").orderBy("date"))
    return (
        pollution.filter(is_dangerous())
        .withColumn("spell", F.unix_date("date") - row_number)
        .groupBy("city", "spell")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
            *(F.max(f"{name}_mean").alias(f"peak_{name}") for name in PARTICULATES),
        )
        .drop("spell")
    )


def compute_band_shares(pollution: DataFrame) -> DataFrame:
    """Count days per city, year and air-quality band, with each band's share of the city-year's classified days."""
    total_classified_days = F.sum("n_days").over(Window.partitionBy("city", "year"))
    return (
        pollution.select(
            "city", F.year("date").alias("year"), pollution_band().alias("band")
        )
        .filter(F.col("band").isNotNull())
        .groupBy("city", "year", "band")
        .agg(F.count("*").alias("n_days"))
        .withColumn("band", F.get(F.lit(list(BAND_NAMES)), F.col("band")))
        .withColumn("share", F.col("n_days") / total_classified_days)
    )


def summarise_by_month(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarise pollution and weather by city and calendar month, aggregating first to keep the join small."""
    group_keys = ["city", F.trunc("date", "month").alias("month_start")]
    pollution_aggs = {
        f"{name}_{monthly_stat}": agg_fn(f"{name}_{daily_stat}")
        for monthly_stat, daily_stat, agg_fn in (
            ("avg", "mean", F.avg),
            ("max", "max", F.max),
            ("min", "min", F.min),
        )
        for name in PARTICULATES
    }
    monthly_pollution_df = pollution.groupBy(group_keys).agg(
        F.count("*").alias("pollution_days"),
        *(expr.alias(name) for name, expr in pollution_aggs.items()),
    )
    monthly_weather_df = weather.groupBy(group_keys).agg(
        F.count("*").alias("weather_days"),
        F.avg("tavg").alias("tavg_avg"),
        F.avg("wspd").alias("wspd_avg"),
    )
    count_cols = ["pollution_days", "weather_days"]
    return (
        monthly_pollution_df.join(monthly_weather_df, ["city", "month_start"], "full")
        .fillna(0, count_cols)
        .select(
            "city", "month_start", *count_cols, *pollution_aggs, "tavg_avg", "wspd_avg"
        )
    )
