"""Aggregations for the streaming feeds. They also work on batch DataFrames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, PARTICULATES, WEATHER_MEASURES
from airshed.functions.air_quality import is_dangerous, parameter_value
from airshed.functions.dates import utc_day
from airshed.runtime import estimate_partitions_for_rows

SECONDS_PER_HOUR = 3_600
HOURS_PER_DAY = 24
MAX_SILENCE_MICROS = HOURS_PER_DAY * SECONDS_PER_HOUR * 10**6


def fuse_spells(spells: DataFrame) -> DataFrame:
    """Merge each station's reporting sessions (spells) that overlap or are at most 24 hours apart.

    The number of sessions per station is bounded by the date range.
    """
    station_window = Window.partitionBy("station_id").orderBy("first_ts")
    max_previous_end = F.max(F.unix_micros("last_ts")).over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "after_silence",
            F.unix_micros("first_ts") - max_previous_end > MAX_SILENCE_MICROS,
        )
        .withColumn("spell", F.count_if("after_silence").over(station_window))
        .groupBy("station_id", "spell")
        .agg(
            *map(
                F.expr,
                (
                    "min(first_ts) first_ts",
                    "max(last_ts) last_ts",
                    "sum(n_readings) n_readings",
                ),
            )
        )
        .drop("spell")
    )


def adjoining_spells(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the stored sessions that would merge with an incoming session."""
    gap_conditions = (
        f"unix_micros({later}.first_ts) - unix_micros({earlier}.last_ts) <= {MAX_SILENCE_MICROS}"
        for earlier, later in (("old", "new"), ("new", "old"))
    )
    join_condition = F.expr(
        " AND ".join(["old.station_id = new.station_id", *gap_conditions])
    )
    return stored.alias("old").join(arrived.alias("new"), join_condition, "left_semi")


def station_spells(readings: DataFrame) -> DataFrame:
    """Group each station's readings into reporting sessions.

    Readings are pre-aggregated by UTC day, since a gap of over 24 hours cannot occur within one day.
    """
    daily_df = readings.groupBy(
        "station_id", utc_day(F.col("ts_utc")).alias("day")
    ).agg(
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
        F.count("*").alias("n_readings"),
    )
    return fuse_spells(daily_df)


def combine_pollution_and_weather(
    readings: DataFrame, weather_updates: DataFrame
) -> DataFrame:
    """Combine daily means of usable readings with the latest weather, for each city and day that has both.

    A stream-stream join would keep every reading in state. Aggregating the union of both feeds
    keeps a single state row per city and day, which either feed can update.
    """
    weather = weather_updates.select(
        *CITY_DAY, F.struct("issued_at", *WEATHER_MEASURES).alias("weather")
    )
    return (
        readings.select(*CITY_DAY, "parameter", "value")
        .unionByName(weather, allowMissingColumns=True)
        .groupBy(CITY_DAY)
        .agg(
            *(
                F.avg(parameter_value(name)).alias(f"{name}_mean")
                for name in PARTICULATES
            ),
            F.max("weather").alias("weather"),
        )
        .filter(
            F.col("weather").isNotNull()
            & F.coalesce("pm10_mean", "pm25_mean").isNotNull()
        )
        .select(
            *CITY_DAY,
            "pm10_mean",
            "pm25_mean",
            *(f"weather.{name}" for name in WEATHER_MEASURES),
        )
    )


def hourly_totals(readings: DataFrame) -> DataFrame:
    """Count and sum usable readings by city, UTC ``day`` and ``hour`` (hours since the Unix epoch)."""
    epoch_hour = F.floor(F.unix_seconds("ts_utc") / SECONDS_PER_HOUR).alias("hour")
    return readings.groupBy(
        "city", utc_day(F.col("ts_utc")).alias("day"), epoch_hour
    ).agg(
        *(F.count(parameter_value(name)).alias(f"{name}_n") for name in PARTICULATES),
        *(F.sum(parameter_value(name)).alias(f"{name}_sum") for name in PARTICULATES),
    )


def _last_window_hour() -> Column:
    return F.col("hour") + HOURS_PER_DAY - 1


def _explode_window_days(hourly_df: DataFrame) -> DataFrame:
    """Explode each hour into one row per ``window_day`` that it contributes to.

    An hour belongs to 24 windows, whose last hours fall on the same day and, except for hour 00, on the next.
    """
    spans_next_day = F.pmod("hour", F.lit(HOURS_PER_DAY)) > 0
    window_days = F.array_compact(
        F.array("day", F.when(spans_next_day, F.col("day") + 1))
    )
    return hourly_df.withColumn("window_day", F.explode(window_days))


def get_affected_window_days(changed_hours: DataFrame) -> DataFrame:
    """Return each distinct ``city`` and ``window_day`` with a 24-hour window containing a changed hour."""
    return _explode_window_days(changed_hours).select("city", "window_day").distinct()


def get_window_input_days(window_days: DataFrame) -> DataFrame:
    """Return the ``city`` and ``day`` keys needed to compute the windows for ``window_days``."""
    return window_days.select(
        "city", F.explode(F.array("window_day", F.col("window_day") - 1)).alias("day")
    )


def find_exceedance_windows(hourly_df: DataFrame, window_days: DataFrame) -> DataFrame:
    """Return the 24-hour windows for ``window_days`` whose mean is at a dangerous level.

    ``hourly_df`` holds the output of ``aggregate_hourly_totals``. Sliding over these totals avoids replicating
    every reading 24 times. Each hour expands to 24 windows, so partitions are sized by window count, not hour count.
    """
    day_start = F.unix_date("window_day").cast("long") * HOURS_PER_DAY
    last_hours = F.sequence(
        F.greatest(F.col("hour"), day_start),
        F.least(_last_window_hour(), day_start + HOURS_PER_DAY - 1),
    )
    window_end = F.timestamp_seconds((F.col("last_hour") + 1) * SECONDS_PER_HOUR)
    return (
        _explode_window_days(hourly_df)
        .join(window_days, ["city", "window_day"], "left_semi")
        .repartition(
            estimate_partitions_for_rows(
                window_days.sparkSession, window_days.count() * HOURS_PER_DAY
            ),
            "city",
            "window_day",
        )
        .withColumn("last_hour", F.explode(last_hours))
        .groupBy("city", "window_day", window_end.alias("window_end"))
        .agg(
            sum(F.sum(f"{name}_n") for name in PARTICULATES).alias("n_readings"),
            *(
                F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(
                    f"{name}_mean"
                )
                for name in PARTICULATES
            ),
        )
        .filter(is_dangerous(settle=True))
    )
