"""Analysis of pollution around events such as a cup final or a lockdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import add_calendar_columns
from airshed.functions.numeric import has_multiple_values
from airshed.operators.ranges import join_days_to_ranges, mark_days_in_ranges

EXCLUSIVE_RANGE_PREDICATE = "first_day < date AND date < last_day"
DAYS_IN_52_WEEKS = 364


def _join_event_days(events: DataFrame, days: DataFrame) -> DataFrame:
    """Join each event to its city's daily rows from ``date_from`` to ``date_to``, inclusive."""
    ranges = events.select(
        "event_id",
        "city",
        "event_date",
        F.col("date_from").alias("first_day"),
        F.col("date_to").alias("last_day"),
    )
    return join_days_to_ranges(ranges, days).withColumn(
        "day_offset", F.datediff("date", "event_date")
    )


def build_event_series(events: DataFrame, days: DataFrame) -> DataFrame:
    """Return daily PM10 within each event's date range (bounds excluded), with the offset from the event date."""
    return (
        _join_event_days(events, days)
        .filter(EXCLUSIVE_RANGE_PREDICATE)
        .select("event_id", "city", "date", "pm10_mean", "day_offset")
        .withColumn("is_event_day", F.col("day_offset").eqNullSafe(0))
    )


def compute_event_effects(events: DataFrame, days: DataFrame) -> DataFrame:
    """For every event, compute mean PM10 before the event date and from that date onwards, and the ``change``."""
    pm10_before = F.when(F.col("day_offset") < 0, F.col("pm10_mean"))
    pm10_after = F.when(F.col("day_offset") >= 0, F.col("pm10_mean"))
    period_stats = (
        build_event_series(events, days)
        .groupBy("event_id")
        .agg(
            F.count(pm10_before).alias("n_before"),
            F.avg(pm10_before).alias("avg_before"),
            F.count(pm10_after).alias("n_after"),
            F.avg(pm10_after).alias("avg_after"),
        )
    )
    return (
        events.select("event_id")
        .join(period_stats, "event_id", "left")
        .fillna(0, ["n_before", "n_after"])
        .withColumn("change", F.col("avg_after") - F.col("avg_before"))
    )


def compute_seasonal_event_effects(events: DataFrame, days: DataFrame) -> DataFrame:
    """Compute ``net_change``: each event's ``change`` minus the change over the same weekdays 52 weeks earlier."""
    daily_pm10 = days.select(
        "city",
        "date",
        "pm10_mean",
        F.explode(F.lit([0, DAYS_IN_52_WEEKS])).alias("shift"),
    )
    aligned = daily_pm10.withColumn("date", F.date_add("date", "shift"))

    def compute_change(shift_days: int) -> Column:
        pm10 = F.when(F.col("shift") == shift_days, F.col("pm10_mean"))
        is_after = F.col("day_offset") >= 0
        return F.avg(F.when(is_after, pm10)) - F.avg(F.when(~is_after, pm10))

    return (
        _join_event_days(events, aligned)
        .filter(EXCLUSIVE_RANGE_PREDICATE)
        .groupBy("event_id", "city")
        .agg(
            compute_change(0).alias("change"),
            compute_change(DAYS_IN_52_WEEKS).alias("change_year_before"),
        )
        .dropna(subset="change")
        .withColumn("net_change", F.col("change") - F.col("change_year_before"))
    )


def build_event_study_days(events: DataFrame, days: DataFrame) -> DataFrame:
    """Return each event's days (bounds included) with a non-null PM10 mean, adding calendar columns and log PM10."""
    event_days = _join_event_days(events, days.filter(F.col("pm10_mean").isNotNull()))
    series = event_days.select("event_id", *days.columns, "day_offset")
    return add_calendar_columns(series).withColumn("log_pm10_mean", F.log("pm10_mean"))


def summarise_event_study(series: DataFrame) -> DataFrame:
    """Summarise each event's PM10 level, weekend effect and weather slopes from ``build_event_study_days`` output."""
    pm10 = F.col("pm10_mean")
    is_weekend = F.col("is_weekend") == 1
    return series.groupBy("event_id", "city").agg(
        F.count("*").alias("n_days"),
        F.avg(pm10).alias("pm10_avg"),
        F.avg(F.when(~is_weekend, pm10)).alias("weekday_avg"),
        F.avg(F.when(is_weekend, pm10)).alias("weekend_avg"),
        F.max(F.when(F.col("day_offset") == 0, pm10)).alias("event_day_pm10"),
        *(
            F.when(has_multiple_values(F.col(name)), F.regr_slope(pm10, name)).alias(
                f"{name}_slope"
            )
            for name in ("wspd", "tavg")
        ),
    )


def with_event_flag(days: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``is_event``: 1 if the date is in ``[event_date, date_to)`` for any of the city's events, otherwise 0."""
    ranges = events.select(
        "city",
        F.col("event_date").alias("first_day"),
        F.date_sub("date_to", 1).alias("last_day"),
    )
    flagged = mark_days_in_ranges(days, ranges, "is_event")
    return flagged.withColumn("is_event", F.col("is_event").cast("int"))
