"""Linear interpolation of gaps in daily weather between the previous and next observations.

This is an as-of join in both directions. Because both sides are the same table, it needs only one shuffle
by city, followed by a forward fill and a backward fill.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, WEATHER_MEASURES
from airshed.functions.geo import normalize_bearing, signed_angle_difference
from airshed.functions.numeric import finite_or_null, is_finite
from airshed.operators.quality import fill_calendar_gaps


def _nearest_observation(measure: str, order: Column) -> Column:
    observation = F.when(
        is_finite(F.col(measure)), F.struct("date", F.col(measure).alias("value"))
    )
    fill_window = (
        Window.partitionBy("city")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.last(observation, ignorenulls=True).over(fill_window)


def _interpolate_gap(measure: str) -> Column:
    """Return a struct of the adjacent observations and the interpolated value, or null if there is no gap."""
    before = F.col(f"{measure}_before")
    after = F.col(f"{measure}_after")
    fraction = F.try_divide(
        F.datediff("date", before["date"]), F.datediff(after["date"], before["date"])
    )
    if measure == "wdir":
        value = normalize_bearing(
            before["value"]
            + fraction * signed_angle_difference(before["value"], after["value"])
        )
    else:
        value = before["value"] * (1 - fraction) + after["value"] * fraction
    gap = F.struct(
        F.lit(measure).alias("measure"),
        before["date"].alias("prev_date"),
        before["value"].alias("prev_value"),
        after["date"].alias("next_date"),
        after["value"].alias("next_value"),
        value.alias("value"),
    )
    return F.when(finite_or_null(F.col(measure)).isNull(), gap)


def with_gap_estimates(weather: DataFrame) -> DataFrame:
    """Return a row for every day in each city's date range, with ``<measure>_gap`` for missing or non-finite values."""
    return (
        fill_calendar_gaps(weather.select(*CITY_DAY, *WEATHER_MEASURES))
        .withColumns(
            {
                f"{name}_before": _nearest_observation(name, F.asc("date"))
                for name in WEATHER_MEASURES
            }
        )
        .withColumns(
            {
                f"{name}_after": _nearest_observation(name, F.desc("date"))
                for name in WEATHER_MEASURES
            }
        )
        .select(
            *CITY_DAY,
            *WEATHER_MEASURES,
            *(_interpolate_gap(name).alias(f"{name}_gap") for name in WEATHER_MEASURES),
        )
    )


def unpivot_gaps(days: DataFrame) -> DataFrame:
    """Return one row per gap from ``with_gap_estimates``. ``value`` is null unless both sides have an observation."""
    return days.select(
        *CITY_DAY,
        F.inline(
            F.array_compact(F.array(*(f"{name}_gap" for name in WEATHER_MEASURES)))
        ),
    )


def fill_gaps(days: DataFrame) -> DataFrame:
    """Fill gaps with the estimates from ``with_gap_estimates``, flagging each in ``<measure>_estimated``."""
    estimates = {name: F.col(f"{name}_gap.value") for name in WEATHER_MEASURES}
    return days.select(
        *CITY_DAY,
        *(
            F.coalesce(estimate, name).alias(name)
            for name, estimate in estimates.items()
        ),
        *(
            estimate.isNotNull().alias(f"{name}_estimated")
            for name, estimate in estimates.items()
        ),
    )
