"""Analysis of wind-driven pollution transport between neighbouring cities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY
from airshed.functions.numeric import clamp, is_finite, has_multiple_values
from airshed.operators.skew import sort_merge_join

MAX_WIND_ANGLE = 45


def compute_downwind_correlations(
    neighbours: DataFrame, pollution: DataFrame, weather: DataFrame
) -> DataFrame:
    """Correlate each city's PM10 with its neighbour's previous-day PM10, separately for downwind and other days.

    A city is downwind when the neighbour's wind blows within ``MAX_WIND_ANGLE`` degrees of the ``bearing`` to the
    city. A correlation is null if either series is constant.
    """
    pm10_df = pollution.filter(is_finite(F.col("pm10_mean"))).select(
        *CITY_DAY, "pm10_mean"
    )
    wind_df = weather.filter(is_finite(F.col("wdir"))).select(*CITY_DAY, "wdir")
    lagged_df = sort_merge_join(pm10_df, wind_df, CITY_DAY).selectExpr(
        "city AS neighbour", "date + 1 AS date", "pm10_mean AS sent", "wdir"
    )
    pairs_df = sort_merge_join(
        pm10_df.join(neighbours, "city"), lagged_df, ["neighbour", "date"]
    )
    # wdir is the direction the wind comes from, so offset it by 180 degrees to compare with the bearing.
    is_downwind = (
        F.abs(F.pmod(F.col("wdir") - F.col("bearing"), F.lit(360)) - 180)
        <= MAX_WIND_ANGLE
    )

    def correlate_where(condition: Column) -> Column:
        source = F.when(condition, F.col("sent"))
        target = F.when(condition, F.col("pm10_mean"))
        pearson = F.try_divide(
            F.covar_pop(source, target), F.stddev_pop(source) * F.stddev_pop(target)
        )
        return F.when(
            has_multiple_values(source) & has_multiple_values(target),
            clamp(pearson, F.lit(-1.0), F.lit(1.0)),
        )

    stats_df = pairs_df.groupBy("city").agg(
        F.count_if(is_downwind).alias("n_downwind"),
        F.count_if(~is_downwind).alias("n_other"),
        correlate_where(is_downwind).alias("corr_downwind"),
        correlate_where(~is_downwind).alias("corr_other"),
    )
    return (
        neighbours.drop("bearing")
        .join(stats_df, "city", "left")
        .fillna(0, ["n_downwind", "n_other"])
    )
