"""Imputation of missing weather by temporal or spatial interpolation, whichever has the lower error.

Each day gets two estimates, neither of which uses that day's observed value. ``line`` interpolates linearly between
the city's previous and next observations. ``neighbours`` is the blend of nearby sources, bias-corrected by the city's
offset from that blend on the nearest other days. This preserves local differences, such as those due to elevation,
while capturing regional changes, such as a cold front. Observed days thus give a leave-one-out validation of both.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, WEATHER_MEASURES
from airshed.functions.geo import signed_angle_difference
from airshed.functions.numeric import round_for_comparison

METHODS = ("line", "neighbours")
NON_NEGATIVE_MEASURES = ("prcp", "wspd", "wpgt")
SERIES_KEY = ["city", "measure"]


def _measure_delta(start: Column, end: Column) -> Column:
    return F.when(
        F.col("measure") == "wdir", signed_angle_difference(start, end)
    ).otherwise(end - start)


def _constrain_to_valid_range(value: Column) -> Column:
    return (
        F.when(F.col("measure") == "wdir", F.pmod(value, F.lit(360.0)))
        .when(F.col("measure").isin(*NON_NEGATIVE_MEASURES) & (value < 0), 0.0)
        .otherwise(value)
    )


def _nearest_other_observation(name: str, order: Column) -> Column:
    observation = F.when(
        F.col(name).isNotNull(), F.struct("date", F.col(name).alias("value"))
    )
    preceding_window = (
        Window.partitionBy(SERIES_KEY)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(observation, ignorenulls=True).over(preceding_window)


def _interpolate(name: str) -> Column:
    before = F.col(f"{name}_before")
    after = F.col(f"{name}_after")
    fraction = F.datediff("date", before["date"]) / F.datediff(
        after["date"], before["date"]
    )
    return before["value"] + fraction * _measure_delta(before["value"], after["value"])


def compute_estimates(blends: DataFrame) -> DataFrame:
    """Unpivot ``blending.blend_days`` output by ``measure``, with the observed value (``own``) and both estimates."""
    measure_structs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"own.{name}").alias("own"),
            F.col(name).alias("blend"),
        )
        for name in WEATHER_MEASURES
    )
    offset = F.coalesce(
        _interpolate("offset"), "offset_before.value", "offset_after.value", F.lit(0.0)
    )
    return (
        blends.select(*CITY_DAY, F.inline(F.array(*measure_structs)))
        .withColumn("offset", _measure_delta(F.col("blend"), F.col("own")))
        .withColumns(
            {
                f"{name}_before": _nearest_other_observation(name, F.asc("date"))
                for name in ("own", "offset")
            }
        )
        .withColumns(
            {
                f"{name}_after": _nearest_other_observation(name, F.desc("date"))
                for name in ("own", "offset")
            }
        )
        .withColumns(
            {"line": _interpolate("own"), "neighbours": F.col("blend") + offset}
        )
        .select(
            *CITY_DAY,
            "measure",
            "own",
            *(_constrain_to_valid_range(F.col(name)).alias(name) for name in METHODS),
        )
    )


def impute_missing_values(blends: DataFrame) -> DataFrame:
    """Keep the finite observations in ``blending.blend_days`` output and impute the rest with the better estimate.

    ``repairs`` lists each missing ``measure`` with its ``value``, the ``method`` and both methods' mean absolute
    errors over the days where both could be evaluated. Ties go to ``line``; if only one method has an estimate,
    it is used. The errors reflect gaps of about one day and understate the error for longer gaps. Input already
    partitioned by city, as the blends are, is not shuffled again.
    """
    observed, linear, neighbours = map(F.col, ("own", *METHODS))
    has_both_estimates = linear.isNotNull() & neighbours.isNotNull()
    mae_columns = {
        f"{name}_mae": F.avg(
            F.when(has_both_estimates, F.abs(_measure_delta(observed, F.col(name))))
        ).over(Window.partitionBy(SERIES_KEY))
        for name in METHODS
    }
    use_neighbours = neighbours.isNotNull() & (
        linear.isNull()
        | (round_for_comparison(F.expr("line_mae - neighbours_mae")) > 0)
    )
    method = F.when(use_neighbours, "neighbours").when(linear.isNotNull(), "line")
    value = F.coalesce(observed, F.when(use_neighbours, neighbours), linear)
    imputed = (
        compute_estimates(blends)
        .withColumns(mae_columns)
        .withColumns({"method": method, "value": value})
    )
    repair = F.when(
        observed.isNull(), F.struct("measure", "value", "method", *mae_columns)
    )
    return imputed.groupBy(CITY_DAY).agg(
        *(
            F.max(F.when(F.col("measure") == name, F.col("value"))).alias(name)
            for name in WEATHER_MEASURES
        ),
        F.sort_array(F.collect_list(repair)).alias("repairs"),
    )
