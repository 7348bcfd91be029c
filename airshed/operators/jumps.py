"""Hampel filter that flags daily values as outliers when they are far from the rolling median."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY
from airshed.functions.numeric import is_finite, round_for_comparison
from airshed.runtime import ensure_partitioned_by_city

HALF_WINDOW_DAYS = 7
MIN_WINDOW_VALUES = 7
SIGMA_THRESHOLD = 5.0
SIGMA_PER_MAD = 1.4826  # Assumes normally distributed data.


def _median(sorted_col: str) -> Column:
    return F.expr(
        f"{sorted_col}[int((n_days - 1) DIV 2)] / 2 + {sorted_col}[int(n_days DIV 2)] / 2"
    )


def detect_jumps(
    days: DataFrame,
    measures: Sequence[str] = ("pm10_mean", "pm25_mean"),
    half_window_days: int = HALF_WINDOW_DAYS,
    sigmas: float = SIGMA_THRESHOLD,
) -> DataFrame:
    """Return each finite value with its centred rolling ``median`` and median absolute deviation (``mad``).

    ``is_jump`` is true if the value is more than ``sigmas`` robust standard deviations from the median, and null
    if the window has too few values. A sustained level shift is not flagged, because the median shifts with it.
    """
    # Unlike unpivot, inline preserves the partitioning by city.
    measure_structs = (
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"))
        for name in measures
    )
    series_window = Window.partitionBy("city", "measure").orderBy(F.unix_date("date"))
    rolling_window = series_window.rangeBetween(-half_window_days, half_window_days)
    excess = F.abs(F.col("value") - F.col("median")) - sigmas * SIGMA_PER_MAD * F.col(
        "mad"
    )
    return (
        ensure_partitioned_by_city(days)
        .select(*CITY_DAY, F.inline(F.array(*measure_structs)))
        .filter(is_finite(F.col("value")))
        .withColumn(
            "nearby", F.sort_array(F.collect_list("value").over(rolling_window))
        )
        .withColumn("n_days", F.size("nearby").cast("long"))
        .withColumn("median", _median("nearby"))
        .withColumn(
            "deviations",
            F.sort_array(F.transform("nearby", lambda x: F.abs(x - F.col("median")))),
        )
        .withColumn("mad", _median("deviations"))
        .withColumn(
            "is_jump",
            F.when(
                F.col("n_days") >= MIN_WINDOW_VALUES, round_for_comparison(excess) > 0
            ),
        )
        .drop("nearby", "deviations")
    )
