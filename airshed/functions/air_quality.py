"""Classification and validation of daily measures. Missing values must be null, not NaN."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.domain import BAND_THRESHOLDS, DANGER_THRESHOLDS, MEASURES, SPIKE_THRESHOLD
from airshed.functions.numeric import round_for_comparison


def is_dangerous(settle: bool = False) -> Column:
    """Check whether either daily mean exceeds its danger threshold. Null means don't, so the result is never null.

    Set ``settle`` to round first, for freshly aggregated means that may carry floating-point error.
    """
    exceedances = (
        (round_for_comparison(F.col(name)) if settle else F.col(name)) > threshold
        for name, threshold in DANGER_THRESHOLDS.items()
    )
    return F.coalesce(reduce(operator.or_, exceedances), F.lit(False))


def pollution_band() -> Column:
    """Return the higher of the PM10 and PM2.5 bands, 0 (low) to 3 (very high), or null if both means are null."""
    return F.greatest(
        *(
            sum((F.col(name) > threshold).cast("int") for threshold in thresholds)
            for name, thresholds in BAND_THRESHOLDS.items()
        )
    )


def has_plausible_maxima(threshold: float = SPIKE_THRESHOLD) -> Column:
    """Return true only where both daily maxima are non-null and below ``threshold``."""
    return (F.col("pm10_max") < threshold) & (F.col("pm25_max") < threshold)


def is_complete() -> Column:
    """Check whether all twelve pollution and weather measures are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASURES))


def parameter_value(parameter: str) -> Column:
    """Return a reading's value if it measures ``parameter``, else null. Used to pivot by conditional aggregation."""
    return F.when(F.col("parameter") == parameter, F.col("value"))
