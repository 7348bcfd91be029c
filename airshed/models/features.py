"""Features and labels shared by training, evaluation and forecasting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY
from airshed.functions.air_quality import is_complete, is_dangerous
from airshed.functions.dates import IS_WEEKEND

LABEL = "is_pollution"
LOG_PM10 = "log_pm10_mean"

# Dummy encoding uses fixed levels and drops January, so the baseline is always a January weekday.
MONTH_DUMMIES = {f"month_{month:02d}": month for month in range(2, 13)}
CALENDAR_FEATURES = ("is_weekend", *MONTH_DUMMIES)

WIND_FEATURES = ("wspd", *CALENDAR_FEATURES)
GUST_FEATURES = ("wpgt", "tavg", *CALENDAR_FEATURES)
EVENT_FEATURES = ("wspd", "is_event", *CALENDAR_FEATURES)
WEATHER_FEATURES = ("wspd", "tavg", "wpgt", "prcp", *CALENDAR_FEATURES)


def feature_sql(name: str) -> str:
    """Return a feature's SQL expression. Calendar features are derived from ``date`` to avoid shuffling them."""
    if name in MONTH_DUMMIES:
        return f"int(month(date) = {MONTH_DUMMIES[name]})"
    return IS_WEEKEND if name == "is_weekend" else name


def feature(name: str) -> Column:
    """Return the ``feature_sql`` expression as an aliased column."""
    return F.expr(f"{feature_sql(name)} AS {name}")


def training_days(days: DataFrame, settle: bool = False) -> DataFrame:
    """Filter to joined days with all twelve measures, and add the label and log PM10 (null if PM10 <= 0)."""
    return with_targets(days.filter(is_complete()), settle)


def all_or_nothing(days: DataFrame) -> DataFrame:
    """Set all measures to null in rows where any is null, so a single null check detects an incomplete row."""
    measures = [name for name in days.columns if name not in CITY_DAY]
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in measures)
    return days.selectExpr(
        *CITY_DAY, *(f"if({all_not_null}, {name}, NULL) AS {name}" for name in measures)
    )


def with_targets(days: DataFrame, settle: bool = False) -> DataFrame:
    """Add the label and log PM10 to joined days. Both are null unless pollution and weather data are present.

    Each side of the join must be either fully populated or entirely null.
    """
    targets = {LABEL: is_dangerous(settle).cast("int"), LOG_PM10: F.log("pm10_mean")}
    has_both_sources = F.expr("pm10_mean IS NOT NULL AND wspd IS NOT NULL")
    return days.withColumns(
        {name: F.when(has_both_sources, value) for name, value in targets.items()}
    )


def build_design_matrix(train_df: DataFrame) -> DataFrame:
    """Select the keys, both targets and all weather model features from the training data."""
    return train_df.select(*CITY_DAY, LABEL, LOG_PM10, *map(feature, WEATHER_FEATURES))
