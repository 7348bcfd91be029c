"""Validate, deduplicate and reshape the raw pollution feed."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.domain import GOVERNMENT, PARTICULATES, POLLUTANTS
from airshed.functions.air_quality import parameter_value
from airshed.functions.dates import start_of_day
from airshed.functions.numeric import is_finite, nan_to_null

ACCEPTED = "accepted"


def with_local_day(readings: DataFrame) -> DataFrame:
    """Add ``date``, the date in the station's local time."""
    return readings.withColumn("date", F.col("ts_local").cast("date"))


def filter_usable(
    readings: DataFrame,
    entity: str | None = GOVERNMENT,
    parameters: Sequence[str] | None = PARTICULATES,
) -> DataFrame:
    """Keep readings with a finite, non-negative value and add their local ``date``.

    By default only government particulate readings are kept, as other providers' sensors are
    known to spike. Pass ``None`` to disable the entity or parameter filter.
    """
    usable = readings.filter((F.col("value") >= 0) & (F.col("value") < math.inf))
    if entity is not None:
        usable = usable.filter(F.col("entity") == entity)
    if parameters is not None:
        usable = usable.filter(F.col("parameter").isin(*parameters))
    return with_local_day(usable)


def filter_labelled(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null city label."""
    return readings.filter(F.col("city").isNotNull())


def filter_date_range(
    readings: DataFrame, first_day: date | Column, last_day: date | Column
) -> DataFrame:
    """Keep readings whose local date is between ``first_day`` and ``last_day``, inclusive."""
    start = start_of_day(F.lit(first_day))
    end = start_of_day(F.date_add(F.lit(last_day), 1))
    return readings.filter((F.col("ts_local") >= start) & (F.col("ts_local") < end))


def with_status(readings: DataFrame) -> DataFrame:
    """Add the local ``date`` and a ``status``: ``accepted``, or the first check that fails."""
    checks: dict[str, Column] = {
        "other_parameter": F.col("parameter").isin(*PARTICULATES),
        "no_value": is_finite(F.col("value")),
        "negative": F.col("value") >= 0,
        "not_government": F.col("entity") == GOVERNMENT,
        "no_position": F.col("latitude").between(-90, 90)
        & F.col("longitude").between(-180, 180),
    }
    failures = (
        F.when(~check.eqNullSafe(True), reason) for reason, check in checks.items()
    )
    status = F.coalesce(*failures, F.lit(ACCEPTED))
    return nan_to_null(with_local_day(readings).withColumn("status", status))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``received_at``, recording the earliest arrival and number of copies."""
    dedup_keys = [name for name in readings.columns if name != "received_at"]
    return (
        nan_to_null(readings)
        .groupBy(dedup_keys)
        .agg(F.min("received_at").alias("first_received"), F.count("*").alias("copies"))
    )


def get_latest_values(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest value received per station, parameter and timestamp. Ties go to the largest value."""
    group_keys = ["station_id", "parameter", "ts_utc", *extra_keys]
    return (
        nan_to_null(readings)
        .groupBy(group_keys)
        .agg(F.max(F.struct("received_at", "value")).alias("latest"))
        .select(*group_keys, "latest.value", "latest.received_at")
    )


def pivot_parameters(
    readings: DataFrame, parameters: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Pivot to one row per station and timestamp with each parameter's mean. Uses one shuffle; ``pivot`` needs two."""
    return (
        filter_usable(readings, entity=None, parameters=parameters)
        .groupBy("station_id", "ts_utc")
        .agg(
            *(
                F.avg(parameter_value(parameter)).alias(parameter)
                for parameter in parameters
            )
        )
    )
