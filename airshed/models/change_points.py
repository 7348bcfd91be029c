"""Change point detection for each city's PM10 level, by penalised segmentation of its log series.

Uses optimal partitioning (Jackson et al., 2005), which is exact. A city has at most one value per
calendar day, so Spark groups the rows by city and each task processes its cities sequentially.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY
from airshed.functions.numeric import is_finite
from airshed.runtime import ensure_partitioned_by_city

MIN_SEGMENT_DAYS = 3
PENALTY = 2.0
EVENT_TOLERANCE_DAYS = 3

SEGMENTS_SCHEMA = "city string, segment_no int, date_from date, date_to date, n_days bigint, pm10_avg double"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_segment_starts(
    series: np.ndarray, penalty: float = PENALTY, min_length: int = MIN_SEGMENT_DAYS
) -> list[int]:
    """Return the start indices that minimise the within-segment sum of squares plus a cost per change point.

    Each change point costs ``penalty`` times the series' variance times the log of its length.
    """
    size = len(series)
    if size < 2 * min_length or series.min() == series.max():
        return [0]
    prefix_sums = np.r_[0, np.cumsum((series - series.mean()) / series.std())]
    split_cost = penalty * np.log(size)
    # The total sum of squares is the same for every segmentation, so a segment's cost reduces to -sum^2 / length.
    min_cost = np.r_[0, np.full(size, np.inf)]
    last_start = np.zeros(size + 1, int)
    lengths = np.arange(size + 1.0)
    for end in range(min_length, size + 1):
        starts = slice(end - min_length + 1)
        costs = (
            min_cost[starts]
            - (prefix_sums[end] - prefix_sums[starts]) ** 2
            / lengths[end : min_length - 1 : -1]
        )
        last_start[end] = costs.argmin()
        min_cost[end] = costs[last_start[end]] + split_cost
    boundaries = [size]
    while boundaries[-1]:
        boundaries.append(int(last_start[boundaries[-1]]))
    return boundaries[:0:-1]


def detect_level_segments(
    pollution: DataFrame, penalty: float = PENALTY, min_days: int = MIN_SEGMENT_DAYS
) -> DataFrame:
    """Return each city's segments of constant PM10 level, numbered from 1, using days with a finite, positive mean."""
    if penalty <= 0 or min_days < 1:
        raise ValueError("The penalty and the least number of days must be above 0.")

    def segment_city(city_days: pa.Table) -> pa.Table:
        city_days = city_days.sort_by("date")
        pm10 = city_days["pm10_mean"].to_numpy()
        starts = np.array(find_segment_starts(np.log(pm10), penalty, min_days))
        lengths = np.diff(starts, append=len(pm10))
        return pa.table(
            {
                "city": city_days["city"].take(starts),
                "segment_no": np.arange(1, len(starts) + 1, dtype=np.int32),
                "date_from": city_days["date"].take(starts),
                "date_to": city_days["date"].take(starts + lengths - 1),
                "n_days": lengths,
                "pm10_avg": np.add.reduceat(pm10, starts) / lengths,
            }
        )

    series = pollution.filter(
        is_finite(F.col("pm10_mean")) & (F.col("pm10_mean") > 0)
    ).select(*CITY_DAY, "pm10_mean")
    return (
        ensure_partitioned_by_city(series)
        .groupBy("city")
        .applyInArrow(segment_city, SEGMENTS_SCHEMA)
    )


def with_nearest_event(
    segments: DataFrame, events: DataFrame, tolerance_days: int = EVENT_TOLERANCE_DAYS
) -> DataFrame:
    """Add the ``event_id`` of the city's nearest event within ``tolerance_days`` of each change point.

    Ties resolve to the lowest id. Events are first deduplicated to one per city and day, so that this is an
    equi-join without a hot key.
    """
    daily_events = events.groupBy("city", "event_date").agg(
        F.min("event_id").alias("event_id")
    )
    offsets = F.explode(F.sequence(F.lit(-tolerance_days), F.lit(tolerance_days)))
    nearest_events = (
        daily_events.withColumn("offset", offsets)
        .groupBy("city", F.date_add("event_date", "offset").alias("date_from"))
        .agg(
            F.min_by("event_id", F.struct(F.abs("offset"), "event_id")).alias(
                "event_id"
            )
        )
    )
    change_point_event = F.when(F.col("segment_no") > 1, F.col("event_id")).alias(
        "event_id"
    )
    return segments.join(nearest_events, ["city", "date_from"], "left").select(
        *segments.columns, change_point_event
    )
