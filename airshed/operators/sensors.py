"""Station data quality checks: stuck sensors, isolated spikes and mismatches between the station list and the feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, SPIKE_THRESHOLD
from airshed.functions.dates import utc_day
from airshed.functions.geo import great_circle_km
from airshed.operators.places import CityRadiusIndex
from airshed.operators.readings import get_latest_values
from airshed.operators.skew import LookupTable
from airshed.runtime import estimate_measurement_partitions

SERIES_KEY = ["station_id", "parameter"]
SPIKE_VERDICTS = ("unchecked", "shared", "isolated")


def detect_stuck_sensor_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive identical values. A UTC day with no readings ends a run.

    Only the latest received value of each measurement is used. Runs are detected per day, and only each
    day's first and last runs are merged across days, so no task sorts a station's whole history.
    """
    num_partitions = estimate_measurement_partitions(readings)
    partitioned = readings.withColumn("day", utc_day(F.col("ts_utc"))).repartition(
        num_partitions, *SERIES_KEY, "day"
    )
    day_window = Window.partitionBy(*SERIES_KEY, "day")
    ordered_day_window = day_window.orderBy("ts_utc")
    daily_runs = (
        get_latest_values(partitioned, "day")
        .withColumn(
            "changes", F.col("value") != F.lag("value").over(ordered_day_window)
        )
        .withColumns(
            {
                "piece": F.count_if("changes").over(ordered_day_window),
                "last_piece": F.count_if("changes").over(day_window),
            }
        )
        .groupBy(*SERIES_KEY, "day", "piece", "last_piece", "value")
        .agg(
            F.min("ts_utc").alias("first_ts"),
            F.max("ts_utc").alias("last_ts"),
            F.count("*").alias("n"),
        )
        .withColumn(
            "inner_day", F.expr("if(piece BETWEEN 1 AND last_piece - 1, day, NULL)")
        )
        .filter(F.col("inner_day").isNull() | (F.col("n") >= min_readings))
    )
    run_window = Window.partitionBy(*SERIES_KEY, "inner_day").orderBy("first_ts")
    continues_run = (F.lag("value").over(run_window) == F.col("value")) & (
        F.lag("day").over(run_window) + 1 == F.col("day")
    )
    return (
        daily_runs.repartition(num_partitions, *SERIES_KEY, "inner_day")
        .withColumn("starts", ~continues_run.eqNullSafe(True))
        .withColumn("run", F.count_if("starts").over(run_window))
        .groupBy(*SERIES_KEY, "value", "inner_day", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").alias("n_readings"),
        )
        .filter(F.col("n_readings") >= min_readings)
        .drop("inner_day", "run")
    )


def compute_daily_peaks(readings: DataFrame, reach: CityRadiusIndex) -> DataFrame:
    """Compute the ``peak`` of each station's usable readings per parameter, local day and city within the radius."""
    site_peaks = readings.groupBy("latitude", "longitude", *SERIES_KEY, "date").agg(
        F.max("value").alias("peak")
    )
    return (
        reach.match(site_peaks)
        .groupBy("city", *SERIES_KEY, "date")
        .agg(F.max("peak").alias("peak"))
    )


def classify_spikes(peaks: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Return daily peaks at or above ``threshold``, with a ``verdict`` based on the city's other stations that day.

    The verdict is ``shared`` if another station also spiked, ``isolated`` if none did, and ``unchecked`` if none reported.
    """
    is_spike = F.col("peak") >= threshold
    join_keys = [*CITY_DAY, "parameter"]
    station_counts = peaks.groupBy(join_keys).agg(
        F.count("*").alias("reporting"), F.count_if(is_spike).alias("spiking")
    )
    verdict = (
        F.when(F.col("reporting") == 1, "unchecked")
        .when(F.col("spiking") > 1, "shared")
        .otherwise("isolated")
    )
    spikes = peaks.filter(is_spike).join(
        station_counts.filter("spiking > 0"), join_keys
    )
    return spikes.select(*peaks.columns, verdict.alias("verdict"))


def summarise_spikes(peaks: DataFrame, spikes: DataFrame) -> DataFrame:
    """Return the day count, overall ``peak`` and spike days by verdict for each city, station and parameter."""
    verdict_counts = (
        F.count_if(F.col("verdict") == verdict).alias(f"{verdict}_days")
        for verdict in SPIKE_VERDICTS
    )
    unioned = peaks.unionByName(spikes, allowMissingColumns=True)
    n_days = F.count_if(F.col("verdict").isNull()).alias("n_days")
    return unioned.groupBy("city", *SERIES_KEY).agg(
        n_days, F.max("peak").alias("peak"), *verdict_counts
    )


def audit_station_list(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Report each station's ``status`` and check its readings against its listed start time, position and parameters."""

    def coordinates_in_bounds(latitude: str, longitude: str) -> Column:
        return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)

    def format_array_difference(left_col: str, right_col: str) -> Column:
        difference = F.array_except(
            F.coalesce(left_col, F.array()), F.coalesce(right_col, F.array())
        )
        return F.array_join(F.sort_array(difference), ",")

    station_lookup = LookupTable(
        stations.selectExpr(
            "station_id", "latitude AS north", "longitude AS east", "first_updated"
        )
    )
    has_valid_positions = coordinates_in_bounds(
        "north", "east"
    ) & coordinates_in_bounds("latitude", "longitude")
    reading_stats = (
        station_lookup.join(readings, ["station_id"], "left")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col("ts_utc") < F.col("first_updated")).alias("n_early"),
            F.max(
                F.when(
                    has_valid_positions,
                    great_circle_km("north", "east", "latitude", "longitude"),
                )
            ).alias("max_offset_km"),
            F.collect_set("parameter").alias("delivered"),
        )
    )
    status = (
        F.when(F.col("n_readings").isNull(), "silent")
        .when(F.col("listed"), "reporting")
        .otherwise("unlisted")
    )
    return (
        stations.selectExpr("station_id", "parameters", "true AS listed")
        .join(reading_stats, "station_id", "full")
        .select(
            "station_id",
            status.alias("status"),
            "n_readings",
            "n_early",
            "max_offset_km",
            format_array_difference("delivered", "parameters").alias("undeclared"),
            format_array_difference("parameters", "delivered").alias("undelivered"),
        )
        .fillna(0, ["n_readings", "n_early"])
    )
