"""Jobs that turn the raw pollution and weather feeds into cleaned and daily tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, DEFAULT_AS_OF, LOOKBACK_DAYS
from airshed.operators import clipping, daily, percentiles, places, readings
from airshed.plans import inputs
from airshed.runtime import checkpoint, run_in_parallel
from airshed.sources.csv_store import CsvStore
from airshed.sources.landing import LandedReadings
from airshed.sources.outputs import Outputs
from airshed.sources.tables import Tables
from airshed.sources.versioned import VersionedTable


def _write_days(
    table: VersionedTable, days: DataFrame, selected_cities: DataFrame | None
) -> DataFrame:
    """Overwrite the whole table, or only the partitions of ``selected_cities`` if given."""
    if selected_cities is None:
        return table.replace(days.sortWithinPartitions(CITY_DAY))
    table.upsert(days, cleared=selected_cities)
    return table.read()


def _select_city(tables: Tables, city: str | None) -> DataFrame | None:
    return None if city is None else tables["cities"].filter(F.col("city") == city)


def daily_pollution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Compute the daily mean, maximum and minimum of PM10 and PM2.5 for each registered city.

    Government readings within 5 km of a city's centre are assigned to it, regardless of their label.
    Writes ``daily_pollution`` and ``cities_without_centre``. If ``city`` is given, only that city is
    recomputed and overwritten.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    centres = checkpoint(inputs.load_centres(tables))
    selected_cities = _select_city(tables, city)

    def write_daily_pollution() -> DataFrame:
        radius_index = places.CityRadiusIndex(
            centres if city is None else centres.filter(F.col("city") == city)
        )
        daily_df = daily.aggregate_daily_pollution(
            readings.filter_usable(tables["readings"]), radius_index
        ).drop("n_readings")
        return _write_days(
            outputs.table("daily_pollution", ["city"]), daily_df, selected_cities
        )

    cities_without_centre = places.cities_without_centre(tables["cities"], centres)
    pollution_df, _ = run_in_parallel(
        spark,
        write_daily_pollution,
        lambda: outputs.write("cities_without_centre", cities_without_centre),
    )
    return pollution_df


def daily_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Build the six daily weather measures for each registered city from each day's latest issue.

    Writes ``daily_weather``. If ``city`` is given, only that city is recomputed and overwritten.
    """
    tables = Tables(spark, data_dir)
    selected_cities = _select_city(tables, city)
    daily_df = inputs.load_feed_days(
        tables,
        "weather",
        tables["cities"] if selected_cities is None else selected_cities,
    )
    return _write_days(
        Outputs(spark, output_dir).table("daily_weather", ["city"]),
        daily_df,
        selected_cities,
    )


def recent_pollution_all_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate daily pollution across all providers over a 30-day lookback from ``as_of``.

    Writes one CSV file per city, with a header row, under ``recent_csv/<as_of>``.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    recent_readings = readings.filter_date_range(
        tables["readings"], as_of - timedelta(days=LOOKBACK_DAYS), as_of
    )
    daily_df = daily.aggregate_daily_pollution(
        readings.filter_usable(recent_readings, entity=None),
        inputs.build_radius_index(tables),
    )
    daily_df = checkpoint(daily_df.drop("n_readings"))
    CsvStore(spark, outputs.path(f"recent_csv/{as_of}")).write("pollution", daily_df)
    return daily_df


def ingest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw feed and return every row with its status: accepted, or the rejection reason.

    Writes ``accepted_readings``, which ``LandedReadings`` reads by date range, and
    ``quarantined_readings``. Together they contain every input row exactly once, even after a rerun.
    """
    outputs = Outputs(spark, output_dir)
    readings_with_status = readings.with_status(Tables(spark, data_dir)["readings"])
    is_accepted = F.col("status") == readings.ACCEPTED
    accepted_readings, quarantined_readings = run_in_parallel(
        spark,
        lambda: LandedReadings(spark, outputs.path("accepted_readings")).write(
            readings_with_status.filter(is_accepted)
        ),
        lambda: outputs.write(
            "quarantined_readings", readings_with_status.filter(~is_accepted)
        ),
    )
    ingested_readings = accepted_readings.withColumn(
        "status", F.lit(readings.ACCEPTED)
    ).unionByName(quarantined_readings)
    return ingested_readings.select(
        "station_id", "parameter", "ts_utc", "date", "value", "status"
    )


def drop_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent readings, returning each with its first arrival and occurrence count."""
    return readings.deduplicate_readings(Tables(spark, data_dir)["readings"])


def pivot_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the feed to wide format: one row per station and timestamp, one column per pollutant."""
    return readings.pivot_parameters(Tables(spark, data_dir)["readings"])


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, maximum and minimum of government readings per city label and parameter."""
    raw_readings = Tables(spark, data_dir)["readings"]
    return daily.daily_stats(
        readings.filter_usable(readings.filter_labelled(raw_readings), parameters=None)
    )


def daily_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings, stations and hours that contribute to each city's daily pollution aggregates."""
    tables = Tables(spark, data_dir)
    return daily.compute_daily_coverage(
        readings.filter_usable(tables["readings"]), inputs.build_radius_index(tables)
    )


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's exact daily quartiles and 95th percentile, which are more robust to spikes than the mean."""
    tables = Tables(spark, data_dir)
    matched_readings = daily.match_readings_to_cities(
        readings.filter_usable(tables["readings"]), inputs.build_radius_index(tables)
    )
    return percentiles.exact_percentiles(
        matched_readings, [*CITY_DAY, "parameter"], (25, 50, 75, 95)
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of usable particulate readings per city label."""
    usable_readings = readings.filter_usable(
        readings.filter_labelled(Tables(spark, data_dir)["readings"])
    )
    return percentiles.approximate_percentiles(
        usable_readings, ["city", "parameter"], (50, 90, 99)
    )


def clip_station_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sigmas: float = 4.0,
) -> DataFrame:
    """Sigma-clip each station's particulate series until no value lies beyond ``sigmas`` standard deviations.

    Writes ``clipping_summary``, and ``clipped_readings`` partitioned into ``outcome=kept`` and
    ``outcome=removed``.
    """
    outputs = Outputs(spark, output_dir)
    usable_readings = readings.filter_usable(
        Tables(spark, data_dir)["readings"], entity=None
    )
    summary = outputs.write(
        "clipping_summary", clipping.clip_series(usable_readings, sigmas)
    )
    outputs.table("clipped_readings").replace(
        clipping.with_clip_outcome(usable_readings, summary), ["outcome"]
    )
    return summary.drop("kept_min")
