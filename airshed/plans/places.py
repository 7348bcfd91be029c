"""Jobs that geocode cities, match stations to them and summarise the monitoring network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.domain import READING_RADIUS_KM, STATION_RADIUS_KM
from airshed.operators import network, places, readings
from airshed.plans import inputs
from airshed.sources import geocoder
from airshed.sources.outputs import Outputs
from airshed.sources.tables import Tables


def geocode_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the stored geocoder responses into candidate locations, in order. Writes ``unusable_answers``."""
    responses = Tables(spark, data_dir)["geocode_responses"]
    Outputs(spark, output_dir).write(
        "unusable_answers", geocoder.unusable_answers(responses)
    )
    return geocoder.explode_candidates(responses)


def resolve_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each registered city's centre to the most populous candidate in its country.

    Writes ``city_centres`` and ``cities_without_centre``.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    centres = outputs.write("city_centres", inputs.load_centres(tables))
    outputs.write(
        "cities_without_centre", places.cities_without_centre(tables["cities"], centres)
    )
    return centres


def stations_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = STATION_RADIUS_KM
) -> DataFrame:
    """Return the stations within ``radius_km`` of each city centre, with their distances."""
    tables = Tables(spark, data_dir)
    nearby_stations = places.CityRadiusIndex(
        inputs.load_centres(tables), radius_km
    ).match(tables["stations"])
    within_5km = (F.col("distance_km") <= READING_RADIUS_KM).alias("within_5km")
    return nearby_stations.select("city", "station_id", "distance_km", within_5km)


def earliest_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each city first had a station within 10 km. No earlier history exists."""
    tables = Tables(spark, data_dir)
    return places.get_earliest_availability(
        tables["stations"], inputs.load_centres(tables)
    )


def reconcile_city_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the feed's city labels to registered cities, normalising case, accents and whitespace."""
    tables = Tables(spark, data_dir)
    return places.reconcile_labels(tables["readings"], tables["cities"])


def city_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every monitored city with its country, stations, reading count and coverage period."""
    return network.build_city_catalog(Tables(spark, data_dir)["readings"])


def city_catalog_search(
    spark: SparkSession,
    data_dir: str,
    country: str = "XA",
    prefix: str = "M",
    limit: int = 100,
) -> DataFrame:
    """Return the first ``limit`` monitored cities in ``country`` that start with ``prefix``, in code point order."""
    return network.search_cities(
        Tables(spark, data_dir)["readings"], country, prefix, limit
    )


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stations and station-days with particulate readings per country and month."""
    return network.estimate_coverage(
        readings.filter_usable(Tables(spark, data_dir)["readings"], entity=None)
    )


def entity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare other providers with same-day government readings to assess whether excluding them is justified."""
    feed = readings.filter_labelled(Tables(spark, data_dir)["readings"])
    return network.compare_entities(readings.filter_usable(feed, entity=None))


def map_time_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution per quarter-degree grid cell and local hour for a 24-frame time-lapse map."""
    return network.aggregate_hourly_grid(
        readings.filter_usable(Tables(spark, data_dir)["readings"])
    )
