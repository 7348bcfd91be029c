"""City geocoding, spatial joins and label matching."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.domain import READING_RADIUS_KM, STATION_RADIUS_KM
from airshed.functions.dates import utc_wall_clock
from airshed.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    great_circle_km,
    has_valid_coordinates,
    initial_bearing,
)
from airshed.functions.numeric import decimal_text
from airshed.functions.text import fold_name
from airshed.operators.skew import LookupTable
from airshed.runtime import checkpoint
from airshed.sources import geocoder

CELL_SIDE_IN_RADII = 4
INITIAL_NEIGHBOUR_RADIUS_KM = 5
RADIUS_GROWTH_FACTOR = 8


def resolve_cities(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve each city's centre to the most populous geocoder candidate in its country.

    A null population counts as 0 and ties go to the earlier candidate. Cities without a
    candidate are dropped.
    """

    def rank_candidate(candidate: Column, index: Column) -> Column:
        population = F.coalesce(candidate["population"], F.lit(0))
        sort_key = F.struct(
            population.alias("size"),
            (-index).alias("earliness"),
            candidate.alias("place"),
        )
        return F.when(candidate["country_code"] == F.col("country_code"), sort_key)

    best_candidate = F.array_max(
        F.transform(geocoder.parse_results(F.col("body")), rank_candidate)
    )
    latitude = F.col("place.latitude")
    longitude = F.col("place.longitude")
    return (
        cities.join(responses, "city")
        .select(
            "city", "country_code", F.inline(F.array_compact(F.array(best_candidate)))
        )
        .select(
            "city",
            "country_code",
            latitude,
            longitude,
            "place.elevation",
            F.col("place.population").cast("bigint").alias("population"),
            F.concat(decimal_text(latitude), F.lit(","), decimal_text(longitude)).alias(
                "coordinates"
            ),
        )
    )


def cities_without_centre(cities: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the registered cities that have no valid centre, each with a ``reason``."""
    centre_validity = centres.select(
        "city", F.coalesce(has_valid_coordinates(), F.lit(False)).alias("placed")
    )
    reason = F.when(F.col("placed").isNull(), "no_candidate").when(
        ~F.col("placed"), "no_coordinates"
    )
    checked = cities.join(centre_validity, "city", "left").select(
        "city", "country_code", reason.alias("reason")
    )
    return checked.filter(F.col("reason").isNotNull())


class CityRadiusIndex:
    """Spatial index for matching points to city centres within ``radius_km``.

    Uses a 3D grid in which a point falls in one cell and a city's radius overlaps at most eight, so
    matching is an equi-join on the cell ID and distances are computed only for nearby pairs.
    """

    def __init__(self, centres: DataFrame, radius_km: float = READING_RADIUS_KM):
        if radius_km <= 0:
            raise ValueError("radius_km must be above 0.")
        self.radius_km = radius_km
        cell_size_km = CELL_SIDE_IN_RADII * radius_km
        axes = cartesian_km("latitude", "longitude")
        self._own_cube = F.xxhash64(
            *(F.floor(axis / cell_size_km) for axis in axes.values())
        )

        city_cells = centres.select("city", "latitude", "longitude").filter(
            has_valid_coordinates()
        )
        for name, axis in axes.items():
            cell_indices = F.sequence(
                F.floor((axis - radius_km) / cell_size_km),
                F.floor((axis + radius_km) / cell_size_km),
            )
            city_cells = city_cells.withColumn(name, F.explode(cell_indices))
        self.cubes = LookupTable(
            city_cells.selectExpr(
                "xxhash64(x, y, z) AS _cube",
                "city",
                "latitude AS _lat",
                "longitude AS _lon",
            )
        )

    def match(self, points: DataFrame) -> DataFrame:
        """Join each point to every ``city`` within the radius, adding ``distance_km``. Drops the point's own city label."""
        indexed_points = (
            points.drop("city")
            .filter(has_valid_coordinates())
            .withColumn("_cube", self._own_cube)
        )
        if not self.cubes.is_broadcast:
            # Detecting skewed cells takes an extra pass, so checkpoint to avoid recomputing the points.
            indexed_points = checkpoint(indexed_points)
        return (
            self.cubes.join(indexed_points, ["_cube"])
            .withColumn(
                "distance_km", great_circle_km("_lat", "_lon", "latitude", "longitude")
            )
            .filter(F.col("distance_km") <= self.radius_km)
            .drop("_cube", "_lat", "_lon")
        )


def find_nearest_neighbours(centres: DataFrame) -> DataFrame:
    """Find each city's nearest ``neighbour`` at any non-zero distance, with ``distance_km`` and ``bearing``.

    The bearing is from the neighbour to the city. Distances are compared at six decimals, with ties
    broken by ascending name. The search radius expands only for unmatched locations. These are far
    apart, so each iteration compares a city with a bounded number of them.
    """
    valid_centres = centres.select("city", "latitude", "longitude").filter(
        has_valid_coordinates()
    )
    locations = checkpoint(
        valid_centres.groupBy("latitude", "longitude").agg(F.min("city").alias("city"))
    )
    distance = F.round("distance_km", 6)
    nearest = F.min_by(
        F.struct(F.col("city").alias("neighbour"), "distance_km"),
        F.struct(distance, "city"),
    )
    unmatched = locations
    matches = []
    radius = INITIAL_NEIGHBOUR_RADIUS_KM
    while True:
        candidates = (
            CityRadiusIndex(locations, radius)
            .match(unmatched)
            .filter((distance > 0) & (distance < radius))
        )
        matches.append(
            checkpoint(
                candidates.groupBy("latitude", "longitude").agg(
                    nearest.alias("nearest")
                )
            )
        )
        unmatched = checkpoint(
            unmatched.join(matches[-1], ["latitude", "longitude"], "left_anti")
        )
        if radius > math.pi * EARTH_RADIUS_KM or unmatched.isEmpty():
            break
        radius *= RADIUS_GROWTH_FACTOR
    pairs = valid_centres.join(
        reduce(DataFrame.union, matches), ["latitude", "longitude"]
    ).select(*valid_centres.columns, "nearest.*")
    neighbour_coords = locations.selectExpr(
        "city AS neighbour", "latitude AS _lat", "longitude AS _lon"
    )
    bearing = initial_bearing("_lat", "_lon", "latitude", "longitude").alias("bearing")
    return pairs.join(neighbour_coords, "neighbour").select(
        "city", "neighbour", "distance_km", bearing
    )


def get_earliest_availability(
    stations: DataFrame, centres: DataFrame, radius_km: float = STATION_RADIUS_KM
) -> DataFrame:
    """Return the nearby station count and earliest UTC reporting time for each city with valid coordinates."""
    availability = (
        CityRadiusIndex(centres, radius_km)
        .match(stations)
        .groupBy("city")
        .agg(
            F.count("*").alias("n_stations"),
            utc_wall_clock(F.min("first_updated")).alias("first_available"),
        )
    )
    valid_cities = centres.filter(has_valid_coordinates()).select("city")
    return valid_cities.join(availability, "city", "left").fillna(0, ["n_stations"])


def clamp_to_availability(ranges: DataFrame, availability: DataFrame) -> DataFrame:
    """Clamp each range's ``first_day`` to no earlier than its city's first available day."""
    return (
        LookupTable(availability.select("city", "first_available"))
        .join(ranges, ["city"], "left")
        .withColumn(
            "first_day", F.greatest("first_day", F.col("first_available").cast("date"))
        )
        .drop("first_available")
    )


def reconcile_labels(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Match each city label in the feed to a registered city by exact name, falling back to the normalised name."""
    labels = (
        readings.filter(F.col("city").isNotNull())
        .groupBy(F.col("city").alias("label"))
        .agg(F.count("*").alias("n_readings"))
    )
    exact_lookup = cities.select(
        F.col("city").alias("label"), F.col("city").alias("exact")
    )
    normalised_lookup = cities.groupBy(fold_name(F.col("city")).alias("form")).agg(
        F.min("city").alias("folded")
    )
    matched_by = (
        F.when(F.col("exact").isNotNull(), "exact")
        .when(F.col("folded").isNotNull(), "folded")
        .otherwise("none")
    )
    return (
        labels.join(exact_lookup, "label", "left")
        .withColumn("form", fold_name(F.col("label")))
        .join(normalised_lookup, "form", "left")
        .withColumns({"city": F.coalesce("exact", "folded"), "matched_by": matched_by})
        .select("label", "city", "matched_by", "n_readings")
    )
