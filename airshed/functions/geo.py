"""Geospatial expressions on a spherical Earth. Coordinates are in degrees and passed as column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are both finite."""
    return F.expr("abs(latitude) < double('inf') AND abs(longitude) < double('inf')")


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in km between two points with finite coordinates."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return F.expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(abs({haversine}), 1)))")


def initial_bearing(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the initial great-circle bearing from point a to point b, in degrees clockwise from north."""
    lat_a_rad = f"radians({lat_a})"
    lat_b_rad = f"radians({lat_b})"
    delta_lon = f"radians({lon_b} - {lon_a})"
    north_component = f"cos({lat_a_rad}) * sin({lat_b_rad}) - sin({lat_a_rad}) * cos({lat_b_rad}) * cos({delta_lon})"
    return F.expr(
        f"degrees(atan2(sin({delta_lon}) * cos({lat_b_rad}), {north_component}))"
    )


def cartesian_km(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in km, which avoids special cases at the poles and the antimeridian."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return {
        "x": F.expr(f"{EARTH_RADIUS_KM} * cos({lat_rad}) * cos({lon_rad})"),
        "y": F.expr(f"{EARTH_RADIUS_KM} * cos({lat_rad}) * sin({lon_rad})"),
        "z": F.expr(f"{EARTH_RADIUS_KM} * sin({lat_rad})"),
    }


def signed_angle_difference(start: Column, end: Column) -> Column:
    """Return the angle from ``start`` to ``end`` in degrees, positive clockwise. Opposite bearings give +180."""
    clockwise = F.pmod(end - start, F.lit(360.0))
    return F.when(clockwise > 180 + 1e-6, clockwise - 360).otherwise(clockwise)


def normalize_bearing(angle: Column) -> Column:
    """Round an angle to six decimals and wrap it into [0, 360)."""
    return F.pmod(F.round(angle, 6), F.lit(360.0)) + 0.0
