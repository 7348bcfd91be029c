"""Data repair jobs: resolve misspelt city names and impute missing weather days and values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY
from airshed.functions.geo import has_valid_coordinates
from airshed.operators import (
    blending,
    gap_filling,
    interpolation,
    neighbours,
    panel,
    places,
    quality,
    spelling,
)
from airshed.operators.skew import LookupTable
from airshed.plans import inputs
from airshed.runtime import checkpoint
from airshed.sources.outputs import Outputs
from airshed.sources.tables import DataDir, Tables

# Tables with manually entered city names, as source -> (table name, ID column).
TYPED_TABLES = {
    "request": ("fetch_requests", "request_id"),
    "event": ("event_windows", "event_id"),
}


def resolve_misspelt_cities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_edits: int = spelling.MAX_EDITS,
) -> DataFrame:
    """Fuzzy-match each request and event to a registered city, also reporting the second-best match if any.

    Writes ``resolved_requests`` and ``resolved_events`` as drop-in replacements for the input tables, and
    quarantines unmatched rows in ``unresolved_requests`` and ``unresolved_events``.
    """
    tables = Tables(spark, data_dir)
    request_names, event_names = (
        tables[name].selectExpr("city AS typed") for name, _ in TYPED_TABLES.values()
    )
    resolutions = LookupTable(
        spelling.resolve_names(
            request_names.union(event_names), inputs.load_registry(tables), max_edits
        )
    )

    output_tables, reports = {}, []
    for source, (name, id_column) in TYPED_TABLES.items():
        resolved_df = checkpoint(spelling.with_resolved_city(tables[name], resolutions))
        columns = tables[name].columns
        output_tables[f"resolved_{source}s"] = resolved_df.filter(
            "n_candidates > 0"
        ).select(*columns, "typed", "distance")
        original_df = resolved_df.withColumn("city", F.col("typed"))
        output_tables[f"unresolved_{source}s"] = original_df.filter(
            "n_candidates = 0"
        ).select(columns)
        source_columns = F.lit(source).alias("source"), F.col(id_column).alias(
            "source_id"
        )
        reports.append(resolved_df.select(*source_columns, *resolutions.table.columns))
    Outputs(spark, output_dir).write_all(**output_tables)
    return DataFrame.union(*reports)


def _filter_cities_with_weather(centres: DataFrame, weather: DataFrame) -> DataFrame:
    return centres.join(weather.select("city").distinct(), "city")


def _compute_weather_blends(
    tables: Tables, centres: DataFrame, sources: int
) -> DataFrame:
    weather = tables.store("weather")
    nearest_sources = neighbours.find_nearest_sources(
        centres, _filter_cities_with_weather(centres, weather), sources
    )
    blends = blending.blend_days(
        checkpoint(nearest_sources), weather, tables["pollution_store"]
    )
    return checkpoint(
        blends.join(centres.filter(has_valid_coordinates()), "city", "left_semi")
    )


def blend_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: int = blending.NUM_SOURCES,
) -> DataFrame:
    """Estimate the weather on each geolocated city's stored days using only its nearest neighbours' data.

    Writes ``blended_weather`` (the store with missing days imputed and flagged), ``blend_errors``
    (leave-one-out errors against each city's observed days) and ``cities_without_centre``.
    """
    tables = Tables(spark, data_dir)
    centres = checkpoint(inputs.load_centres(tables))
    blends = _compute_weather_blends(tables, centres, sources)
    Outputs(spark, output_dir).write_all(
        blended_weather=blending.fill_missing_days(tables.store("weather"), blends),
        blend_errors=blending.compute_leave_one_out_errors(blends),
        cities_without_centre=places.cities_without_centre(tables["cities"], centres),
    )
    return blends.drop("own")


def blended_panel(
    spark: SparkSession, data_dir: str, sources: int = blending.NUM_SOURCES
) -> DataFrame:
    """Build the panel from the stores, imputing days without weather from neighbours instead of dropping them."""
    tables = Tables(spark, data_dir)
    weather = blending.fill_missing_days(
        tables.store("weather"),
        _compute_weather_blends(
            tables, checkpoint(inputs.load_centres(tables)), sources
        ),
    )
    panel_df = panel.build_city_panel(
        {"pollution": [tables.store("pollution")], "weather": [weather]},
        tables["cities"],
    )
    blended_days = weather.filter("is_blended").select(*CITY_DAY, "is_blended")
    return panel_df.join(blended_days, CITY_DAY, "left").fillna(False, ["is_blended"])


def station_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: int = blending.NUM_SOURCES,
) -> DataFrame:
    """Interpolate daily weather at each monitoring station by inverse distance weighting of the nearest cities.

    Writes ``stations_without_position``: stations with a missing coordinate or at the placeholder (0, 0).
    """
    tables = Tables(spark, data_dir)
    weather = tables.store("weather")
    stations = tables["stations"].select("station_id", *neighbours.LOCATION_KEY)
    has_position = (
        has_valid_coordinates() & F.expr("latitude != 0 OR longitude != 0")
    ).eqNullSafe(True)
    Outputs(spark, output_dir).write(
        "stations_without_position", stations.filter(~has_position)
    )
    cities = _filter_cities_with_weather(inputs.load_centres(tables), weather)
    nearest_sources = checkpoint(
        neighbours.find_nearest_sources_for_points(
            stations.filter(has_position), cities, sources
        )
    )
    return blending.interpolate_weather_at_points(
        nearest_sources, weather, "station_id"
    )


def interpolate_weather_gaps(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Linearly interpolate each city's missing weather values between the nearest observed days, and return them.

    Writes ``completed_weather``, with one row per day and the estimates flagged. Does not extrapolate.
    """
    estimates_df = checkpoint(
        interpolation.with_gap_estimates(Tables(spark, data_dir).store("weather"))
    )
    Outputs(spark, output_dir).write(
        "completed_weather", interpolation.fill_gaps(estimates_df)
    )
    return interpolation.unpivot_gaps(estimates_df)


def repair_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: int = blending.NUM_SOURCES,
) -> DataFrame:
    """Impute missing weather values from a city's own time series or its neighbours', whichever has lower error.

    Neighbours also cover values that cannot be interpolated, such as gusts in a city that never measures them.
    Writes ``repaired_weather``, with one row per day in each city's date range and a ``repairs`` array per row.
    """
    tables = Tables(spark, data_dir)
    weather = tables.store("weather")
    centres = checkpoint(inputs.load_centres(tables))
    nearest_sources = checkpoint(
        neighbours.find_nearest_sources(
            centres, _filter_cities_with_weather(centres, weather), sources
        )
    )
    missing_days = quality.fill_calendar_gaps(weather.select(CITY_DAY)).filter("is_gap")
    repaired_df = gap_filling.impute_missing_values(
        blending.blend_days(nearest_sources, weather, missing_days)
    )
    return (
        Outputs(spark, output_dir)
        .write("repaired_weather", repaired_df)
        .select(*CITY_DAY, F.inline("repairs"))
    )
