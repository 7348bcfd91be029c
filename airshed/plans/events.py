"""Jobs that analyse pollution around events.

When ``max_edits`` is above 0, event city names are fuzzy-matched within that edit distance, ignoring case and accents.
"""

from pyspark.sql import DataFrame, SparkSession

from airshed.models import change_points
from airshed.operators import events, spelling
from airshed.operators.profiles import compute_calendar_profile
from airshed.plans import inputs
from airshed.sources.outputs import Outputs
from airshed.sources.tables import DataDir, Tables


def _load_corrected_events(tables: Tables, max_edits: int) -> DataFrame:
    stored_cities_df = DataFrame.union(
        *(daily_df.select("city") for daily_df in tables.stores().values())
    )
    return spelling.with_corrected_city(
        tables["event_windows"],
        inputs.load_registry(tables),
        stored_cities_df,
        max_edits,
    )


def _load_events(tables: Tables, max_edits: int) -> DataFrame:
    return (
        _load_corrected_events(tables, max_edits)
        if max_edits
        else tables["event_windows"]
    )


def event_window(spark: SparkSession, data_dir: str, max_edits: int = 0) -> DataFrame:
    """Return daily PM10 within each event window (bounds exclusive), with the event day flagged."""
    tables = Tables(spark, data_dir)
    return events.build_event_series(
        _load_events(tables, max_edits), inputs.load_panel_days(tables)
    )


def event_effect(spark: SparkSession, data_dir: str, max_edits: int = 0) -> DataFrame:
    """Compare mean PM10 before and after each event to estimate its impact."""
    tables = Tables(spark, data_dir)
    return events.compute_event_effects(
        _load_events(tables, max_edits), inputs.load_panel_days(tables)
    )


def event_effect_misspelt(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_edits: int = spelling.MAX_EDITS,
) -> DataFrame:
    """Compute each event's effect after correcting its city name, including the original name and match verdict.

    Writes ``corrected_events``, where ambiguous names are left unchanged and listed with their top two candidates.
    """
    tables = Tables(spark, data_dir)
    corrected_df = Outputs(spark, output_dir).write(
        "corrected_events", _load_corrected_events(tables, max_edits)
    )
    effects_df = events.compute_event_effects(
        corrected_df, inputs.load_panel_days(tables)
    )
    return corrected_df.select("event_id", "typed", "city", "verdict").join(
        effects_df, "event_id"
    )


def event_effect_seasonal(
    spark: SparkSession, data_dir: str, max_edits: int = 0
) -> DataFrame:
    """Compute each event's PM10 change, seasonally adjusted using the same period of the previous year."""
    tables = Tables(spark, data_dir)
    return events.compute_seasonal_event_effects(
        _load_events(tables, max_edits), inputs.load_panel_days(tables)
    )


def pollution_change_points(
    spark: SparkSession,
    data_dir: DataDir,
    penalty: float = change_points.PENALTY,
    min_days: int = change_points.MIN_SEGMENT_DAYS,
) -> DataFrame:
    """Detect each city's PM10 change points from measurements alone, then attach the nearest known event to each."""
    tables = Tables(spark, data_dir)
    segments_df = change_points.detect_level_segments(
        tables["pollution_store"], penalty, min_days
    )
    return change_points.with_nearest_event(segments_df, tables["event_windows"])


def event_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_edits: int = 0,
) -> DataFrame:
    """Summarise each event's PM10 level, weekend effect and weather slopes over its full date range.

    Writes ``event_days``, ``event_month_profile`` and ``event_weekday_profile``.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    event_days_df = outputs.write(
        "event_days",
        events.build_event_study_days(
            _load_events(tables, max_edits), inputs.joined_days(tables)
        ),
    )
    outputs.write_all(
        event_month_profile=compute_calendar_profile(
            event_days_df, "month", per=["event_id", "city"]
        ),
        event_weekday_profile=compute_calendar_profile(
            event_days_df, "day", per=["event_id", "city"]
        ),
    )
    return events.summarise_event_study(event_days_df)
