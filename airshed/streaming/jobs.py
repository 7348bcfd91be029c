"""Streaming jobs. Each processes all available input and returns its output table.

Rerun a job with the same ``output_dir`` to resume from its checkpoint after an interruption or when new
rows arrive. Readings can arrive months late and must still be included, so there are no watermarks.
Two jobs keep aggregates in Spark's state store. The others merge each batch into the stored rows by key.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.domain import CITY_DAY, WEATHER_MEASURES
from airshed.models import forecast, per_city
from airshed.operators import daily, readings
from airshed.plans import inputs
from airshed.runtime import checkpoint, estimate_partitions
from airshed.sources.outputs import Outputs
from airshed.sources.tables import Tables
from airshed.sources.versioned import VersionedTable
from airshed.streaming import operators
from airshed.streaming.feeds import read_stream
from airshed.streaming.running import run_incremental_aggregation, run_foreach_batch

BATCHES = 3


def _read_usable_readings_stream(
    tables: Tables, extra_columns: list[str], target: VersionedTable, batches: int
) -> DataFrame:
    columns = ["entity", "parameter", "value", "ts_local", *extra_columns]
    return readings.filter_usable(
        read_stream(tables, "readings", columns, target, batches)
    )


def _read_weather_issues_stream(
    tables: Tables, target: VersionedTable, batches: int
) -> DataFrame:
    columns = ["city", "time", "issued_at", *WEATHER_MEASURES]
    return daily.normalize_weather_feed(
        read_stream(tables, "weather_feed", columns, target, batches)
    )


def stream_daily_pollution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally aggregate daily pollution for each registered city into ``live_pollution``."""
    tables = Tables(spark, data_dir)
    table = Outputs(spark, output_dir).table("live_pollution", CITY_DAY)
    usable_df = _read_usable_readings_stream(
        tables, ["latitude", "longitude"], table, batches
    )
    totals = run_incremental_aggregation(
        table,
        usable_df,
        partial(daily.daily_totals, reach=inputs.build_radius_index(tables)),
        daily.merged_totals,
    )
    return daily.compute_stats_from_totals(totals).drop("n_readings")


def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the latest received value per station, parameter and timestamp into ``current_readings``.

    The query is stateless because state would grow as large as the feed. The table deduplicates by key instead.
    """
    key = ["station_id", "parameter", "ts_utc"]
    newest_by = ["received_at", "value"]
    table = Outputs(spark, output_dir).table("current_readings", key, newest_by)
    feed = read_stream(
        Tables(spark, data_dir), "readings", [*key, *newest_by], table, batches
    )
    return run_foreach_batch(
        table,
        feed,
        lambda batch_df, _: table.upsert(readings.get_latest_values(batch_df)),
    )


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert each day's latest issued weather into ``live_weather``, a working copy of the weather store."""
    tables = Tables(spark, data_dir)
    stored_df = tables.store("weather").withColumn(
        "issued_at", F.lit(None).cast("timestamp")
    )
    table = Outputs(spark, output_dir).working_copy(
        "live_weather", stored_df, CITY_DAY, newest_by=["issued_at"]
    )
    weather_updates = _read_weather_issues_stream(tables, table, batches)
    return run_foreach_batch(
        table,
        weather_updates,
        lambda batch_df, _: table.upsert(daily.get_latest_issues(batch_df)),
    )


def stream_pollution_weather_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Join pollution and weather by city label and day into ``live_joined_days``, regardless of arrival order."""
    tables = Tables(spark, data_dir)
    table = Outputs(spark, output_dir).table("live_joined_days", CITY_DAY)
    usable_df = readings.filter_labelled(
        _read_usable_readings_stream(tables, ["city"], table, batches)
    )
    joined_df = operators.combine_pollution_and_weather(
        usable_df, _read_weather_issues_stream(tables, table, batches)
    )
    return run_foreach_batch(
        table,
        joined_df,
        lambda batch_df, _: table.upsert(batch_df),
        estimate_partitions(tables["readings"]),
    )


def stream_exceedance_24h(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Record in ``live_alerts`` every hour at which a city's rolling 24-hour mean is at a dangerous level.

    The stream maintains ``hourly_totals``. Each batch recomputes the alerts for the affected days,
    which also retracts alerts invalidated by late readings.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    hourly_table = outputs.table("hourly_totals", ["city", "day", "hour"])
    alerts_table = outputs.table("live_alerts", ["city", "window_day"])

    def refresh_alerts(changed_hours: DataFrame, _: int) -> None:
        affected_days = checkpoint(
            operators.get_affected_window_days(hourly_table.upsert(changed_hours))
        )
        alerts_table.upsert(
            operators.find_exceedance_windows(
                hourly_table.rows_of(operators.get_window_input_days(affected_days)),
                affected_days,
            ),
            cleared=affected_days,
        )

    totals = operators.hourly_totals(
        readings.filter_labelled(
            _read_usable_readings_stream(
                tables, ["city", "ts_utc"], alerts_table, batches
            )
        )
    )
    return run_foreach_batch(
        alerts_table,
        totals,
        refresh_alerts,
        estimate_partitions(tables["readings"]),
        [hourly_table],
    ).drop("window_day")


def stream_forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Score incoming wind forecasts and insert each into ``scored_forecasts`` once.

    The classifiers are fitted and saved as ``wind_coefficients`` before the stream first starts.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    coefficients = outputs.once(
        "wind_coefficients",
        lambda: per_city.to_coefficients(inputs.load_or_fit_wind_classifiers(tables)),
    )
    table = outputs.table("scored_forecasts", [*CITY_DAY, "issued_at"])
    forecasts = forecast.filter_forecasts(
        _read_weather_issues_stream(tables, table, batches)
    )

    def score_batch(batch_df: DataFrame, _: int) -> None:
        scored_df = per_city.with_probability(
            batch_df.dropDuplicates(table.key), per_city.from_coefficients(coefficients)
        )
        table.insert_missing(scored_df.drop("wspd"))

    return run_foreach_batch(
        table, forecasts.select(*table.key, "wspd").dropna(), score_batch
    )


def stream_station_uptime(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each station's reporting sessions in ``station_spells``.

    A late reading can merge two sessions, so each batch replaces exactly those that overlap or adjoin its readings.
    """
    table = Outputs(spark, output_dir).table(
        "station_spells", ["station_id", "first_ts"]
    )
    feed = read_stream(
        Tables(spark, data_dir), "readings", ["station_id", "ts_utc"], table, batches
    )
    return run_incremental_aggregation(
        table,
        feed,
        operators.station_spells,
        operators.fuse_spells,
        operators.adjoining_spells,
    )
