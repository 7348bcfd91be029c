"""Test streaming jobs with restarts, late-arriving data and different micro-batch boundaries."""

from datetime import date, timedelta

import pytest

from airshed.streaming import jobs
from tests import made_up
from tests.made_up import reading, utc
from tests.support import collect_sorted_tuples

SINK_TABLES = {
    "stream_daily_pollution": "live_pollution",
    "stream_latest_readings": "current_readings",
    "stream_weather_upsert": "live_weather",
    "stream_pollution_weather_join": "live_joined_days",
    "stream_exceedance_24h": "live_alerts",
    "stream_station_uptime": "station_spells",
    "stream_forecast_alerts": "scored_forecasts",
}
STATEFUL_AGGREGATION_JOBS = {"stream_pollution_weather_join", "stream_exceedance_24h"}


@pytest.fixture(scope="module")
def backwards(tmp_path_factory):
    """Write the edge-case tables with their rows in reverse arrival order."""
    tables = {
        name: rows[::-1] for name, rows in made_up.make_edge_case_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("backwards"), **tables)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a readings file to the source directory and runs a job to process it."""
    source_dir = tmp_path / "readings.parquet"

    def append_and_run(job, *rows):
        made_up.write_table(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
            "readings",
            list(rows),
        )
        return job(spark, str(tmp_path), str(tmp_path / "out"))

    return append_and_run


def test_single_file_source_raises_when_row_is_removed(spark, tmp_path):
    def run(*values):
        data_dir = made_up.write_tables(
            tmp_path / "data", readings=list(map(reading, values))
        )
        return jobs.stream_latest_readings(
            spark, data_dir, str(tmp_path / "out"), batches=1
        )

    run(1.0, 2.0)
    with pytest.raises(ValueError, match="left the feed"):
        run(1.0, 3.0)


@pytest.mark.parametrize(
    "name, key, expected",
    [
        ("stream_daily_pollution", ["city", "date"], {("Pole", date(2025, 1, 10))}),
        (
            "stream_exceedance_24h",
            ["city", "window_day"],
            {("Pole", date(2025, 1, 10)), ("Pole", date(2025, 1, 11))},
        ),
        ("stream_station_uptime", ["station_id", "n_readings"], {(2, 2), (2, None)}),
    ],
)
def test_late_reading_rewrites_only_affected_keys(
    spark, deliver, tmp_path, name, key, expected
):
    for table in ("cities", "geocode_responses"):
        made_up.write_table(
            tmp_path / f"{table}.parquet", table, made_up.make_edge_case_tables()[table]
        )
    polar_station = {
        "station_id": 2,
        "city": "Pole",
        "latitude": 89.99,
        "longitude": 10.0,
    }
    history = [
        reading(70.0, utc(2025, 1, day, 12), **station)
        for day in (1, 10, 20)
        for station in ({}, polar_station)
    ]
    deliver(getattr(jobs, name), *history)
    deliver(getattr(jobs, name), reading(90.0, **polar_station))
    assert (
        set(
            collect_sorted_tuples(
                spark.read.parquet(f"{tmp_path}/out/{SINK_TABLES[name]}/patch"), *key
            )
        )
        == expected
    )


def test_late_reading_retracts_invalidated_alerts(deliver):
    noon = utc(2025, 1, 10, 12)
    assert deliver(jobs.stream_exceedance_24h, reading(70.0, noon)).count() == 24
    remaining_alerts_df = deliver(
        jobs.stream_exceedance_24h, reading(10.0, noon + timedelta(hours=2))
    )
    assert sorted(remaining_alerts_df.toArrow()["window_end"].to_pylist()) == [
        utc(2025, 1, 10, 13),
        utc(2025, 1, 10, 14),
    ]


def test_late_reading_merges_two_sessions(deliver):
    timestamps = [utc(2025, 1, day) for day in (1, 2, 3)]
    sessions_df = deliver(
        jobs.stream_station_uptime,
        reading(1.0, timestamps[0]),
        reading(None, timestamps[2]),
    )
    assert collect_sorted_tuples(sessions_df, "n_readings") == [(1,), (1,)]
    merged_df = deliver(jobs.stream_station_uptime, reading(1.0, timestamps[1]))
    assert merged_df.toArrow().to_pylist() == [
        {
            "station_id": 1,
            "first_ts": timestamps[0],
            "last_ts": timestamps[2],
            "n_readings": 3,
        }
    ]


def test_value_is_overwritten_only_by_later_received_at(deliver):
    def upsert_and_collect(value, received_day):
        new_reading = reading(value, received_at=utc(2025, 1, received_day))
        return collect_sorted_tuples(
            deliver(jobs.stream_latest_readings, new_reading), "value"
        )

    assert upsert_and_collect(5.0, 20) == [(5.0,)]
    assert upsert_and_collect(9.0, 19) == [(5.0,)]
    assert upsert_and_collect(made_up.NAN, 20) == [(5.0,)]
    assert upsert_and_collect(None, 21) == [(None,)]
