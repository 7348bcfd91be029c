"""Test jobs on small synthetic inputs against hand-calculated expected values."""

import math
from datetime import date, datetime, timedelta

import pytest

from airshed.catalog import JOBS
from tests import made_up
from tests.made_up import make_geocode_response, make_place, reading, utc
from tests.support import collect_sorted_tuples

KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](
        spark, made_up.write_tables(tmp_path, **tables)
    )


def test_malformed_geocode_elements_do_not_drop_candidates(run):
    body = make_geocode_response(
        7,
        make_place(1.5, 2.5),
        [make_place(9.0, 9.0)],
        "text",
        None,
        make_place(3.5, 4.5, population="many"),
    )
    tables = {"cities": [("A", "XA")], "geocode_responses": [("A", body)]}
    latitudes = [None, 1.5, None, None, None, 3.5]
    assert collect_sorted_tuples(
        run("geocode_candidates", **tables), "pos", "latitude"
    ) == list(enumerate(latitudes))
    assert collect_sorted_tuples(
        run("resolve_city", **tables), "city", "coordinates"
    ) == [("A", "1.5,2.5")]


def test_wind_rose(run):
    observations = [
        (date(2024, 1, 1), 350.0, 50.0),
        (date(2024, 1, 2), 22.4, 30.0),
        (date(2024, 1, 3), 22.5, 10.0),
    ]
    wind_rose_df = run(
        "wind_rose",
        pollution_store=[("A", day, level) for day, _, level in observations],
        weather_store=[
            {"city": "A", "date": day, "wdir": direction}
            for day, direction, _ in observations
        ],
    )
    assert collect_sorted_tuples(wind_rose_df) == [
        ("A", "N", 2, 1, 40.0, 4 / 3),
        ("A", "NE", 1, 0, 10.0, 1 / 3),
    ]


def test_seasonal_event_effect_subtracts_weekday_aligned_prior_year_change(run):
    event_date = date(2024, 6, 12)
    levels_by_offset = {-2: 40.0, -1: 20.0, 1: 10.0, -366: 50.0, -363: 45.0}
    (result_row,) = run(
        "event_effect_seasonal",
        pollution_store=[
            ("A", event_date + timedelta(days=offset), level)
            for offset, level in levels_by_offset.items()
        ],
        weather_store=[
            ("A", event_date + timedelta(days=offset)) for offset in levels_by_offset
        ],
        event_windows=[
            (
                1,
                "Fair",
                "A",
                event_date,
                event_date - timedelta(days=5),
                event_date + timedelta(days=5),
            )
        ],
    ).collect()
    assert result_row[-3:] == (-20.0, -5.0, -15.0)


def test_forecast_error_compares_latest_forecast_with_latest_observation(run):
    records = [(10, 9, 1, 99.0), (10, 9, 6, 14.0), (10, 10, 1, 1.0), (10, 11, 1, 10.0)]
    records += [(11, 10, 1, 8.0), (11, 11, 1, 10.0)]
    feed = [
        {
            "city": "A",
            "time": date(2025, 1, day),
            "issued_at": utc(2025, 1, issue_day, hour),
            "wspd": wind_speed,
        }
        for day, issue_day, hour, wind_speed in records
    ]
    assert collect_sorted_tuples(run("weather_forecast_error", weather_feed=feed)) == [
        ("A", 1, "wspd", 2, 1.0, 3.0)
    ]


def test_density_by_city_uses_latest_three_years_of_country_data(run):
    density_csv = "Year,Avia,Bland\n2020,1,9\n2023,4.5,9\n2021,..,9\n2022,3,9\n"
    result_df = run(
        "density_by_city",
        cities=[("A", "XA", "Avia")],
        country_sheets=[("density", density_csv)],
    )
    assert collect_sorted_tuples(result_df) == [
        ("A", "2021", None),
        ("A", "2022", 3.0),
        ("A", "2023", 4.5),
    ]


def test_downwind_transport_is_eastward_in_west_wind_and_has_no_distance_limit(run):
    longitudes = {
        "West": 0.0,
        "Twin": 0.0,
        "East": 1.0,
        "Far": -179.25,
        "Unmeasured": 1.01,
    }
    days = [date(2024, 1, day) for day in range(1, 7)]
    levels = {
        "Twin": [1, 2, 4, 1, 2],
        "East": [0, 10, 20, 40, 9, 3],
        "West": [1],
        "Far": [1],
    }
    result_df = run(
        "downwind_transport",
        cities=[(city, "XA") for city in longitudes],
        geocode_responses=[
            (city, make_geocode_response(make_place(0.0, longitude)))
            for city, longitude in longitudes.items()
        ],
        pollution_store=[
            (city, day, float(level))
            for city in levels
            for day, level in zip(days, levels[city])
        ],
        weather_store=[
            ("Twin", day, 0.0, 0.0, direction)
            for day, direction in zip(days, [270.0, 225.0, 315.0, 316.0, 90.0])
        ],
    )
    assert collect_sorted_tuples(result_df) == [
        (
            "East",
            "Twin",
            pytest.approx(KM_PER_DEGREE),
            3,
            2,
            pytest.approx(1),
            pytest.approx(-1),
        ),
        ("Far", "Twin", pytest.approx(179.25 * KM_PER_DEGREE), 0, 0, None, None),
        ("Twin", "East", pytest.approx(KM_PER_DEGREE), 0, 0, None, None),
        ("West", "East", pytest.approx(KM_PER_DEGREE), 0, 0, None, None),
    ]


def make_four_day_stores(levels: list[float]) -> dict:
    keys = [{"city": "A", "date": date(2024, 1, day + 1)} for day in range(4)]
    return {
        "pollution_store": [
            key | {"pm10_mean": level} for key, level in zip(keys, levels)
        ],
        "weather_store": [
            key | {"wspd": float(speed)} for speed, key in enumerate(keys)
        ],
    }


@pytest.mark.parametrize(
    "name, scale", [("weather_trend_band", float), ("log_pm10_wind_band", math.exp)]
)
def test_confidence_bands(run, name, scale):
    # The fitted line is 1.3 + 0.8 x, with a residual variance of 0.9. At both endpoints, 1/n + (x - 1.5)^2 / 5 is 0.7.
    endpoints_df = run(
        name, **make_four_day_stores([*map(scale, (1, 3, 2, 4))])
    ).filter("point_no IN (0, 99)")
    margin = 1.96 * math.sqrt(0.9 * 0.7)
    expected = [
        (0, 1.3, 1.3 - margin, 1.3 + margin),
        (3, 3.7, 3.7 - margin, 3.7 + margin),
    ]
    assert collect_sorted_tuples(
        endpoints_df, "x", "fitted", "band_low", "band_high"
    ) == list(map(pytest.approx, expected))


def test_daily_stats_and_pivot_parameters(run):
    feed = [reading(1.0), reading(5.0), reading(-1.0), reading(8.0, parameter="no2")]
    feed.append(reading(9.0, utc(2025, 1, 10, 22)))
    assert collect_sorted_tuples(run("daily_stats", readings=feed).drop("city")) == [
        (date(2025, 1, 10), "no2", 1, 8, 8, 8),
        (date(2025, 1, 10), "pm10", 2, 3, 5, 1),
        (date(2025, 1, 11), "pm10", 1, 9, 9, 9),
    ]
    assert collect_sorted_tuples(
        run("pivot_parameters", readings=feed), "pm10", "no2", "o3"
    ) == [(3, 8, None), (9, None, None)]


def test_coverage_check_flags_incomplete_date_ranges(run):
    base_request = {
        "city": "A",
        "kind": "weather",
        "requested_at": datetime(2025, 1, 1),
        "date_from": "02012024",
    }
    requests = [
        base_request | {"request_id": day, "date_to": f"2024-01-0{day}"}
        for day in (4, 6)
    ]
    coverage_df = run(
        "coverage_check",
        cities=[("A", "XA")],
        fetch_requests=requests,
        **make_four_day_stores([1.0] * 4),
    )
    assert collect_sorted_tuples(
        coverage_df, "expected_days", "stored_days", "needs_more_data"
    ) == [(3, 3, False), (5, 3, True)]
