"""Tests for events with misspelt city names. All names and values are synthetic."""

from datetime import date

import pytest

from airshed.plans import events
from tests import made_up
from tests.support import collect_sorted_tuples

# PM10 per city as (before the event, from the event onwards). Harbourtown has daily records but is not in the registry.
LEVELS = {
    "Harbourton": (10.0, 30.0),
    "Harbourtown": (50.0, 45.0),
    "Melby": (1.0, 2.0),
    "Selby": (3.0, 5.0),
}
INPUT_CITY_NAMES = [
    "Harbourton",
    "harborton",
    " HÁRBOURTON",
    "Harbourtown",
    "Kelby",
    "Elsewhere",
    "",
    None,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    daily_rows = [
        {"city": city, "date": date(2024, 5, day), "pm10_mean": level}
        for city, levels in LEVELS.items()
        for day, level in enumerate(levels, 2)
    ]
    event_dates = date(2024, 5, 3), date(2024, 5, 1), date(2024, 5, 4)
    return made_up.write_tables(
        tmp_path_factory.mktemp("misspelt"),
        cities=[(city, "XA") for city in LEVELS if city != "Harbourtown"],
        pollution_store=daily_rows,
        weather_store=daily_rows,
        event_windows=[
            (event_id, "Fair", name, *event_dates)
            for event_id, name in enumerate(INPUT_CITY_NAMES)
        ],
    )


@pytest.mark.parametrize(
    "job", [events.event_window, events.event_effect_seasonal, events.event_study]
)
def test_event_jobs_fuzzy_match_cities_only_when_max_edits_is_set(spark, folder, job):
    assert set(collect_sorted_tuples(job(spark, folder), "event_id")) == {(0,), (3,)}
    matched_events = set(
        collect_sorted_tuples(job(spark, folder, max_edits=1), "event_id", "city")
    )
    assert matched_events == {
        (0, "Harbourton"),
        (1, "Harbourton"),
        (2, "Harbourton"),
        (3, "Harbourtown"),
    }
