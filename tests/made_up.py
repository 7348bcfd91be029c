"""Small synthetic input tables for tests, including deliberately malformed JSON and CSV."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airshed.domain import POLLUTION_MEASURES, WEATHER_MEASURES
from airshed.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

SPECIAL_CHARS_NAME = ' O\'Hara, "Old"/Town 新区 '
CENTRES = {
    "Mårby": (52.0, 4.0),
    "Twin": (52.02, 4.0),
    "Dateline": (-16.5, 179.995),
    "Pole": (89.99, 10.0),
    SPECIAL_CHARS_NAME: (0.0, 0.0),
}


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write dict or tuple rows to Parquet using the table's schema. Missing columns are null."""
    column_types = dict(field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: ARROW_TYPES[type_name] for column, type_name in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def reading(
    value: float | None, at: datetime = utc(2025, 1, 10, 12), **changes
) -> dict:
    """Build a government PM10 reading in central Mårby (UTC+2), with ``changes`` as overrides."""
    return {
        "station_id": 1,
        "city": "Mårby",
        "country_code": "XA",
        "latitude": 52.0,
        "longitude": 4.0,
        "entity": "government",
        "parameter": "pm10",
        "value": value,
        "ts_utc": at,
        "ts_local": at.replace(tzinfo=None) + timedelta(hours=2),
        "received_at": at + timedelta(minutes=5),
    } | changes


def make_geocode_response(*places: dict) -> str:
    return json.dumps({"results": list(places)})


def make_place(
    latitude: float | None,
    longitude: float | None,
    country_code: str = "XA",
    **extra_fields,
) -> dict:
    return {
        "name": "Somewhere",
        "country_code": country_code,
        "latitude": latitude,
        "longitude": longitude,
    } | extra_fields


def _make_cities() -> list:
    return [
        ("Mårby", "XA", "Avia, Republic of", "Mårby", True),
        ("Twin", "XA", "Avia, Republic of", 'The "Twin"', False),
        ("Dateline", "XB", "Bland", "Dateline", None),
        ("Pole", "XB", None, "Headed only", False),
        (SPECIAL_CHARS_NAME, "XA", "Nowhere", None, False),
        ("marby", "XA", "Bland", "Mårby", False),
        ("Cut", "XA", "Bland", "Year", False),
        ("Trailing", "XA", None, None, False),
        ("Flat", "XA", None, None, False),
        ("Unasked", "XC", None, None, True),
    ]


def _make_geocode_responses() -> list:
    return [
        (
            "Mårby",
            make_geocode_response(
                make_place(1, 1, "XB", population=9_000),
                make_place(*CENTRES["Mårby"], population=50, elevation=3),
            ),
        ),
        (
            "Twin",
            make_geocode_response(
                make_place(*CENTRES["Twin"], population=7),
                make_place(9.5, 9.5, population=7),
            ),
        ),
        (
            "Dateline",
            make_geocode_response(
                make_place(*CENTRES["Dateline"], "XB"),
                make_place(3.5, 3.5, "XB", population=0),
                {},
            ),
        ),
        (
            "Pole",
            make_geocode_response(
                make_place(*CENTRES["Pole"], "XB", population=None),
                make_place(*CENTRES["Pole"], "XB"),
            ),
        ),
        (
            SPECIAL_CHARS_NAME,
            make_geocode_response(
                make_place(5.5, 5.5),
                make_place(*CENTRES[SPECIAL_CHARS_NAME], population=1),
            ),
        ),
        ("marby", '{"error": true, "reason": "try later"}'),
        ("Cut", make_geocode_response(make_place(52.0, 4.0))[:-1] + ', "took'),
        ("Trailing", make_geocode_response(make_place(52.0, 4.0)) + "}"),
        (
            "Flat",
            make_geocode_response(
                make_place(52.0, None, population=9),
                make_place(52.0, 4.0, population=1),
            ),
        ),
        ("Unregistered", make_geocode_response(make_place(52.0, 4.0))),
        ("Silent", None),
        ("Nothing found", make_geocode_response()),
    ]


def _make_station_locations() -> list[tuple]:
    """Return (city label, latitude, longitude) for each station. The list index is the station ID."""
    return [
        ("Mårby", 52.01, 4.0),
        (" MARBY", 51.96, 4.0),
        ("Twin", 52.07, 4.0),
        ("Dateline", -16.5, -179.99),
        ("Pole", 89.99, -170.0),
        (SPECIAL_CHARS_NAME, -0.0, 0.01),
        (None, None, 4.0),
        ("Moor  Side", NAN, NAN),
        ("", 95.0, 200.0),
        ("Mz", 52.0, INF),
    ]


def _make_stations() -> list:
    start_times = [
        utc(2024, 3, 9, 23, 30),
        None,
        utc(2024, 11, 3, 6, 30),
        utc(2019, 1, 1),
        utc(2025, 2, 5),
    ]
    return [
        {
            "station_id": station_id,
            "city": label,
            "latitude": latitude,
            "longitude": longitude,
        }
        | {
            "first_updated": (
                start_times[station_id] if station_id < len(start_times) else None
            )
        }
        for station_id, (label, latitude, longitude) in enumerate(
            _make_station_locations()
        )
    ]


def _make_readings(rng: random.Random) -> list:
    rows = []
    for _ in range(3_000):
        station_id, (label, latitude, longitude) = rng.choice(
            list(enumerate(_make_station_locations()))
        )
        start = rng.choice(
            [utc(2024, 1, 30), utc(2024, 3, 8), utc(2024, 12, 29), utc(2025, 1, 28)]
        )
        event_time = start + timedelta(minutes=30 * rng.randrange(160))
        edge_case_value = rng.choice([None, NAN, INF, -1.0, -0.0, 500.0, 3_000.0])
        rows.append(
            reading(
                edge_case_value if rng.random() < 0.1 else round(rng.uniform(0, 60), 1),
                event_time,
                station_id=station_id,
                city=label,
                latitude=latitude,
                longitude=longitude,
                country_code=rng.choice(["XA", "XA", "XB", None]),
                entity=rng.choice(
                    ["government"] * 6 + ["community", "Government", None]
                ),
                parameter=rng.choice(["pm10"] * 5 + ["pm25"] * 3 + ["no2", "PM10"]),
                received_at=event_time + timedelta(days=rng.choice([0, 0, 90])),
            )
        )
    redelivered_rows = [row | {"received_at": utc(2025, 6, 1)} for row in rows[:50]]
    offsets = (
        timedelta(0),
        timedelta(hours=48),
        timedelta(hours=72, microseconds=1),
        timedelta(hours=24),
    )
    first_reading, *later_readings = (
        reading(1.0, utc(2024, 6, 1) + offset, station_id=99) for offset in offsets
    )
    return [first_reading, *rows, *rows[:100], *redelivered_rows, *later_readings]


def _make_weather_measures(rng: random.Random) -> dict:
    return {name: round(rng.uniform(0, 30), 1) for name in WEATHER_MEASURES}


def _inject_missing_values(row: dict, rng: random.Random) -> dict:
    missing_columns = (
        name for name in row if isinstance(row[name], float) and rng.random() < 0.02
    )
    return row | {name: rng.choice([None, NAN]) for name in missing_columns}


def _make_stores(rng: random.Random) -> tuple[list, list]:
    pollution, weather = [], []
    n_days_by_city = {
        "Mårby": 420,
        "Twin": 420,
        "Dateline": 70,
        "Pole": 6,
        SPECIAL_CHARS_NAME: 1,
        "Unregistered": 90,
        "Flat": 40,
    }
    for city, n_days in n_days_by_city.items():
        for day in (
            date(2024, 3, 9) - timedelta(days=days_back) for days_back in range(n_days)
        ):
            weather_measures = _make_weather_measures(rng) | (
                {"wspd": 0.1, "tavg": 0.1} if city == "Flat" else {}
            )
            level = max(
                0.0, round(55 - 1.5 * weather_measures["wspd"] + rng.gauss(0, 25))
            )
            peak = rng.choice([level * 2.0] * 8 + [499.9, 500.0])
            pollution_values = (level, level * 0.7, peak, level + 1, level / 2, 0.0)
            if city == "Dateline":
                pollution_values = (0.1, 30.0, 0.1, 30.0, 0.1, 30.0)
            key = {"city": city, "date": day}
            if n_days < 10 or rng.random() < 0.93:
                pollution.append(
                    _inject_missing_values(
                        key
                        | dict(zip(POLLUTION_MEASURES, map(float, pollution_values))),
                        rng,
                    )
                )
            if n_days < 10 or rng.random() < 0.93:
                weather.append(_inject_missing_values(key | weather_measures, rng))
    pollution += [
        {"city": "Cut", "date": date(2021, 5, 1), "pm10_mean": 0.1},
        {"city": "", "date": date(2024, 1, 1)},
    ]
    pollution += [
        {"city": city, "date": date(2024, 5, 1), "pm10_mean": 0.1}
        for city in ("Cut", "Trailing")
    ]
    weather.append({"city": "mårby", "date": date(1969, 12, 30), "tavg": 1e-7})
    weather.append({"city": "mårby", "date": date(1970, 1, 3)})
    return pollution, weather


def _make_weather_feed(rng: random.Random) -> list:
    rows = []
    for city in ("Mårby", "Twin", "Dateline", "Unregistered", SPECIAL_CHARS_NAME):
        for start in (date(2024, 3, 7), date(2024, 12, 28), date(2025, 1, 27)):
            for day in (start + timedelta(days=n) for n in range(6)):
                for offset_hours in rng.sample([-72, -48, -30, -24, -0.01, 0, 30], 3):
                    issued_at = utc(day.year, day.month, day.day) + timedelta(
                        hours=offset_hours
                    )
                    key = {"city": city, "time": day, "issued_at": issued_at}
                    rows.append(
                        _inject_missing_values(key | _make_weather_measures(rng), rng)
                    )
    rows += rows[:20]
    rng.shuffle(rows)
    return rows


def _make_daily_files(rng: random.Random) -> list:
    def make_csv(measures: tuple[str, ...]) -> str:
        days = (date(2022, 2, 1) + timedelta(days=n) for n in range(120))
        lines = (
            ",".join([str(day), *(str(rng.randrange(55)) for _ in measures)])
            for day in days
        )
        return "\n".join([",".join(["date", *measures]), *lines])

    edge_case_lines = [
        "",
        " ID , Date ,PM10_MAX,note,pm10_mean",
        "0,2022-01-01, 9 ,fine,-1.5",
        "1,2022-01-01,1e2,,.5",
        "",
        "2,2022-02-30,1,,1",
        "3,01/02/2022,1,,1",
        "4,2022-01-02,1,,1,5",
        "5,2022-01-03,NaN,,1",
        "6,2022-01-04,1d,,1",
        "7,2022-01-05,1e999,,1",
        "8,2022-01-06",
        "  ",
        "9,2022-01-07,,,",
    ]
    return [
        (1, "pollution", "Mårby", make_csv(POLLUTION_MEASURES)),
        (2, "weather", "Mårby", make_csv(WEATHER_MEASURES)),
        (
            3,
            "pollution",
            "Twin",
            "date,pm10_mean,pm25_mean\n2022-01-07,5,5\n2022-01-08,1234567890123456789,+5\n",
        ),
        (4, "pollution", "Twin", "\r\n".join(edge_case_lines)),
        (5, "weather", "Twin", "wspd,date,\n3,2022-01-07,x"),
        (6, "weather", "Pole", "day,wspd,tavg\n2022-01-01,3,\n"),
        (7, "weather", "Pole", ",\n"),
        (8, "weather", "Pole", ""),
    ]


def _make_fetch_requests() -> list:
    raw_inputs = [
        ("Mårby", None, None),
        ("Mårby", None, None),
        ("Mårby", "01032024", "2024-03-31"),
        ("Twin", "2024-03-09", "09032024"),
        ("Twin", "1900-01-01", "2100-12-31"),
        ("Dateline", "2024-12-30", None),
        ("Pole", "2024-01-01", "2024-01-31"),
        ("Unasked", "2024-01-01", "2024-01-30"),
        (SPECIAL_CHARS_NAME, None, "2025-02-01"),
        ("Mårby", "2024-03-02", "2024-03-01"),
        ("Mårby", "", None),
        ("Mårby", "30022024", None),
        ("Mårby", "2024-3-1", None),
        ("Mårby", None, "2025-01-30\n"),
        ("Mårby ", None, None),
        (None, None, None),
    ]
    requests = [
        (city, kind, start, end)
        for city, start, end in raw_inputs
        for kind in ("pollution", "weather")
    ]
    requests += [("Mårby", "Weather", None, None), (None, None, "x", None)]
    return [
        (request_id, *request, datetime(2025, 1, 30, 23, 59))
        for request_id, request in enumerate(requests)
    ]


def _make_event_windows() -> list:
    event_date = date(2024, 2, 10)
    start = date(2024, 1, 20)
    end = date(2024, 3, 1)
    windows = [
        ("Mårby", event_date, start, end),
        ("Mårby", event_date, start, end),
        ("Mårby", start, start, event_date),
        ("Twin", None, start, end),
        ("Twin", event_date, end, start),
        ("Twin", date(2023, 6, 1), None, date(2023, 7, 1)),
        ("Twin", event_date, date(1900, 1, 1), date(9999, 12, 31)),
        ("Flat", event_date, start, end),
        ("Unregistered", event_date, event_date, event_date),
        (None, event_date, start, end),
    ]
    return [(window_id, "Fair", *window) for window_id, window in enumerate(windows)]


def make_edge_case_tables() -> dict[str, list]:
    """Build small versions of all twelve tables with nulls, duplicates, ties, boundary values and malformed text."""
    rng = random.Random(7)
    pollution, weather = _make_stores(rng)
    feed = _make_weather_feed(rng)
    feed.append(
        weather[-5] | {"time": weather[-5]["date"], "issued_at": utc(2025, 1, 1)}
    )
    return {
        "cities": _make_cities(),
        "geocode_responses": _make_geocode_responses(),
        "stations": _make_stations(),
        "readings": _make_readings(rng),
        "weather_feed": feed,
        "pollution_store": pollution,
        "weather_store": weather,
        "daily_files": _make_daily_files(rng),
        "population_sheets": [
            (1, "Year,Mårby,Dateline,Headed only\n2024,1,700,5\n2023,1,..,5\n"),
            (
                2,
                'Year,"The ""Twin""",Mårby,Mårby\r\n2021,5,6,7\r\n2024,900,8e4,1\r\nnote,1\r\n2024,2,2,2\r\n'
                '2022,"12,300 est."\r\n2023,800,7e4,1,extra\r\n',
            ),
            (3, "Year,Headed only\n"),
            (4, ""),
        ],
        "country_sheets": [
            (
                "gdp_per_head",
                'Year,"Avia, Republic of",Bland\n2021,1,2\n2024,30.5,"40"\n\n2022,,inf\n2023,29,41',
            ),
            ("density", 'Year,Bland,"Avia, Republic of"\n2024,7,9\n2023,0,9\n'),
        ],
        "fetch_requests": _make_fetch_requests(),
        "event_windows": _make_event_windows(),
    }
