"""Tests for spatial and date-range joins against brute-force references, and for invalid input reporting."""

import csv
import io
import math
import random
from datetime import date, timedelta

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from airshed.functions.dates import parse_typed_date
from airshed.functions.numeric import decimal_text, parse_decimal
from airshed.functions.text import (
    split_csv_fields,
    split_csv_records,
    fold_name,
    unquote,
)
from airshed.operators import ranges
from airshed.operators.places import CityRadiusIndex
from airshed.plans import demographics, events, files, places
from airshed.sources.outputs import Outputs
from tests import made_up
from tests.support import collect_sorted_tuples


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(inputs)), f"position int, input {data_type}"
    )
    return [
        row[0]
        for row in df.orderBy("position").select(column_fn(F.col("input"))).collect()
    ]


def test_parse_typed_date(spark):
    cases = {
        "29022024": date(2024, 2, 29),
        "2024-02-29": date(2024, 2, 29),
        "01010001": date(1, 1, 1),
    }
    cases |= dict.fromkeys(
        [
            "29022023",
            "20240229",
            "2024-2-9",
            " 2024-02-29",
            "2024-02-29T00",
            "0000-01-01",
            "",
            None,
        ]
    )
    assert evaluate(spark, parse_typed_date, cases) == list(cases.values())


def test_parse_decimal(spark):
    cases = {"5": 5.0, "-.5": -0.5, "+5.": 5.0, "1E-3": 0.001}
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x10", "1,5", "..", "-", "5\n", "", None]
    )
    assert evaluate(spark, parse_decimal, cases) == list(cases.values())


def test_decimal_text_round_trips_without_exponent(spark):
    numbers = [0.0, 52.0, -179.99491, 1e-5, -1.2345678901234567e-12, 0.1 + 0.2, 1e21]
    texts = evaluate(spark, decimal_text, numbers, "double")
    assert [float(text) for text in texts] == numbers
    assert all(set(text) <= set("-.0123456789") for text in texts)


def test_fold_name_normalises_case_accents_and_whitespace(spark):
    cases = {
        " MÅRBY\t Öst ": "marby ost",
        "Mårby": "marby",
        "A B": "a b",
        "Ø 新区": "ø 新区",
        None: None,
    }
    assert evaluate(spark, fold_name, cases) == list(cases.values())


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.text('a1 ,"\né', max_size=6), min_size=2),
        min_size=5,
    )
)
def test_csv_parsing_round_trips(spark, table):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(table)

    def parse_csv(body):
        return F.transform(
            split_csv_records(body),
            lambda record: F.transform(split_csv_fields(record), unquote),
        )

    assert evaluate(spark, parse_csv, [buffer.getvalue()]) == [table]


def test_wide_csv_record_is_split_without_truncation(spark):
    record = ",".join(['"a,b"', "c"] * 25_000)
    assert evaluate(
        spark,
        lambda body: F.size(split_csv_fields(split_csv_records(body)[0])),
        [record],
    ) == [50_000]


@pytest.mark.parametrize("radius_km", [5.0, 10.0, 2_000.0])
def test_radius_join_matches_brute_force_worldwide(spark, radius_km):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    def jitter(latitude, longitude):
        lon_spread = 0.1 / max(math.cos(math.radians(latitude)), 0.0005)
        jittered_lat = max(-90.0, min(90.0, latitude + rng.uniform(-0.1, 0.1)))
        return (
            jittered_lat,
            (longitude + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )

    rng = random.Random(11)
    locations = [
        (0, 0),
        (0, 180),
        (90, 0),
        (-89.95, 30),
        (75, -180),
        (45, 90),
        (-33, 18),
    ]
    centres = [
        (str(city_id), *jitter(*location))
        for city_id, location in enumerate(locations * 6)
    ]
    points = [
        (point_id, *jitter(*location))
        for point_id, location in enumerate(locations * 150)
    ]
    expected = sorted(
        (city, point_id)
        for city, *centre in centres
        for point_id, *point in points
        if 2
        * 6371
        * math.asin(
            min(1, math.dist(to_unit_vector(*centre), to_unit_vector(*point)) / 2)
        )
        <= radius_km
    )
    coordinate_schema = "latitude double, longitude double"
    radius_index = CityRadiusIndex(
        spark.createDataFrame(centres, f"city string, {coordinate_schema}"), radius_km
    )
    matched_df = radius_index.match(
        spark.createDataFrame(points, f"number int, {coordinate_schema}")
    )
    assert (
        len(expected) > 500
        and collect_sorted_tuples(matched_df, "city", "number") == expected
    )


@pytest.fixture(scope="module")
def spans():
    rng, rows = random.Random(13), []
    for span_id, length in enumerate(
        [-1, 0, 1, 6, 7, 29, 30, 31, 59, 60] * 4 + [888, 889, 895, 896, 897, 2_500]
    ):
        first_day = date(1966, 1, 1) + timedelta(days=rng.randrange(2_900))
        rows.append(
            (
                span_id,
                "long" if length > 100 else rng.choice("AB"),
                first_day,
                first_day + timedelta(days=length),
            )
        )
    return rows


@pytest.fixture(scope="module")
def span_frame(spark, spans):
    invalid_spans = [
        (-1, "A", None, date(1975, 1, 1)),
        (-2, "A", date(1966, 1, 1), None),
    ]
    return spark.createDataFrame(
        spans + invalid_spans, "number int, city string, first_day date, last_day date"
    )


def test_range_join_matches_brute_force_for_any_range_length(spark, spans, span_frame):
    city_days = [
        (city, date(1966, 1, 1) + timedelta(days=n))
        for city in ("A", "B", "C", "long")
        for n in range(3_000)
    ]
    daily_df = spark.createDataFrame(city_days, "city string, date date")
    expected = sorted(
        (span_id, city, day)
        for span_id, span_city, first_day, last_day in spans
        for city, day in city_days
        if city == span_city and first_day <= day <= last_day
    )
    assert (
        collect_sorted_tuples(
            ranges.join_days_to_ranges(span_frame, daily_df), "number", "city", "date"
        )
        == expected
    )

    covered_keys = {row[1:] for row in expected}
    flagged_df = ranges.mark_days_in_ranges(daily_df, span_frame, "inside")
    assert collect_sorted_tuples(flagged_df) == sorted(
        (*key, key in covered_keys) for key in city_days
    )


def test_chunks_cover_range_without_gaps_or_overlaps(spans, span_frame):
    chunks = collect_sorted_tuples(
        ranges.split_into_chunks(span_frame),
        "number",
        "chunk_no",
        "chunk_from",
        "chunk_to",
    )
    for span_id, _, first_day, last_day in spans:
        chunk_bounds = [chunk[2:] for chunk in chunks if chunk[0] == span_id]
        days = [
            start + timedelta(days=n)
            for start, end in chunk_bounds
            for n in range((end - start).days)
        ]
        assert days == [
            first_day + timedelta(days=n)
            for n in range((last_day - first_day).days + 1)
        ]
        assert len(chunk_bounds) == math.ceil(len(days) / 30)


def test_malformed_export_lines_are_quarantined_with_location_and_reason(
    spark, awkward, tmp_path
):
    imported_df = files.import_daily_files(spark, awkward, str(tmp_path))
    outputs = Outputs(spark, tmp_path)
    assert collect_sorted_tuples(
        outputs.read("quarantined_lines"), "file_id", "line_no", "reason"
    ) == [
        (4, 6, "bad_date"),
        (4, 7, "bad_date"),
        (4, 8, "wrong_field_count"),
        (4, 9, "bad_number"),
        (4, 10, "bad_number"),
        (4, 11, "bad_number"),
        (4, 12, "wrong_field_count"),
        (4, 13, "wrong_field_count"),
        (6, 2, "no_date_column"),
    ]
    city_df = outputs.read("imported_pollution").filter("city = 'Twin'")
    assert collect_sorted_tuples(city_df, "file_id", "pm10_mean", "pm10_max") == [
        (3, 1234567890123456789.0, None),
        (4, None, None),
        (4, 0.5, 100.0),
    ]
    assert (
        outputs.read("imported_weather").count()
        == imported_df.filter("kind = 'weather'").count()
    )


def test_unusable_geocoder_responses_are_quarantined_with_reason(
    spark, awkward, tmp_path
):
    places.geocode_candidates(spark, awkward, str(tmp_path))
    assert collect_sorted_tuples(
        Outputs(spark, tmp_path).read("unusable_answers"), "city", "reason"
    ) == [
        ("Cut", "invalid_json"),
        ("Nothing found", "no_results"),
        ("Silent", "no_body"),
        ("Trailing", "invalid_json"),
        ("marby", "error_answer"),
    ]


def test_non_numeric_cells_are_reported(spark, awkward, tmp_path):
    demographics.gdp_by_city(spark, awkward, str(tmp_path))
    demographics.population_by_city(spark, awkward, str(tmp_path))
    outputs = Outputs(spark, tmp_path)
    assert collect_sorted_tuples(
        outputs.read("unreadable_gdp_cells"), "place", "year", "cell"
    ) == [("Bland", 2022, "inf")]
    assert collect_sorted_tuples(
        outputs.read("unreadable_population_cells"), "sheet_id", "place", "cell"
    ) == [
        (1, "Dateline", ".."),
        (2, 'The "Twin"', "12,300 est."),
    ]


def test_event_study_writes_series_and_profiles(spark, awkward, tmp_path):
    days_per_event = collect_sorted_tuples(
        events.event_study(spark, awkward, str(tmp_path)), "event_id", "n_days"
    )
    outputs = Outputs(spark, tmp_path)
    assert {"month_string", "is_weekend", "log_pm10_mean", "wspd"} < set(
        outputs.read("event_days").columns
    )
    for name in ("event_month_profile", "event_weekday_profile"):
        assert (
            collect_sorted_tuples(outputs.read(name).groupBy("event_id").sum("n_days"))
            == days_per_event
        )


def test_exports_and_sheets_can_be_read_from_raw_files(spark, tmp_path):
    contents = {
        "daily_files/pollution/St. Mårby + Twin 5%.csv": "ID,Date,pm10_mean\n0,2022-01-01,4.5\n",
        "population_sheets/7.csv": "Year,Mårby\n2024,2500000\n",
        "country_sheets/density.csv": "Year,Bland\n2024,7\n",
        "geocode_responses/Mårby.json": made_up.make_geocode_response(
            made_up.make_place(52.0, 4.0)
        ),
    }
    for relative_path, text in contents.items():
        (tmp_path / relative_path).parent.mkdir(parents=True)
        (tmp_path / relative_path).write_text(text, encoding="utf-8")

    imported_df = files.import_daily_files(spark, str(tmp_path))
    assert collect_sorted_tuples(imported_df, "kind", "city", "pm10_mean") == [
        ("pollution", "St. Mårby + Twin 5%", 4.5)
    ]
    assert collect_sorted_tuples(demographics.unpivot_places(spark, str(tmp_path))) == [
        ("density", None, "Bland", 2024, 7.0),
        ("population", 7, "Mårby", 2024, 2_500_000.0),
    ]
    assert collect_sorted_tuples(
        places.geocode_candidates(spark, str(tmp_path)), "city", "latitude"
    ) == [("Mårby", 52.0)]
