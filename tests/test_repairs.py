"""Test fuzzy matching, nearest neighbours, blending and interpolation against brute-force and hand-computed results."""

import math
import random
import unicodedata
from datetime import date, datetime
from itertools import product

import pyarrow as pa
import pytest

from airshed.operators import blending, gap_filling, neighbours, spelling
from airshed.plans import fetching, repairs
from airshed.sources.outputs import Outputs
from airshed.sources.tables import SCHEMAS, Tables
from tests import made_up
from tests.made_up import INF, NAN, make_geocode_response, make_place
from tests.support import get_physical_plan, settings, collect_sorted_tuples

KM_PER_DEGREE = math.pi * 6371 / 180


def make_df(spark, rows, *columns: str):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(name: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "a", "b", "新", "😀"])
            + name[pos + rng.randrange(2) :]
        )
    return name


def reference_city_match(
    input_name: str, registry: dict[str, int | None]
) -> tuple | None:
    def normalise(name: str) -> str:
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFD", name)
            if not unicodedata.combining(char)
        )
        return " ".join(unaccented.lower().split())

    normalised = normalise(input_name)
    ranks = [
        (
            city != input_name,
            edit_distance(normalised, normalise(city)),
            -(population or 0),
            city,
        )
        for city, population in registry.items()
    ]
    matches = sorted(
        rank
        for rank in ranks
        if normalised and rank[1] <= (2 if len(normalised) > 3 else 0)
    )
    return (
        (
            input_name,
            matches[0][3],
            matches[0][1],
            matches[1][3] if matches[1:] else None,
            len(matches),
        )
        if matches
        else None
    )


def test_resolve_names_matches_brute_force(spark):
    rng = random.Random(0)
    stems = [
        "".join(rng.choices("abcé新", k=length))
        for length in [*range(1, 9)] * 5 + [*range(29, 38), 70]
    ]
    names = {
        *stems,
        *(add_typos(stem, 1, rng) for stem in stems),
        "Mårby",
        "marby",
        "MARBY ",
        "서울",
        " ",
    }
    registry = {name: rng.choice([None, 0, 5, 9]) for name in sorted(names)}
    input_names = {
        add_typos(name, edits, rng) for name in registry for edits in range(4)
    } | {"Marby", "서을", "", "́"}
    resolved_df = spelling.resolve_names(
        make_df(
            spark, [(name,) for name in [*input_names, *input_names, None]], "typed"
        ),
        make_df(spark, registry.items(), "city", "population"),
    )
    assert collect_sorted_tuples(resolved_df) == sorted(
        filter(None, (reference_city_match(name, registry) for name in input_names))
    )


def test_edit_distance_join_finds_all_pairs_when_long_names_are_truncated(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "END_LENGTH", 2)
    names = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abc", repeat=length)
    ]
    left_df = make_df(spark, zip(names), "left")
    distances = (
        (first, second, edit_distance(first, second))
        for first, second in product(names, names)
    )
    assert collect_sorted_tuples(
        spelling.edit_distance_join(left_df, left_df.toDF("right"), 1)
    ) == sorted(d for d in distances if d[2] <= 1)


def test_shared_prefix_and_suffix_do_not_cause_cross_join(spark):
    names_df = spark.range(2_000).selectExpr(
        "concat('port ', left(sha1(string(id)), 8), 'ford') AS name"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = spelling.find_candidate_pairs(names_df, names_df, 2)
        assert 2_000 <= pairs_df.count() < 4_000
        assert "Broadcast" not in get_physical_plan(
            pairs_df
        ) and "CartesianProduct" not in get_physical_plan(pairs_df)


def test_requests_and_events_are_split_into_resolved_and_unresolved(spark, tmp_path):
    requested_at = datetime(2025, 1, 1)
    data_dir = made_up.write_tables(
        tmp_path / "data",
        cities=[
            {"city": name, "country_code": "XA"} for name in ("Mårby", "Darby", "Ely")
        ],
        geocode_responses=[
            ("Mårby", make_geocode_response(make_place(1, 1, population=9)))
        ],
        fetch_requests=[
            {
                "request_id": request_id,
                "city": name,
                "kind": "weather",
                "requested_at": requested_at,
            }
            for request_id, name in enumerate(["Karby", "Elm", None])
        ],
        event_windows=[{"event_id": 0, "city": " ELY", "title": "Fair"}],
    )
    assert collect_sorted_tuples(
        repairs.resolve_misspelt_cities(spark, data_dir, str(tmp_path))
    ) == [
        ("event", 0, " ELY", "Ely", 0, None, 1),
        ("request", 0, "Karby", "Mårby", 1, "Darby", 2),
        ("request", 1, "Elm", None, None, None, 0),
        ("request", 2, None, None, None, None, 0),
    ]
    read = Outputs(spark, tmp_path).read
    assert collect_sorted_tuples(
        read("resolved_requests"), "city", "kind", "typed"
    ) == [("Mårby", "weather", "Karby")]
    assert collect_sorted_tuples(read("unresolved_requests"), "request_id", "city") == [
        (1, "Elm"),
        (2, None),
    ]
    assert (
        collect_sorted_tuples(read("resolved_events"), "city", "title")
        == [("Ely", "Fair")]
        and read("unresolved_events").isEmpty()
    )


def haversine_km(first: tuple, second: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*first, *second))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
    )


def test_nearest_sources_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SMALL_CUBE_SOURCES", 6)
    rng = random.Random(0)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(52 + rng.gauss(0, 0.05), 4 + rng.gauss(0, 0.05)) for _ in range(90)] + [
        (10.0, 10.0)
    ] * 30
    points += [(0.0, lon) for lon in (179.9, -179.9, 180.0, -0.1, 0.1, 0.0, -0.0)] + [
        (90.0, 0.0),
        (90.0, 77.0),
    ]
    cities = {f"City {i}": point for i, point in enumerate(points)}
    sources = {name: point for name, point in cities.items() if rng.random() < 0.7}

    def make_locations_df(locations: dict):
        return make_df(
            spark,
            [(name, *point) for name, point in locations.items()],
            "city",
            "latitude",
            "longitude",
        )

    def find_four_nearest(city: str) -> list[tuple]:
        ranked = sorted(
            (round(haversine_km(cities[city], point), 6), name)
            for name, point in sources.items()
            if name != city
        )
        return [(city, name) for _, name in ranked[:4]]

    nearest_df = neighbours.find_nearest_sources(
        make_locations_df(cities | {"Lost": (None, NAN)}), make_locations_df(sources), 4
    )
    assert collect_sorted_tuples(nearest_df, "city", "source") == sorted(
        pair for city in cities for pair in find_four_nearest(city)
    )


def test_candidate_count_is_bounded_for_near_and_far_dense_clusters(spark):
    def make_cluster(latitude: float):
        coordinate_exprs = (
            f"{latitude} + hash(id) / pow(2, 31) AS latitude",
            "hash(id, 1) / pow(2, 31) AS longitude",
        )
        return spark.range(5_000).selectExpr("string(id) AS source", *coordinate_exprs)

    points_df = make_cluster(0).union(make_cluster(-40)).drop("source")
    assert (
        neighbours.find_candidate_sources(points_df, make_cluster(0), 5).count()
        < 10_000 * 400
    )


def make_weather_row(city: str, day: int, **values) -> dict:
    return {"city": city, "date": date(2024, 1, day)} | values


def test_blend_weather_matches_hand_computed_values(spark, tmp_path):
    # Kilometres east of Home along the equator. The nearest city's distance is clamped to 1 km.
    east_km = {"Home": 0, "Near": 0.2, "Far": 4, "Unplaced": None}
    data_dir = made_up.write_tables(
        tmp_path / "data",
        cities=[{"city": name, "country_code": "XA"} for name in east_km],
        geocode_responses=[
            (name, make_geocode_response(make_place(0, km and km / KM_PER_DEGREE)))
            for name, km in east_km.items()
        ],
        pollution_store=[
            make_weather_row("Home", day, pm10_mean=1.0) for day in (1, 2, 3)
        ],
        weather_store=[
            make_weather_row("Home", 1, tavg=11.0, wdir=10.0),
            make_weather_row("Near", 1, tavg=10.0, wdir=350.0, wspd=INF),
            make_weather_row("Far", 1, tavg=20.0, wdir=350.0, wspd=8.0),
            make_weather_row("Near", 2, tavg=NAN, wdir=0.0),
            make_weather_row("Far", 2, tavg=5.0, wdir=270.0),
            make_weather_row("Unplaced", 2, tavg=99.0),
        ],
    )
    blends_df = repairs.blend_weather(spark, data_dir, str(tmp_path)).filter(
        "city = 'Home'"
    )
    expected_wdir = pytest.approx(360 - math.degrees(math.atan(1 / 4)))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            blends_df, "date", "is_missing", "n_sources", "tavg", "wdir", "wspd"
        )
    ] == [
        (False, 2, pytest.approx(12), 350, 8),
        (True, 2, 5, expected_wdir, None),
        (True, 0, None, None, None),
    ]
    read = Outputs(spark, tmp_path).read
    assert collect_sorted_tuples(
        read("blended_weather").filter("city = 'Home'"), "tavg", "is_blended"
    ) == [(5, True), (11, False)]
    errors = collect_sorted_tuples(
        read("blend_errors").filter("city = 'Home'"),
        "measure",
        "n_days",
        "bias",
        "rmse",
    )
    assert errors == [
        ("tavg", 1, pytest.approx(1), pytest.approx(1)),
        ("wdir", 1, -20, 20),
    ]
    assert collect_sorted_tuples(read("cities_without_centre"), "city", "reason") == [
        ("Unplaced", "no_coordinates")
    ]
    assert collect_sorted_tuples(
        repairs.blended_panel(spark, data_dir), "tavg", "is_blended"
    ) == [(5, True), (11, False)]


def test_gap_interpolation_matches_hand_computed_values(spark, tmp_path):
    weather_rows = [
        make_weather_row("A", 1, tavg=1.0, wdir=350.0),
        make_weather_row("A", 2, tavg=NAN, prcp=4.0),
        make_weather_row("A", 5, tavg=9.0, wdir=30.0, prcp=INF),
        make_weather_row("A", 7, tavg=0.0, wdir=210.0),
        make_weather_row("B", 3, tavg=100.0),
    ]
    gaps_df = repairs.interpolate_weather_gaps(
        spark, made_up.write_tables(tmp_path, weather_store=weather_rows), str(tmp_path)
    )

    def collect_gaps(measure: str, *columns: str) -> list[tuple]:
        rows = collect_sorted_tuples(
            gaps_df.filter(f"city = 'A' AND measure = '{measure}'"), "date", *columns
        )
        return [(gap_date.day, *rest) for gap_date, *rest in rows]

    assert collect_gaps("tavg", "value") == [(2, 3), (3, 5), (4, 7), (6, 4.5)]
    assert collect_gaps("wdir", "value") == [(2, 0), (3, 10), (4, 20), (6, 120)]
    assert collect_gaps("prcp", "prev_value", "next_value", "value")[:2] == [
        (1, None, 4, None),
        (3, 4, None, None),
    ]
    completed_df = (
        Outputs(spark, tmp_path).read("completed_weather").filter("city = 'A'")
    )
    estimated_flags = [False, True, True, True, False, True, False]
    assert [
        row[1:]
        for row in collect_sorted_tuples(completed_df, "date", "tavg", "tavg_estimated")
    ] == [*zip([1, 3, 5, 7, 9, 4.5, 0], estimated_flags)]


@pytest.fixture
def misspelt_requests(tmp_path) -> str:
    base_request = {
        "kind": "weather",
        "date_from": "01012024",
        "requested_at": datetime(2024, 1, 9),
    }
    input_names = ["Marbyy", "MARBY", "Karby", "Mårby", "Nowhere", None]
    requests = [
        base_request | {"request_id": request_id, "city": name}
        for request_id, name in enumerate(input_names)
    ]
    return made_up.write_tables(
        tmp_path / "data",
        cities=[{"city": name, "country_code": "XA"} for name in ("Mårby", "Darby")],
        fetch_requests=[
            *requests,
            base_request | {"request_id": 6, "city": "Darbi", "date_from": "never"},
        ],
        weather_store=[
            make_weather_row("Mårby", 1, tavg=1.0),
            make_weather_row("Darby", 1, tavg=7.0),
        ],
        weather_feed=[
            {
                "city": "Mårby",
                "time": date(2024, 1, 2),
                "issued_at": made_up.utc(2024, 1, 3),
                "tavg": 2.0,
            }
        ],
    )


def test_misspelt_request_is_served_unless_match_is_ambiguous(
    spark, misspelt_requests, tmp_path
):
    served_df = fetching.fetch_misspelt(spark, misspelt_requests, str(tmp_path))
    assert collect_sorted_tuples(served_df, "request_id", "city", "tavg", "origin") == [
        (request_id, "Mårby", *values)
        for request_id in (0, 1)
        for values in [(1, "store"), (2, "feed")]
    ]
    read = Outputs(spark, tmp_path).read
    assert collect_sorted_tuples(read("corrected_requests"), "typed", "distance") == [
        ("MARBY", 0),
        ("Marbyy", 1),
    ]
    assert collect_sorted_tuples(
        read("uncorrected_requests"), "request_id", "reason", "city", "runner_up"
    ) == [
        (2, "ambiguous_city", "Darby", "Mårby"),
        (4, "unknown_city", None, None),
        (5, "unknown_city", None, None),
        (6, "bad_date", "Darby", "Mårby"),
    ]
    assert collect_sorted_tuples(read("weather_store"), "tavg") == [(1,), (2,), (7,)]


def test_fetch_city_fuzzy_matching_is_opt_in(spark, misspelt_requests):
    def fetch(city: str, **options):
        weather_df = fetching.fetch_city(
            spark,
            misspelt_requests,
            city=city,
            kind="weather",
            date_from="01012024",
            **options,
        )
        return collect_sorted_tuples(weather_df, "city", "tavg")

    assert fetch("darbyy", max_edits=1) == [("Darby", 7)]
    with pytest.raises(ValueError, match="unknown_city"):
        fetch("darbyy")
    with pytest.raises(ValueError, match="may mean 'Darby' or 'Mårby'"):
        fetch("Karby", max_edits=1)


def write_equator_cities(folder, east_km: dict, **tables) -> str:
    """Write a data folder with cities on the equator, `east_km` kilometres east of the prime meridian."""
    return made_up.write_tables(
        folder,
        cities=[{"city": name, "country_code": "XA"} for name in east_km],
        geocode_responses=[
            (name, make_geocode_response(make_place(0, km and km / KM_PER_DEGREE)))
            for name, km in east_km.items()
        ],
        **tables,
    )


def test_station_weather_matches_hand_computed_values(spark, tmp_path):
    east_km = [12, 10, 0, NAN, None]
    data_dir = write_equator_cities(
        tmp_path / "data",
        {"West": 10, "Dry": 12, "East": 20},
        stations=[
            {
                "station_id": station_id,
                "latitude": 0.0,
                "longitude": km and km / KM_PER_DEGREE,
            }
            for station_id, km in enumerate(east_km)
        ],
        weather_store=[
            make_weather_row("West", 1, tavg=0.0, wspd=NAN),
            make_weather_row("East", 1, tavg=55.0, wspd=3.0),
            make_weather_row("East", 2, tavg=4.0, wspd=5.0),
        ],
    )
    weather_df = repairs.station_weather(spark, data_dir, str(tmp_path))
    actual = collect_sorted_tuples(
        weather_df.selectExpr(
            "station_id", "day(date)", "n_sources", "nearest_km", "tavg", "wspd"
        )
    )
    expected = [
        (0, 1, 2, 2, 11, 3),
        (0, 2, 1, 8, 4, 5),
        (1, 1, 2, 0, 5, 3),
        (1, 2, 1, 10, 4, 5),
    ]
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]
    assert collect_sorted_tuples(
        Outputs(spark, tmp_path).read("stations_without_position"), "station_id"
    ) == [(2,), (3,), (4,)]


def test_shared_source_days_are_exploded_after_last_shuffle(spark, monkeypatch):
    monkeypatch.setattr(blending, "MAX_SERVED_CITIES", 2)
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 2)]
    stored_tavg = {
        (city, day): float(10 * n + day.day)
        for n, city in enumerate("ABC")
        for day in days[n:]
    }
    rows = [(*key, tavg, *[None] * 5) for key, tavg in stored_tavg.items()]
    weather_df = spark.createDataFrame(rows, SCHEMAS["weather_store"])
    sources = {
        point: {"ABC"[point % 3]: 2.0, "ABC"[point % 3 - 1]: 3.0 + point}
        for point in range(450)
    }
    links = [
        (point, *link)
        for point, distances in sources.items()
        for link in distances.items()
    ]
    links = spark.createDataFrame(
        links, "point long, source string, distance_km double"
    )

    blends_df = blending.interpolate_weather_at_points(links, weather_df, "point")
    assert "Generate inline(days" in get_physical_plan(blends_df).split("Exchange")[0]
    expected = {}
    for point, day in product(sources, days):
        if observations := [
            (stored_tavg[city, day], km)
            for city, km in sources[point].items()
            if (city, day) in stored_tavg
        ]:
            tavg = sum(value / km for value, km in observations) / sum(
                1 / km for _, km in observations
            )
            expected[point, day] = pytest.approx(
                (len(observations), min(km for _, km in observations), tavg)
            )
    actual = collect_sorted_tuples(
        blends_df, "point", "date", "n_sources", "nearest_km", "tavg"
    )
    assert [(row[:2], row[2:]) for row in actual] == list(expected.items())


def test_each_gap_is_imputed_with_the_more_accurate_method(spark, tmp_path):
    values_by_day = dict(enumerate([0.0, 9.0, 2.0, 20.0, 1.0, 8.0, 3.0], start=1))
    valley_rows = [
        make_weather_row(
            "Valley",
            day,
            tavg=value,
            pres=value,
            wpgt=value,
            wdir=10 * value,
            wspd=20 - value,
        )
        for day, value in values_by_day.items()
    ]
    # Hill's temperature and wind are offset from Valley's. Its pressure rises linearly and it has no gust data.
    hill_rows = [
        make_weather_row(
            "Hill",
            day,
            tavg=value - 5,
            pres=900.0 + day,
            wdir=(10 * value + 340) % 360,
            wspd=10 - value,
        )
        for day, value in values_by_day.items()
        if day != 4
    ]
    unlocated_rows = [
        make_weather_row("Unplaced", 3, tavg=1.0),
        make_weather_row("Unplaced", 5, tavg=2.0),
    ]
    east_km = {"Valley": 1, "Hill": 9, "Unplaced": None}
    data_dir = write_equator_cities(
        tmp_path / "data",
        east_km,
        weather_store=valley_rows + hill_rows + unlocated_rows,
    )

    gaps_df = repairs.repair_weather(spark, data_dir, str(tmp_path)).filter(
        "day(date) = 4"
    )
    assert collect_sorted_tuples(
        gaps_df.filter("city = 'Hill'").selectExpr(
            "measure", "method", "round(value, 6)"
        )
    ) == [
        ("prcp", None, None),
        ("pres", "line", 904),
        ("tavg", "neighbours", 15),
        ("wdir", "neighbours", 180),
        ("wpgt", "neighbours", 20),
        ("wspd", "neighbours", 0),
    ]
    assert collect_sorted_tuples(
        gaps_df.filter("city = 'Unplaced' AND value IS NOT NULL"), "method", "value"
    ) == [("line", 1.5)]
    repaired_df = (
        Outputs(spark, tmp_path).read("repaired_weather").filter("city = 'Hill'")
    )
    assert [
        tavg + 5 for _, tavg in collect_sorted_tuples(repaired_df, "date", "tavg")
    ] == pytest.approx(list(values_by_day.values()))


def test_imputation_adds_no_shuffle_after_blending(spark, sample):
    weather_df = Tables(spark, sample).store("weather")
    blends_df = blending.blend_days(
        make_df(spark, [("A", "B", 1.0)], "city", "source", "distance_km"),
        weather_df,
        weather_df,
    )
    assert get_physical_plan(gap_filling.impute_missing_values(blends_df)).count(
        "Exchange"
    ) == get_physical_plan(blends_df).count("Exchange")
