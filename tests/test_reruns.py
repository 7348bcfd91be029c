"""Test the jobs' persisted outputs, crash recovery and idempotency."""

import inspect
from datetime import date, timedelta
from pathlib import Path

import pytest

from airshed.catalog import JOBS
from airshed.domain import CITY_DAY, POLLUTION_MEASURES
from airshed.plans import feeds, fetching
from airshed.sources.csv_store import CsvStore
from airshed.sources.landing import LandedReadings
from airshed.sources.outputs import Outputs
from airshed.sources.tables import Tables
from tests import made_up
from tests.made_up import utc
from tests.support import (
    SimulatedCrash,
    assert_matches_statement,
    assert_same_rows,
    get_file_mtimes,
    stopping,
    collect_sorted_tuples,
)

WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters and name != "fetch_city"
]


@pytest.mark.parametrize("kind", ["pollution", "weather"])
def test_fetch_inserts_missing_days_atomically_and_idempotently(
    spark, awkward, tmp_path, kind
):
    fetch = JOBS[f"fetch_{kind}"]
    original_df = Tables(spark, awkward).store(kind)
    store = Outputs(spark, tmp_path).table(f"{kind}_store", CITY_DAY)

    with stopping(f"{kind}_store", at_write=2), pytest.raises(SimulatedCrash):
        fetch(spark, awkward, str(tmp_path))
    assert_same_rows(store.read(), original_df)

    fetched_df = (
        fetch(spark, awkward, str(tmp_path))
        .filter("origin = 'feed'")
        .select(original_df.columns)
        .distinct()
    )
    assert not fetched_df.isEmpty()
    assert_same_rows(store.read(), original_df.union(fetched_df))

    mtimes_before = get_file_mtimes(store.path)
    assert fetch(spark, awkward, str(tmp_path)).filter("origin = 'feed'").isEmpty()
    assert get_file_mtimes(store.path) == mtimes_before
    reasons = {
        row.reason
        for row in Outputs(spark, tmp_path).read("refused_requests").collect()
    }
    assert reasons == {"bad_kind", "unknown_city", "bad_date", "reversed"}


@pytest.mark.parametrize("kind", ["pollution", "weather"])
def test_stored_range_is_served_without_reading_feed_or_copying_store(
    spark, tmp_path, kind
):
    made_up.write_table(tmp_path / "cities.parquet", "cities", [("A", "XA")])
    stored_rows = [
        (city, date(2024, 1, day), 1.0) for city in "AB" for day in (1, 2, 3)
    ]
    made_up.write_table(
        tmp_path / f"{kind}_store.parquet", f"{kind}_store", stored_rows
    )
    request = {
        "city": "A",
        "kind": kind,
        "date_from": "2024-01-02",
        "date_to": "2024-01-03",
    }
    served_df = fetching.fetch_city(
        spark, str(tmp_path), str(tmp_path / "out"), **request
    )
    assert collect_sorted_tuples(served_df, "origin") == [("store",)] * 2
    assert spark.read.parquet(str(tmp_path / f"out/{kind}_store/*")).isEmpty()


def test_fetch_city_serves_valid_and_rejects_invalid_requests(spark, awkward, tmp_path):
    served_df = fetching.fetch_city(
        spark, awkward, str(tmp_path), city="Twin", kind="weather", date_from="29012025"
    )
    assert [(row.date.day, row.origin) for row in served_df.collect()] == [
        (29, "feed"),
        (30, "feed"),
    ]
    for city, kind, reason in (
        ("Atlantis", "weather", "unknown_city"),
        ("Twin", "traffic", "bad_kind"),
    ):
        with pytest.raises(ValueError, match=reason):
            fetching.fetch_city(spark, awkward, city=city, kind=kind)


@pytest.mark.parametrize("kind", ["pollution", "weather"])
def test_upsert_writes_only_changed_rows(spark, awkward, tmp_path, kind):
    upsert = JOBS[f"upsert_{kind}_store"]
    store_dir = tmp_path / f"{kind}_store"
    merged_df = upsert(spark, awkward, str(tmp_path))
    changed_df = merged_df.filter("action NOT IN ('kept', 'unchanged')")
    assert collect_sorted_tuples(
        spark.read.parquet(str(store_dir / "patch")), *CITY_DAY
    ) == collect_sorted_tuples(changed_df, *CITY_DAY)

    mtimes_before = get_file_mtimes(store_dir)
    rerun_df = upsert(spark, awkward, str(tmp_path))
    assert get_file_mtimes(store_dir) == mtimes_before
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))


def test_backfill_resumes_from_unfinished_chunks(spark, awkward, tmp_path):
    outputs = Outputs(spark, tmp_path)
    with stopping("finished_chunks", at_write=2), pytest.raises(SimulatedCrash):
        fetching.backfill_pollution(spark, awkward, str(tmp_path))
    finished_count = outputs.read("finished_chunks").count()

    chunks_df = fetching.backfill_pollution(spark, awkward, str(tmp_path))
    assert_matches_statement(chunks_df, awkward, "backfill_pollution")
    assert (
        0
        < finished_count
        == chunks_df.count()
        - spark.read.parquet(outputs.path("finished_chunks/patch")).count()
    )
    history_df = outputs.read("pollution_history")
    totals_df = history_df.selectExpr(
        "count(*)", "count(DISTINCT city, date)", "sum(n_readings)"
    )
    assert collect_sorted_tuples(totals_df) == collect_sorted_tuples(
        chunks_df.selectExpr("sum(n_days)", "sum(n_days)", "sum(n_readings)")
    )
    assert set(POLLUTION_MEASURES) < set(history_df.columns)

    mtimes_before = get_file_mtimes(tmp_path)
    fetching.backfill_pollution(spark, awkward, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_later_backfill_completes_partial_chunks(spark, awkward, tmp_path):
    fetching.backfill_pollution(
        spark, awkward, str(tmp_path), as_of=date(2024, 12, 30), days_per_commit=1_000
    )
    chunks_df = fetching.backfill_pollution(
        spark, awkward, str(tmp_path), days_per_commit=20
    )
    assert_matches_statement(chunks_df, awkward, "backfill_pollution")


def test_daily_pollution_overwrites_only_requested_city(spark, awkward, tmp_path):
    output_dir = str(tmp_path / "out")
    other_cities_df = feeds.daily_pollution(spark, awkward, output_dir).filter(
        "city NOT IN ('Mårby', 'Pole')"
    )
    revised_dir = made_up.write_tables(
        tmp_path,
        **made_up.make_edge_case_tables() | {"readings": [made_up.reading(7.0)]},
    )

    feeds.daily_pollution(spark, revised_dir, output_dir, city="Pole")
    daily_df = feeds.daily_pollution(spark, revised_dir, output_dir, city="Mårby")
    assert collect_sorted_tuples(daily_df.exceptAll(other_cities_df)) == [
        ("Mårby", date(2025, 1, 10), 7.0, None, 7.0, None, 7.0, None)
    ]
    assert other_cities_df.exceptAll(daily_df).isEmpty()
    assert collect_sorted_tuples(
        Outputs(spark, output_dir).read("cities_without_centre"), "city", "reason"
    ) == [
        ("Cut", "no_candidate"),
        ("Flat", "no_coordinates"),
        ("Trailing", "no_candidate"),
        ("Unasked", "no_candidate"),
        ("marby", "no_candidate"),
    ]


def test_ingest_readings_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        statuses_df = feeds.ingest_readings(spark, awkward, str(tmp_path))
    landed_readings = LandedReadings(spark, str(tmp_path / "accepted_readings"))
    accepted_count = landed_readings.read(date(2000, 1, 1), date(2100, 1, 1)).count()
    quarantined_count = Outputs(spark, tmp_path).read("quarantined_readings").count()
    assert (
        accepted_count + quarantined_count == Tables(spark, awkward)["readings"].count()
    )

    new_year_df = landed_readings.read(date(2024, 12, 31), date(2025, 1, 1))
    expected_df = statuses_df.filter(
        "status = 'accepted' AND date BETWEEN '2024-12-31' AND '2025-01-01'"
    ).drop("status")
    assert_same_rows(new_year_df.select(expected_df.columns), expected_df)


def test_recent_pollution_respects_as_of_and_writes_one_csv_per_city(
    spark, awkward, tmp_path
):
    as_of = date(2024, 3, 1)
    recent_df = feeds.recent_pollution_all_entities(
        spark, awkward, str(tmp_path), as_of
    )
    assert collect_sorted_tuples(recent_df, "date")[0] == (as_of - timedelta(days=30),)
    assert_same_rows(
        CsvStore(spark, f"{tmp_path}/recent_csv/{as_of}").read("pollution"), recent_df
    )
    assert (
        len(list(tmp_path.rglob("*.csv")))
        == recent_df.select("city").distinct().count()
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_writing_job_handles_empty_input(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
