"""Tests for versioned tables and the CSV store."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airshed.sources.csv_store import CsvStore
from airshed.sources.outputs import Outputs
from airshed.sources.tables import DAILY_SCHEMAS
from airshed.sources.versioned import VersionedTable
from tests.made_up import NAN, SPECIAL_CHARS_NAME
from tests.support import (
    SimulatedCrash,
    get_file_mtimes,
    get_physical_plan,
    stopping,
    collect_sorted_tuples,
)


@pytest.fixture(params=[1_000, 0], ids=["broadcast", "shuffle"])
def rows(spark, request, monkeypatch):
    monkeypatch.setattr("airshed.sources.versioned.MAX_BROADCAST_KEYS", request.param)
    return lambda *values: spark.createDataFrame(
        list(values), "city string, day int, level int"
    )


def inject_failure(df):
    return df.withColumn(
        "level",
        F.when(F.col("day") < 2, F.col("level")).otherwise(F.raise_error("stopped")),
    )


def test_upsert_keeps_latest_version_per_key(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["city", "day"])
    table.upsert(rows(("A", 1, 10), ("A", 2, 10), ("B", 1, 10)))
    snapshot_df = table.read()
    table.upsert(rows(("A", 2, 20), ("A", 3, 20)))
    table.upsert(rows(("A", 3, None)))
    assert collect_sorted_tuples(table.read()) == [
        ("A", 1, 10),
        ("A", 2, 20),
        ("A", 3, None),
        ("B", 1, 10),
    ]
    assert collect_sorted_tuples(snapshot_df) == [
        ("A", 1, 10),
        ("A", 2, 10),
        ("B", 1, 10),
    ]


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["city"])
    table.replace(rows(("A", 1, 1), ("A", 2, 1), ("B", 1, 1), ("C", 1, 1)))
    table.upsert(rows(("A", 3, 2), ("A", 4, 2)), cleared=rows(("A", 0, 0), ("B", 0, 0)))
    assert collect_sorted_tuples(table.read()) == [
        ("A", 3, 2),
        ("A", 4, 2),
        ("C", 1, 1),
    ]


def test_upsert_ignores_stale_rows_and_is_idempotent(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["city"], newest_by=["day"])
    table.replace(rows(("A", 5, 50), ("B", None, 0), ("C", 1, 10)))
    for _ in range(2):
        table.upsert(rows(("A", 4, 40), ("B", 1, 10)))
        assert collect_sorted_tuples(table.read()) == [
            ("A", 5, 50),
            ("B", 1, 10),
            ("C", 1, 10),
        ]
    assert collect_sorted_tuples(
        VersionedTable(spark, str(tmp_path)).read()
    ) == collect_sorted_tuples(table.read())


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["city", "day"])
    table.replace(rows(("A", 1, 10)))
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="stopped"):
            write(inject_failure(rows(("A", 1, 99), ("A", 2, 99))))
        assert collect_sorted_tuples(table.read()) == [("A", 1, 10)]
    table.upsert(rows(("A", 2, 20)))
    assert collect_sorted_tuples(table.read()) == [("A", 1, 10), ("A", 2, 20)]


def test_versions_without_success_marker_are_ignored(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(rows(("A", 1, 10)))
    no_marker_writer = rows(("A", 1, 99)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{tmp_path}/full/version=2")
    assert collect_sorted_tuples(table.read()) == [("A", 1, 10)]
    table.replace(rows(("A", 1, 30)))
    assert collect_sorted_tuples(table.read()) == [("A", 1, 30)]


def test_compaction_preserves_rows_and_existing_files(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["city", "day"])
    table.upsert(rows(("A", 1, 10), ("A", 2, 10)))
    table.upsert(rows(("A", 1, 20)))
    with pytest.raises(ValueError, match="key"):
        VersionedTable(spark, str(tmp_path)).upsert(rows(("A", 1, 30)))
    original_mtimes = get_file_mtimes(tmp_path)
    VersionedTable(spark, str(tmp_path)).compact()
    assert not any("/patch/" in folder for folder in table.live_folders())
    assert collect_sorted_tuples(table.read()) == [("A", 1, 20), ("A", 2, 10)]
    assert (
        original_mtimes.items()
        <= (compacted_mtimes := get_file_mtimes(tmp_path)).items()
    )
    table.compact()
    assert get_file_mtimes(tmp_path) == compacted_mtimes


def test_large_upsert_rewrites_only_affected_buckets_and_reads_avoid_shuffle(
    spark, tmp_path, monkeypatch
):
    def make_daily_df(start_date: str, num_days: int, level: int):
        date_expr = f"date '{start_date}' + int(id DIV 4000) AS date"
        return spark.range(4_000 * num_days).selectExpr(
            "string(id % 4000) AS city", date_expr, f"{level} AS level"
        )

    monkeypatch.setattr("airshed.sources.versioned.ROWS_PER_SLICE", 200_000)
    table = VersionedTable(spark, str(tmp_path), ["city", "date"])
    table.replace(make_daily_df("2024-01-01", 91, 1))
    table.upsert(make_daily_df("2024-01-01", 26, 2))
    table.upsert(make_daily_df("2024-03-01", 26, 3))
    assert {path.name for path in tmp_path.glob("merged/*/_bucket=*")} == {
        f"_bucket=2024_3_{n}_of_4" for n in range(4)
    }
    assert "Exchange" not in get_physical_plan(table.read())

    lookup_df = table.rows_of(
        make_daily_df("2024-03-02", 1, 0).filter("city = '7'").drop("level")
    )
    assert (
        collect_sorted_tuples(lookup_df) == [("7", date(2024, 3, 2), 3)]
        and len(lookup_df.inputFiles()) == 1
    )

    february_df = make_daily_df("2024-02-01", 29, 0)
    table.upsert(february_df.limit(0), cleared=february_df)
    assert collect_sorted_tuples(table.read().groupBy("level").count()) == [
        (1, 40_000),
        (2, 104_000),
        (3, 104_000),
    ]


def test_crash_before_large_patch_compaction_loses_no_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("airshed.sources.versioned.MAX_BROADCAST_KEYS", 1)
    table = VersionedTable(spark, str(tmp_path / "numbers"), ["id"])
    table.replace(spark.range(3))
    with stopping("numbers", at_write=2), pytest.raises(SimulatedCrash):
        table.upsert(spark.range(2, 5))
    assert collect_sorted_tuples(table.read()) == [(row_id,) for row_id in range(5)]


def test_write_amplification_is_bounded_for_large_batches_with_late_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("airshed.sources.versioned.MAX_BROADCAST_KEYS", 500)
    table, expected = VersionedTable(spark, str(tmp_path), ["city", "date"]), {}
    for batch_id in range(20):
        # Each batch inserts 20 new days for 50 cities and updates one earlier day per city.
        day_offset_expr = f"if(id < 1000, {20 * batch_id} + id DIV 50, pmod(hash(id, {batch_id}), {20 * batch_id + 1}) - 1)"
        batch_df = spark.range(1_050, numPartitions=1).selectExpr(
            "string(id % 50) AS city",
            f"date '2024-01-01' + int({day_offset_expr}) AS date",
            f"{batch_id} AS level",
        )
        expected |= {
            (city, day): level for city, day, level in table.upsert(batch_df).collect()
        }
    assert collect_sorted_tuples(table.read()) == sorted(
        (*key, level) for key, level in expected.items()
    )
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 3.5 * 20 * 1_050
    )


@pytest.mark.parametrize("newest_by", [(), ("level",)])
def test_crash_between_patch_rewrite_and_compaction_loses_no_data(
    spark, tmp_path, monkeypatch, newest_by
):
    def make_rows(level: int, month: int, *days: int) -> list[tuple]:
        return [("A", date(2024, month, day), level) for day in days]

    def make_df(rows: list[tuple]):
        return spark.createDataFrame(
            rows, "city string, date date, level int"
        ).coalesce(1)

    monkeypatch.setattr("airshed.sources.versioned.MAX_BROADCAST_KEYS", 0)
    table = VersionedTable(spark, str(tmp_path / "days"), ["city", "date"], newest_by)
    table.replace(make_df(make_rows(1, 1, *range(1, 9))))
    table.upsert(make_df(make_rows(1, 2, 1)))
    with stopping("days", at_write=3), pytest.raises(SimulatedCrash):
        table.upsert(make_df(make_rows(2, 1, 1) + make_rows(2, 2, 1, 2)))
    expected = (
        make_rows(2, 1, 1) + make_rows(1, 1, *range(2, 9)) + make_rows(2, 2, 1, 2)
    )
    assert collect_sorted_tuples(table.read()) == expected

    table.upsert(make_df(make_rows(3, 2, 3)))
    assert collect_sorted_tuples(table.read()) == expected + make_rows(3, 2, 3)
    assert [path.name for path in tmp_path.glob("days/merged/*/_bucket=*")] == [
        "_bucket=2024_2_0_of_1"
    ]
    with pytest.raises(ValueError, match="key"):
        VersionedTable(spark, table.path, ["city"]).read()


def test_linked_table_read_fails_when_source_changes(spark, tmp_path):
    source_path = str(tmp_path / "source")
    table_path = str(tmp_path / "copy")
    spark.range(5).write.parquet(source_path)
    VersionedTable(spark, table_path, ["id"]).link(source_path, "id bigint")
    assert VersionedTable(spark, table_path).read().count() == 5
    spark.range(1).write.mode("append").parquet(source_path)
    with pytest.raises(ValueError, match="has changed"):
        VersionedTable(spark, table_path).read()


def test_patch_count_stays_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("airshed.sources.versioned.MAX_PATCHES", 1)
    table = VersionedTable(spark, str(tmp_path), ["id"])
    for start_id in range(5):
        table.upsert(spark.range(start_id, start_id + 2, numPartitions=1))
        assert len(table.live_folders()) <= 3
    assert collect_sorted_tuples(table.read()) == [(row_id,) for row_id in range(6)]


def test_completed_output_is_not_rebuilt(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    assert collect_sorted_tuples(outputs.once("numbers", lambda: spark.range(2))) == [
        (0,),
        (1,),
    ]
    assert collect_sorted_tuples(outputs.once("numbers", pytest.fail)) == [(0,), (1,)]
    with pytest.raises(FileNotFoundError):
        outputs.read("letters")


def make_weather_df(spark, *records):
    padded_rows = [
        (city, date(2024, 1, day), tavg, None, None, None, None, None)
        for city, day, tavg in records
    ]
    return spark.createDataFrame(padded_rows, DAILY_SCHEMAS["weather"])


def test_csv_round_trip_preserves_city_names_and_float_precision(spark, tmp_path):
    names = [
        SPECIAL_CHARS_NAME,
        "a",
        "A",
        " ",
        "",
        "007",
        "a=b%2F",
        "back\\slash",
        "two\nlines",
        "#1",
        "..",
        "区" * 200,
    ]
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, 1e21, 2 / 3]
    weather_df = make_weather_df(
        spark,
        *((name, day + 1, value) for name in names for day, value in enumerate(values)),
    )
    store = CsvStore(spark, str(tmp_path))
    store.write("weather", weather_df)
    assert collect_sorted_tuples(store.read("weather")) == collect_sorted_tuples(
        weather_df
    )
    assert collect_sorted_tuples(
        store.read("weather", SPECIAL_CHARS_NAME), "tavg"
    ) == sorted((value,) for value in values)


def test_csv_files_have_header_and_are_sorted_by_date(spark, tmp_path):
    CsvStore(spark, str(tmp_path)).write(
        "weather", make_weather_df(spark, ("Ely", 2, NAN), ("Ely", 1, 1.5))
    )
    (csv_path,) = Path(tmp_path).rglob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "city,date,tavg,prcp,wdir,wspd,wpgt,pres",
        "Ely,2024-01-01,1.5,,,,,",
        "Ely,2024-01-02,,,,,,",
    ]


def test_csv_write_overwrites_only_affected_city(spark, tmp_path):
    store = CsvStore(spark, str(tmp_path))
    store.write(
        "weather", make_weather_df(spark, ("A", 1, 1.0), ("A", 9, 1.0), ("B", 1, 1.0))
    )
    store.write(
        "weather", make_weather_df(spark, *(("A", day, 2.0) for day in range(2, 6)))
    )
    assert collect_sorted_tuples(store.read("weather"), "city", "tavg") == [
        ("A", 2.0)
    ] * 4 + [("B", 1.0)]
    assert store.read("weather", "B").count() == 1
    start_date = date(2024, 1, 3)
    end_date = date(2024, 1, 4)
    assert collect_sorted_tuples(
        store.read("weather", "A", start_date, end_date), "date"
    ) == [(start_date,), (end_date,)]


def test_csv_read_of_missing_city_returns_empty_df_with_full_schema(spark, tmp_path):
    store = CsvStore(spark, str(tmp_path))
    weather_df = make_weather_df(spark, ("A", 1, 1.0))
    empty_store_df = store.read("weather")
    store.write("weather", weather_df)
    for result_df in (empty_store_df, store.read("weather", "Z")):
        assert result_df.isEmpty() and result_df.dtypes == weather_df.dtypes
    with pytest.raises(ValueError, match="kind"):
        store.read("traffic")
