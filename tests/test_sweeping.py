"""Version cleanup deletes superseded folders and leaves everything else intact."""

from datetime import date
from pathlib import Path

from airshed.domain import CITY_DAY
from airshed.sources import versioned
from airshed.sources.sweeping import VersionCleaner
from airshed.sources.versioned import VersionedTable
from airshed.streaming import jobs, running
from tests.support import (
    assert_matches_statement,
    get_file_mtimes,
    collect_sorted_tuples,
)


def days(spark, value: int, *months: int):
    return (
        spark.range(1, 13, numPartitions=1)
        .filter(f"id IN {(0, *months)}")
        .selectExpr(
            "'A' AS city", "make_date(2024, int(id), 1) AS date", f"{value} AS value"
        )
    )


def find_parquet_folders(path: Path) -> set[str]:
    return {str(file.parent) for file in path.rglob("*.parquet")}


def test_cleanup_retains_superseded_folders_for_one_cycle_then_deletes_them(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path / "a table"), CITY_DAY)
    table.upsert(days(spark, 0, 1, 2, 3))
    snapshot_df = table.read()
    for value, months in enumerate([(1,), (1, 2), (2,), (2,)], start=1):
        table.upsert(days(spark, value, *months))
        table.compact()
    table.upsert(days(spark, 5, 4))

    cleaner = VersionCleaner(table)
    cleaner.sweep()
    assert collect_sorted_tuples(snapshot_df, "value") == [(0,)] * 3
    for _ in range(2):
        cleaner.sweep()
        assert find_parquet_folders(tmp_path) == {
            folder.removeprefix("file:") for folder in table.live_folders()
        }
    table.upsert(days(spark, 6, 5))
    expected = [
        ("A", date(2024, month, 1), value)
        for month, value in enumerate([2, 4, 0, 5, 6], start=1)
    ]
    assert collect_sorted_tuples(VersionedTable(spark, table.path).read()) == expected


def test_cleanup_preserves_previous_runs_and_unrelated_files(spark, tmp_path):
    previous_run_table = VersionedTable(spark, str(tmp_path), CITY_DAY)
    previous_run_table.upsert(days(spark, 0, 1))
    previous_run_table.upsert(days(spark, 1, 1))
    (tmp_path / "patch/notes.txt").write_text("not the table's")
    original_mtimes = get_file_mtimes(tmp_path)

    table = VersionedTable(spark, str(tmp_path), CITY_DAY)
    cleaner = VersionCleaner(table)
    for value in (2, 3, 4):
        table.upsert(days(spark, value, 1))
        table.compact()
        cleaner.sweep()
    assert not (tmp_path / "patch/version=3").exists()
    assert get_file_mtimes(tmp_path).items() >= original_mtimes.items()
    assert collect_sorted_tuples(table.read(), "value") == [(4,)]


def test_stream_deletes_compacted_patches_without_data_loss(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(running, "BATCHES_PER_SWEEP", 1)
    monkeypatch.setattr(versioned, "MAX_PATCHES", 1)
    alerts_df = jobs.stream_exceedance_24h(spark, awkward, str(tmp_path), batches=5)
    assert_matches_statement(alerts_df, awkward, "stream_exceedance_24h")
    for name in ("hourly_totals", "live_alerts"):
        assert (tmp_path / name / "patch").exists() and not (
            tmp_path / name / "patch/version=2"
        ).exists()
