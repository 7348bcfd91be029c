"""Tests that the bucketed stores return the same rows as the source stores without shuffling the daily records."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from airshed import cli
from airshed.catalog import JOBS
from airshed.plans import inputs
from airshed.plans.studies import bucketed_panel, upsert_bucketed_stores
from airshed.sources.bucketed import STORES, BucketedStores
from airshed.sources.outputs import Outputs
from airshed.sources.tables import Selection, Tables
from tests import made_up
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def in_place(spark, sample, tmp_path_factory) -> Selection:
    stores_dir = str(tmp_path_factory.mktemp("bucketed") / "it's here")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        bucketed_panel(spark, sample, stores_dir, buckets=5)
    )
    # Drop the tables from the catalog to simulate a new session.
    for table in spark.catalog.listTables(pattern="airshed_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return Selection(sample, stores_dir=stores_dir)


def test_bucketed_join_returns_same_rows_without_exchange(spark, sample, in_place):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = inputs.joined_days(Tables(spark, in_place))
        assert_same_rows(joined_df, inputs.joined_days(Tables(spark, sample)))
    assert "Exchange" not in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name, shuffled",
    [
        ("monthly_profile", ["drop_spikes"]),
        ("weather_trend", ["drop_spikes"]),
        ("roc_auc", ["weights"]),
    ],
)
def test_only_registry_or_models_are_shuffled_when_broadcast_is_disabled(
    spark, sample, in_place, name, shuffled
):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result_df = JOBS[name](spark, in_place)
        plan = spark._jvm.PythonSQLUtils.explainString(
            result_df._jdf.queryExecution(), "formatted"
        )
    assert re.findall(r"\) Exchange\nInput .*?(\w+)#\d+\]\n", plan) == shuffled
    assert plan.count(") Exchange") == len(shuffled)
    assert_same_rows(result_df, JOBS[name](spark, sample))


def test_each_bucket_is_one_sorted_file_and_city_filter_prunes_buckets(spark, in_place):
    weather_df = Tables(spark, in_place)["weather_store"]
    location = (
        BucketedStores(spark, in_place.stores_dir)
        ._locations()["weather_store"]
        .removeprefix("file:")
    )
    files = pq.ParquetDataset(location).files
    assert len(files) == 5
    for keys in (pq.read_table(path, columns=["city", "date"]) for path in files):
        assert keys == keys.sort_by([("city", "ascending"), ("date", "ascending")])
    city_selection = Selection(
        in_place.folder, [weather_df.first().city], stores_dir=in_place.stores_dir
    )
    plan = get_physical_plan(inputs.joined_days(Tables(spark, city_selection)))
    assert (
        re.findall(r"SelectedBucketsCount: (\d+ out of \d+)", plan)
        == ["1 out of 5"] * 2
    )


def test_write_commits_only_after_both_stores_are_complete(spark, awkward, tmp_path):
    source = Tables(spark, awkward)
    target = Tables(spark, Selection(awkward, stores_dir=str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        target["pollution_store"]
    stores = {name: source[name] for name in STORES}
    bucketed_stores = BucketedStores(spark, str(tmp_path))
    bucketed_stores.write(stores, 2)
    failing_df = stores["weather_store"].filter("raise_error('stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        bucketed_stores.write(
            {
                "pollution_store": stores["pollution_store"].limit(1),
                "weather_store": failing_df,
            },
            3,
        )
    assert target["pollution_store"].count() == stores["pollution_store"].count()
    bucketed_stores.write({name: df.limit(0) for name, df in stores.items()}, 3)
    assert inputs.joined_days(target).collect() == []


def test_cli_accepts_stores_dir(spark, sample, in_place, tmp_path):
    dir_args = [
        "--data-dir",
        sample,
        "--stores-dir",
        in_place.stores_dir,
        "--output-dir",
        str(tmp_path),
    ]
    cli.main(["weekend_profile", *dir_args])
    assert_same_rows(
        Outputs(spark, tmp_path).read("results/weekend_profile"),
        JOBS["weekend_profile"](spark, sample),
    )


def detect_store_shuffles(df) -> list[bool]:
    """Return whether each bucketed store scan in the executed plan has an Exchange ancestor."""
    ancestors, shuffle_flags = [], []
    for line in get_physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [*(node for node in ancestors if node[0] < depth), (depth, line)]
        if "FileScan parquet spark_catalog" in line:
            shuffle_flags.append(any("Exchange" in text for _, text in ancestors))
    return shuffle_flags


def test_upserts_are_incremental_and_failed_upsert_leaves_store_unchanged(
    spark, tmp_path
):
    def write_batch(
        name: str, wind_by_day: dict[int, float | None], **tables: list
    ) -> str:
        common_fields = {"city": "Twin", "issued_at": made_up.utc(2025, 1, 9)}
        feed = [
            common_fields | {"time": date(2025, 1, day), "wspd": wind}
            for day, wind in wind_by_day.items()
        ]
        return made_up.write_tables(
            tmp_path / name, cities=[("Twin", "XA")], weather_feed=feed, **tables
        )

    def collect_weather(df) -> list[tuple]:
        return collect_sorted_tuples(df.selectExpr("day(date)", "wspd", "tavg"))

    stores_dir = str(tmp_path / "out")
    existing_rows = [
        {"city": "Twin", "date": date(2025, 1, day), "wspd": 1.0, "tavg": 5.0}
        for day in (1, 2)
    ]
    first_df = upsert_bucketed_stores(
        spark,
        write_batch("first", {2: None, 3: 3.0}, weather_store=existing_rows),
        stores_dir,
        buckets=3,
    )
    assert collect_weather(first_df) == [(1, 1, 5), (2, None, None), (3, 3, None)]

    corrupt_dir = write_batch("broken", {})
    (tmp_path / "broken/weather_feed.parquet").write_text("made up, and no Parquet")
    with pytest.raises(Exception, match="weather_feed.parquet"):
        upsert_bucketed_stores(spark, corrupt_dir, stores_dir)
    assert collect_weather(
        Tables(spark, Selection(corrupt_dir, stores_dir=stores_dir)).store("weather")
    ) == collect_weather(first_df)

    second_df = upsert_bucketed_stores(
        spark, write_batch("second", {4: 4.0, 2: None}), stores_dir, buckets=7
    )
    assert collect_weather(second_df) == [*collect_weather(first_df), (4, 4, None)]
    assert BucketedStores(spark, stores_dir).buckets() == 3
