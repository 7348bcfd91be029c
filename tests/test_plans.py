"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date
from pathlib import Path

import pytest

from airshed import runtime
from airshed.catalog import JOBS
from airshed.operators import ranges
from airshed.plans import inputs
from airshed.sources.tables import Selection, Tables
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def full_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    )
    return scan


def get_scanned_columns(scan: str) -> list[str]:
    return re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_readings_are_filtered_pruned_and_preaggregated_before_shuffle(
    spark, sample, monkeypatch, broadcast_threshold
):
    # A checkpoint would truncate the lineage and hide the upstream plan.
    monkeypatch.setattr("airshed.operators.places.checkpoint", lambda df: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        plan = get_physical_plan(
            inputs.load_feed_days(Tables(spark, sample), "pollution")
        )
    scan = find_table_scan(plan, "readings")
    for pushed_filter in (
        "EqualTo(entity,government)",
        "In(parameter, [pm10,pm25])",
        "GreaterThanOrEqual(value,0.0)",
    ):
        assert pushed_filter in scan
    assert get_scanned_columns(scan) == [
        "latitude",
        "longitude",
        "entity",
        "parameter",
        "value",
        "ts_local",
    ]
    first_stage = plan.split(scan)[0].split("Exchange hashpartitioning")[-1]
    assert "partial_sum" in first_stage and "SortMergeJoin" not in first_stage
    assert "Python" not in plan


def test_monthly_profile_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(JOBS["monthly_profile"](spark, sample))
    assert get_scanned_columns(find_table_scan(plan, "weather_store")) == [
        "city",
        "date",
    ]
    assert get_scanned_columns(find_table_scan(plan, "pollution_store")) == [
        "city",
        "date",
        "pm10_mean",
        "pm10_max",
        "pm25_max",
    ]


def test_panel_scans_each_table_once_and_pushes_down_filters(spark, sample):
    selection = Selection(sample, ["A", "B"], date(2024, 1, 1), date(2024, 6, 30))
    plan = get_physical_plan(inputs.load_backfilled_panel(Tables(spark, selection)))
    for table, date_col in (
        ("pollution_store", "date"),
        ("weather_store", "date"),
        ("weather_feed", "time"),
    ):
        date_filters = (
            f"GreaterThanOrEqual({date_col},2024-01-01)",
            f"LessThanOrEqual({date_col},2024-06-30)",
        )
        for pushed_filter in ("In(city, [A,B])", *date_filters):
            assert pushed_filter in find_table_scan(plan, table)
    for pushed_filter in (
        "GreaterThanOrEqual(ts_local,2024-01-01T00:00)",
        "LessThan(ts_local,2024-07-01T00:00)",
    ):
        assert pushed_filter in find_table_scan(plan, "readings")


def test_feed_is_scanned_only_for_dates_missing_from_store(spark, sample):
    requested_df = spark.sql(
        "SELECT 'A' AS city, date '2024-01-01' AS first_day, date '2024-12-31' AS last_day"
    )
    stored_df = spark.range(2, 365).selectExpr(
        "'A' AS city", "date '2024-01-01' + int(id) AS date"
    )
    spans = ranges.compute_covering_spans(
        ranges.find_missing_ranges(requested_df, stored_df)
    )
    scan = find_table_scan(
        get_physical_plan(
            inputs.load_feed_days(Tables(spark, sample), "pollution", spans=spans)
        ),
        "readings",
    )
    assert re.findall(r"\(ts_local,([\d-]+)T", scan) == [
        "2024-01-01",
        "2024-01-03",
        "2024-12-31",
        "2025-01-01",
    ]


def count_table_passes(
    table_names: list[str], job_name: str, spark, sample, monkeypatch
) -> float:
    """Return the number of passes a job makes over the given tables to compute its result and write all outputs."""
    rows_read = spark.sparkContext.accumulator(0)
    original_getitem = Tables.__getitem__

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_with_row_count(tables, table):
        df = original_getitem(tables, table)
        return df.mapInArrow(count_rows, df.schema) if table in table_names else df

    n_rows = sum(Tables(spark, sample)[table].count() for table in table_names)
    monkeypatch.setattr(Tables, "__getitem__", read_with_row_count)
    JOBS[job_name](spark, sample).collect()
    return rows_read.value / n_rows


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
@pytest.mark.parametrize(
    "name, expected", [("daily_percentiles", 1), ("clip_station_outliers", 2)]
)
def test_readings_have_no_redundant_scans(
    spark, sample, monkeypatch, name, expected, broadcast_threshold
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        assert (
            count_table_passes(["readings"], name, spark, sample, monkeypatch)
            == expected
        )


@pytest.mark.parametrize(
    "name", ["fit_logistic", "fit_logistic_gust", "fit_log_linear"]
)
def test_fit_scans_each_store_once_for_both_output_tables(
    spark, sample, monkeypatch, name
):
    assert (
        count_table_passes(
            ["pollution_store", "weather_store"], name, spark, sample, monkeypatch
        )
        == 1
    )


def test_estimated_partitions_scale_with_input_size(spark, sample, monkeypatch):
    readings_df = Tables(spark, sample)["readings"]
    assert runtime.estimate_partitions(readings_df) == 8
    monkeypatch.setattr(runtime, "TASK_BYTES", 1_000)
    size_bytes = Path(sample, "readings.parquet").stat().st_size
    assert (
        runtime.estimate_partitions(readings_df.groupBy("city").count())
        == size_bytes // 1_000
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_stats",
        "pivot_parameters",
        "drop_duplicate_readings",
        "approx_percentiles",
        "approx_network_coverage",
        "moving_average",
        "standardise_wind",
        "exceedance_episodes",
        "seasonal_decomposition",
    ],
)
def test_job_uses_single_shuffle(spark, sample, name):
    assert get_physical_plan(JOBS[name](spark, sample)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "monthly_profile",
        "weekday_profile",
        "group_mean_ci",
        "weather_trend",
        "wind_rose",
    ],
)
def test_store_join_and_city_aggregation_share_one_shuffle(spark, sample, name):
    assert (
        get_physical_plan(JOBS[name](spark, sample)).count("Exchange hashpartitioning")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_probability",
        "roc_curve",
        "roc_auc",
        "holdout_evaluation",
        "predict_residuals",
    ],
)
def test_fitting_and_scoring_share_one_scan_per_store(spark, sample, name):
    plan = get_physical_plan(JOBS[name](spark, sample))
    assert plan.count("FileScan") == 2 and plan.count("FlatMapGroupsInArrow") == 1


@pytest.mark.parametrize(
    "name",
    [
        "stations_within_radius",
        "daily_station_counts",
        "daily_percentiles",
        "coverage_check",
        "plan_fetch_chunks",
        "event_effect",
        "fit_logistic_events",
        "city_ranking",
        "roc_curve_all_cities",
        "pollution_vs_demographics",
        "reconcile_city_labels",
        "downwind_transport",
        "pollution_change_points",
        "weather_trend_bootstrap",
    ],
)
def test_large_tables_need_no_broadcast_cartesian_product_or_single_partition(
    spark, sample, name
):
    # Spark merges its own fixed-size runtime Bloom filters in a single task, so disable them here.
    no_runtime_filters = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "false"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} | no_runtime_filters
    ):
        plan = get_physical_plan(JOBS[name](spark, sample))
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|BatchEvalPython", plan
    )
